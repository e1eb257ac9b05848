"""Grouping of spelling variants: words that differ by one edited character, and the form they go back to.

Two words are near if one inserted, deleted or replaced code point turns one into the
other. Then their common prefix and common suffix together reach the length of the longer
word minus one. Cut into three segments, such words agree in all that stands before and
after the segment with the edit, so words are grouped by what is left of them without one
segment. Within groups, words lie in blocks of padded code-point matrices, and pairs of
blocks are compared as a whole.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import documents, keyed_text
from riskloom.sources.tables import materialize

LETTER_RUNS = re.compile("[a-zÀ-ÿ]+")
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LEAST_LENGTH = 5
LEAST_COUNT = 3
# One in so many distinct words of a document loses a letter, which makes misspellings to be found.
MISSPELT = 97
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 200_000
# Near words agree in all but one of so many segments.
SEGMENTS = 3
# Larger groups are split into parts of about so many words, and each pair of parts is compared on its own.
PART_WORDS = 4096
# Words in a block, and cells of its matrix if the words are long.
BLOCK_WORDS = 128
BLOCK_CELLS = 1 << 18


def word_counts(docs: DataFrame, misspelt: int = MISSPELT, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often each word stands in the texts, A-Z in lower case; rare and short words are left out.

    Where ``misspelt`` divides the checksum of a document's id and a word, the word loses one
    letter there; 0 leaves all words as they are. Missing texts have no words.
    """

    def count(batches) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(LETTER_RUNS.findall(text.encode().translate(FOLDED).decode())).items():
                    if misspelt and not (checksum := zlib.crc32(word.encode(), start)) % misspelt:
                        at = checksum % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= least_length:
                        counts[word] += n
                if len(counts) >= HELD_WORDS:
                    yield held()
        if counts:
            yield held()

    found = keyed_text(docs).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def segment_groups(words: DataFrame) -> DataFrame:
    """Each word without one of its segments, as the shorter or longer of two near words: ``size, before, rest`` name the group.

    ``size`` is the length of the shorter word, and ``before`` how much of it stands ahead of
    the segment. In a large group the words are dealt into parts; ``low`` and ``high`` are
    the parts that meet, and ``part`` is the word's own.
    """
    length, groups = F.char_length("word"), []
    for size in (length, length - 1):
        cuts = [F.floor(size * i / SEGMENTS).cast("int") for i in range(SEGMENTS + 1)]
        for before, end in zip(cuts, cuts[1:], strict=False):
            rest = F.concat(F.substring("word", F.lit(1), before), F.substring("word", length - (size - end) + 1, length))
            groups.append(F.struct(size.alias("size"), before.alias("before"), rest.alias("rest")))
    grouped = words.select("word", "n", F.explode(F.array(*groups)).alias("group")).select("word", "n", "group.*").where("size > 0")
    name = ["size", "before", "rest"]
    large = grouped.groupBy(name).agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("parts")).where("parts > 1")
    parted = grouped.join(large, name, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    parted = parted.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    met = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select(*name, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")


class Block:
    """Consecutive words of the sorted groups as matrices of code points, padded on the right; ``back`` holds them reversed."""

    def __init__(self, words: list[str], groups: np.ndarray, parts: np.ndarray):
        self.lengths = np.fromiter(map(len, words), np.int32, len(words))
        width = int(self.lengths.max())
        self.ahead, self.back = (
            np.array(w, f"<U{width}").view("<u4").reshape(len(words), width) for w in (words, [w[::-1] for w in words]))
        self.groups, self.parts = groups, parts


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each row of ``a`` with each row of ``b``."""
    length = np.zeros((len(a), len(b)), np.int32)
    same = np.ones(length.shape, bool)
    for column in range(min(a.shape[1], b.shape[1])):
        same &= (a[:, column, None] == b[None, :, column]) & (a[:, column, None] != 0)
        if not same.any():
            break
        length += same
    return length


def near_pairs(a: Block, b: Block, sizes: np.ndarray, before: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of near words, each pair in the first of its groups only.

    ``sizes``, ``before`` and ``whole`` describe the groups of ``a``: length of the shorter word,
    where the missing segment begins, and whether a part meets itself.
    """
    back, longer = common(a.back, b.back), np.maximum(a.lengths[:, None], b.lengths[None, :])
    near = (common(a.ahead, b.ahead) + back >= longer - 1) & (a.groups[:, None] == b.groups[None, :])
    near &= np.minimum(a.lengths[:, None], b.lengths[None, :]) == sizes[:, None]
    near &= (before[:, None] == 0) | (back < (sizes - before)[:, None])  # else an earlier segment can be the one that differs
    near &= whole[:, None] | (a.parts[:, None] != b.parts[None, :])
    return np.nonzero(near)


def begins(rows: pa.Table) -> np.ndarray:
    """Whether a row begins another group than the row before; the first does."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in ("size", "before", "low", "high"):
        values = rows.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    rest = np.array(rows.column("rest").to_pylist(), object)
    new[1:] |= rest[1:] != rest[:-1]
    return new


def group_pairs(rows: pa.Table, new: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Near words within the groups of ``rows``, which begin where ``new`` says."""
    shared = ~(new & np.append(new[1:], True))  # words that are alone in their group have nothing near there
    groups, rows = np.cumsum(new)[shared], rows.filter(pa.array(shared))
    words, counts = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    sizes, before, parts, low, high = (rows.column(c).to_numpy() for c in ("size", "before", "part", "low", "high"))
    spans, at = [], 0
    while at < len(words):
        spans.append(slice(at, min(len(words), at + max(1, min(BLOCK_WORDS, BLOCK_CELLS // (int(sizes[at]) + 1))))))
        at = spans[-1].stop
    blocks = [Block(words[s], groups[s], parts[s]) for s in spans]
    for i, a in enumerate(blocks):
        span = spans[i]
        for j in range(i, len(blocks)):
            b = blocks[j]
            if b.groups[0] > a.groups[-1]:
                break
            x, y = near_pairs(a, b, sizes[span], before[span], (low == high)[span])
            if i == j:
                x, y = x[x < y], y[x < y]
            if len(x):
                x, y = x + span.start, y + spans[j].start
                one, other = np.concatenate([x, y]), np.concatenate([y, x])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[k] for k in one]), pa.array([words[k] for k in other]), pa.array(counts[other])],
                    ["word", "near", "near_n"])


def compare(batches) -> Iterator[pa.RecordBatch]:
    """Near words of sorted groups: each word with the other and its count."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if len(rows):
            new = begins(rows)
            cut = int(np.flatnonzero(new)[-1])  # the last group may go on
            if cut:
                yield from group_pairs(rows.slice(0, cut), new[:cut])
            held = rows.slice(cut)
    if held is not None:
        yield from group_pairs(held, begins(held))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of near words in ``word, n``, once in either direction."""
    meeting = ["size", "before", "rest", "low", "high"]
    sorted_groups = segment_groups(words).repartition(*meeting).sortWithinPartitions(*meeting)
    return sorted_groups.mapInArrow(compare, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where the forms lead, found in steps of doubled length."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left")
        moved = materialize(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every distinct word in ``word, n``.

    The form of a word is its most frequent near word (the first in code-point order of
    several), if that is at least twice as frequent; else null. The root is where forms lead
    in the end: the word itself if it has no form. An empty table gives no rows.
    """
    words = materialize(words, "variant-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best"))
    found = materialize(words.join(near, "word", "left").select(
        "word", known["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-known["less"]).alias("form_n")), "variants")
    roots = follow(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_counts(documents(spark, root)))
