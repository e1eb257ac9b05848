"""Collocations: phrases whose words stand together more often than their parts would by chance.

Phrases of two to five words are counted in one stream per length. A phrase can't be more
frequent than any part of it, so only chains of frequent pairs are counted; pairs are known
to be rare from counts by hash value, which never miss a frequent one. The counted phrases
then meet the counts of their first parts in prefix order and those of the rest in suffix
order, each time by merging two sorted streams.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import documents, whole_text
from riskloom.sources.tables import materialize

LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000
UNDETERMINED = "und"
# Pairs are told apart by so many bits of a hash value when rare ones are ruled out; 2^27 bits take 16 MB.
HASH_BITS = 27
# Words that a task holds before it counts them and hands the counts on.
HELD_WORDS = 2_000_000
# Marks the end of a piece of text; no UTF-8 text contains this byte.
END = b"\xff"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + END * 10)


def tokens(text: str) -> list[bytes]:
    """Words of a text, A-Z in lower case, with ``END`` between pieces."""
    return text.encode().translate(FOLDED).replace(END, b" \xff ").split()


def texts_by_language(docs: DataFrame) -> DataFrame:
    """``lang, text``; a missing language is undetermined."""
    return docs.select(F.coalesce(F.col("lang"), F.lit(UNDETERMINED)).alias("lang"), whole_text().alias("text"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, phrase, n``: how often each word occurs in each language."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = defaultdict(Counter)

        def held() -> pa.RecordBatch:
            rows = [(lang, word.decode(), n) for lang, own in counts.items() for word, n in own.items() if word != END]
            counts.clear()
            return record(rows)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts[lang].update(tokens(text))
                if sum(map(len, counts.values())) >= HELD_WORDS // 10:
                    yield held()
        yield held()

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def record(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
    langs, phrases, counts = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


class Chains:
    """Words of one language held by a task, numbered, with the hash values of words and pairs."""

    def __init__(self, lang: str):
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self.numbers: dict[bytes, int] = defaultdict(numbers().__next__)
        self.numbers[END]
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        found = tokens(text)
        found.append(END)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
        self.size += len(found)

    def pairs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words in order; where a pair of words begins that may both be frequent; the hash values of those pairs."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, self.seed) for w in self.numbers), np.uint64, len(self.numbers))
        known = has(words, hashes >> np.uint64(64 - HASH_BITS))
        known[0] = False
        order = np.concatenate(self.texts)
        begins = np.flatnonzero(known[order[:-1]] & known[order[1:]])
        mixed = (hashes[order[begins]] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[order[begins + 1]]) * np.uint64(0xC2B2AE3D27D4EB4F)
        return order, begins, mixed >> np.uint64(64 - HASH_BITS)

    def phrases(self, words: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[str, int]]:
        """Phrases of chained pairs that may be frequent, with their counts."""
        order, begins, hashes = self.pairs(words)
        chained = np.zeros(len(order) + LONGEST, bool)
        chained[begins[has(pairs, hashes)]] = True
        names = list(self.numbers)
        starts = np.flatnonzero(chained)
        # Each phrase is the one shorter by a word, by number, and its last word.
        numbered, longer = order[starts], np.arange(len(starts))
        for length in range(2, LONGEST + 1):
            _, first, numbered, times = np.unique(
                numbered * len(names) + order[starts + length - 1], return_index=True, return_inverse=True, return_counts=True)
            for start, n in zip(starts[first].tolist(), times.tolist(), strict=True):
                yield b" ".join([names[i] for i in order[start : start + length].tolist()]).decode(), n
            longer = chained[starts + length - 1]
            starts, numbered = starts[longer], numbered[longer]


def has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits at these places are set."""
    return (bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def set_bits(places: DataFrame) -> np.ndarray:
    """A bit for each of 2^HASH_BITS places, set where ``places`` has one: 16 MB at any size of the corpus."""
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    rows = places.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << HASH_BITS - 6, np.uint64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def chains(batches) -> Iterator[tuple[str, Chains]]:
    """The texts of a task, by language, in portions of bounded size."""
    held: dict[str, Chains] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            held.setdefault(lang, Chains(lang)).add(text)
            if sum(c.size for c in held.values()) >= HELD_WORDS:
                yield from held.items()
                held = {}
    yield from held.items()


def phrase_counts(texts: DataFrame, words: DataFrame, least_count: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of 2 to LONGEST words that occur ``least_count`` times, overlaps included.

    ``words`` holds the frequent words in the same form.
    """
    known = set_bits(words.select(F.shiftrightunsigned(F.xxhash64("lang", "phrase"), 64 - HASH_BITS).alias("place")))

    def pair_places(batches) -> Iterator[pa.RecordBatch]:
        for _, held in chains(batches):
            places, times = np.unique(held.pairs(known)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64)), pa.array(times)], ["place", "n"])

    counted = texts.mapInArrow(pair_places, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    frequent = set_bits(counted.where(F.col("n") >= least_count))

    def count(batches) -> Iterator[pa.RecordBatch]:
        for lang, held in chains(batches):
            yield record([(lang, phrase, n) for phrase, n in held.phrases(known, frequent)])

    found = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= least_count)


def joined(first: Column | int, last: Column | int) -> Column:
    """Words number ``first`` to ``last`` of a phrase."""
    return F.array_join(F.slice("words", first, last - first + 1), " ")


def uncovered(phrases: DataFrame) -> DataFrame:
    """``lang, phrase`` of those that don't always stand within the same longer phrase.

    If a phrase is as frequent as a longer one around it, it is as frequent as one longer by a word.
    """
    size = F.size("words")
    roles = F.array(
        F.struct(F.col("phrase"), F.col("a").alias("own"), F.lit(0).cast("long").alias("around")),
        F.struct(joined(F.lit(1), size - 1).alias("phrase"), F.lit(0).cast("long").alias("own"), F.col("a").alias("around")),
        F.struct(joined(F.lit(2), size).alias("phrase"), F.lit(0).cast("long").alias("own"), F.col("a").alias("around")),
    )
    met = phrases.select("lang", F.explode(roles).alias("role")).groupBy("lang", "role.phrase")
    met = met.agg(F.max("role.own").alias("own"), F.max("role.around").alias("around"))
    return met.where("own > around").select("lang", "phrase")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the count of the phrase, ``l`` and ``r`` those of its first part and the rest at
    the cut with the lowest score, ``n`` that of all words; the score is 1000 a n / (l r),
    rounded down. Phrases that always stand within the same longer one are left out. Missing
    texts have no words, texts without a language count as ``und``; ties go to the more
    frequent phrase, then to the first in byte order. An empty table gives no rows.
    """
    texts = texts_by_language(docs)
    words = materialize(word_counts(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = materialize(words.where(F.col("n") >= least_count), "frequent-words")
    phrases = materialize(phrase_counts(texts, frequent, least_count), "phrases")
    split = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    counts = frequent.unionByName(phrases)

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = split.join(uncovered(split), ["lang", "phrase"], "left_semi").withColumn("cut", cut)
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("first"), joined(F.col("cut") + 1, F.size("words")).alias("rest"))
    by_prefix = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    by_suffix = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    met = cuts.join(by_prefix.hint("merge"), ["lang", "first"]).join(by_suffix.hint("merge"), ["lang", "rest"]).join(totals, "lang")
    # Products may pass 64 bits.
    score = F.expr("cast(1000 * cast(a as decimal(18)) as decimal(20)) * cast(n as decimal(18)) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("lowest")
    scored = met.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.n", "lowest.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", place).where(F.col("rank") <= reported)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(documents(spark, root))
