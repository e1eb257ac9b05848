"""Near-duplicate detection by SimHash, complete for its radius.

Fingerprints that differ in few bits agree on most blocks of bits, so each fingerprint
is filed under every choice of agreeing blocks, and only fingerprints in one file are
compared. Comparison is bit-sliced: the fingerprints' bits are stored as vertical
planes, a carry-save counter per fingerprint adds up differing bits for 64 of them at a
time, and a block of fingerprints is left as soon as all of them are beyond the radius.
What a file finds leaves it as a spanning forest, never as all pairs.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import documents, keyed_text
from riskloom.sources.tables import materialize

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64
# Blocks that the bits are cut into; all but RADIUS of them agree between near fingerprints.
BLOCKS = 6
# Files with more fingerprints than this are filed again by the bits that they don't share yet.
LARGE_FILE = 4096
# Fingerprints compared at a time with one plane block, and the words of 64 fingerprints in it.
QUERIES, PLANE_WORDS = 64, 16
# Files up to this size are not worth slicing.
FEW = 12

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the hashes of a text's word shingles, repeats included."""
    words = WORDS.findall(text.translate(LOWER))
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    # Counted in slices, so that a very long text needs no more memory than its hashes.
    ones = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of each text as a signed 64-bit number."""

    def run(batches):
        for batch in batches:
            bits = np.array([fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return keyed_text(docs).mapInArrow(run, "doc_id long, bits long")


def block_choices(free: int) -> list[int]:
    """Masks over the ``free`` bits: every choice of all but RADIUS of BLOCKS blocks."""
    places = [i for i in range(BITS) if free >> i & 1]
    blocks = [sum(1 << i for i in part) for part in np.array_split(np.array(places, object), BLOCKS)]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS - RADIUS)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def file_key(masks: list[int]) -> Column:
    """One file per mask: which bits are shared, and their values."""
    return F.explode(
        F.array(*[F.struct(F.lit(signed(m)).alias("mask"), F.col("bits").bitwiseAND(F.lit(signed(m))).alias("shared"))
                  for m in masks])
    )


def filed(distinct: DataFrame) -> DataFrame:
    """``mask, shared, bits``: fingerprints with all that they may be near to in a common file.

    Large files are cut by a second choice of blocks among the bits not yet shared. Each of
    those files shares 48 bits, so no corpus can put more than 65,536 fingerprints in one.
    """
    masks = block_choices((1 << BITS) - 1)
    first = distinct.select("bits", file_key(masks).alias("file")).select("bits", "file.*")
    large = materialize(
        first.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_FILE).drop("n"),
        "large-files",
    )
    small = first.join(large, ["mask", "shared"], "left_anti")
    again = first.join(large, ["mask", "shared"], "left_semi")
    finer = F.create_map(
        *[x for m in masks
          for x in (F.lit(signed(m)), F.array(*[F.lit(signed(m | more)) for more in block_choices(~m & ((1 << BITS) - 1))]))]
    )
    cut = again.select("bits", F.explode(finer[F.col("mask")]).alias("mask")).distinct()
    return small.unionByName(cut.select("mask", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "bits"))


def near(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Which of the fingerprints in ``planes`` (64 rows of words) lie within ``radius`` of each query, as bit words.

    ``counters`` hold the distances so far in binary, one bit of each per word; ``over`` marks
    fingerprints whose counter has passed the radius.
    """
    shape = len(queries), planes.shape[1]
    counters = [np.zeros(shape, np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(shape, np.uint64)
    for i in range(BITS):
        flip = np.where(queries >> np.uint64(i) & np.uint64(1), ~np.uint64(0), np.uint64(0))[:, None]
        carry = planes[i] ^ flip
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        over |= carry
        if i % 8 == 7 and np.all(over == ~np.uint64(0)):
            break
    beyond, equal = over, ~np.uint64(0)
    for k in range(len(counters) - 1, -1, -1):  # counters above the radius, when it isn't all ones
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            beyond = beyond | (equal & counters[k])
            equal = equal & ~counters[k]
    return ~beyond


def root(parents: np.ndarray, i: int) -> int:
    while parents[i] != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def links(bits: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """A spanning forest of the fingerprints of one file that lie within ``radius``."""
    parents, found = np.arange(len(bits)), []
    if len(bits) <= FEW:
        return [(a, b) for (a, x), (b, y) in combinations(enumerate(bits.tolist()), 2) if (x ^ y).bit_count() <= radius]
    block = PLANE_WORDS * BITS
    for start in range(0, len(bits), block):
        part = bits[start : start + block]
        words = -(-len(part) // BITS)
        grid = np.zeros((words * BITS, 8), np.uint8)
        grid[: len(part)] = part.view(np.uint8).reshape(-1, 8)
        columns = np.unpackbits(grid, axis=1, bitorder="little").T
        planes = np.ascontiguousarray(np.packbits(columns, axis=1, bitorder="little")).view("<u8")
        for first in range(0, start + len(part), QUERIES):
            hits = near(bits[first : min(first + QUERIES, start + len(part))], planes, radius)
            matrix = np.unpackbits(hits.view(np.uint8), axis=1, bitorder="little")[:, : len(part)]
            for query, other in zip(*np.nonzero(matrix), strict=True):
                a, b = int(query) + first, int(other) + start
                if a < b and (ra := root(parents, a)) != (rb := root(parents, b)):
                    parents[rb] = ra
                    found.append((a, b))
    return found


def near_pairs(batches):
    """Links within files; a task's rows come sorted by file, which may go on in the next batch."""
    rest = None
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
        rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
        changes = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
        cut = changes[-1] if len(changes) else 0
        rest = rows[:, cut:]
        yield from file_links(rows[:, :cut], changes)
    if rest is not None:
        yield from file_links(rest, np.array([rest.shape[1]]))


def file_links(rows: np.ndarray, ends: np.ndarray):
    bits, pairs = rows[2].view(np.uint64), []
    starts = np.concatenate([[0], ends[:-1]])
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
        group = np.ascontiguousarray(bits[start:end])
        pairs += [(group[a], group[b]) for a, b in links(group)]
    if pairs:
        a, b = np.array(pairs, np.uint64).view(np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: connected components, named by their smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then itself and its smaller neighbours to the smallest. A node's neighbours
    are never gathered, only their least.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialize(larger.distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Components of documents whose fingerprints differ in at most RADIUS bits.

    One row per row of ``docs``: ``doc_id, fingerprint, component_id``, the last being the smallest
    ``doc_id`` that links reach. Texts without words, missing ones included, have fingerprint
    zero and are linked like any other. Rows without ``doc_id`` link others but never name a component.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    files = filed(distinct)
    # Twice the usual number of parts: files differ in size.
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (
        files.repartition(parts, "mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .select("mask", "shared", "bits")
        .mapInArrow(near_pairs, "a long, b long")
    )
    linked = components(edges).withColumnRenamed("node", "bits")
    roots = linked.select(F.col("component").alias("bits"), "component").distinct()
    members = linked.unionByName(roots).join(distinct, "bits")
    names = members.groupBy("component").agg(F.min("least_id").alias("linked_id"))
    labels = distinct.join(members.join(names, "component").select("bits", "linked_id"), "bits", "left").select(
        "bits", F.coalesce("linked_id", "least_id").alias("component_id")
    )
    return prints.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each component; rows without ``doc_id`` stay."""
    dropped = near_duplicates(docs, shingle_words).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate component."""
    return near_duplicates(documents(spark, root))
