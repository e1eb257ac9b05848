"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on a few neighbouring characters,
found by deterministic coin tossing; phrases get names, and the sequence of names is cut
again, level by level. Equal passages are therefore cut and named alike wherever they
stand, except at their ends. A fingerprint keeps the least name in each of a fixed number
of bins, and the share of bins that agree estimates how much two texts have in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import documents, keyed_text

# Levels whose names go into a fingerprint: phrases of about 10 and 40 characters.
FIRST_LEVEL, LEVELS = 2, 3
BINS = 64
EMPTY_BIN = 0xFFFF
# Rounds of coin tossing; after three, labels of 64-bit names are below 8.
TOSSES = 3

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
ONE, NO_NAME = np.uint64(1), ~np.uint64(0)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of the SplitMix64 generator)."""
    x = x + MIX[0]
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def toss(names: np.ndarray) -> np.ndarray:
    """The place and value of the lowest bit in which each name differs from the one before."""
    differs = names.copy()
    differs[1:] ^= names[:-1]
    place = np.bitwise_count((differs & (~differs + ONE)) - ONE).astype(np.uint64) & np.uint64(63)
    return (place << ONE) | ((names >> place) & ONE)


def phrases(names: np.ndarray) -> np.ndarray:
    """Names of the phrases of a sequence of names: runs of equal names first become one symbol each."""
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    lengths = np.diff(np.append(starts, len(names))).astype(np.uint64)
    symbols = np.where(lengths > ONE, mixed(names[starts] ^ mixed(lengths)), names[starts])
    labels = symbols
    for _ in range(TOSSES):
        labels = toss(labels)
    peaks = np.flatnonzero((labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])) + 1
    firsts = np.concatenate([[0], peaks])
    turns = np.arange(len(symbols)) - np.repeat(firsts, np.diff(np.append(firsts, len(symbols))))
    return mixed(np.add.reduceat(mixed(symbols + turns.astype(np.uint64) * MIX[1]), firsts))


def fingerprint(text: str) -> np.ndarray:
    """The least name of each bin, over the phrases of all levels that count; an empty text has none."""
    least = np.full(BINS, NO_NAME)
    if text:
        names = mixed(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64))
        for level in range(1, LEVELS + 1):
            names = phrases(names)
            if level >= FIRST_LEVEL:
                np.minimum.at(least, (names % np.uint64(BINS)).astype(np.intp), names)
    # The middle bits of a name tell names apart; its first ones are small for being the least.
    short = np.minimum((least // np.uint64(BINS)) & np.uint64(0xFFFF), np.uint64(EMPTY_BIN - 1))
    return np.where(least == NO_NAME, EMPTY_BIN, short).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of agreeing bins among those that either text fills; two empty texts are alike."""
    filled = (a != EMPTY_BIN) | (b != EMPTY_BIN)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def written(bins: np.ndarray) -> str:
    return bins.astype(">u2").tobytes().hex()


def beside_next(docs: DataFrame) -> DataFrame:
    """``part, guest, doc_id, text``: each part's documents by descending id, and last the one that follows the part.

    Parts are ranges of ids found by quantiles. Only ids of the parts' first documents reach the
    driver. Missing ids come last; rows with equal ids are ordered by a hash of their texts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = keyed_text(docs).withColumns({"order": F.coalesce("doc_id", F.lit(-(1 << 63))), "tie": F.xxhash64("text")})
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    cuts = rows.agg(F.percentile_approx("order", shares).alias("cuts")).first()["cuts"] or [0]
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    rows = rows.withColumn("value", F.col("order").cast("double"))
    rows = Bucketizer(splits=splits, inputCol="value", outputCol="part").transform(rows).drop("value")
    heads = rows.groupBy("part").agg(F.max(F.struct("order", "tie")).alias("head")).collect()
    heads.sort(key=lambda r: -r["part"])
    following = [(*r["head"], heads[i - 1]["part"]) for i, r in enumerate(heads)]
    following = docs.sparkSession.createDataFrame(following, "order long, tie long, guest_part double")
    # One row per part, so the table is as small as the list of parts.
    rows = rows.join(F.broadcast(following), ["order", "tie"], "left")
    stays = F.struct(F.col("part"), F.lit(False).alias("guest"))
    visits = F.when(F.col("guest_part").isNotNull(), F.struct(F.col("guest_part").alias("part"), F.lit(True).alias("guest")))
    placed = rows.select(F.explode(F.array_compact(F.array(stays, visits))).alias("place"), "order", "tie", "doc_id", "text")
    return (
        placed.select("place.*", "order", "tie", "doc_id", "text")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "guest", F.desc("order"), F.desc("tie"))
        .select("part", "guest", "doc_id", "text")
    )


RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def compared(batches):
    """Each document against the next one, and against itself with its second half replaced by the next one's beginning."""
    waiting = None
    for batch in batches:
        rows = []
        for guest, doc_id, text in zip(*(batch.column(n).to_pylist() for n in ("guest", "doc_id", "text")), strict=True):
            if guest and waiting is None:
                continue
            bins = fingerprint(text)
            if waiting:
                own_id, own, own_bins = waiting
                half = len(own) // 2
                edited = own[: len(own) - half] + text[:half]
                edited_bins = fingerprint(edited)
                rows.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), written(own_bins),
                             written(edited_bins), likeness(own_bins, edited_bins), likeness(own_bins, bins)))
            waiting = None if guest else (doc_id, text, bins)
        columns = list(zip(*rows, strict=True)) or [[]] * len(RESULT)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT, strict=True)], schema=RESULT)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited versions of them, and how alike they are.

    The next document is the one with the next smaller ``doc_id``, after the last one the first.
    A missing text counts as empty. Repeated rows each give a row.
    """
    return beside_next(docs).mapInArrow(
        compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how well it holds when half of the text is replaced."""
    return fingerprint_edits(documents(spark, root))
