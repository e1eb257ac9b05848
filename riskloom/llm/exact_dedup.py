"""Exact deduplication that never shuffles the most frequent texts.

Misra-Gries counters find the digests that may be frequent; their exact figures are
then counted and broadcast, so their rows are settled where they are. Only the other
digests, none of which can be frequent, are shuffled.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import documents, whole_text
from riskloom.sources.tables import materialize

# Counters of a Misra-Gries summary. Digests with over 2 / (COUNTERS + 1) of the rows are
# always found, and at most COUNTERS + 1 digests are ever broadcast.
COUNTERS = 1000


def summarize(batches):
    """The Misra-Gries summary of one partition's digests: at most ``COUNTERS`` of them, with lower bounds of their counts."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        counts.update(batch.column("digest").to_pylist())
        if len(counts) > COUNTERS:
            least = sorted(counts.values())[-COUNTERS - 1]
            counts = Counter({digest: n - least for digest, n in counts.items() if n > least})
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "least"]
        )


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that may be frequent; all that have over 2 / (COUNTERS + 1) of the rows are among them.

    Summaries fall short of the true counts by 1 / (COUNTERS + 1) of the rows in all, and what
    they count adds up to the rows at most, so no more than COUNTERS + 1 digests pass.
    """
    rows = digests.agg((F.count(F.lit(1)) / (COUNTERS + 1)).alias("share"))
    counted = digests.select("digest").mapInArrow(summarize, "digest binary, least long").groupBy("digest")
    return counted.agg(F.sum("least").alias("least")).where(F.col("least") >= rows.scalar()).select("digest")


def text_groups(docs: DataFrame) -> DataFrame:
    """Each row's group of identical texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` is kept; a missing id is smaller than
    any other, and of rows with the same id and text one is kept. A missing text equals an
    empty one. Every row of ``docs`` gives one row.
    """
    digests = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(whole_text(), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    last, size = F.max(F.struct("doc_id", "row")), F.count(F.lit(1))
    candidates = F.broadcast(frequent_digests(digests))
    frequent = materialize(
        digests.join(candidates, "digest").groupBy("digest").agg(last.alias("last"), size.alias("group_size")),
        "frequent-digests",
    )
    group = Window.partitionBy("digest")
    others = digests.join(F.broadcast(frequent), "digest", "left_anti")
    grouped = digests.join(F.broadcast(frequent), "digest").unionByName(
        others.withColumns({"last": last.over(group), "group_size": size.over(group)})
    )
    return grouped.select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts, all columns as they were."""
    def key(text_digest):
        return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), text_digest)

    kept = text_groups(docs).where("kept").select(key(F.col("text_sha256")).alias("key"))
    rows = docs.select(key(F.sha2(whole_text(), 256)).alias("key"), F.struct(*docs.columns).alias("document"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def document_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of identical texts and whether it is the one to keep."""
    return text_groups(documents(spark, root))
