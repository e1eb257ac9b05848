"""Cleaning and deduplication: silver rows, pseudonyms, request and outcome versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_as_null(df: DataFrame) -> DataFrame:
    """``df`` with NULL in place of NaN in its floating columns, all else unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def silver(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Typed silver rows: NaN to NULL in floating columns, NULL keys dropped, one row per key.

    Returns (silver rows, one-row count of dropped rows). When a key repeats,
    identical rows collapse and one of the remaining versions is kept.
    """
    typed = nan_as_null(df)
    kept = typed.where(F.col(key).isNotNull()).dropDuplicates([key])
    dropped = df.agg(F.count(F.lit(1)).alias("input_rows")).select(
        "input_rows", (F.col("input_rows") - kept.agg(F.count(F.lit(1))).scalar()).alias("dropped_rows")
    )
    return kept, dropped


def pseudonymize(df: DataFrame, hash_cols: dict[str, str], salt: str, drop: list[str] | None = None) -> DataFrame:
    """Replace personal columns by salted SHA-256 hex digests (NULL stays NULL); drop the originals.

    ``hash_cols`` maps a source column to its output name. This gives pseudonyms,
    not anonymity: anyone holding the salt can test a guessed value.
    """
    out = df
    for src, dst in hash_cols.items():
        out = out.withColumn(dst, F.sha2(F.concat(F.lit(salt), F.col(src)), 256))
    return out.drop(*hash_cols.keys(), *(drop or []))


def collapse_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """One row per distinct row of ``df`` with the number of copies.

    A hash aggregate with partial (map-side) aggregation, so a large group of
    identical retries is reduced to one row per map task before any shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def earliest_per_request(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """One row per request id: the earliest received delivery, and ``deliveries`` = all copies of all deliveries.

    ``df`` holds distinct deliveries with their copy counts (see ``collapse_copies``),
    so each window partition has one row per distinct delivery of a request.
    """
    w = Window.partitionBy("request_id").orderBy("received_at", "sent_at", "channel", "payload")
    return (
        df.select(
            "*",
            F.row_number().over(w).alias("_rn"),
            F.sum(copies).over(Window.partitionBy("request_id")).alias("deliveries"),
        )
        .where(F.col("_rn") == 1)
        .drop("_rn", copies)
    )


def first_delivery(requests: DataFrame) -> DataFrame:
    """One row per request id: the earliest received delivery, with the number of deliveries.

    Rows equal in (request_id, received_at) are copies, so ties are identical.
    """
    return earliest_per_request(collapse_copies(requests))


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per request id: the latest observed outcome (ties to the larger outcome id) and restatements."""
    w = Window.partitionBy("request_id").orderBy(F.col("observed_at").desc(), F.col("outcome_id").desc())
    return (
        outcomes.select(
            "*",
            F.row_number().over(w).alias("_rn"),
            (F.count(F.lit(1)).over(Window.partitionBy("request_id")) - 1).alias("restatements"),
        )
        .where(F.col("_rn") == 1)
        .select("request_id", "outcome_id", "client_id", "observed_at", "defaulted", "restatements")
    )
