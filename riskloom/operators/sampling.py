"""Deterministic samples, splits and folds keyed by an MD5 of the row key.

Membership depends only on the key and the seed, never on partitioning or row
order. Exact per-class ranks use the MD5's leading hex digits as ordered,
uniformly filled buckets: counts per (class, bucket) form a small table whose
running offsets are broadcast, and each bucket is ranked in its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import hash_unit, md5_key

SEED = 42
BUCKET_DIGITS = 3  # 4,096 ordered buckets per class


def hash_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Rows whose key hash (first 8 hex digits of MD5(key:seed)) is below fraction * 2^32."""
    return df.where(hash_unit(key, seed) < F.lit(fraction * 4294967296.0))


def class_ranks(df: DataFrame, key: str, label: str, seed: int = SEED) -> DataFrame:
    """Add ``_rank`` (1-based, within each label class, by MD5(key:seed) then key) and ``_class_rows``."""
    h = md5_key(key, seed)
    keyed = df.withColumn("_md5", h).withColumn(
        "_bucket", F.conv(F.substring("_md5", 1, BUCKET_DIGITS), 16, 10).cast("int")
    )
    sizes = keyed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    w = Window.partitionBy(label).orderBy("_bucket")
    offsets = sizes.select(
        label,
        "_bucket",
        F.coalesce(F.sum("_in_bucket").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_in_bucket").over(Window.partitionBy(label)).alias("_class_rows"),
    )
    inner = Window.partitionBy(label, "_bucket").orderBy("_md5", key)
    ranked = keyed.withColumn("_rn", F.row_number().over(inner))
    return (
        ranked.join(F.broadcast(offsets), [label, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.col("_rn"))
        .drop("_md5", "_bucket", "_rn", "_offset")
    )


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``split``: the first round(test * n) rows of each class (half away from zero) are 'test'."""
    ranked = class_ranks(df, key, label, seed)
    cut = F.floor(F.col("_class_rows") * F.lit(test) + F.lit(0.5))
    return ranked.withColumn("split", F.when(F.col("_rank") <= cut, "test").otherwise("train")).drop(
        "_rank", "_class_rows"
    )


def assign_folds(df: DataFrame, key: str, label: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` = (0-based class rank) mod ``folds``; each class is spread evenly over the folds."""
    ranked = class_ranks(df, key, label, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int")).drop(
        "_rank", "_class_rows"
    )
