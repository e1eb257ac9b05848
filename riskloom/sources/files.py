"""File scans and version fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def read_csv(spark: SparkSession, path: str, schema: str | None = None, columns: list[str] | None = None,
             **options: str) -> DataFrame:
    """Read CSV files with a header row.

    Without ``schema`` every column's type is inferred from all its values (an
    extra pass; whole numbers that fit 32 bits read as int, larger ones as bigint,
    any decimal point or exponent makes a double, empty fields are NULL). With a
    DDL ``schema`` the declared types are used and no inference pass runs. With
    ``columns`` only those are selected, and the parser skips the others.
    """
    reader = spark.read.option("header", "true").options(**options)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def fingerprint_aggregates(df: DataFrame) -> list:
    """Aggregates (row_count, _hi, _lo) behind ``fingerprint``; usable in ``agg`` or ``observe``.

    Each row is encoded canonically as JSON (NaN and NULL encode differently),
    hashed with MD5, and the two 64-bit halves of the hashes are summed exactly.
    """
    # JSON shows times to the millisecond, in the session's time zone.
    exact = [
        (F.unix_micros(F.col(f"`{f.name}`")) if isinstance(f.dataType, TimestampType) else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields
    ]
    row_hash = F.md5(F.to_json(F.struct(*exact)))
    hi = F.conv(F.substring(row_hash, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(row_hash, 17, 16), 16, 10).cast("decimal(20,0)")
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(hi), F.lit(0).cast("decimal(38,0)")).alias("_hi"),
        F.coalesce(F.sum(lo), F.lit(0).cast("decimal(38,0)")).alias("_lo"),
    ]


def fingerprint_text(schema_text: str | Column, row_count: Column, hi: Column, lo: Column) -> Column:
    """SHA-256 hex of the schema and the three order-independent sums."""
    return F.sha2(F.concat_ws(":", F.lit(schema_text), row_count.cast("string"), hi.cast("string"),
                              lo.cast("string")), 256)


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: row count, comma-joined column names, and an order-independent content fingerprint.

    The sums do not depend on row order, file split or partitioning, and adding,
    removing, repeating or changing a row changes them (up to 128-bit collisions).
    """
    agg = df.agg(*fingerprint_aggregates(df))
    return agg.select(
        "row_count",
        F.lit(",".join(df.columns)).alias("columns"),
        fingerprint_text(df.schema.simpleString(), F.col("row_count"), F.col("_hi"), F.col("_lo")).alias(
            "fingerprint"
        ),
    )
