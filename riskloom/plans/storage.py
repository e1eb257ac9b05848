"""Storage jobs: bronze ingestion, table replacement, inventory, fingerprints, feature export."""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features import gold_features, require_schema
from riskloom.plans.features import APP_COLUMNS, CARD_COLUMNS, GOLD_TABLE, PAYMENT_COLUMNS, build_gold
from riskloom.sources.files import fingerprint, fingerprint_aggregates, fingerprint_text
from riskloom.sources.tables import RAW_SCHEMAS, append_table, read_table, table_path, work_root, write_table

# Raw tables the monthly job ingests into bronze.
BRONZE_SOURCES = ["application_train", "application_test", "installments_payments", "credit_card_balance", "bureau"]
BRONZE_PREFIX = "bronze_"
VERSIONS_TABLE = "raw_table_versions"
FEATURE_STORE_TABLE = "feature_store_gold"


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table read with its declared columns and types."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def ingest(spark: SparkSession, root: str, tables: list[str] = BRONZE_SOURCES,
           prefix: str = BRONZE_PREFIX) -> DataFrame:
    """Replace ``prefix + name`` with each raw table unchanged; return one row count per table.

    Row counts and content fingerprints are observed while the rows are written,
    so no second pass is made; the fingerprints are appended to the versions table.
    """
    counts, versions = [], []
    for name in tables:
        obs = Observation(f"ingest_{name}")
        raw = read_declared(spark, root, name)
        target = f"{prefix}{name}".lower()
        write_table(raw.observe(obs, *fingerprint_aggregates(raw)), target)
        got = obs.get
        counts.append((target, int(got["row_count"])))
        versions.append((target, int(got["row_count"]), ",".join(raw.columns), raw.schema.simpleString(),
                         str(got["_hi"]), str(got["_lo"])))
    ver = spark.createDataFrame(versions, "table_name string, row_count bigint, columns string, schema string, "
                                          "hi string, lo string")
    append_table(ver.select(
        "table_name", "row_count", "columns",
        fingerprint_text(F.col("schema"), F.col("row_count"), F.col("hi"), F.col("lo")).alias("content_hash"),
        F.current_timestamp().alias("recorded_at"),
    ), VERSIONS_TABLE)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the five raw loan tables into bronze, replacing earlier contents; row count per table."""
    return ingest(spark, root)


def bronze_table(spark: SparkSession, name: str) -> DataFrame:
    """The bronze table of a raw loan table."""
    return read_table(spark, f"{BRONZE_PREFIX}{name}")


def stored_gold(spark: SparkSession, prefix: str) -> DataFrame:
    """Gold rows from the stored tables of a layer, their column names checked."""
    return require_schema(gold_features(
        read_table(spark, f"{prefix}application_train").select(*APP_COLUMNS),
        read_table(spark, f"{prefix}installments_payments").select(*PAYMENT_COLUMNS),
        read_table(spark, f"{prefix}credit_card_balance").select(*CARD_COLUMNS),
    ))


def gold_from_bronze(spark: SparkSession) -> DataFrame:
    """Build gold from the bronze tables, check its column names, replace the gold table, and read it back."""
    write_table(stored_gold(spark, BRONZE_PREFIX), GOLD_TABLE)
    return read_table(spark, GOLD_TABLE)


def inventory(spark: SparkSession, pattern: str = "bronze_*") -> DataFrame:
    """Catalog tables whose name matches ``pattern`` (case-insensitive) with their row counts."""
    names = [t.name for t in spark.catalog.listTables() if fnmatch.fnmatch(t.name.lower(), pattern.lower())]
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_overwrite(spark: SparkSession, root: str, name: str = "card_balance_copy") -> DataFrame:
    """Write the card balances to a named table twice (replace both times) and read the table."""
    cards = read_declared(spark, root, "credit_card_balance")
    write_table(cards, name)
    write_table(cards, name)
    return read_table(spark, name)


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column list and order-independent fingerprint of every raw loan table."""
    names = [n for n in RAW_SCHEMAS if n not in ("credit_requests", "loan_outcomes")]
    parts = [fingerprint(read_declared(spark, root, n)).select(F.lit(n).alias("table_name"), "*") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_store_export(spark: SparkSession, root: str, fmt: str = "parquet", location: str | None = None) -> DataFrame:
    """Export schema-checked gold to an external ``location``, replacing the feature table there, and read it back.

    By default the location is a folder beside the session's intermediate tables. Each export is a
    version in a folder of its own below the location; the feature table shows the latest.
    """
    gold = require_schema(build_gold(spark, root))
    write_table(gold, FEATURE_STORE_TABLE, fmt, location=location or f"{work_root(spark)}/feature_store")
    return read_table(spark, FEATURE_STORE_TABLE)
