"""Bronze, silver and gold tables, each layer built only from the stored tables of the one below.

Rows and missing values are counted while a table is written, so the layers can be
reconciled without reading them again.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskloom.operators.clean import nan_as_null
from riskloom.plans.features import GOLD_TABLE
from riskloom.plans.storage import BRONZE_PREFIX, BRONZE_SOURCES, read_declared, stored_gold
from riskloom.sources.tables import read_table, write_table

SILVER_PREFIX = "silver_"
COUNTS_SCHEMA = "layer string, table_name string, row_count bigint, null_values bigint, nan_values bigint"
Counts = tuple[str, str, int, int, int]


def store(rows: DataFrame, layer: str, name: str) -> Counts:
    """Replace the table ``name`` with ``rows``; returns layer, name, and how many rows, nulls and NaNs were written."""
    floating = [f.name for f in rows.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in rows.columns]
    nans = [F.count_if(F.isnan(f"`{c}`")) for c in floating]
    seen = Observation(f"{layer}-{name}")
    counts = (F.count(F.lit(1)).alias("rows"), reduce(add, nulls).alias("nulls"), reduce(add, nans, F.lit(0)).alias("nans"))
    write_table(rows.observe(seen, *counts), name)
    return layer, name, *(int(seen.get[c] or 0) for c in ("rows", "nulls", "nans"))


def store_bronze(spark: SparkSession, root: str) -> list[Counts]:
    """The raw loan tables at ``root``, stored unchanged."""
    return [store(read_declared(spark, root, t), "bronze", f"{BRONZE_PREFIX}{t}") for t in BRONZE_SOURCES]


def store_silver(spark: SparkSession) -> list[Counts]:
    """The bronze tables with NULL in place of NaN; no row is dropped or merged."""
    return [store(nan_as_null(read_table(spark, f"{BRONZE_PREFIX}{t}")), "silver", f"{SILVER_PREFIX}{t}") for t in BRONZE_SOURCES]


def store_gold(spark: SparkSession) -> list[Counts]:
    """The gold features, from the silver tables."""
    return [store(stored_gold(spark, SILVER_PREFIX), "gold", GOLD_TABLE)]


def layered_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all three layers in turn: one row per stored table with its rows, nulls and NaNs. A rerun replaces everything."""
    return spark.createDataFrame([*store_bronze(spark, root), *store_silver(spark), *store_gold(spark)], COUNTS_SCHEMA)
