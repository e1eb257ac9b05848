"""The layers against their own definition, on the smallest sample tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskloom.operators.clean import nan_as_null
from riskloom.plans import features, layers


def missing(df):
    """Rows, nulls and NaNs of a table, counted row by row."""
    cells = [value for row in df.collect() for value in row]
    return df.count(), sum(v is None for v in cells), sum(isinstance(v, float) and v != v for v in cells)


def test_counts_and_nans_of_made_up_rows(spark):
    rows = spark.createDataFrame([(1.0, None), (float("nan"), "NaN"), (None, "a"), (None, "a")], "x double, y string")
    assert layers.store(rows, "bronze", "layer_test") == ("bronze", "layer_test", 4, 3, 1)
    assert layers.store(nan_as_null(spark.table("layer_test")), "silver", "layer_test_silver")[2:] == (4, 4, 0)
    assert layers.store(rows.limit(0), "bronze", "layer_test")[2:] == (0, 0, 0)


def test_layers_reconcile(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    layers.layered_refresh(spark, root)
    counts = {r["table_name"]: r for r in layers.layered_refresh(spark, root).collect()}
    assert len(counts) == 11
    for name in ("application_train", "bureau"):
        rows, nulls, nans = missing(spark.read.parquet(f"{root}/{name}.parquet"))
        assert tuple(counts[f"bronze_{name}"])[2:] == (rows, nulls, nans)
        assert tuple(counts[f"silver_{name}"])[2:] == missing(spark.table(f"silver_{name}")) == (rows, nulls + nans, 0)
    gold = spark.table(features.GOLD_TABLE)
    assert gold.exceptAll(features.build_gold(spark, root)).count() == 0
    assert counts[features.GOLD_TABLE]["row_count"] == gold.count() == counts["bronze_application_train"]["row_count"]
    assert counts[features.GOLD_TABLE]["null_values"] == gold.where(F.col("income").isNull()).count()
    # Silver and gold need no raw files.
    assert [c[2:] for c in layers.store_silver(spark)] == [tuple(r)[2:] for n, r in counts.items() if n.startswith("silver_")]
    assert layers.store_gold(spark)[0] == tuple(counts[features.GOLD_TABLE])
