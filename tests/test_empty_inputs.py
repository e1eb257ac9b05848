"""Jobs over tables without valid requests, and over columns without any value."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskloom.functions.columns import FEATURES
from riskloom.operators import drift as tests_of_drift
from riskloom.plans import drift, features, profiling, scoring

TABLES = ["application_train", "installments_payments", "credit_card_balance", "credit_requests"]


@pytest.fixture(scope="module")
def bare(spark, data_dir, tmp_path_factory):
    """The smallest sample tables without requests, incomes, external scores and payment dates."""
    folder = str(tmp_path_factory.mktemp("bare"))
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        gone = [c for c in table.columns if c.startswith(("AMT_INCOME", "EXT_SOURCE", "DAYS_ENTRY"))]
        table = table.withColumns({c: F.lit(None).cast("double") for c in gone})
        (table.limit(0) if name == "credit_requests" else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_drift_without_requests(spark, bare, tmp_path):
    log = str(tmp_path / "log")
    assert scoring.score_requests(spark, bare, log, str(tmp_path / "quarantine")).count() == 0
    assert scoring.recent_request_window(spark, bare, log=log).count() == 0
    assert scoring.prediction_log_append(spark, bare).count() == 0
    rows = drift.column_drift(spark, bare, log=log).collect()
    assert {r["feature"] for r in rows} == set(FEATURES) and len(rows) == 5
    assert all(r["statistic"] is None and not r["drifted"] and r["current_rows"] == 0 for r in rows)
    assert drift.drift_alert(spark, bare, log=log, sink=str(tmp_path / "alerts")).count() == 0
    report = drift.drift_report(spark, bare, log=log, reports=str(tmp_path / "reports"))
    assert report.agg(F.sum("current_count"), F.count_if("drifted")).first() == (0, 0)
    summary = drift.weekly_drift_monitoring(spark, bare, log=log, out=str(tmp_path / "monitoring")).first()
    assert summary["current_rows"] == 0 and summary["drift_share"] is None and not summary["alerted"]
    assert drift.weekly_drift_history(spark, bare).count() == 0


def test_baseline_without_values(spark):
    base = spark.createDataFrame([], "income double")
    weeks = spark.createDataFrame([(1, 5.0), (1, 6.0), (2, None)], "week int, income double")
    row, = tests_of_drift.column_drift(base, weeks, ["week"], features=["income"]).collect()
    assert (row["week"], row["current_rows"], row["statistic"], row["drifted"]) == (1, 2, None, False)


def test_profiles_of_columns_without_values(spark, bare):
    for job in (profiling.numeric_profile, profiling.approx_numeric_profile):
        found = {r["feature"]: r for r in job(spark, bare).collect()}
        assert set(found) == {"income", "age", "current_bureau_score"}
        assert tuple(found["income"])[1:] == (None, None, None) and found["age"]["median_value"] > 0
    assert {tuple(r) for r in profiling.income_quantiles(spark, bare).collect()} == {(0.5, None), (0.9, None), (0.99, None)}
    assert features.approx_income_cap(spark, bare).collect() == [(None, 0)]
    metrics = {r["metric"]: r["value"] for r in profiling.data_profile(spark, bare).collect()}
    assert len(metrics) == 20 and metrics["income_max"] is None and metrics["delay_median"] is None and metrics["late_share"] == 0
