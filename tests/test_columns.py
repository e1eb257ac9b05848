"""Column expressions: exact rounding, the interim scorer, decisions, UTC dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.functions.columns import decision, round_decimal_exact, utc_date, utc_week_start
from riskloom.operators.requests import with_interim_probability


def test_exact_rounding_matches_python_on_five_decimal_grid(spark):
    grid = spark.range(100001).select((F.col("id") / F.lit(100000.0)).alias("x"))
    got = round_decimal_exact(grid, F.col("x"), "r").select("x", "r").toPandas()
    wrong = [(x, r) for x, r in zip(got["x"], got["r"]) if r != round(x, 4)]
    assert wrong == []


def test_rounding_keeps_nulls(spark):
    df = spark.createDataFrame([(None,), (0.29995,)], "x double")
    rows = round_decimal_exact(df, F.col("x"), "r").collect()
    assert rows[0]["r"] is None
    assert rows[1]["r"] == 0.2999


def _score(spark, score, late):
    df = spark.createDataFrame([(float(score), int(late))], "current_bureau_score double, total_late_payments long")
    out = with_interim_probability(df).withColumn("decision", decision("probability_of_default")).first()
    return out["probability_of_default"], out["decision"]


def test_interim_scorer_cases(spark):
    assert _score(spark, 0.6, 2) == (0.25, "APPROVED")
    assert _score(spark, 0.8, 0) == (0.1, "APPROVED")
    assert _score(spark, 0.2, 4) == (0.5, "REJECTED")
    assert _score(spark, 0.4, 0) == (0.3, "REJECTED")
    assert _score(spark, 0.4001, 0) == (0.2999, "APPROVED")
    assert _score(spark, 0.4501, 1) == (0.3, "REJECTED")
    assert _score(spark, 0.0, 25) == (0.75, "REJECTED")
    assert _score(spark, 1.0, 0) == (0.0, "APPROVED")


def test_utc_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        row = df.select(utc_date("ts").alias("d"), utc_week_start("ts").alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == dt.date(2026, 3, 2)
    assert row["w"] == dt.date(2026, 3, 2)
