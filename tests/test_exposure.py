"""Debt by currency, and dated reports of which the latest run counts."""

from __future__ import annotations

import datetime as dt

from riskloom.operators.enrich import bureau_currency_exposure
from riskloom.plans.drift import read_report, write_report


def test_currency_exposure(spark):
    rows = [(1, "a", "Active", 30.0), (1, "a", "Closed", None), (1, None, "Active", 10.0), (2, "a", "active", float("nan"))]
    bureau = spark.createDataFrame(
        rows, "SK_ID_CURR long, CREDIT_CURRENCY string, CREDIT_ACTIVE string, AMT_CREDIT_SUM_DEBT double"
    )
    found = {tuple(r) for r in bureau_currency_exposure(bureau).collect()}
    assert found == {(1, "a", 2, 1, 30.0, 0.75), (1, None, 1, 1, 10.0, 0.25), (2, "a", 1, 0, 0.0, None)}


def test_report_replaces_only_its_date(spark, tmp_path):
    path = str(tmp_path / "reports")
    for day, value in ((2, 1), (9, 2), (9, 3)):
        write_report(spark.createDataFrame([(dt.date(2026, 2, day), value)], "report_date date, value int"), path)
    assert {(r.report_date.day, r.value) for r in read_report(spark, path).collect()} == {(2, 1), (9, 3)}
