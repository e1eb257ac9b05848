"""Gold features on hand-built applicants (including odd rows) and on the odd tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.plans import features as plans

APPS = [
    (1, 0, 100000.0, -10950, 0.5, 0.75, 1.0),
    (2, 1, 200000.0, -10949, None, 0.25, None),
    (3, 0, 300000.0, -14600, None, None, None),
    (4, 0, 10300000.0, -20000, 0.25, None, 0.5),
    (5, 1, None, -7300, None, 0.125, float("nan")),
]
PAYMENTS = [(1, -100.0, -70.0), (1, -100.0, -69.0), (2, -50.0, None), (2, -50.0, -60.0), (4, -200.0, -100.0),
            (4, -200.0, -100.0), (99, -90.0, -1.0), (3, float("nan"), 50.0)]
CARDS = [(1, -3, 100.0), (1, -1, 300.0), (1, -4, 9000.0), (2, -4, 500.0), (3, -1, None), (4, -2, -50.0)]


@pytest.fixture()
def tables(spark):
    apps = spark.createDataFrame(APPS, "SK_ID_CURR long, TARGET int, AMT_INCOME_TOTAL double, DAYS_BIRTH int, "
                                       "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double")
    pays = spark.createDataFrame(PAYMENTS, "SK_ID_CURR long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double")
    cards = spark.createDataFrame(CARDS, "SK_ID_CURR long, MONTHS_BALANCE int, AMT_BALANCE double")
    return apps, pays, cards


def test_gold_golden_rows_exact_cap(tables):
    rows = {r["client_id"]: r for r in feat.gold_features(*tables, exact=True).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    r1, r2, r3, r4, r5 = (rows[i] for i in range(1, 6))
    assert (r1["age"], r1["current_bureau_score"], r1["total_late_payments"], r1["avg_spend_90d"]) == (30, 0.75, 1, 200.0)
    assert (r2["age"], r2["current_bureau_score"], r2["total_late_payments"], r2["avg_spend_90d"]) == (29, 0.25, 0, 0.0)
    assert (r3["age"], r3["current_bureau_score"], r3["total_late_payments"], r3["avg_spend_90d"]) == (40, 0.5, 0, 0.0)
    assert (r4["age"], r4["current_bureau_score"], r4["total_late_payments"], r4["avg_spend_90d"]) == (54, 0.375, 2, -50.0)
    assert math.isclose(r4["income"], 10000000.0, abs_tol=1e-6)
    assert r5["income"] is None and r5["current_bureau_score"] == 0.125 and r5["age"] == 20


def test_gold_default_cap_is_a_data_value_within_rank_band(tables):
    rows = {r["client_id"]: r for r in feat.gold_features(*tables).collect()}
    assert rows[4]["income"] == 10300000.0
    assert rows[1]["income"] == 100000.0


def test_schema_guard_refuses_other_names(tables):
    gold = feat.gold_features(*tables)
    assert feat.schema_diff(gold) == []
    with pytest.raises(feat.SchemaMismatch):
        feat.require_schema(gold.withColumnRenamed("age", "Age"))
    assert feat.schema_diff(gold.withColumnRenamed("age", "Age")) == [("Age", "unexpected"), ("age", "missing")]


def test_gold_on_odd_tables_has_one_row_per_applicant(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    gold = plans.build_gold(spark, root)
    apps = spark.read.parquet(os.path.join(root, "application_train.parquet"))
    assert gold.count() == apps.select("SK_ID_CURR").distinct().count()
    assert gold.where(F.col("current_bureau_score").isNull()).count() == 0
    assert gold.where(F.isnan("avg_spend_90d")).count() == 0


def test_late_payments_count_repeats_and_skip_nan(tables):
    _, pays, _ = tables
    rows = {r["SK_ID_CURR"]: r["total_late_payments"] for r in feat.late_payments(pays).collect()}
    assert rows == {1: 1, 2: 0, 3: 0, 4: 2, 99: 1}
