"""Plan shape: scans are pruned and pushed down, no row-wise Python, no single-task windows over rows."""

from __future__ import annotations

import os
import re

from riskloom.plans import features, scoring
from riskloom.sources.tables import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_prunes_columns_and_stays_in_the_jvm(spark, data_dir):
    plan = _plan(features.build_gold(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<SK_ID_CURR:bigint,MONTHS_BALANCE:int,AMT_BALANCE:double>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(MONTHS_BALANCE,-3\)", plan)
    assert_windows_partitioned(plan)


def assert_windows_partitioned(plan: str) -> None:
    """Every window has partition keys, except over the bounded table of value ranges (ordered by _range)."""
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[(.*?)\]", plan):
        partition, order = spec
        assert partition.strip() or order.startswith("_range"), spec


def test_scoring_plan_has_no_python(spark, data_dir):
    raw = scoring.read_raw(spark, os.path.join(data_dir, "sf0.001"), "credit_requests")
    plan = _plan(scoring.score_distinct(scoring.distinct_requests(raw)))
    assert "Python" not in plan
    assert_windows_partitioned(plan)


def test_stored_rows_are_read_by_partition(spark):
    stored = materialize(spark.range(10).selectExpr("id", "id % 2 as half"), "halves", ["half"])
    half = stored.where("half = 1")
    assert re.search(r"PartitionFilters: \[[^\]]*half", _plan(half))
    assert sorted(map(tuple, half.collect())) == [(i, 1) for i in range(1, 10, 2)]
