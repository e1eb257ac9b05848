"""Drift tests on hand-built samples."""

from __future__ import annotations

import functools
import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import drift


def _one(spark, base, cur, method="auto"):
    b = spark.createDataFrame([(float(v),) for v in base], "income double")
    c = spark.createDataFrame([(float(v),) for v in cur], "income double")
    return drift.column_drift(b, c, method=method, features=["income"]).first()


def test_golden_distances(spark):
    row = _one(spark, [1, 2, 3, 4], [3, 4, 5, 6])
    assert row["ks"] == 0.5
    assert row["wasserstein_distance"] == 2.0
    assert math.isclose(row["wasserstein"], 1.788854, abs_tol=1e-6)
    assert math.isclose(row["jensen_shannon"], 0.588705, abs_tol=1e-6)


def test_identical_sides_do_not_drift(spark):
    row = _one(spark, [1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 4, 5, 6, 7])
    assert row["statistic"] == 0.0 and not row["drifted"]


def test_methods_by_size_and_distinct_values(spark):
    assert _one(spark, [1, 1, 1], [1, 1])["method"] == "constant"
    assert _one(spark, [0, 1, 0, 1], [0, 0, 0, 1])["method"] == "z"
    assert _one(spark, [0, 1, 2, 1], [2, 2, 1, 0])["method"] == "chi_square"
    assert _one(spark, list(range(10)), list(range(10)))["method"] == "ks"
    big = list(range(1500))
    assert _one(spark, big, big)["method"] == "wasserstein"
    assert _one(spark, [i % 3 for i in big], [0, 1, 2])["method"] == "jensen_shannon"


def test_z_and_chi_square_values(spark):
    z = _one(spark, [0] * 50 + [1] * 50, [0] * 80 + [1] * 20)
    p1, p2, p = 0.5, 0.8, 130 / 200
    expected = (p1 - p2) / math.sqrt(p * (1 - p) * (1 / 100 + 1 / 100))
    assert math.isclose(z["statistic"], expected, rel_tol=1e-12) and z["drifted"]
    chi = _one(spark, [0] * 10 + [1] * 10 + [2] * 10, [0] * 10 + [1] * 10 + [2] * 10)
    assert chi["statistic"] == 0.0 and not chi["drifted"]


def test_empty_current_side(spark):
    b = spark.createDataFrame([(1.0,), (2.0,)], "income double")
    c = spark.createDataFrame([], "income double")
    row = drift.column_drift(b, c, features=["income"]).first()
    assert row["statistic"] is None and not row["drifted"] and row["current_rows"] == 0
    share = drift.dataset_drift(drift.column_drift(b, c, features=["income"])).first()
    assert share["drift_share"] is None and not share["dataset_drift"]


def test_histogram_bins(spark):
    b = spark.createDataFrame([(0.0,), (10.0,), (5.0,)], "income double")
    c = spark.createDataFrame([(-1.0,), (10.0,), (11.0,), (1.0,)], "income double")
    got = {r["bin"]: (r["baseline_count"], r["current_count"])
           for r in drift.histogram(b, c, features=["income"]).collect()}
    assert got == {0: (0, 1), 1: (1, 0), 2: (0, 1), 6: (1, 0), 10: (1, 1), 11: (0, 1)}


def test_many_groups_equal_one_comparison_each(spark):
    """Every statistic of every group, on made-up values with ties, gaps, disjoint ranges and few values."""
    rnd = random.Random(8)
    features = ["smooth", "ties", "few", "two", "same", "apart", "baseline_only", "current_only"]

    def row(shift):
        return (rnd.gauss(shift, 1), float(rnd.randrange(9) + shift), float(rnd.choice([1, 2, 4])), float(rnd.random() < 0.3 + 0.2 * shift), 7.0,
                rnd.random() - 5 + 20 * (shift > 1))

    schema = ", ".join(f"{f} double" for f in features)
    for size in (40, 1200):
        base = spark.createDataFrame([(*row(0), float(rnd.randrange(3)), None) for _ in range(size)], schema)
        groups = {g: spark.createDataFrame([(*row(g), None, float(g)) for _ in range(30 + g)], schema) for g in range(3)}
        current = functools.reduce(DataFrame.unionByName, [df.withColumn("group", F.lit(g)) for g, df in groups.items()])
        got = {(r["group"], r["feature"]): r.asDict() for r in drift.column_drift(base, current, ["group"], features=features).collect()}
        assert len(got) == 3 * (len(features) - 1)  # no group has a value of the one that only the baseline has
        for g, df in groups.items():
            for want in drift.column_drift(base, df, features=features).collect():
                if want["feature"] == "baseline_only":
                    continue
                for name, value in want.asDict().items():
                    found = got[g, want["feature"]][name]
                    assert found == value or math.isclose(found, value, rel_tol=1e-9, abs_tol=1e-9), (size, g, want["feature"], name, found, value)
