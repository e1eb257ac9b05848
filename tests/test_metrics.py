"""AUC, KS, exact quantiles and ordered running sums against brute force."""

from __future__ import annotations

import random

import numpy as np

from riskloom.operators.ordered import binary_separation, cumulative, exact_quantiles, nearest_rank_quantiles, range_count


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _brute_ks(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    return 100 * max(abs(sum(p <= x for p in pos) / len(pos) - sum(n <= x for n in neg) / len(neg)) for x in scores)


def test_golden_separation(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.6, 0), (0.8, 1)], "s double, y int")
    row = binary_separation(df, "s", "y").first()
    assert (row["auc"], row["ks"], row["positives"], row["negatives"]) == (0.75, 50.0, 2, 3)


def test_equal_scores_and_single_class(spark):
    eq = spark.createDataFrame([(0.5, 0), (0.5, 1), (0.5, 1)], "s double, y int")
    row = binary_separation(eq, "s", "y").first()
    assert (row["auc"], row["ks"]) == (0.5, 0.0)
    one = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    row = binary_separation(one, "s", "y").first()
    assert row["auc"] is None and row["ks"] is None


def test_separation_matches_brute_force_by_group(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.random(), 2), int(rng.random() < 0.3)) for g in range(3) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = {r["g"]: r for r in binary_separation(df, "s", "y", by=["g"]).collect()}
    for g in range(3):
        scores = [s for gg, s, _ in rows if gg == g]
        labels = [y for gg, _, y in rows if gg == g]
        assert abs(got[g]["auc"] - _brute_auc(scores, labels)) < 1e-12
        assert abs(got[g]["ks"] - _brute_ks(scores, labels)) < 1e-9


def test_auc_unchanged_by_increasing_transform(spark):
    rng = random.Random(5)
    rows = [(rng.random(), int(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "s double, y int")
    a = binary_separation(df, "s", "y").first()
    b = binary_separation(df.selectExpr("exp(3 * s) + 7 as s", "y"), "s", "y").first()
    assert abs(a["auc"] - b["auc"]) < 1e-12 and abs(a["ks"] - b["ks"]) < 1e-9


def test_cumulative_matches_numpy(spark):
    rng = random.Random(7)
    rows = [(g, float(v), rng.randint(1, 5)) for g in range(2) for v in rng.sample(range(10000), 3000)]
    df = spark.createDataFrame(rows, "g int, v double, c long")
    got = cumulative(df, ["g"], "v", ["c"]).toPandas()
    for g in range(2):
        part = got[got.g == g].sort_values("v")
        assert (part["cum_c"].to_numpy() == np.cumsum(part["c"].to_numpy())).all()
        assert (part["next_v"].to_numpy()[:-1] == part["v"].to_numpy()[1:]).all()


def test_quantiles(spark):
    values = [float(v) for v in [5, 1, 3, 3, 9, 100, 2, 7]] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, "x", [0.0, 0.5, 0.9, 1.0]).collect()}
    clean = [v for v in values if v is not None and v == v]
    for q in [0.0, 0.5, 0.9, 1.0]:
        assert abs(got[q] - float(np.quantile(clean, q))) < 1e-9
    near = nearest_rank_quantiles(df, "x", [0.5]).first()
    assert near["value"] == sorted(clean)[3] and near["n_values"] == 8


def test_grouped_quantiles_match_numpy(spark):
    rng = random.Random(13)
    rows = []
    for g in range(6):
        n = rng.randint(1, 700)
        for _ in range(n):
            v = rng.choice([float(rng.randint(0, 30)), rng.gauss(0, 1e5), None, float("nan")])
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, x double")
    qs = [0.0, 0.01, 0.5, 0.99, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "x", qs, by=["g"]).collect()}
    near = {(r["g"], r["q"]): r["value"] for r in nearest_rank_quantiles(df, "x", qs, by=["g"]).collect()}
    for g in range(6):
        clean = sorted(v for gg, v in rows if gg == g and v is not None and v == v)
        if not clean:
            continue
        for q in qs:
            assert abs(got[(g, q)] - float(np.quantile(clean, q))) <= 1e-9 * max(1.0, abs(got[(g, q)]))
            pos = min(max(int(np.floor(q * len(clean) + 0.5)), 1), len(clean))
            assert near[(g, q)] == clean[pos - 1]


def test_range_count_follows_partitions():
    assert [range_count(n) for n in (1, 8, 256, 257, 2000)] == [256, 256, 256, 512, 2048]
