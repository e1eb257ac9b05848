"""Hash sample, stratified split and folds: exact shares, independence from partitioning."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from riskloom.operators.sampling import assign_folds, hash_sample, stratified_split


def _rows(n=2000):
    return [(i, 1 if i % 11 == 0 else 0) for i in range(100000, 100000 + n)]


def test_split_exact_counts_and_membership(spark):
    df = spark.createDataFrame(_rows(), "client_id long, target int")
    got = {r["client_id"]: r["split"] for r in stratified_split(df, "client_id", "target").collect()}
    for label in (0, 1):
        keys = [k for k, y in _rows() if y == label]
        keys.sort(key=lambda k: (hashlib.md5(f"{k}:42".encode()).hexdigest(), k))
        cut = int(0.2 * len(keys) + 0.5)
        assert {k for k in keys[:cut]} == {k for k in keys if got[k] == "test"}


def test_split_ignores_partitioning(spark):
    df = spark.createDataFrame(_rows(), "client_id long, target int")
    a = stratified_split(df.repartition(7), "client_id", "target").where("split = 'test'")
    b = stratified_split(df.coalesce(1).orderBy(F.rand(3)), "client_id", "target").where("split = 'test'")
    assert a.select("client_id").subtract(b.select("client_id")).count() == 0
    assert a.count() == b.count()


def test_hash_sample_rule(spark):
    df = spark.createDataFrame(_rows(), "client_id long, target int")
    got = {r["client_id"] for r in hash_sample(df.repartition(5), "client_id").collect()}
    want = {k for k, _ in _rows() if int(hashlib.md5(f"{k}:42".encode()).hexdigest()[:8], 16) < 0.1 * 2**32}
    assert got == want


def test_folds_spread_each_class(spark):
    df = spark.createDataFrame(_rows(), "client_id long, target int")
    counts = assign_folds(df, "client_id", "target").groupBy("target", "fold").count().collect()
    per = {}
    for r in counts:
        per.setdefault(r["target"], []).append(r["count"])
    for sizes in per.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
