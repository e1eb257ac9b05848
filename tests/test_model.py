"""Boosted-tree model: staged margins, tree Shapley additivity, early stopping rule, save and reload."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from riskloom.operators import calibrate

FEATURES = ["income", "age", "avg_spend_90d", "total_late_payments", "current_bureau_score"]


def _data(spark, n=600):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        score = rng.random()
        late = rng.randint(0, 5)
        y = 1 if rng.random() < 0.1 + 0.5 * (1 - score) * (late > 2) else 0
        rows.append((i, 1000.0 * rng.random(), rng.randint(20, 70), rng.random() * 10, late, score, y))
    return spark.createDataFrame(rows, "client_id long, income double, age int, avg_spend_90d double, "
                                       "total_late_payments long, current_bureau_score double, target int")


def coalition_shapley(x, arrays):
    """Contributions by the definition: the expectation of every coalition of features, tree by tree."""
    count = len(FEATURES)

    def expected(tree, node, row, known):
        left, right = arrays["left"][tree, node], arrays["right"][tree, node]
        if left < 0:
            return arrays["value"][tree, node]
        feature = arrays["feature"][tree, node]
        if feature in known:
            return expected(tree, left if row[feature] <= arrays["threshold"][tree, node] else right, row, known)
        a, b = arrays["cover"][tree, left], arrays["cover"][tree, right]
        return (a * expected(tree, left, row, known) + b * expected(tree, right, row, known)) / (a + b)

    found = np.zeros((len(x), count))
    for i, row in enumerate(x):
        worth = {s: sum(w * expected(t, 0, row, s) for t, w in enumerate(arrays["weight"]))
                 for size in range(count + 1) for s in map(frozenset, itertools.combinations(range(count), size))}
        for known, value in worth.items():
            for j in set(range(count)) - known:
                weight = math.factorial(len(known)) * math.factorial(count - len(known) - 1) / math.factorial(count)
                found[i, j] += weight * (worth[known | {j}] - value)
    return found


def test_calibration_equals_one_pass_over_all_rows(spark):
    """Pools found in ranges and merged are those of Spark's own isotonic regression; scores repeat here."""
    rng = random.Random(2)
    rows = [(i, raw := round(rng.random(), 2 + i % 2), int(rng.random() < raw * 0.3)) for i in range(3000)]
    df = spark.createDataFrame([*rows, (-1, None, 1)], "client_id long, raw_probability double, target int").repartition(5)
    got = calibrate.calibrate(df, "raw_probability", "target").toPandas().set_index("client_id")["calibrated_probability"]
    doubles = df.where("client_id >= 0").withColumn("target", F.col("target").cast("double"))
    own = IsotonicRegression(featuresCol="raw_probability", labelCol="target", predictionCol="expected").fit(doubles).transform(doubles).toPandas()
    assert np.isnan(got[-1]) and len(got) == 3001
    assert np.allclose(got[own["client_id"]].to_numpy(), own["expected"].to_numpy(), atol=1e-12)
    assert calibrate.calibrate(df.limit(0), "raw_probability", "target").count() == 0
