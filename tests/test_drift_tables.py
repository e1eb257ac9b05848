"""Drift statistics over the sf0.01 baseline and report window against numpy formulas."""

from __future__ import annotations

import math
import os

import numpy as np

from riskloom.operators import drift as ops
from riskloom.plans import drift

FEATURES = ["income", "age", "avg_spend_90d", "total_late_payments", "current_bureau_score"]


def _stats(b, c):
    grid = np.unique(np.concatenate([b, c]))
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    fc = np.searchsorted(np.sort(c), grid, side="right") / len(c)
    wass = float(np.sum(np.abs(fb - fc)[:-1] * np.diff(grid)))
    p = np.array([np.sum(b == g) for g in grid]) / len(b)
    q = np.array([np.sum(c == g) for g in grid]) / len(c)
    m = (p + q) / 2

    def kl(a):
        return float(np.sum(np.where(a > 0, a * np.log(np.where(a > 0, a, 1) / m), 0.0)))

    return {"ks": float(np.max(np.abs(fb - fc))), "wasserstein_distance": wass,
            "wasserstein": wass / max(float(np.std(b)), 0.001), "jensen_shannon": math.sqrt((kl(p) + kl(q)) / 2)}


def test_column_statistics(spark, data_dir):
    base, current = drift.sides(spark, os.path.join(data_dir, "sf0.01"))
    tests = {r["feature"]: r for r in ops.column_drift(base, current).collect()}
    b_pd, c_pd = base.toPandas(), current.toPandas()
    for f in FEATURES:
        b = b_pd[f].dropna().to_numpy(dtype=float)
        c = c_pd[f].dropna().to_numpy(dtype=float)
        want = _stats(b, c)
        for key, value in want.items():
            assert math.isclose(tests[f][key], value, rel_tol=1e-9, abs_tol=1e-12), (f, key)
        assert tests[f]["baseline_rows"] == len(b) and tests[f]["current_rows"] == len(c)
