"""The weekly drift stream against a plain reading of its rules. The request payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.columns import FEATURES
from riskloom.streaming import drift

UTC = dt.timezone.utc
MONDAY = dt.datetime(2026, 2, 2, tzinfo=UTC)
DAY = dt.timedelta(days=1)
SCHEMA = "request_id long, sent_at timestamp, received_at timestamp, channel string, payload string"
CAP = 1500.0


def arrivals():
    """Requests of five weeks in order of arrival: some late by days, some invalid, some delivered again later."""
    rnd = random.Random(9)
    rows = []
    for i in range(400):
        sent = MONDAY + rnd.random() * 33 * DAY
        body = {"client_id": f"c{i}", "income": 1000.0 + i * 2, "age": 12 if i % 17 == 0 else 20 + i % 50, "avg_spend_90d": i % 7,
                "total_late_payments": i % 3, "current_bureau_score": rnd.random()}
        late = rnd.choice([1 / 1440, 1 / 24, 0.7, 2.5, 6])
        rows.append((i, sent, sent + late * DAY, "api", json.dumps(body)))
        if i % 5 == 0:
            rows.append((i, sent, sent + (late + rnd.choice([0, 1, 9])) * DAY, "api", json.dumps(body)))
    return sorted(rows, key=lambda r: r[2])


def expected(rows, base):
    """(week, feature) -> (requests, KS statistic), by going through the rows one by one."""
    found = {}
    for week in (MONDAY + 7 * i * DAY for i in range(6)):
        closing = min((r[2] for r in rows if r[1] >= week + 8 * DAY), default=None)
        if closing is None:
            continue
        first = {}
        for request_id, sent, received, _, payload in rows:
            if week <= sent < week + 7 * DAY and received <= closing:
                first.setdefault(request_id, json.loads(payload))
        valid = [body for body in first.values() if body["age"] >= 18]
        for feature in FEATURES if valid else []:
            now = np.array([min(b[feature], CAP) if feature == "income" else b[feature] for b in valid], float)
            old = np.array([b[feature] for b in base], float)
            grid = np.union1d(now, old)
            gap = max(abs((now <= x).mean() - (old <= x).mean()) for x in grid)
            found[week.date(), feature] = (len(valid), gap)
    return found


@pytest.fixture(scope="module")
def base():
    rnd = random.Random(3)
    return [{"income": float(rnd.randrange(900, 1500)), "age": rnd.randrange(18, 80), "avg_spend_90d": float(rnd.randrange(9)),
             "total_late_payments": rnd.randrange(9), "current_bureau_score": rnd.random()} for _ in range(90)]


@pytest.mark.parametrize("cuts", [[0, 170, 171, 400, 480], [0, 310, 480]])
def test_weeks_do_not_depend_on_batches(spark, tmp_path, base, cuts):
    rows = arrivals()
    land, out, checkpoint = (str(tmp_path / d) for d in ("land", "out", "checkpoint"))
    baseline = spark.createDataFrame([tuple(b[f] for f in FEATURES) for b in base],
                                     "income double, age int, avg_spend_90d double, total_late_payments int, current_bureau_score double")
    early = None
    for start, end in zip(cuts, cuts[1:], strict=False):
        spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(land)
        drift.run_weekly_drift(spark, land, baseline, F.lit(CAP), out, checkpoint)
        got = {tuple(r) for r in drift.weekly_results(spark, out).collect()}
        assert early is None or early <= got  # emitted weeks stay as they are
        early = got
    drift.run_weekly_drift(spark, land, baseline, F.lit(CAP), out, checkpoint)
    result = drift.weekly_results(spark, out).collect()
    want = expected(rows, base)
    assert len(result) == len(want) and len({w for w, _ in want}) == 4
    for r in result:
        size, gap = want[r["week_start"], r["feature"]]
        assert r["current_rows"] == size, r
        if r["method"] == "ks":
            assert abs(r["statistic"] - gap) < 1e-9


def test_no_week_has_closed(spark, tmp_path, base):
    baseline = spark.createDataFrame([tuple(float(b[f]) for f in FEATURES) for b in base], ", ".join(f"{f} double" for f in FEATURES))
    land, out, checkpoint = (str(tmp_path / d) for d in ("land", "out", "checkpoint"))
    spark.createDataFrame([r for r in arrivals() if r[1] < MONDAY + 2 * DAY], SCHEMA).write.parquet(land)
    drift.run_weekly_drift(spark, land, baseline, F.lit(CAP), out, checkpoint)
    assert drift.weekly_results(spark, out).count() == 0
