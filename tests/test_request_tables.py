"""Request jobs over the whole sf0.01 request table against a brute-force Python reading of the rules."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from brute_requests import check
from riskloom.plans import scoring

@pytest.fixture(scope="module")
def expected(data_dir):
    path = os.path.join(data_dir, "sf0.01", "credit_requests.parquet")
    rows = duckdb.connect().execute(
        f"SELECT request_id, received_at, channel, payload, sent_at FROM read_parquet('{path}')").fetchall()
    first = {}
    for rid, received, channel, payload, sent in rows:
        if rid not in first or received < first[rid][0]:
            first[rid] = (received, channel, payload, sent)
    out = {}
    for rid, (received, channel, payload, sent) in first.items():
        errors, values = check(payload)
        prob = None
        if not errors:
            risk = ((1 - values["current_bureau_score"]) + min(values["total_late_payments"], 10) * 0.05) * 0.5
            prob = round(min(max(risk, 0.0), 1.0), 4)
        out[rid] = {"errors": errors, "prob": prob, "channel": channel, "values": values, "sent": sent}
    return out


def test_validation_matches(spark, data_dir, expected):
    got = {r["request_id"]: list(r["errors"]) for r in
           scoring.validate_requests(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert got == {k: v["errors"] for k, v in expected.items()}


def test_scores_match(spark, data_dir, expected):
    rows = scoring.score_requests(spark, os.path.join(data_dir, "sf0.01")).collect()
    want = {k: v for k, v in expected.items() if not v["errors"]}
    assert {r["request_id"] for r in rows} == set(want)
    for r in rows:
        w = want[r["request_id"]]
        assert r["probability_of_default"] == w["prob"]
        assert r["client_id"] == w["values"]["client_id"]
        assert r["decision"] == ("APPROVED" if w["prob"] < 0.3 else "REJECTED")


def test_rejection_reasons_match(spark, data_dir, expected):
    got = {(r["channel"], r["reason"]): r["requests"] for r in
           scoring.rejection_reasons(spark, os.path.join(data_dir, "sf0.01")).collect()}
    want = Counter((v["channel"], e) for v in expected.values() for e in v["errors"])
    assert got == dict(want)


def test_prediction_log_has_each_request_once(spark, data_dir, expected):
    log = scoring.prediction_log_append(spark, os.path.join(data_dir, "sf0.01")).collect()
    ids = [r["request_id"] for r in log]
    assert len(ids) == len(set(ids)) == sum(1 for v in expected.values() if not v["errors"])


def test_score_band_outcomes(spark, data_dir, expected):
    import datetime as dt

    path = os.path.join(data_dir, "sf0.01", "loan_outcomes.parquet")
    latest = {}
    for rid, oid, observed, defaulted in duckdb.connect().execute(
            f"SELECT request_id, outcome_id, observed_at, defaulted FROM read_parquet('{path}')").fetchall():
        if rid not in latest or (observed, oid) > latest[rid][0]:
            latest[rid] = ((observed, oid), defaulted)
    want = {}
    for rid, v in expected.items():
        if v["errors"]:
            continue
        day = v["sent"].astimezone(dt.timezone.utc).date()
        week = day - dt.timedelta(days=day.weekday())
        band = min(int(math.floor(v["prob"] * 10)), 9)
        cell = want.setdefault((week, band), [0, []])
        cell[0] += 1
        if rid in latest:
            cell[1].append(latest[rid][1])
    got = scoring.score_band_outcomes(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(got) == len(want)
    for r in got:
        n, labels = want[(r["week_start"], r["band"])]
        assert r["requests"] == n and r["observed"] == len(labels)
        if labels:
            assert math.isclose(r["default_rate"], sum(labels) / len(labels), rel_tol=1e-12)
