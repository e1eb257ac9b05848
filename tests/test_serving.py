"""Requests scored by the accepted model. The request payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from riskloom.plans import serving

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def _request(i, client="c", request=None, **changes):
    body = {"client_id": client, "income": 900.0, "age": 30 + i % 3, "avg_spend_90d": 10.0, "total_late_payments": i % 5,
            "current_bureau_score": 0.1 * (i % 10)} | changes
    return (i if request is None else request, T0, T0 + dt.timedelta(seconds=i), "api", json.dumps(body))


def test_enriched_requests_name_every_broken_field(spark, tmp_path):
    counts = {"bureau_credits": 2, "active_credits": 1, "months_seen": 0, "known_months": "7", "previous_applications": 3.0, "pos_loans": 0,
              "overdue_months": 0}
    full = {**counts, "total_debt": -5.5, "debt_ratio": None, "approval_rate": 0.5}
    cases = {
        1: (full, []),
        2: ({}, sorted(f"missing_{f}" for f in [*counts, "total_debt"])),
        3: (full | {"pos_loans": -1, "months_seen": 1.5, "total_debt": None, "mean_amount": "much"},
            ["bad_type_mean_amount", "bad_type_months_seen", "missing_total_debt", "negative_pos_loans"]),
        4: (full | {"age": 9, "overdue_share": True, "worst_status": [1]}, ["age_under_18", "bad_type_overdue_share", "bad_type_worst_status"]),
        5: (full | {"latest_decision_day": -20, "debt_ratio": -0.5}, []),
    }
    later = (*_request(1)[:2], T0 + dt.timedelta(days=1), *_request(1)[3:])  # the first delivery counts
    rows = [later, *(_request(i, **fields) for i, (fields, _) in cases.items()), (6, T0, T0, "api", "[1]")]
    raw = spark.createDataFrame(rows, "request_id long, sent_at timestamp, received_at timestamp, channel string, payload string")
    folders = str(tmp_path / "quarantine"), str(tmp_path / "accepted")
    for _ in range(2):
        got = {r["request_id"]: (r["valid"], r["errors"]) for r in serving.validate_enriched_requests(raw, *folders).collect()}
    assert got == {i: (not errors, errors) for i, (_, errors) in cases.items()} | {6: (False, ["malformed_json"])}
    assert {r["request_id"]: r["errors"] for r in spark.read.parquet(folders[0]).collect()} == {i: e for i, (v, e) in got.items() if not v}
    passed = {r["request_id"]: r for r in spark.read.parquet(folders[1]).collect()}
    assert set(passed) == {1, 5} and passed[1]["known_months"] == 7 and passed[1]["total_debt"] == -5.5 and passed[5]["latest_decision_day"] == -20
