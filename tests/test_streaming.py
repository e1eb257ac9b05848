"""Streams: the scored stream equals batch scoring across a restart; ingestion is exactly-once.

The request payloads are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from riskloom.plans.scoring import distinct_requests, score_distinct
from riskloom.streaming import ingest, scoring

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def _request(i, minutes, score=0.5, late=0, age=30):
    body = {"client_id": f"c{i}", "income": 1000.0 + i, "age": age, "avg_spend_90d": 10.0,
            "total_late_payments": late, "current_bureau_score": score}
    sent = T0 + dt.timedelta(minutes=minutes)
    return (i, sent, sent + dt.timedelta(seconds=5), "api", json.dumps(body))


def _land(spark, rows, path):
    spark.createDataFrame(rows, "request_id long, sent_at timestamp, received_at timestamp, channel string, "
                                "payload string").write.mode("append").parquet(path)


def test_scoring_stream_restart_matches_batch(spark, tmp_path):
    first = [_request(i, i) for i in range(20)] + [_request(3, 3)]
    second = [_request(i, i, score=0.1 * (i % 10), late=i % 4) for i in range(20, 40)]
    second += [_request(5, 500), _request(41, 41, age=12), (42, T0, T0, "api", "{broken")]
    land, sink, ckpt = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _land(spark, first, land)
    scoring.run_scoring(spark, land, sink, ckpt)
    _land(spark, second, land)
    scoring.run_scoring(spark, land, sink, ckpt)
    scoring.run_scoring(spark, land, sink, ckpt)
    streamed = scoring.scored(spark, sink).orderBy("request_id").collect()
    all_rows = spark.createDataFrame(first + second, "request_id long, sent_at timestamp, received_at timestamp, "
                                                     "channel string, payload string")
    batch = score_distinct(distinct_requests(all_rows)).orderBy("request_id").collect()
    assert [(r.request_id, r.probability_of_default, r.decision) for r in streamed] == \
           [(r.request_id, r.probability_of_default, r.decision) for r in batch]
    assert {r.request_id for r in scoring.quarantined(spark, sink).collect()} == {41, 42}


def test_earliest_delivery_counts(spark, tmp_path):
    """Made-up deliveries of one request with different contents, the later one first in the file and another in a later batch."""
    land, sink, ckpt = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def delivery(i, hours, score):
        row = _request(i, i, score=score)
        return (*row[:2], row[2] + dt.timedelta(hours=hours), *row[3:])

    first = [delivery(i, hours, score) for i in range(8) for hours, score in ((30, 0.9), (0, 0.2), (5, 0.6))]
    for rows in (first, [delivery(i, 40, 1.0) for i in range(9)]):
        spark.createDataFrame(rows, "request_id long, sent_at timestamp, received_at timestamp, channel string, payload string").coalesce(
            1).write.mode("append").parquet(land)
        scoring.run_scoring(spark, land, sink, ckpt)
    got = {r["request_id"]: r["current_bureau_score"] for r in scoring.prediction_log(spark, sink).collect()}
    assert got == {**dict.fromkeys(range(8), 0.2), 8: 1.0}
    assert scoring.prediction_log(spark, sink).count() == 9


def test_ingest_is_exactly_once(spark, tmp_path):
    land, bronze, ckpt = str(tmp_path / "land"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    rows = [_request(i, i) for i in range(10)] + [_request(1, 1)]
    _land(spark, rows[:6], land)
    ingest.ingest_new_files(spark, land, bronze, ckpt)
    _land(spark, rows[6:], land)
    ingest.ingest_new_files(spark, land, bronze, ckpt)
    ingest.ingest_new_files(spark, land, bronze, ckpt)
    got = sorted(r.request_id for r in ingest.bronze_requests(spark, bronze).collect())
    assert got == sorted(r[0] for r in rows)
