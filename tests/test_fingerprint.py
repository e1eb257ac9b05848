"""Content fingerprints of tables."""

from __future__ import annotations

import datetime as dt

from riskloom.sources.files import fingerprint

SCHEMA = "id long, value double, at timestamp"
NOON = dt.datetime(2026, 2, 2, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)


def test_fingerprints_tell_contents_apart_not_layouts(spark):
    rows = [(1, 0.5, NOON), (2, None, NOON), (3, float("nan"), None), (3, float("nan"), None)]

    def of(changed, parts=1):
        return fingerprint(spark.createDataFrame(changed, SCHEMA).repartition(parts)).first()

    whole = of(rows)
    assert (whole["row_count"], whole["columns"]) == (4, "id,value,at")
    assert of(rows[::-1], 3) == whole
    later = NOON + dt.timedelta(microseconds=1)
    others = [rows[:3], [*rows, rows[0]], [(1, 0.5, later), *rows[1:]], [rows[0], (2, float("nan"), NOON), *rows[2:]], []]
    assert len({whole["fingerprint"], *(of(o)["fingerprint"] for o in others)}) == len(others) + 1
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert of(rows) == whole
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
