"""Request parsing and validation on hand-built payloads.

All payloads below are made up for the tests, including the broken ones.
"""

from __future__ import annotations

import json

from riskloom.operators import requests

BASE = {"client_id": "a-77", "income": 2410.0, "age": 41, "avg_spend_90d": 310.25, "total_late_payments": 2,
        "current_bureau_score": 0.35}


def _payload(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()


def _validate(spark, payloads):
    rows = [(i, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "request_id long, payload string")
    out = requests.validate_requests(requests.parse_requests(df)).orderBy("request_id").collect()
    return out


CASES = [
    (_payload(), []),
    (_payload(age=17), ["age_under_18"]),
    (_payload(current_bureau_score=1.01), ["score_out_of_range"]),
    (_payload(income=_DROP), ["missing_income"]),
    (_payload(income=None), ["missing_income"]),
    (_payload(income=0), ["income_not_positive"]),
    (_payload(age=30.5), ["bad_type_age"]),
    (_payload(age="30"), []),
    (_payload(age=30.0), []),
    (_payload(total_late_payments="3"), []),
    (_payload(client_id=12345), ["bad_type_client_id"]),
    (_payload(client_id="  12345 "), []),
    (_payload(avg_spend_90d=-1), ["spend_negative"]),
    (_payload(total_late_payments=-1), ["late_negative"]),
    (_payload(current_bureau_score=1, age=18, avg_spend_90d=0), []),
    (_payload(income="abc"), ["bad_type_income"]),
    (_payload(note="x" * 5000), []),
    (_payload(income=_DROP, age=10), ["age_under_18", "missing_income"]),
    ('{"client_id": "1", "income": NaN, "age": 30, "avg_spend_90d": 1, "total_late_payments": 0, '
     '"current_bureau_score": 0.5}', ["bad_type_income"]),
    ('{"client_id": "1", "income": Infinity, "age": 30, "avg_spend_90d": 1, "total_late_payments": 0, '
     '"current_bureau_score": 0.5}', ["bad_type_income"]),
    ('{"client_id": "1", "income": -Infinity, "age": 30, "avg_spend_90d": 1, "total_late_payments": 0, '
     '"current_bureau_score": 0.5}', ["bad_type_income"]),
    ('{"client_id": "NaN, Infinity", "income": NaN, "age": 30, "avg_spend_90d": 1, "total_late_payments": 0, '
     '"current_bureau_score": 0.5}', ["bad_type_income"]),
    ('{"client_id": "1", "income": 10, "age": 3', ["malformed_json"]),
    (_payload() + " trailing", ["malformed_json"]),
    (_payload() + _payload(), ["malformed_json"]),
    (_payload() + ', "x"', ["malformed_json"]),
    (_payload()[:-1] + ', "age": 12}', ["age_under_18"]),
    ("", ["malformed_json"]),
    ("[1, 2]", ["malformed_json"]),
    ("null", ["malformed_json"]),
]


def test_validation_reasons(spark):
    out = _validate(spark, [p for p, _ in CASES])
    for row, (payload, expected) in zip(out, CASES):
        assert list(row["errors"]) == expected, payload
        assert row["valid"] == (expected == [])


def test_parsed_values(spark):
    out = _validate(spark, [_payload(age="30", client_id="  a "), _payload(age=30.0, total_late_payments="7")])
    assert out[0]["age"] == 30 and out[0]["client_id"] == "  a "
    assert out[1]["age"] == 30 and out[1]["total_late_payments"] == 7


def test_nan_token_inside_string_is_kept_verbatim(spark):
    payload = ('{"client_id": "x: NaN, y", "income": NaN, "age": 30, "avg_spend_90d": 1, '
               '"total_late_payments": 0, "current_bureau_score": 0.5}')
    out = _validate(spark, [payload])
    assert out[0]["client_id"] == "x: NaN, y"
    assert out[0]["parsed"] is True
