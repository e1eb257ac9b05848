"""Randomly built odd payloads: Spark validation agrees with the brute-force reading.

Every payload here is generated for the test and is not real data.
"""

from __future__ import annotations

import json
import random

from brute_requests import check
from riskloom.operators import requests

NUMERIC = ["income", "age", "avg_spend_90d", "total_late_payments", "current_bureau_score"]


def _value(rng: random.Random, name: str) -> str:
    choices = [
        lambda: json.dumps(rng.randint(-5, 90)),
        lambda: json.dumps(round(rng.uniform(-2, 2), rng.randint(0, 4))),
        lambda: json.dumps(float(rng.randint(0, 60))),
        lambda: json.dumps(str(rng.randint(0, 60))),
        lambda: json.dumps(f" {rng.randint(0, 60)}.5 "),
        lambda: json.dumps("abc"),
        lambda: "NaN",
        lambda: "Infinity",
        lambda: "-Infinity",
        lambda: "null",
        lambda: "true",
        lambda: "[1]",
        lambda: '{"a": 1}',
        lambda: json.dumps(rng.uniform(1, 1e6)),
        lambda: "1e3",
    ]
    if name == "client_id":
        choices += [lambda: json.dumps(f"  c{rng.randint(0, 99)} "), lambda: json.dumps("x: NaN, y")] * 3
    return rng.choice(choices)()


def _payload(rng: random.Random) -> str:
    parts = []
    for name in ["client_id", *NUMERIC, "note"]:
        if rng.random() < 0.1:
            continue
        parts.append(f'"{name}": {_value(rng, name)}')
    rng.shuffle(parts)
    text = "{" + ", ".join(parts) + "}"
    r = rng.random()
    if r < 0.05:
        return text[: rng.randint(0, len(text))]
    if r < 0.07:
        return "[" + text + "]"
    return text


def test_random_payloads(spark):
    rng = random.Random(20260202)
    payloads = [_payload(rng) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(payloads)), "request_id long, payload string")
    got = requests.validate_requests(requests.parse_requests(df)).orderBy("request_id").collect()
    mismatches = []
    for row, payload in zip(got, payloads):
        errors, values = check(payload)
        if list(row["errors"]) != errors:
            mismatches.append((payload, list(row["errors"]), errors))
        elif values is not None and not errors:
            for name in NUMERIC:
                if row[name] != values[name]:
                    mismatches.append((payload, name, row[name], values[name]))
    assert mismatches[:5] == []
