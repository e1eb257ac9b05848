"""A brute-force Python reading of the credit-request rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
FIELDS = [("client_id", None), ("income", False), ("age", True), ("avg_spend_90d", False),
          ("total_late_payments", True), ("current_bureau_score", False)]


def _number(v, whole):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        d = float(v)
    elif isinstance(v, str) and DECIMAL.match(v):
        d = float(v)
    else:
        return None
    if not math.isfinite(d) or (whole and d != math.floor(d)):
        return None
    return int(d) if whole else d


def check(payload):
    try:
        body = json.loads(payload)
    except ValueError:
        return ["malformed_json"], None
    if not isinstance(body, dict):
        return ["malformed_json"], None
    errors, values = [], {}
    for name, whole in FIELDS:
        if body.get(name) is None:
            errors.append(f"missing_{name}")
            values[name] = None
            continue
        v = body[name]
        value = (v if isinstance(v, str) else None) if whole is None else _number(v, whole)
        if value is None:
            errors.append(f"bad_type_{name}")
        values[name] = value
    rules = [("income_not_positive", "income", lambda x: x <= 0), ("age_under_18", "age", lambda x: x < 18),
             ("spend_negative", "avg_spend_90d", lambda x: x < 0),
             ("late_negative", "total_late_payments", lambda x: x < 0),
             ("score_out_of_range", "current_bureau_score", lambda x: x < 0 or x > 1)]
    for reason, name, bad in rules:
        if values[name] is not None and bad(values[name]):
            errors.append(reason)
    return sorted(errors), values
