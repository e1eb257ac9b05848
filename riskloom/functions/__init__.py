"""Column expressions shared by the jobs (no actions, no data movement)."""

from riskloom.functions.columns import (
    FEATURES,
    REQUEST_FIELDS,
    age_years,
    clamp01,
    days_late,
    decision,
    hash_unit,
    heuristic_risk,
    late_flag,
    md5_key,
    nan_to_null,
    round_decimal_exact,
    row_mean,
    utc_date,
    utc_micros,
    utc_week_start,
)

__all__ = [
    "FEATURES",
    "REQUEST_FIELDS",
    "age_years",
    "clamp01",
    "days_late",
    "decision",
    "hash_unit",
    "heuristic_risk",
    "late_flag",
    "md5_key",
    "nan_to_null",
    "round_decimal_exact",
    "row_mean",
    "utc_date",
    "utc_micros",
    "utc_week_start",
]
