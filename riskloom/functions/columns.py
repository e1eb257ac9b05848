"""Column-level building blocks.

All of these return ``Column`` expressions built from ``pyspark.sql.functions``
so they stay inside whole-stage code generation; none of them triggers a job.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five model features, in the order the classifier consumes them.
FEATURES = ["income", "age", "avg_spend_90d", "total_late_payments", "current_bureau_score"]

# Fields of a credit request: the applicant key followed by the five features.
REQUEST_FIELDS = ["client_id", "income", "age", "avg_spend_90d", "total_late_payments", "current_bureau_score"]

# A payment is late when it is made strictly more than this many days after its due day.
LATE_AFTER_DAYS = 30


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise (Spark orders NaN above every number)."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def days_late(paid: Column | str, due: Column | str) -> Column:
    """Paid day minus due day; negative when early, NULL when either is missing or NaN."""
    return nan_to_null(paid) - nan_to_null(due)


def late_flag(days: Column, threshold: int = LATE_AFTER_DAYS) -> Column:
    """1 when strictly more than ``threshold`` days late, else 0 (a missing date is not late)."""
    return F.when(days > F.lit(threshold), 1).otherwise(0)


def age_years(days_birth: Column | str) -> Column:
    """Whole years of age from a negative day offset: days / -365 truncated toward zero."""
    return (_c(days_birth) / F.lit(-365)).cast("int")


def row_mean(*cols: Column | str) -> Column:
    """Mean of the non-null (and non-NaN) values across columns; NULL when all are missing."""
    clean = [nan_to_null(c) for c in cols]
    total = F.coalesce(clean[0], F.lit(0.0))
    for c in clean[1:]:
        total = total + F.coalesce(c, F.lit(0.0))
    present = F.lit(0)
    for c in clean:
        present = present + F.when(c.isNotNull(), 1).otherwise(0)
    return F.try_divide(total, present)


def heuristic_risk(score: Column | str, late: Column | str) -> Column:
    """Interim default risk ((1 - score) + min(late, 10) * 0.05) * 0.5, in double arithmetic, unrounded."""
    capped = F.least(_c(late), F.lit(10)).cast("double")
    return ((F.lit(1.0) - _c(score).cast("double")) + capped * F.lit(0.05)) * F.lit(0.5)


def clamp01(c: Column) -> Column:
    """Clamp to [0, 1]."""
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def round_decimal_exact(df: DataFrame, x: Column, out: str, digits: int = 4) -> DataFrame:
    """Add ``out`` = the non-negative double ``x`` rounded to ``digits`` decimals by its exact binary value.

    Spark's ``round`` works on the shortest decimal text of a double, so 0.29995
    (stored just below) would round up. Here the product x * 10^digits is formed
    exactly as p + e with Dekker's splitting (1971): p is the rounded product and
    e its error. A fraction of exactly one half is then resolved by the sign of e,
    and only a true tie rounds half to even. Plain column arithmetic, staged in
    separate projections so the optimizer does not copy ``x`` into every term.
    """
    scale = F.lit(float(10**digits))
    staged = df.withColumn("_rx", x)
    staged = staged.withColumns({"_rp": F.col("_rx") * scale, "_rc": F.col("_rx") * F.lit(134217729.0)})
    staged = staged.withColumn("_rhi", F.col("_rc") - (F.col("_rc") - F.col("_rx")))
    staged = staged.withColumns({
        "_re": (F.col("_rhi") * scale - F.col("_rp")) + (F.col("_rx") - F.col("_rhi")) * scale,
        "_rf": F.floor("_rp").cast("double"),
    })
    frac = F.col("_rp") - F.col("_rf")
    e, f = F.col("_re"), F.col("_rf")
    up = (frac > 0.5) | ((frac == 0.5) & ((e > 0) | ((e == 0) & (F.pmod(f, F.lit(2.0)) == 1.0))))
    rounded = F.when(F.col("_rx").isNull(), F.lit(None).cast("double")).otherwise(
        F.when(up, f + 1.0).otherwise(f) / scale
    )
    return staged.withColumn(out, rounded).drop("_rx", "_rp", "_rc", "_rhi", "_re", "_rf")


def decision(p: Column | str, threshold: float = 0.3) -> Column:
    """'APPROVED' below the threshold, 'REJECTED' at or above it, NULL without a probability."""
    p = _c(p)
    return F.when(p < F.lit(threshold), F.lit("APPROVED")).when(p >= F.lit(threshold), F.lit("REJECTED"))


def md5_key(key: Column | str, seed: int) -> Column:
    """Lower-case hex MD5 of the text ``key || ':' || seed``; stable across engines and partitionings."""
    return F.md5(F.concat(_c(key).cast("string"), F.lit(f":{seed}")))


def hash_unit(key: Column | str, seed: int) -> Column:
    """First 8 hex digits of ``md5_key`` as an unsigned 32-bit integer (0 .. 2^32 - 1)."""
    return F.conv(F.substring(md5_key(key, seed), 1, 8), 16, 10).cast("bigint")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_week_start(ts: Column | str) -> Column:
    """Monday (UTC) of the week holding a timestamp."""
    d = utc_date(ts)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def utc_micros(day: datetime.date) -> int:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return (day - datetime.date(1970, 1, 1)).days * MICROS_PER_DAY
