"""Per-applicant features and the gold feature table.

The gold row is one lazy plan: two per-applicant aggregates of the history
tables (partial aggregation before the shuffle, so a hot applicant costs one
row per map task), a one-row income cap joined by broadcast, and two left joins
on the applicant key that reuse the aggregates' hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    REQUEST_FIELDS,
    age_years,
    days_late,
    late_flag,
    nan_to_null,
    row_mean,
)
from riskloom.operators.ordered import exact_quantiles, nearest_rank_quantiles

KEY = "SK_ID_CURR"
SCORE_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
# Gold columns: the request fields plus the label.
GOLD_COLUMNS = ["client_id", "target", "income", "age", "current_bureau_score", "total_late_payments", "avg_spend_90d"]
EXPECTED_GOLD_NAMES = set(REQUEST_FIELDS) | {"target"}

# Fallbacks for applicants without history or without any external score.
NO_SCORE_FALLBACK = 0.5
RECENT_MONTHS = 3
INCOME_QUANTILE = 0.99


def late_payments(installments: DataFrame, threshold: int = 30) -> DataFrame:
    """Per applicant with payment rows: payments made more than ``threshold`` days late.

    Repeated rows each count; a missing or NaN date is not late.
    """
    late = late_flag(days_late("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT"), threshold)
    return installments.groupBy(KEY).agg(F.sum(late).cast("bigint").alias("total_late_payments"))


def recent_spend(cards: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Per applicant with statements at month offset >= -months: mean balance and row count."""
    return (
        cards.where(F.col("MONTHS_BALANCE") >= -months)
        .groupBy(KEY)
        .agg(
            F.avg(nan_to_null("AMT_BALANCE")).alias("avg_spend_90d"),
            F.count(F.lit(1)).alias("recent_rows"),
        )
    )


def approx_income_cap(apps: DataFrame, q: float = INCOME_QUANTILE) -> DataFrame:
    """One row: a q-quantile of income whose rank error is at most n / 1000 (NULL without incomes), and n.

    Spark's sketch answers at position ceil(q n), which on small tables lies
    outside that band; the nearest-rank order statistic is always inside it when
    any value is, and is computed with the same distributed running counts as
    the exact quantile (no value list is gathered into one task).
    """
    income = apps.select(nan_to_null("AMT_INCOME_TOTAL").alias("income"))
    return nearest_rank_quantiles(income, "income", [q]).agg(
        F.max("value").alias("income_cap"), F.coalesce(F.max("n_values"), F.lit(0)).cast("bigint").alias("n_values")
    )


def exact_income_cap(apps: DataFrame, q: float = INCOME_QUANTILE) -> DataFrame:
    """One row: linearly interpolated q-quantile of non-null income."""
    return exact_quantiles(apps.select(nan_to_null("AMT_INCOME_TOTAL").alias("income")), "income", [q]).select(
        F.col("value").alias("income_cap")
    )


def applicant_base(apps: DataFrame, with_target: bool = True) -> DataFrame:
    """Key, label, raw income, age and bureau score of each application (NaN read as NULL)."""
    cols = [F.col(KEY)]
    if with_target:
        cols.append(F.col("TARGET").alias("target"))
    cols += [
        nan_to_null("AMT_INCOME_TOTAL").alias("raw_income"),
        age_years("DAYS_BIRTH").alias("age"),
        F.coalesce(row_mean(*SCORE_COLUMNS), F.lit(NO_SCORE_FALLBACK)).alias("current_bureau_score"),
    ]
    return apps.select(*cols)


def cap_income(df: DataFrame, cap: Column, raw: str = "raw_income") -> DataFrame:
    """Replace ``raw`` by ``income`` = least(raw, cap); a missing income stays missing.

    ``cap`` is a scalar column (e.g. ``one_row_df.scalar()``): Spark evaluates the
    subquery once and inlines the value, so nothing is joined or collected.
    """
    capped = F.when(F.col(raw).isNull(), F.lit(None).cast("double")).otherwise(F.least(F.col(raw), cap))
    return df.withColumn("income", capped).drop(raw)


def applicant_features(
    apps: DataFrame,
    installments: DataFrame,
    cards: DataFrame,
    cap: Column,
    with_target: bool = True,
) -> DataFrame:
    """Five features (plus label) per application, history aggregated before joining."""
    base = cap_income(applicant_base(apps, with_target), cap)
    late = late_payments(installments.select(KEY, "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"))
    spend = recent_spend(cards.select(KEY, "MONTHS_BALANCE", "AMT_BALANCE")).drop("recent_rows")
    joined = base.join(late, KEY, "left").join(spend, KEY, "left")
    cols = [F.col(KEY).alias("client_id")]
    if with_target:
        cols.append("target")
    cols += [
        "income",
        "age",
        "current_bureau_score",
        F.coalesce("total_late_payments", F.lit(0).cast("bigint")).alias("total_late_payments"),
        F.coalesce("avg_spend_90d", F.lit(0.0)).alias("avg_spend_90d"),
    ]
    return joined.select(*cols)


def gold_features(
    apps: DataFrame, installments: DataFrame, cards: DataFrame, exact: bool = False
) -> DataFrame:
    """The gold table: one row per labelled applicant with the seven gold columns.

    Income is capped at its 99th percentile: by default a value within rank
    error n / 1000 (see ``approx_income_cap``), or the exact linearly
    interpolated one with ``exact=True``.
    """
    cap = (exact_income_cap(apps) if exact else approx_income_cap(apps)).select("income_cap").scalar()
    return applicant_features(apps, installments, cards, cap).select(*GOLD_COLUMNS)


def scoring_features(
    test_apps: DataFrame, train_apps: DataFrame, installments: DataFrame, cards: DataFrame
) -> DataFrame:
    """Model features of unlabelled applicants, income capped with the training cap."""
    cap = exact_income_cap(train_apps).scalar()
    return applicant_features(test_apps, installments, cards, cap, with_target=False).select(
        "client_id", "income", "age", "current_bureau_score", "total_late_payments", "avg_spend_90d"
    )


def schema_diff(df: DataFrame, expected: set[str] = EXPECTED_GOLD_NAMES) -> list[tuple[str, str]]:
    """Names in exactly one of (expected, actual): ('missing' | 'unexpected'). Names only, case kept."""
    actual = set(df.columns)
    return sorted(
        [(n, "missing") for n in expected - actual] + [(n, "unexpected") for n in actual - expected]
    )


class SchemaMismatch(ValueError):
    """Raised before a write when a table's column names differ from the request schema plus the label."""


def require_schema(df: DataFrame, expected: set[str] = EXPECTED_GOLD_NAMES) -> DataFrame:
    """Return ``df`` unchanged when its names match; otherwise raise naming the difference."""
    diff = schema_diff(df, expected)
    if diff:
        raise SchemaMismatch(f"column names differ from the request fields plus target: {diff}")
    return df
