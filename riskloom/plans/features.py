"""Feature jobs over the raw tables stored under a folder.

Each function takes the session and the folder holding the raw Parquet tables
and returns a DataFrame; only the columns a job needs are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import enrich
from riskloom.operators import features as feat
from riskloom.operators.requests import ENRICHED_REQUEST
from riskloom.sources.tables import read_raw, read_table, write_table

GOLD_TABLE = "gold_credit_features"

APP_COLUMNS = ["SK_ID_CURR", "TARGET", "AMT_INCOME_TOTAL", "DAYS_BIRTH", *feat.SCORE_COLUMNS]
TEST_APP_COLUMNS = ["SK_ID_CURR", "AMT_INCOME_TOTAL", "DAYS_BIRTH", *feat.SCORE_COLUMNS]
PAYMENT_COLUMNS = ["SK_ID_CURR", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"]
CARD_COLUMNS = ["SK_ID_CURR", "MONTHS_BALANCE", "AMT_BALANCE"]


def gold_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Applications, payments and card balances, pruned to the columns gold reads."""
    return (
        read_raw(spark, root, "application_train", APP_COLUMNS),
        read_raw(spark, root, "installments_payments", PAYMENT_COLUMNS),
        read_raw(spark, root, "credit_card_balance", CARD_COLUMNS),
    )


def build_gold(spark: SparkSession, root: str, exact: bool = False) -> DataFrame:
    """The gold feature rows as a lazy plan (nothing written)."""
    return feat.gold_features(*gold_inputs(spark, root), exact=exact)


def gold_features(spark: SparkSession, root: str) -> DataFrame:
    """Build gold, check its column names, replace the gold table, and read it back.

    The name check runs before the write starts, so a mismatch writes nothing.
    """
    gold = feat.require_schema(build_gold(spark, root))
    write_table(gold, GOLD_TABLE)
    return read_table(spark, GOLD_TABLE)


def late_payment_count(spark: SparkSession, root: str) -> DataFrame:
    """Late payments (more than 30 days) per applicant with payment rows, orphans included."""
    return feat.late_payments(read_raw(spark, root, "installments_payments", PAYMENT_COLUMNS))


def recent_avg_balance(spark: SparkSession, root: str) -> DataFrame:
    """Mean card balance over statements at month offset >= -3, with the row count."""
    return feat.recent_spend(read_raw(spark, root, "credit_card_balance", CARD_COLUMNS))


def approx_income_cap(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 99th percentile of income (rank error at most n / 1000) and n."""
    return feat.approx_income_cap(read_raw(spark, root, "application_train", ["AMT_INCOME_TOTAL"]))


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Five model features of each unlabelled applicant, income capped with the training cap."""
    return feat.scoring_features(
        read_raw(spark, root, "application_test", TEST_APP_COLUMNS),
        read_raw(spark, root, "application_train", ["AMT_INCOME_TOTAL"]),
        read_raw(spark, root, "installments_payments", PAYMENT_COLUMNS),
        read_raw(spark, root, "credit_card_balance", CARD_COLUMNS),
    )


def schema_parity(spark: SparkSession, root: str) -> DataFrame:
    """Column names in exactly one of (gold, request fields plus target); empty when they agree."""
    diff = feat.schema_diff(build_gold(spark, root))
    return spark.createDataFrame(diff, "column_name string, side string")


def enriched_gold_features(spark: SparkSession, root: str) -> DataFrame:
    """Gold widened with bureau, bureau history, previous application and point-of-sale aggregates.

    The columns must be the fields of the widened request contract plus the label; the
    check runs before the gold table is replaced with the wider rows.
    """
    gold = build_gold(spark, root)
    sources = enrich.enrichment_sources(
        read_raw(spark, root, "bureau"),
        read_raw(spark, root, "bureau_balance"),
        read_raw(spark, root, "previous_application"),
        read_raw(spark, root, "pos_cash_balance"),
    )
    wide = enrich.widen(gold, "client_id", sources)
    write_table(feat.require_schema(wide, {"client_id", "target", *ENRICHED_REQUEST.numbers}), GOLD_TABLE)
    return read_table(spark, GOLD_TABLE)
