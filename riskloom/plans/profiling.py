"""Profiling jobs over the raw tables stored under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import clean, enrich, profile
from riskloom.operators.features import late_payments, recent_spend
from riskloom.plans.features import APP_COLUMNS, CARD_COLUMNS, PAYMENT_COLUMNS
from riskloom.sources.tables import append_table, read_raw

PREVIEW_COLUMNS = ["SK_ID_CURR", "TARGET", "FULL_NAME", "AMT_INCOME_TOTAL", "DAYS_BIRTH"]
# Salt for the pseudonymized copy; a deployment passes its own secret.
DEFAULT_SALT = "riskloom-pseudonym-salt"


def default_rate(spark: SparkSession, root: str) -> DataFrame:
    """Labelled applications, defaults and default rate."""
    return profile.default_rate(read_raw(spark, root, "application_train", ["TARGET"]))


def class_weight(spark: SparkSession, root: str) -> DataFrame:
    """Negatives, positives and their ratio over labelled applications."""
    return profile.class_weight(read_raw(spark, root, "application_train", ["TARGET"]))


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact min / median / max of raw income, age and bureau score."""
    return profile.numeric_profile(read_raw(spark, root, "application_train", APP_COLUMNS), exact=True)


def approx_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Min / max with a nearest-rank median (rank error within n / 1000)."""
    return profile.numeric_profile(read_raw(spark, root, "application_train", APP_COLUMNS), exact=False)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing per column of the applications table."""
    return profile.null_profile(read_raw(spark, root, "application_train"))


def lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Delay range and median, and the share of payments more than 30 days late."""
    return profile.lateness_profile(read_raw(spark, root, "installments_payments", PAYMENT_COLUMNS))


def balance_window_profile(spark: SparkSession, root: str) -> DataFrame:
    """Card statements in the three-month window and their balance median and maximum."""
    return profile.balance_window_profile(read_raw(spark, root, "credit_card_balance", CARD_COLUMNS))


def income_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact income median, 90th and 99th percentiles."""
    return profile.income_quantiles(read_raw(spark, root, "application_train", ["AMT_INCOME_TOTAL"])).select(
        "q", "value"
    )


def data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every profile figure of the raw loan data as (metric, value) rows."""
    return profile.data_profile(
        read_raw(spark, root, "application_train", APP_COLUMNS),
        read_raw(spark, root, "installments_payments", PAYMENT_COLUMNS),
        read_raw(spark, root, "credit_card_balance", CARD_COLUMNS),
    )


def bronze_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n applications with the smallest keys (a top-n, planned as TakeOrderedAndProject)."""
    apps = read_raw(spark, root, "application_train", PREVIEW_COLUMNS)
    return apps.orderBy("SK_ID_CURR").limit(n)


SILVER_REPORT_TABLE = "silver_cleaning_report"


def silver_applications(spark: SparkSession, root: str) -> DataFrame:
    """Typed silver applications: NaN to NULL, NULL keys dropped, one row per key.

    The rows read and dropped are appended to the cleaning report table.
    """
    kept, dropped = clean.silver(read_raw(spark, root, "application_train"), "SK_ID_CURR")
    append_table(dropped.select(
        F.lit("application_train").alias("table_name"), "input_rows", "dropped_rows",
        F.current_timestamp().alias("recorded_at"),
    ), SILVER_REPORT_TABLE)
    return kept


def silver_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and rows dropped by the silver cleaning of applications."""
    return clean.silver(read_raw(spark, root, "application_train"), "SK_ID_CURR")[1]


def pseudonymize(spark: SparkSession, root: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Applications with names and e-mails replaced by salted SHA-256 digests."""
    apps = read_raw(spark, root, "application_train", ["SK_ID_CURR", "TARGET", "FULL_NAME", "EMAIL"])
    return clean.pseudonymize(apps, {"FULL_NAME": "name_hash", "EMAIL": "email_hash"}, salt)


def bureau_features(spark: SparkSession, root: str) -> DataFrame:
    """Credits held elsewhere, per applicant."""
    return enrich.bureau_features(read_raw(spark, root, "bureau"))


def bureau_currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant and currency: credits, active credits, debt and its share."""
    return enrich.bureau_currency_exposure(read_raw(spark, root, "bureau"))


def bureau_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bureau status history, per applicant."""
    return enrich.bureau_history_features(
        read_raw(spark, root, "bureau", ["SK_ID_CURR", "SK_ID_BUREAU"]), read_raw(spark, root, "bureau_balance")
    )


def previous_application_features(spark: SparkSession, root: str) -> DataFrame:
    """Earlier applications at the lender, per applicant."""
    return enrich.previous_application_features(read_raw(spark, root, "previous_application"))


def pos_cash_features(spark: SparkSession, root: str) -> DataFrame:
    """Point-of-sale and cash loans, per applicant."""
    return enrich.pos_cash_features(read_raw(spark, root, "pos_cash_balance"))


def enrichment(spark: SparkSession, root: str) -> list[DataFrame]:
    """The four per-applicant enrichment aggregates."""
    return enrich.enrichment_sources(
        read_raw(spark, root, "bureau"),
        read_raw(spark, root, "bureau_balance"),
        read_raw(spark, root, "previous_application"),
        read_raw(spark, root, "pos_cash_balance"),
    )


def applicant_history_join(spark: SparkSession, root: str) -> DataFrame:
    """Every applicant (labelled or not) with its application and all seven history aggregates.

    Labelled and unlabelled applications are stacked (``TARGET`` NULL for the
    latter); payments and card balances add the late-payment count and recent
    balance, and the four enrichment sources add their aggregates.
    """
    train = read_raw(spark, root, "application_train")
    test = read_raw(spark, root, "application_test").withColumn("TARGET", F.lit(None).cast("int"))
    apps = train.unionByName(test).withColumn(
        "is_labelled", F.col("TARGET").isNotNull()
    )
    late = enrich_late(spark, root)
    spend = enrich_spend(spark, root)
    wide = enrich.widen(apps, "SK_ID_CURR", [late, spend, *enrichment(spark, root)])
    return wide.fillna({"total_late_payments": 0})


def enrich_late(spark: SparkSession, root: str) -> DataFrame:
    """Late-payment count per applicant with payments."""
    return late_payments(read_raw(spark, root, "installments_payments", PAYMENT_COLUMNS))


def enrich_spend(spark: SparkSession, root: str) -> DataFrame:
    """Recent mean card balance and statement count per applicant with recent statements."""
    return recent_spend(read_raw(spark, root, "credit_card_balance", CARD_COLUMNS))


# History tables keyed by applicant, checked for rows whose applicant has no application.
HISTORY_TABLES = ["installments_payments", "credit_card_balance", "bureau", "previous_application",
                  "pos_cash_balance"]


def history_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per history table: rows, applicants, and rows and applicants without any application.

    Each history table is first reduced to a row count per applicant (partial
    aggregation, so a hot applicant costs one row per map task); only those
    per-applicant counts meet the application keys in an anti-join.
    """
    keys = (
        read_raw(spark, root, "application_train", ["SK_ID_CURR"])
        .unionByName(read_raw(spark, root, "application_test", ["SK_ID_CURR"]))
        .distinct()
    )
    parts = []
    for name in HISTORY_TABLES:
        per = read_raw(spark, root, name, ["SK_ID_CURR"]).groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias("n"))
        orphans = per.join(keys, "SK_ID_CURR", "left_anti")
        totals = per.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("applicants"))
        missing = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
                              F.count(F.lit(1)).alias("orphan_applicants"))
        parts.append(totals.select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.col("applicants").cast("bigint").alias("applicants"),
            missing.select(F.col("orphan_rows").cast("bigint")).scalar().alias("orphan_rows"),
            missing.select(F.col("orphan_applicants").cast("bigint")).scalar().alias("orphan_applicants"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
