"""Per-applicant aggregates of the four enrichment histories and the wide applicant rows.

Every aggregate runs before any join (partial aggregation map-side), so the
joins see one row per applicant; orphan history rows simply find no partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_to_null

KEY = "SK_ID_CURR"
# Bureau-balance statuses: '0' no delay, '1'..'5' growing delay, 'C' closed, 'X' unknown.
OVERDUE_STATUSES = ["1", "2", "3", "4", "5"]
DIGIT_STATUSES = ["0", "1", "2", "3", "4", "5"]

# Columns the four enrichment sources add to an applicant row, in order.
ENRICHED_COLUMNS = [
    "bureau_credits",
    "active_credits",
    "total_debt",
    "debt_ratio",
    "months_seen",
    "known_months",
    "overdue_share",
    "worst_status",
    "previous_applications",
    "approval_rate",
    "mean_amount",
    "latest_decision_day",
    "pos_loans",
    "mean_instalments_left",
    "overdue_months",
]

# Count columns that become 0 (not NULL) for applicants without rows in a source.
ZERO_WHEN_ABSENT = [
    "bureau_credits",
    "active_credits",
    "total_debt",
    "months_seen",
    "known_months",
    "previous_applications",
    "pos_loans",
    "overdue_months",
]


def bureau_features(bureau: DataFrame) -> DataFrame:
    """Credits held elsewhere per applicant: count, active count, total debt and debt ratio."""
    debt = nan_to_null("AMT_CREDIT_SUM_DEBT")
    amount = nan_to_null("AMT_CREDIT_SUM")
    agg = bureau.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("bureau_credits"),
        F.count_if(F.col("CREDIT_ACTIVE") == "Active").alias("active_credits"),
        F.coalesce(F.sum(debt), F.lit(0.0)).alias("total_debt"),
        F.sum(amount).alias("_amount"),
    )
    ratio = F.when(F.col("_amount") != 0, F.col("total_debt") / F.col("_amount"))
    return agg.select(KEY, "bureau_credits", "active_credits", "total_debt", ratio.alias("debt_ratio"))


def bureau_currency_exposure(bureau: DataFrame) -> DataFrame:
    """Credits, active credits and debt held elsewhere per applicant and currency, and the currency's share of the debt.

    A missing currency is one of its own. Amounts are not converted; the share is NULL when the
    applicant's debts add up to less than 0.01.
    """
    agg = bureau.groupBy(KEY, "CREDIT_CURRENCY").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_if(F.col("CREDIT_ACTIVE") == "Active").alias("active_credits"),
        F.coalesce(F.sum(nan_to_null("AMT_CREDIT_SUM_DEBT")), F.lit(0.0)).alias("total_debt"),
    )
    debt = F.sum("total_debt").over(Window.partitionBy(KEY))  # one row per currency
    return agg.withColumn("_all", debt).select(
        *agg.columns, F.when(F.col("_all") >= 0.01, F.col("total_debt") / F.col("_all")).alias("debt_share")
    )


def bureau_history_features(bureau: DataFrame, balances: DataFrame) -> DataFrame:
    """Monthly bureau status per applicant: months seen, known months, overdue share, worst status.

    Balances are first reduced to one row per credit, then joined to the credits
    (distinct credit to applicant pairs) and reduced again per applicant.
    """
    status = F.col("STATUS")
    per_credit = balances.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("_seen"),
        F.count_if(status != "X").alias("_known"),
        F.count_if(status.isin(*OVERDUE_STATUSES)).alias("_overdue"),
        F.max(F.when(status.isin(*DIGIT_STATUSES), status.cast("int"))).alias("_worst"),
    )
    owners = bureau.select(KEY, "SK_ID_BUREAU").distinct()
    linked = per_credit.join(owners, "SK_ID_BUREAU")
    agg = linked.groupBy(KEY).agg(
        F.sum("_seen").alias("months_seen"),
        F.sum("_known").alias("known_months"),
        F.sum("_overdue").alias("_overdue"),
        F.max("_worst").alias("worst_status"),
    )
    share = F.when(F.col("known_months") > 0, F.col("_overdue") / F.col("known_months"))
    return agg.select(
        KEY,
        F.col("months_seen").cast("bigint").alias("months_seen"),
        F.col("known_months").cast("bigint").alias("known_months"),
        share.alias("overdue_share"),
        F.col("worst_status").cast("int").alias("worst_status"),
    )


def previous_application_features(previous: DataFrame) -> DataFrame:
    """Earlier applications per applicant: count, approval rate, mean amount asked, latest decision day."""
    return previous.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("previous_applications"),
        (F.count_if(F.col("NAME_CONTRACT_STATUS") == "Approved") / F.count(F.lit(1))).alias("approval_rate"),
        F.avg(nan_to_null("AMT_APPLICATION")).alias("mean_amount"),
        F.max("DAYS_DECISION").cast("int").alias("latest_decision_day"),
    )


def pos_cash_features(pos: DataFrame) -> DataFrame:
    """Point-of-sale and cash loans per applicant: loans, mean instalments left, months overdue."""
    return pos.groupBy(KEY).agg(
        F.count_distinct("SK_ID_PREV").alias("pos_loans"),
        F.avg(nan_to_null("CNT_INSTALMENT_FUTURE")).alias("mean_instalments_left"),
        F.count_if(F.col("SK_DPD") > 0).alias("overdue_months"),
    )


def widen(base: DataFrame, key: str, sources: list[DataFrame]) -> DataFrame:
    """Left-join per-applicant aggregates onto ``base``; absent applicants get 0 counts, NULL otherwise."""
    out = base
    for src in sources:
        out = out.join(src.withColumnRenamed(KEY, key), key, "left")
    fills = {c: 0 for c in ZERO_WHEN_ABSENT if c in out.columns}
    return out.fillna(fills)


def enrichment_sources(
    bureau: DataFrame, balances: DataFrame, previous: DataFrame, pos: DataFrame
) -> list[DataFrame]:
    """The four per-applicant aggregates, in column order."""
    return [
        bureau_features(bureau),
        bureau_history_features(bureau, balances),
        previous_application_features(previous),
        pos_cash_features(pos),
    ]
