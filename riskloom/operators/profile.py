"""Profiles of the raw loan data: label rate, numeric ranges, missing shares, lateness, balances.

Every statistic runs over whole tables; medians are exact (counts per distinct
value and distributed running sums, see ``ordered``) or nearest-rank. One-row
statistics are combined as scalar subqueries. Nothing is sampled and no row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import days_late, nan_to_null, row_mean
from riskloom.operators.features import RECENT_MONTHS, SCORE_COLUMNS
from riskloom.operators.ordered import exact_quantiles, nearest_rank_quantiles


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to one decimal, in exact integer arithmetic."""
    num = part.cast("long") * 2000 + whole.cast("long")
    den = whole.cast("long") * 2
    tenths = (num - F.pmod(num, den)) / den  # floor((2000 part + whole) / (2 whole)), exact
    return F.when(whole > 0, tenths / 10.0)


def default_rate(apps: DataFrame, label: str = "TARGET") -> DataFrame:
    """One row: applications, defaults and the mean of the label."""
    return apps.agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col(label) == 1).alias("defaults"),
        F.avg(F.col(label).cast("double")).alias("default_rate"),
    )


def class_weight(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """One row: negatives, positives and negatives / positives (NULL without positives)."""
    return df.agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"),
    ).withColumn("scale_pos_weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def every(rows: DataFrame, column: str, names: list) -> DataFrame:
    """``rows`` with one for each of ``names`` in ``column``, also where there is nothing to say about it."""
    named = rows.sparkSession.createDataFrame([(n,) for n in names], rows.select(column).schema)
    return named.join(rows, column, "left")


def profile_long(apps: DataFrame) -> DataFrame:
    """(feature, value) rows of raw income, fractional age and unfilled bureau score."""
    wide = apps.select(
        nan_to_null("AMT_INCOME_TOTAL").alias("income"),
        (F.col("DAYS_BIRTH") / F.lit(-365.0)).alias("age"),
        row_mean(*SCORE_COLUMNS).alias("current_bureau_score"),
    )
    return wide.unpivot([], ["income", "age", "current_bureau_score"], "feature", "value").where(
        F.col("value").isNotNull()
    )


def _truncate_age(col: str) -> Column:
    return F.when(F.col("feature") == "age", F.col(col).cast("long").cast("double")).otherwise(F.col(col))


def numeric_profile(apps: DataFrame, exact: bool = True) -> DataFrame:
    """Min, median and max of income, age and bureau score; the age row is truncated to whole years."""
    long = profile_long(apps)
    ranges = long.groupBy("feature").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    if exact:
        med = exact_quantiles(long, "value", [0.5], by=["feature"]).select(
            "feature", F.col("value").alias("median_value")
        )
    else:
        med = nearest_rank_quantiles(long, "value", [0.5], by=["feature"]).select(
            "feature", F.col("value").alias("median_value")
        )
    return every(ranges.join(med, "feature"), "feature", ["income", "age", "current_bureau_score"]).select(
        "feature",
        _truncate_age("min_value").alias("min_value"),
        _truncate_age("median_value").alias("median_value"),
        _truncate_age("max_value").alias("max_value"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Percent of missing values per column (NULL, or NaN for floating columns), one decimal."""
    missing = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        is_missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            is_missing = is_missing | F.isnan(c)
        missing.append(F.count_if(is_missing).alias(f.name))
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *missing)
    names = [f.name for f in df.schema.fields]
    long = counts.unpivot(["__rows"], names, "column_name", "missing")
    return long.select("column_name", percent_one_decimal(F.col("missing"), F.col("__rows")).alias("missing_pct"))


def lateness_profile(installments: DataFrame, threshold: int = 30) -> DataFrame:
    """One row: rows, min / median / max delay, and the share of all rows more than ``threshold`` days late."""
    delays = installments.select(days_late("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT").alias("delay"))
    stats = delays.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > threshold).alias("_late"),
    )
    med = exact_quantiles(delays, "delay", [0.5]).select("value").scalar()
    return stats.select(
        "rows",
        "min_delay",
        med.alias("median_delay"),
        "max_delay",
        F.try_divide(F.col("_late").cast("double"), F.col("rows")).alias("late_share"),
    )


def balance_window_profile(cards: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """One row: rows in the recent window, all rows, and median / max non-null balance in the window."""
    inside = F.col("MONTHS_BALANCE") >= -months
    tagged = cards.select(inside.alias("_in"), nan_to_null("AMT_BALANCE").alias("balance"))
    stats = tagged.agg(
        F.count_if("_in").alias("window_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.max(F.when(F.col("_in"), F.col("balance"))).alias("max_balance"),
    )
    med = exact_quantiles(tagged.where("_in"), "balance", [0.5]).select("value").scalar()
    return stats.select("window_rows", "total_rows", med.alias("median_balance"), "max_balance")


def income_quantiles(apps: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact, linearly interpolated income quantiles, one row per q."""
    return every(exact_quantiles(apps.select(nan_to_null("AMT_INCOME_TOTAL").alias("income")), "income", list(qs)), "q", list(qs))


def data_profile(apps: DataFrame, installments: DataFrame, cards: DataFrame) -> DataFrame:
    """All profile figures as (metric, value) rows.

    The four value series (income, fractional age, payment delay, recent card
    balance) are stacked so that their exact medians come from one grouped pass
    and their ranges from one aggregate; counts and shares are single aggregates.
    """
    series = (
        apps.select(F.lit("income").alias("series"), nan_to_null("AMT_INCOME_TOTAL").alias("value"))
        .unionByName(apps.select(F.lit("age").alias("series"), (F.col("DAYS_BIRTH") / F.lit(-365.0)).alias("value")))
        .unionByName(installments.select(
            F.lit("delay").alias("series"), days_late("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT").alias("value")))
        .unionByName(cards.where(F.col("MONTHS_BALANCE") >= -RECENT_MONTHS).select(
            F.lit("balance_recent").alias("series"), nan_to_null("AMT_BALANCE").alias("value")))
        .where(F.col("value").isNotNull())
    )
    medians = exact_quantiles(series, "value", [0.5], by=["series"]).select(
        "series", F.col("value").alias("median")
    )
    ranges = series.groupBy("series").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    stats = every(ranges.join(medians, "series", "left"), "series", ["income", "age", "delay", "balance_recent"])
    trunc_age = F.when(F.col("series") == "age", F.col("v").cast("long").cast("double")).otherwise(F.col("v"))
    figures = stats.select(
        "series",
        F.inline(F.array(
            F.struct(F.lit("min").alias("stat"), F.col("min").alias("v")),
            F.struct(F.lit("median").alias("stat"), F.col("median").alias("v")),
            F.struct(F.lit("max").alias("stat"), F.col("max").alias("v")),
        )),
    ).where(~((F.col("series") == "balance_recent") & (F.col("stat") == "min")))
    figures = figures.select(
        F.when(F.col("series") == "balance_recent", F.concat(F.lit("balance_recent_"), "stat"))
        .when(F.col("series") == "delay", F.concat(F.lit("delay_"), "stat"))
        .otherwise(F.concat("series", F.lit("_"), "stat")).alias("metric"),
        trunc_age.alias("value"),
    )
    app_stats = apps.agg(
        F.count(F.lit(1)).cast("double").alias("applications"),
        F.avg(F.col("TARGET").cast("double")).alias("default_rate"),
        *[percent_one_decimal(
            F.count_if(F.col(c).isNull() | F.isnan(c)), F.count(F.lit(1))).alias(f"missing_pct_{c}")
          for c in ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_INCOME_TOTAL"]],
    )
    late = days_late("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT") > 30
    pay_stats = installments.agg(
        F.try_divide(F.count_if(late).cast("double"), F.count(F.lit(1))).alias("late_share")
    )
    card_stats = cards.agg(
        F.count(F.lit(1)).cast("double").alias("card_rows"),
        F.count_if(F.col("MONTHS_BALANCE") >= -RECENT_MONTHS).cast("double").alias("card_rows_recent"),
    )
    singles = (
        app_stats.unpivot([], app_stats.columns, "metric", "value")
        .unionByName(pay_stats.unpivot([], pay_stats.columns, "metric", "value"))
        .unionByName(card_stats.unpivot([], card_stats.columns, "metric", "value"))
    )
    return singles.unionByName(figures)
