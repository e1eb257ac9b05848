"""Drift-monitoring jobs: training baseline against logged requests.

The baseline is the hash sample of gold (income capped at the exact 99th
percentile); the current side is the prediction log of the report window with
income capped at the same value. Both are written once to shared storage and
re-read by every test, so the gold plan runs only once per job.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import FEATURES, utc_micros, utc_week_start
from riskloom.operators import clean, drift
from riskloom.operators.features import exact_income_cap
from riskloom.plans import scoring
from riskloom.sources.tables import materialize, output_dir, read_raw

REPORT_DATE = scoring.REPORT_DATE
MODEL_NAME = "credit-risk-classifier"
REPORT_ROOT = "reports"
ALERT_THRESHOLD = 0.5


def income_cap(spark: SparkSession, root: str) -> Column:
    """The baseline's income cap (exact 99th percentile), computed once, written as a one-row
    table and returned as a scalar column for both sides of a comparison."""
    cap = exact_income_cap(read_raw(spark, root, "application_train", ["AMT_INCOME_TOTAL"]))
    return materialize(cap, "income_cap").select("income_cap").scalar()


def capped(current: DataFrame, cap) -> DataFrame:
    """Cap request income at the training cap before comparing (a missing income stays missing)."""
    return current.withColumn("income", F.when(F.col("income").isNull(), None).otherwise(F.least("income", cap)))


def sides(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE,
          log: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(baseline, current window) feature rows, each materialized once.

    Reads the window's dates of the prediction log in the folder ``log``. Without one,
    the requests at ``root`` are scored into a new log first.
    """
    cap = income_cap(spark, root)
    base = materialize(scoring.baseline(spark, root, cap=cap), "drift_baseline")
    return base, current_side(scoring.scored_log(spark, root, log), cap, as_of)


def current_side(log: DataFrame, cap: Column, as_of: dt.date) -> DataFrame:
    """Feature rows of the week before ``as_of``, written once."""
    window = scoring.trailing_window(log, as_of)
    return materialize(capped(window, cap).select("request_id", *FEATURES), "drift_current")


def column_drift(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, log: str | None = None) -> DataFrame:
    """Auto-method drift test of each feature for the week before ``as_of``."""
    base, current = sides(spark, root, as_of, log)
    return drift.column_drift(base, current).select(
        "feature", "method", "baseline_rows", "current_rows", "statistic", "drifted"
    )


def dataset_drift(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, log: str | None = None) -> DataFrame:
    """Drifted features, their share and the dataset drift flag."""
    return drift.dataset_drift(column_drift(spark, root, as_of, log))


def _method(spark: SparkSession, root: str, as_of: dt.date, log: str | None) -> DataFrame:
    base, current = sides(spark, root, as_of, log)
    return drift.column_drift(base, current)


def wasserstein_drift(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, log: str | None = None) -> DataFrame:
    """Normalized Wasserstein-1 distance per feature."""
    t = _method(spark, root, as_of, log)
    return t.select(
        "feature", F.col("wasserstein_distance").alias("distance"), F.col("wasserstein").alias("statistic"),
        F.coalesce(F.col("wasserstein") >= drift.WASSERSTEIN_THRESHOLD, F.lit(False)).alias("drifted"),
    )


def jensen_shannon_drift(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, log: str | None = None) -> DataFrame:
    """Jensen-Shannon distance of value frequencies per feature."""
    t = _method(spark, root, as_of, log)
    return t.select(
        "feature", F.col("jensen_shannon").alias("statistic"),
        F.coalesce(F.col("jensen_shannon") >= drift.JENSEN_SHANNON_THRESHOLD, F.lit(False)).alias("drifted"),
    )


def two_sample_ks_drift(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, log: str | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and 5% critical value per feature."""
    t = _method(spark, root, as_of, log)
    return t.select(
        "feature", F.col("ks").alias("statistic"), F.col("ks_critical").alias("critical"),
        F.coalesce(F.col("ks") > F.col("ks_critical"), F.lit(False)).alias("drifted"),
    )


def report_rows(base: DataFrame, current: DataFrame, tests: DataFrame, as_of: dt.date) -> DataFrame:
    """Histogram rows of both sides with the feature verdicts, dated ``as_of``."""
    hist = drift.histogram(base, current)
    return hist.join(tests.select("feature", "drifted"), "feature", "left").select(
        F.lit(as_of).alias("report_date"), "feature", "bin", "baseline_count", "current_count",
        F.coalesce("drifted", F.lit(False)).alias("drifted"),
    )


def write_report(rows: DataFrame, path: str) -> None:
    """Add report rows under their ``report_date``; for readers they replace what earlier runs wrote for that date."""
    rows.withColumn("written_at", F.current_timestamp()).write.mode("append").partitionBy("report_date").parquet(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the last run for each report date wrote."""
    rows = spark.read.parquet(path)
    latest = rows.groupBy("report_date").agg(F.max("written_at").alias("written_at"))
    return rows.join(latest, ["report_date", "written_at"]).drop("written_at")


def drift_report(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, log: str | None = None,
                 reports: str | None = None) -> DataFrame:
    """The dated drift audit table, written under its report date and read back.

    ``reports`` is the folder of all reports, by default a lasting one for the tables at ``root``.
    """
    base, current = sides(spark, root, as_of, log)
    path = reports or output_dir(spark, root, "drift_reports")
    write_report(report_rows(base, current, drift.column_drift(base, current), as_of), path)
    return read_report(spark, path).where(F.col("report_date") == F.lit(as_of)).select(
        "report_date", "feature", "bin", "baseline_count", "current_count", "drifted"
    )


def alerts(summary: DataFrame, as_of: dt.date, model: str = MODEL_NAME, report_root: str = REPORT_ROOT,
           threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """A WARNING row when the dataset drifts or the drifted share exceeds ``threshold``; else nothing."""
    report = f"{report_root}/drift_report_{as_of.isoformat()}.html"
    fire = F.col("dataset_drift") | (F.coalesce(F.col("drift_share"), F.lit(0.0)) > threshold)
    out = summary.where(fire).select(
        F.lit("WARNING").alias("severity"), F.lit(model).alias("model"), "drift_share", "dataset_drift",
        F.lit(report).alias("report"),
    )
    return out.withColumn(
        "message", F.to_json(F.struct("severity", "model", "drift_share", "dataset_drift", "report"))
    )


def drift_alert(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, log: str | None = None,
                sink: str | None = None) -> DataFrame:
    """Alert rows for the report of ``as_of``, also appended to the message folder ``sink`` (by default a lasting one)."""
    rows = materialize(alerts(dataset_drift(spark, root, as_of, log), as_of), "drift_alert")
    rows.select("message").write.mode("append").text(sink or output_dir(spark, root, "drift_alerts"))
    return rows


def weekly_drift_history(spark: SparkSession, root: str) -> DataFrame:
    """Auto-method drift of every UTC week of valid requests against the baseline, per feature."""
    cap = income_cap(spark, root)
    base = materialize(scoring.baseline(spark, root, cap=cap), "drift_baseline")
    valid = scoring.distinct_requests(read_raw(spark, root, "credit_requests")).where("valid")
    weekly = capped(valid, cap).withColumn("week_start", utc_week_start("sent_at"))
    current = materialize(weekly.select("week_start", *FEATURES), "drift_weeks")
    tests = drift.column_drift(base, current, group=["week_start"])
    return tests.select("week_start", "feature", "method", "current_rows", "statistic", "drifted")


def monitor(base: DataFrame, current: DataFrame, as_of: dt.date, out: str) -> DataFrame:
    """Test one week against the baseline; write tests and report under their date, and an alert when most features drift.

    Returns one summary row. ``out`` holds the folders ``feature_drift``, ``reports`` and ``alerts``.
    """
    tests = materialize(drift.column_drift(base, current), "drift_tests")
    write_report(tests.withColumn("report_date", F.lit(as_of)), f"{out}/feature_drift")
    write_report(report_rows(base, current, tests, as_of), f"{out}/reports")
    summary = drift.dataset_drift(tests)
    alerts(summary, as_of).select("message").write.mode("append").text(f"{out}/alerts")
    return summary.select(
        F.lit(as_of).alias("report_date"),
        base.agg(F.count(F.lit(1))).scalar().alias("baseline_rows"),
        current.agg(F.count(F.lit(1))).scalar().alias("current_rows"),
        "drift_share",
        "dataset_drift",
        (F.col("dataset_drift") | F.coalesce(F.col("drift_share") > ALERT_THRESHOLD, F.lit(False))).alias("alerted"),
    )


def weekly_drift_monitoring(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, log: str | None = None,
                            out: str | None = None) -> DataFrame:
    """The weekly job: per-feature tests and report written under the date, an alert when most drift.

    Returns one summary row for the run. Writes to the folder ``out``, by default a lasting one.
    """
    return monitor(*sides(spark, root, as_of, log), as_of, out or output_dir(spark, root, "drift_monitoring"))


FIRST_RUN, RUNS, RUN_HOUR = dt.date(2026, 2, 9), 8, 4


def weekly_operations(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, runs: int = RUNS,
                      out: str | None = None) -> DataFrame:
    """Serving and monitoring as scheduled: a drift check each Monday at 04:00 UTC over the log of all requests so far.

    Before each check, the requests received since the last one are scored into the log. The log,
    quarantine, reports and alerts lie in the folder ``out``, by default a lasting one; repeating
    the job adds no rows to the log. Returns one row per check.
    """
    out = out or output_dir(spark, root, "weekly_operations")
    cap = income_cap(spark, root)
    base = materialize(scoring.baseline(spark, root, cap=cap), "drift_baseline")
    # Deliveries of a request count once, by the earliest, also when a later one arrives in another week.
    arrived = clean.first_delivery(read_raw(spark, root, "credit_requests")).drop("deliveries")
    dates = [first + dt.timedelta(weeks=i) for i in range(runs)]
    deadlines = [utc_micros(as_of) + RUN_HOUR * 3_600_000_000 for as_of in dates]
    received = F.unix_micros("received_at")
    # Stored by the check before which they arrive, so that each check reads its own requests only.
    check = F.coalesce(*[F.when((received >= 0) & (received < until), i) for i, until in enumerate(deadlines)])
    arrived = materialize(arrived.withColumn("check", check).where("check is not null"), "arrived_requests", ["check"])
    rows = []
    for i, (as_of, until) in enumerate(zip(dates, deadlines, strict=True)):
        scoring.run_scoring(spark, arrived.where(F.col("check") == i).drop("check"), f"{out}/log", f"{out}/quarantine")
        log = scoring.read_log(spark, f"{out}/log").where(received < until)
        summary = monitor(base, current_side(log, cap, as_of), as_of, out)
        rows.append(summary.select("report_date", log.agg(F.count(F.lit(1))).scalar().alias("log_rows"), "current_rows",
                                   "drift_share", "dataset_drift"))
    return reduce(DataFrame.unionByName, rows)
