"""Request-scoring jobs: deduplicate, parse, validate, score, explain, quarantine and log.

Batch and stream share the same column logic (``operators.requests``). The
prediction log is Parquet partitioned by ``log_date``; appends are idempotent
per request id, checked only against the log partitions the batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import FEATURES, REQUEST_FIELDS, decision, utc_date, utc_micros, utc_week_start
from riskloom.operators import clean, requests
from riskloom.operators.ordered import binary_separation
from riskloom.operators.sampling import hash_sample
from riskloom.operators.features import applicant_features, exact_income_cap
from riskloom.plans.features import build_gold, gold_inputs, scoring_features
from riskloom.sources.tables import append_table, fresh_dir, materialize, output_dir, read_raw

SCORED_COLUMNS = ["request_id", "client_id", "probability_of_default", "decision", "explanation"]
LOG_COLUMNS = ["request_id", "timestamp", "log_date", "probability_of_default", *REQUEST_FIELDS]
LOG_SCHEMA = (
    "request_id bigint, timestamp timestamp, probability_of_default double, client_id string, income double, age int, "
    "avg_spend_90d double, total_late_payments bigint, current_bureau_score double, received_at timestamp, log_date date"
)
REPORT_DATE = dt.date(2026, 3, 30)
WINDOW_DAYS = 7
REPLAYS_TABLE = "applicant_replays"


def distinct_requests(raw: DataFrame, contract: requests.Contract = requests.REQUEST) -> DataFrame:
    """One row per request id (its earliest delivery), parsed and validated.

    Exact copies are collapsed first (map-side), parsing runs on distinct
    deliveries before the deduplicating window, so later filters on ``valid``
    stop at the window instead of being pushed into (and copying) the parse.
    """
    distinct = clean.collapse_copies(raw)
    parsed = requests.parse_requests(distinct, contract=contract)
    return clean.earliest_per_request(requests.validate_requests(parsed, contract))


def score_distinct(validated: DataFrame, threshold: float = requests.DECISION_THRESHOLD) -> DataFrame:
    """Valid requests with probability, decision and explanation."""
    return requests.score_valid(validated.where("valid"), threshold)


def quarantine(validated: DataFrame, path: str) -> None:
    """Add invalid requests with their reasons to the quarantine at ``path``, each only once."""
    bad = validated.where(~F.col("valid")).select(
        "request_id", "received_at", "channel", "payload", "errors", utc_date("sent_at").alias("log_date")
    )
    append_log(validated.sparkSession, bad, path)


def log_rows(scored: DataFrame) -> DataFrame:
    """Prediction-log rows: send time (UTC), its date, probability, the six raw request fields and the arrival."""
    return scored.select(
        "request_id",
        F.col("sent_at").alias("timestamp"),
        utc_date("sent_at").alias("log_date"),
        "probability_of_default",
        *REQUEST_FIELDS,
        "received_at",
    )


def append_log(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append log rows partitioned by ``log_date``, skipping request ids already logged.

    An empty append first makes sure the log folder exists, also where there is nothing
    to add. Only the partitions between the batch's first and last date are read for the
    check (partition pruning), so the cost follows the batch, not the log.
    """
    rows.limit(0).write.mode("append").partitionBy("log_date").parquet(path)
    bounds = rows.agg(F.min("log_date").alias("lo"), F.max("log_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return
    existing = spark.read.schema(rows.schema).parquet(path).where(
        F.col("log_date").between(bounds["lo"], bounds["hi"])
    )
    fresh = rows.join(existing.select("request_id", "log_date"), ["request_id", "log_date"], "left_anti")
    fresh.write.mode("append").partitionBy("log_date").parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The prediction log at ``path``; it may be empty."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def trailing_window(log: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Log rows from (as_of - days) 00:00 UTC through the end of as_of; prunes log_date partitions."""
    start = as_of - dt.timedelta(days=days)
    end = as_of + dt.timedelta(days=1)
    micros = F.unix_micros("timestamp")
    return log.where(F.col("log_date").between(start, as_of)).where(
        (micros >= F.lit(utc_micros(start))) & (micros < F.lit(utc_micros(end)))
    )


def run_scoring(spark: SparkSession, raw: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Validate, quarantine, score and log a batch of raw requests; returns the scored rows.

    The distinct validated requests are written once to shared storage, so the
    quarantine, the scores and the log all read one parsed copy.
    """
    validated = materialize(distinct_requests(raw), "validated_requests")
    quarantine(validated, quarantine_path)
    scored = score_distinct(validated)
    append_log(spark, log_rows(scored), log_path)
    return scored


# Jobs over a folder of raw tables -------------------------------------------------------------


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "credit_requests")


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request row with ``parsed`` and its six typed fields."""
    parsed = requests.parse_requests(_requests(spark, root))
    return parsed.select("request_id", "received_at", "parsed", *REQUEST_FIELDS)


def validate_requests(spark: SparkSession, root: str, quarantined: str | None = None) -> DataFrame:
    """Validity and sorted reasons per distinct request; invalid ones are also quarantined.

    The quarantine is the folder ``quarantined``, by default a lasting one for the tables at ``root``.
    """
    validated = materialize(distinct_requests(_requests(spark, root)), "validated_requests")
    quarantine(validated, quarantined or output_dir(spark, root, "quarantine"))
    return validated.select("request_id", "valid", "errors")


def request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per request id: its earliest delivery and the number of deliveries."""
    return clean.first_delivery(_requests(spark, root)).select(
        "request_id", "sent_at", "received_at", "channel", "payload", "deliveries"
    )


def score_requests(spark: SparkSession, root: str, log: str | None = None, quarantined: str | None = None) -> DataFrame:
    """Batch scoring of every distinct valid request; invalid ones go to quarantine, scored ones to the log.

    Both are folders that may be named, by default lasting ones for the tables at ``root``. A rerun adds nothing to them.
    """
    scored = run_scoring(spark, _requests(spark, root), log or output_dir(spark, root, "prediction_log"),
                         quarantined or output_dir(spark, root, "quarantine"))
    return scored.select(*SCORED_COLUMNS)


def prediction_log_append(spark: SparkSession, root: str) -> DataFrame:
    """The prediction log after the same batch was appended twice (no duplicates)."""
    log_path = fresh_dir(spark, "prediction_log")
    scored = score_distinct(distinct_requests(_requests(spark, root)))
    rows = log_rows(scored)
    append_log(spark, rows, log_path)
    append_log(spark, rows, log_path)
    return read_log(spark, log_path).select(*LOG_COLUMNS)


def scored_log(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """The prediction log in the folder ``log``; without one, every request is scored into a new log first."""
    if log:
        return read_log(spark, log)
    log_path = fresh_dir(spark, "prediction_log")
    run_scoring(spark, _requests(spark, root), log_path, fresh_dir(spark, "quarantine"))
    return read_log(spark, log_path)


def recent_request_window(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE,
                          log: str | None = None) -> DataFrame:
    """Logged requests of the seven days before ``as_of`` through the end of ``as_of``."""
    return trailing_window(scored_log(spark, root, log), as_of).select(
        "request_id", "timestamp", *FEATURES
    )


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Invalid requests per (channel, reason); a request counts under each of its reasons.

    Request ids are distinct after deduplication and a reason appears once per
    request, so a plain count equals the number of distinct requests.
    """
    validated = distinct_requests(_requests(spark, root))
    return (
        validated.where(~F.col("valid"))
        .select("channel", "request_id", F.explode("errors").alias("reason"))
        .groupBy("channel", "reason")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def daily_decision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC send date: requests, invalid, approved, rejected and mean probability of the scored."""
    validated = requests.with_interim_probability(distinct_requests(_requests(spark, root)), "_p")
    p = F.when(F.col("valid"), F.col("_p"))
    d = decision(p)
    return (
        validated.select(utc_date("sent_at").alias("day"), "valid", p.alias("p"), d.alias("d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(~F.col("valid")).alias("invalid"),
            F.count_if(F.col("d") == "APPROVED").alias("approved"),
            F.count_if(F.col("d") == "REJECTED").alias("rejected"),
            F.avg("p").alias("mean_probability"),
        )
    )


def heuristic_score(spark: SparkSession, root: str) -> DataFrame:
    """Interim probability and decision for every gold applicant."""
    gold = requests.with_interim_probability(build_gold(spark, root))
    return gold.select("client_id", "probability_of_default").withColumn(
        "decision", decision("probability_of_default")
    )


def baseline(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42,
             cap: Column | None = None) -> DataFrame:
    """The drift baseline: hash-sampled gold rows, income capped at the exact 99th percentile.

    ``cap`` may pass that percentile in as a scalar column already computed by the caller.
    """
    if cap is None:
        gold = build_gold(spark, root, exact=True)
    else:
        gold = applicant_features(*gold_inputs(spark, root), cap)
    return hash_sample(gold, "client_id", fraction, seed).select("client_id", *FEATURES)


def baseline_sample(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 10% hash sample of gold applicants (membership independent of partitioning)."""
    return baseline(spark, root)


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-feature contributions to the unrounded interim score of each valid request."""
    valid = distinct_requests(_requests(spark, root)).where("valid")
    return requests.additive_shapley(valid, baseline(spark, root))


def top_impacts(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three largest absolute contributions per valid request, ranked."""
    return requests.top_impacts(shapley_values(spark, root), n)


def requests_from_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Replay unlabelled applicants as requests and score the ones that satisfy the request rules.

    How many were replayed and how many of them break the rules is added to the replays table.
    """
    feats = scoring_features(spark, root).withColumn("client_id", F.col("client_id").cast("string"))
    ok = (
        F.col("income").isNotNull()
        & (F.col("income") > 0)
        & (F.col("avg_spend_90d") >= 0)
        & (F.col("age") >= 18)
    )
    feats = materialize(feats, "replayed_applicants")
    counts = feats.agg(F.count(F.lit(1)).alias("replayed"), F.count_if(~F.coalesce(ok, F.lit(False))).alias("left_out"))
    append_table(counts.withColumn("recorded_at", F.current_timestamp()), REPLAYS_TABLE)
    scored = requests.with_interim_probability(feats.where(ok))
    return scored.select("client_id", "probability_of_default", decision("probability_of_default").alias("decision"))


def latest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The latest observed outcome per request, with its number of restatements."""
    return clean.latest_outcomes(read_raw(spark, root, "loan_outcomes"))


def concept_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC week of sending: joined outcomes, default rate, and AUC / KS of the interim score."""
    scored = score_distinct(distinct_requests(_requests(spark, root))).select(
        "request_id", "sent_at", "probability_of_default"
    )
    outcomes = clean.latest_outcomes(read_raw(spark, root, "loan_outcomes")).select("request_id", "defaulted")
    joined = scored.join(outcomes, "request_id").withColumn(
        "week_start", utc_week_start("sent_at")
    )
    rates = joined.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("defaulted").cast("double")).alias("default_rate")
    )
    sep = binary_separation(joined, "probability_of_default", "defaulted", by=["week_start"])
    return rates.join(sep.select("week_start", "auc", "ks"), "week_start", "left")


SCORE_BANDS = 10


def score_band_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC week and probability band (width 0.1): scored requests, their share of the week,
    requests with an observed outcome, and the observed default rate of those.

    Shows which score bands move first when the relation between score and default shifts.
    """
    scored = score_distinct(distinct_requests(_requests(spark, root))).select(
        "request_id", utc_week_start("sent_at").alias("week_start"),
        F.least(F.floor(F.col("probability_of_default") * SCORE_BANDS), F.lit(SCORE_BANDS - 1)).cast("int")
        .alias("band"),
    )
    outcomes = clean.latest_outcomes(read_raw(spark, root, "loan_outcomes")).select("request_id", "defaulted")
    joined = scored.join(outcomes, "request_id", "left")
    per = joined.groupBy("week_start", "band").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("defaulted").alias("observed"),
        F.avg(F.col("defaulted").cast("double")).alias("default_rate"),
    )
    weekly = per.groupBy("week_start").agg(F.sum("requests").alias("_week_requests"))
    return per.join(weekly, "week_start").select(
        "week_start", "band", "requests",
        (F.col("requests") / F.col("_week_requests")).alias("request_share"),
        "observed", "default_rate",
    )


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: how far requests agree with the features stored for the same client.

    A request matches the applicant whose key, as text, is its client id. Income is capped alike on both sides.
    """
    cap = exact_income_cap(read_raw(spark, root, "application_train", ["AMT_INCOME_TOTAL"])).scalar()
    stored = build_gold(spark, root, exact=True).select("client_id", *FEATURES).unionByName(
        scoring_features(spark, root).select("client_id", *FEATURES)
    )
    stored = stored.select(
        F.col("client_id").cast("string").alias("client_id"),
        F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES]).alias("stored"),
    )
    sent = distinct_requests(_requests(spark, root)).where("valid").withColumn("income", F.least("income", cap))
    # Matches are compared as rows of (feature, sent, stored), summed up before they are shuffled again.
    pairs = sent.join(stored, "client_id").select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("sent"), F.col(f"stored.{f}").alias("kept"))
        for f in FEATURES
    ])).alias("pair")).select("pair.*").where("kept is not null")
    gap = F.abs(F.col("sent") - F.col("kept"))
    figures = pairs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg((gap <= 1e-8).cast("double")).alias("equal_share"),
        F.avg("sent").alias("mean_request"),
        F.avg("kept").alias("mean_stored"),
        F.avg(gap).alias("mean_gap"),
    )
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(figures, "feature", "left").fillna(0, ["pairs"])
