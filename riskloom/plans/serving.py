"""Serving jobs: requests scored by the trained model in service, and requests checked against the widened contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import decision, utc_date
from riskloom.operators import explain
from riskloom.operators import model as mdl
from riskloom.operators.requests import ENRICHED_REQUEST
from riskloom.plans import scoring
from riskloom.plans.training import accepted_model
from riskloom.sources.tables import fresh_dir, materialize, output_dir, read_raw


def score_with(validated: DataFrame, model, meta: dict) -> DataFrame:
    """Valid requests with the model's probability, the decision and the three features that weigh most.

    The model sees income capped as in training; the returned rows keep it as it was sent.
    """
    spark = validated.sparkSession
    cap = F.lit(meta.get("income_cap")).cast("double")
    valid = validated.where("valid").withColumn("_sent_income", F.col("income")).withColumn("income", F.least("income", cap))
    scored = mdl.predict(model, valid)
    arrays = mdl.node_table(spark, model, fresh_dir(spark, "served_trees"))
    scored = scored.withColumn("explanation", explain.largest(explain.impacts(scored, arrays)))
    return scored.withColumn("income", F.col("_sent_income")).drop("_sent_income").withColumn("decision", decision("probability_of_default"))


def score_requests_with_model(spark: SparkSession, root: str, log: str | None = None, quarantined: str | None = None) -> DataFrame:
    """Every distinct valid request scored by the accepted model; an error if none was accepted.

    The model and its income cap are loaded, never fitted here. Invalid requests go to the
    quarantine with their reasons, scored ones once to the prediction log; both are folders
    that may be named, by default lasting ones for the tables at ``root``.
    """
    model, meta = accepted_model(spark)
    validated = materialize(scoring.distinct_requests(read_raw(spark, root, "credit_requests")), "validated_requests")
    scoring.quarantine(validated, quarantined or output_dir(spark, root, "quarantine"))
    scored = materialize(score_with(validated, model, meta), "model_scores")
    scoring.append_log(spark, scoring.log_rows(scored), log or output_dir(spark, root, "model_prediction_log"))
    return scored.select(*scoring.SCORED_COLUMNS)


def validate_enriched_requests(requests: DataFrame, quarantined: str, accepted: str) -> DataFrame:
    """``request_id, valid, errors`` of every distinct request, checked against the contract of the enriched gold row.

    Invalid requests go to the folder ``quarantined`` with their reasons; valid ones are passed
    on with all typed fields to the folder ``accepted``. Each is added there once.
    """
    validated = materialize(scoring.distinct_requests(requests, ENRICHED_REQUEST), "validated_enriched_requests")
    scoring.quarantine(validated, quarantined)
    typed = validated.where("valid").select("request_id", "sent_at", "received_at", "client_id", *ENRICHED_REQUEST.numbers, utc_date("sent_at").alias("log_date"))
    scoring.append_log(requests.sparkSession, typed, accepted)
    return validated.select("request_id", "valid", "errors")
