"""Streaming request scoring: validate, score and log requests as they arrive.

One streaming query reads request files as they land, keeps the earliest delivery of every
request id, and parses, validates and scores with the same logic as the batch job. Every
distinct request goes with its verdict to one sink partitioned by log date. A request that
the sink already holds is left out, so neither a later delivery nor a batch that runs again
after a failure repeats it, and no ids are kept as state: all deliveries of a request carry
the same send time, so only its date is looked through. Scored requests, the quarantine and
the prediction log are views of the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import REQUEST_FIELDS, decision, utc_date
from riskloom.operators import requests
from riskloom.plans.scoring import append_log, distinct_requests
from riskloom.sources.tables import RAW_SCHEMAS, materialize


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw request files under ``source`` as a stream (declared schema, files in arrival order)."""
    reader = spark.readStream.schema(RAW_SCHEMAS["credit_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def scored_requests(raw: DataFrame) -> DataFrame:
    """Distinct requests (earliest delivery wins) with verdict, typed fields, and score when valid."""
    scored = requests.with_interim_probability(distinct_requests(raw), "_p")
    return scored.select(
        "request_id", "sent_at", "received_at", "channel",
        utc_date("sent_at").alias("log_date"),
        "valid", "errors", *REQUEST_FIELDS,
        F.when(F.col("valid"), F.col("_p")).alias("probability_of_default"),
        F.when(F.col("valid"), decision("_p")).alias("decision"),
        F.when(F.col("valid"), requests.fixed_explanation()).alias("explanation"),
    )


def start_scoring(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream from ``source`` into the folder ``sink``."""
    def per_batch(batch: DataFrame, _: int) -> None:
        append_log(spark, materialize(scored_requests(batch), "scored_batch"), sink)

    writer = request_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(per_batch).start()


def run_scoring(spark: SparkSession, source: str, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Process every file present under ``source`` that the checkpoint has not seen, then stop."""
    query = start_scoring(spark, source, sink, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scored(spark: SparkSession, sink: str) -> DataFrame:
    """Scored (valid) requests in the response layout."""
    return spark.read.parquet(sink).where("valid").select(
        "request_id", "client_id", "probability_of_default", "decision", "explanation"
    )


def quarantined(spark: SparkSession, sink: str) -> DataFrame:
    """Invalid requests with their reasons."""
    return spark.read.parquet(sink).where(~F.col("valid")).select("request_id", "received_at", "channel", "errors")


def prediction_log(spark: SparkSession, sink: str) -> DataFrame:
    """The prediction log: send time, probability and the six request fields of scored requests."""
    return spark.read.parquet(sink).where("valid").select(
        "request_id", F.col("sent_at").alias("timestamp"), "log_date", "probability_of_default", *REQUEST_FIELDS
    )
