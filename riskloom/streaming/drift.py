"""Streaming weekly drift: compare each UTC week of requests with the baseline as soon as it closes.

A week closes when the first request sent a day or more after its end arrives; requests of
the week received until then count, later ones don't. So the only thing to remember between
batches is the last week that has closed. Each batch adds its requests to a table
partitioned by week; the weeks it closes are read back from there, tested and never touched
again. Everything a batch writes lies in folders named by its number, so a batch that runs
again after a failure replaces what it wrote before.

Requests must arrive in the order in which they were received, and those received at the
same moment together. All deliveries of a request carry the time at which it was first sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import FEATURES, utc_week_start
from riskloom.operators import clean, drift, requests
from riskloom.streaming.scoring import request_stream

OUTPUT_COLUMNS = ["week_start", "feature", "method", "current_rows", "statistic", "drifted"]
RESULT_SCHEMA = "week_start date, feature string, method string, current_rows bigint, statistic double, drifted boolean"


def weekly_requests(raw: DataFrame, cap: Column) -> DataFrame:
    """Deliveries with their week, validity and features, income capped."""
    validated = requests.validate_requests(requests.parse_requests(clean.collapse_copies(raw)))
    income = F.when(F.col("income").isNotNull(), F.least("income", cap)).alias("income")
    return validated.select(
        "request_id", "received_at", "valid", income, *[f for f in FEATURES if f != "income"],
        utc_week_start("sent_at").alias("week_start"),
    )


def closings(raw: DataFrame) -> list[tuple[dt.date, int]]:
    """What closes weeks in a batch: (last week closed, microsecond of arrival), by week; a row for each week of sending at most.

    A request closes all weeks that ended a day or more before it was sent.
    """
    last = F.date_sub(utc_week_start(F.col("sent_at") - F.expr("INTERVAL 1 DAY")), 7)
    seen = raw.where("sent_at is not null and received_at is not null").groupBy(last.alias("last"))
    rows = seen.agg(F.min(F.unix_micros("received_at")).alias("at")).orderBy(F.desc("last")).collect()
    found, earliest = [], None
    for row in rows:  # what closes a later week closes the earlier ones too
        earliest = row["at"] if earliest is None else min(earliest, row["at"])
        found.append((row["last"], earliest))
    return found[::-1]


def closed_requests(stored: DataFrame, after: dt.date | None, closed: list[tuple[dt.date, int]]) -> DataFrame:
    """Valid requests of the weeks that close now, each by its first delivery, as far as received by the week's closing.

    ``after`` is the last week that had closed before, ``closed`` comes from ``closings``.
    """
    week, until = F.col("week_start"), F.lit(None).cast("bigint")
    for last, at in reversed(closed):
        until = F.when(week <= F.lit(last), F.lit(at)).otherwise(until)
    new = stored.where(week <= F.lit(closed[-1][0]))
    if after is not None:
        new = new.where(week > F.lit(after))
    counted = new.where(F.unix_micros("received_at") <= until)
    first = F.min_by(F.struct("valid", *FEATURES), "received_at").alias("first")
    return counted.groupBy("week_start", "request_id").agg(first).select("week_start", "first.*").where("valid")


def start_weekly_drift(spark: SparkSession, source: str, baseline: DataFrame, cap: Column, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the weekly drift stream over the request files in ``source``.

    The folder ``out`` holds the table of requests, the last closed week and the results,
    which ``weekly_results`` reads.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        weekly_requests(batch, cap).write.mode("overwrite").partitionBy("week_start").parquet(f"{out}/requests/batch={batch_id}")
        state = "last date"
        after = None
        if batch_id:
            before = spark.read.schema(f"{state}, batch long").parquet(f"{out}/closed").where(F.col("batch") < batch_id)
            after = before.agg(F.max("last")).first()[0]
        closed = [(last, at) for last, at in closings(batch) if after is None or last > after]
        if closed:
            stored = spark.read.option("basePath", f"{out}/requests").parquet(f"{out}/requests").where(F.col("batch") <= batch_id)
            tests = drift.column_drift(baseline, closed_requests(stored, after, closed), ["week_start"])
            tests.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{out}/results/batch={batch_id}")
            after = closed[-1][0]
        spark.createDataFrame([(after,)], state).write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")

    writer = request_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(per_batch).start()


def run_weekly_drift(spark: SparkSession, source: str, baseline: DataFrame, cap: Column, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file present in ``source`` that the checkpoint has not seen, then stop."""
    query = start_weekly_drift(spark, source, baseline, cap, out, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def weekly_results(spark: SparkSession, out: str) -> DataFrame:
    """All weekly drift rows emitted so far; none while no week has closed."""
    spark.createDataFrame([], RESULT_SCHEMA).write.mode("ignore").parquet(f"{out}/results/batch=-1")
    return spark.read.schema(f"{RESULT_SCHEMA}, batch long").parquet(f"{out}/results").select(*OUTPUT_COLUMNS)
