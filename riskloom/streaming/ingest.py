"""Incremental ingestion: append newly arrived request files to a bronze table exactly once.

A file stream over the landing folder with a checkpoint remembers which files
were ingested; the file sink commits each batch atomically through its metadata
log, so a rerun with no new files, or a restart after a stop, neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import RAW_SCHEMAS


def ingest_new_files(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Append every not-yet-ingested request file under ``landing`` to the bronze folder, then stop."""
    reader = spark.readStream.schema(RAW_SCHEMAS["credit_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(landing)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bronze_requests(spark: SparkSession, bronze: str) -> DataFrame:
    """The bronze request table (only files committed by the sink are read)."""
    return spark.read.parquet(bronze)
