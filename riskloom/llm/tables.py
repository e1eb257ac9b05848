"""Input tables of the corpus operators and the shape they share: one key column and one text column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def keyed_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with a missing text read as empty; other columns are not scanned."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))


def whole_text() -> Column:
    """The text column; a missing text is an empty one."""
    return F.coalesce(F.col("text"), F.lit(""))
