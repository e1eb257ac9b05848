"""The stages from documents to training sequences, on the sample tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm.tables import documents
from riskloom.sources.tables import materialize


def test_stages_keep_columns_and_distinct_clean_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = documents(spark, root)
    columns, distinct = docs.columns, docs.where(F.col("text").rlike(r"\p{L}")).select("text").distinct().count()
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, root), name)
        if name != "packing":
            assert docs.columns == columns
        if name == "exact_dedup":
            assert docs.count() == docs.select("text").distinct().count() == distinct
        if name == "secrets":
            assert docs.where("text rlike '[0-9a-f]{16}'").count() == 0
            kept = docs.count()
    assert docs.select("doc_id").distinct().count() == kept
