"""Exact BPE encoding and decoding of whole texts with a vocabulary that marks word ends."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import text_encoder, token_strings, tokenizer_path
from riskloom.llm.tables import documents, keyed_text


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids``: token ids of each text as little-endian unsigned 32-bit integers.

    A missing or empty text has no tokens. Repeated rows each give a row.
    """

    def run(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return keyed_text(docs).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded``: the vocabulary's strings of the tokens with a space between."""

    def run(batches):
        strings = token_strings(tokenizer)
        for batch in batches:
            texts = [strings.decode(ids) for ids in batch.column("ids").to_pylist()]
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded``: what ``encode`` and ``decode`` give one after the other.

    Both happen in one pass of one Python worker per task, which holds one encoder.
    """

    def run(batches):
        encoder, strings = text_encoder(tokenizer), token_strings(tokenizer)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            texts = pa.array(map(strings.decode, ids), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), texts], ["doc_id", "ids", "decoded"]
            )

    return keyed_text(docs).mapInArrow(run, "doc_id long, ids binary, decoded string")


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded text."""
    return round_trip(documents(spark, root), tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
