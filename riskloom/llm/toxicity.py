"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary labelled texts.
A text is cut into windows of a few words, and each window is compressed with either
dictionary: how many bytes the toxic one saves says how close the window is to toxic
text. The share of windows above each of several thresholds gives the score, with weights
calibrated on texts that the dictionaries used there were not trained on.

Both dictionaries share the words common to all texts, so that only what sets the two
kinds of text apart makes a difference: words that stand in many more places of one kind.
A place is the word before, so copies of one text count once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import islice
from math import exp

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import documents, whole_text
from riskloom.sources.tables import materialize

# About so many labelled documents of each kind are used to fit dictionaries and weights.
FIT_DOCUMENTS = 4000
# Words that return to the driver, those in most places first, and bytes of the shared part of the dictionaries.
FIT_WORDS = 30_000
SHARED_BYTES = 1 << 16
# A word is typical of toxic texts if it stands in so many places there, and so many times as often as elsewhere.
LEAST_PLACES = 5
TIMES_AS_OFTEN = 8
WINDOW_WORDS = 20
LEVEL = 12
# Bytes saved by the toxic dictionary from which on a window counts; the weight of each threshold is calibrated.
THRESHOLDS = (1, 2, 3, 5, 8)


@dataclass
class Model:
    """Contents of the ordinary and the toxic dictionary, and the weights of a text's measures."""

    dictionaries: tuple[bytes, bytes]
    weights: list[float] = field(default_factory=lambda: [0.0] * (len(THRESHOLDS) + 2))
    intercept: float = 0.0

    def score(self, measures: list[float]) -> float:
        """Probability that a text with these measures is toxic."""
        odds = self.intercept + sum(w * m for w, m in zip(self.weights, measures, strict=True))
        return 1 / (1 + exp(-max(-500.0, min(500.0, odds))))


class Distance:
    """Bytes that the toxic dictionary saves against the ordinary one, window by window."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.compress = []
        for content in dictionaries:
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(level=LEVEL)
            frame = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self.compress.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, **frame).compress)

    def measures(self, text: str) -> list[float]:
        """Share of windows above each threshold, mean saving, and mean saving times the root of the windows' number."""
        words = text.lower().split()
        windows = [f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode() for i in range(0, len(words), WINDOW_WORDS)]
        if not windows:
            return [0.0] * (len(THRESHOLDS) + 2)
        ordinary, toxic = self.compress
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows])
        mean = float(saved.mean())
        return [*(float((saved >= least).mean()) for least in THRESHOLDS), mean, mean * len(windows) ** 0.5]


def dictionaries(places: list[tuple[str, int, int]]) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary from words and their places in ordinary and toxic texts."""
    ordinary_sum, toxic_sum = (sum(p[i] for p in places) + 1 for i in (1, 2))
    typical = {w for w, o, t in places if t >= LEAST_PLACES and t / toxic_sum > TIMES_AS_OFTEN * (o + 1) / ordinary_sum}
    common = (w for w, o, _ in sorted(places, key=lambda p: (-p[1], p[0])) if o and w not in typical)

    def take(words, size: int) -> bytes:
        taken, held = [], 0
        for word in words:
            taken.append(word)
            held += len(word.encode()) + 1
            if held >= size:
                break
        return " ".join(reversed(taken)).encode()

    shared = take(common, SHARED_BYTES)
    toxic = take(sorted(typical), SHARED_BYTES)
    return take(common, len(toxic)) + b" " + shared + b" ", toxic + b" " + shared + b" "


def word_places(sample: DataFrame) -> DataFrame:
    """``word, half, toxic, places``: in how many places a word stands in each half of the sample's texts of either kind."""

    def pairs(batches):
        for batch in batches:
            rows = set()
            for half, toxic, text in zip(*(batch.column(c).to_pylist() for c in ("half", "toxic", "text")), strict=True):
                words = text.lower().split()
                rows.update((half, toxic, before, word) for before, word in zip(words, islice(words, 1, None), strict=False))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["half", "toxic", "before", "word"])

    found = sample.mapInArrow(pairs, "half long, toxic long, before string, word string").distinct()
    return found.groupBy("word", "half", "toxic").agg(F.count(F.lit(1)).alias("places"))


def measured(texts: DataFrame, contents: list[tuple[bytes, bytes]]) -> DataFrame:
    """``texts`` with the ``measures`` of each, by the dictionaries that its column ``half`` numbers."""

    def run(batches):
        distances = [Distance(c) for c in contents]
        for batch in batches:
            rows = zip(batch.column("half").to_pylist(), batch.column("text").to_pylist(), strict=True)
            found = [distances[half].measures(text) for half, text in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), batch.column("weight"), pa.array(found, pa.list_(pa.float64()))],
                ["toxic", "weight", "measures"],
            )

    return texts.select("half", "toxic", "weight", "text").mapInArrow(run, "toxic long, weight double, measures array<double>")


def fit(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Model:
    """A model from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    About ``fit_documents`` of each kind are used, chosen by a hash of their id. With labels
    of one kind only, or none, every text scores alike.
    """
    marks = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    marks = marks.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("long").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return Model((b" ", b" "), intercept=0.0 if not sizes else 9.0 if 1 in sizes else -9.0)
    share = F.when(F.col("toxic") == 1, fit_documents / sizes[1]).otherwise(fit_documents / sizes[0])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = marks.where(place < share * 1_000_000).select(
        "doc_id", "toxic", (place % 2).alias("half"), F.greatest(F.lit(1.0), 1 / share).alias("weight"))
    # The chosen labels are about 2 x fit_documents rows, whatever the size of the corpus.
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = materialize(sample, "toxicity-sample")

    halves = [F.sum(F.when((F.col("half") == h) & (F.col("toxic") == t), F.col("places")).otherwise(0)) for h in (0, 1) for t in (0, 1)]
    columns = ["o0", "t0", "o1", "t1"]
    counted = word_places(sample).groupBy("word").agg(*(s.alias(c) for s, c in zip(halves, columns, strict=True)))
    total = sum((F.col(c) for c in columns[1:]), F.col(columns[0]))
    words = [tuple(r) for r in counted.orderBy(total.desc(), "word").limit(FIT_WORDS).collect()]
    # Texts of one half are measured by the dictionaries of the other.
    crossed = [dictionaries([(w, o1, t1) for w, _, _, o1, t1 in words]), dictionaries([(w, o0, t0) for w, o0, t0, _, _ in words])]
    rows = materialize(measured(sample, crossed), "toxicity-measures")
    calibrated = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=1e-4, maxIter=50).fit(
        rows.withColumn("features", array_to_vector("measures")))
    both = dictionaries([(w, o0 + o1, t0 + t1) for w, o0, t0, o1, t1 in words])
    return Model(both, calibrated.coefficients.toArray().tolist(), float(calibrated.intercept))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` columns in a struct ``document``, with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    The whole text counts. A missing or empty text has no toxic window and gets the score of
    such texts. Repeated rows each give a row.
    """
    kind = docs.select(F.struct(*docs.columns)).schema[0].dataType.simpleString()

    def run(batches):
        distance = Distance(model.dictionaries)
        for batch in batches:
            scores = [model.score(distance.measures(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(scores, pa.float64())], ["document", "score"])

    rows = docs.select(F.struct(*docs.columns).alias("document"), whole_text().alias("text"))
    return rows.mapInArrow(run, f"document {kind}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out() -> Column:
    """A fifth of the documents, by their id, is kept from fitting."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, by a model fitted on labels that are not held out."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    model = fit(docs, labels.where(~held_out()))
    scored = score(docs.select("doc_id", "text"), model).select("document.doc_id", "score", "predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
