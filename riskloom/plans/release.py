"""Releasing models: only one that passes the quality gate goes into service; any other ends its release with an error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.ordered import binary_separation
from riskloom.plans import training
from riskloom.plans.evaluation import MIN_AUC

RUN_SCHEMA = "release int, model string, auc double, ks double, passed boolean, in_service string"


class ReleaseRejected(Exception):
    """A model below the threshold, or one that can't be measured."""


def releases(spark: SparkSession, folder: str) -> DataFrame:
    """Every release recorded in ``folder``, failed ones included: ``release, model, auc, ks, passed, in_service``."""
    spark.createDataFrame([], RUN_SCHEMA).write.mode("append").parquet(folder)
    return spark.read.schema(RUN_SCHEMA).parquet(folder)


def in_service(spark: SparkSession, folder: str) -> str | None:
    """The model that serves after the latest release; None if none has passed."""
    return releases(spark, folder).agg(F.max_by("in_service", "release")).first()[0]


def release(scored: DataFrame, model: str, folder: str, export: Callable[[], None] | None = None, min_auc: float = MIN_AUC) -> None:
    """Measure ``model`` on the holdout rows ``scored`` (``score, target``), record the release, and put it into service if it passes.

    ``export`` runs only after the gate, and before the model serves. A model whose AUC is below
    ``min_auc``, or missing for lack of a class, raises ``ReleaseRejected`` and leaves the one in service as it is.
    """
    spark = scored.sparkSession
    measured = binary_separation(scored, "score", "target").select("auc", "ks").first()
    auc, ks = measured or (None, None)
    last = releases(spark, folder).agg(F.coalesce(F.max("release"), F.lit(0)), F.max_by("in_service", "release")).first()
    passed = auc is not None and auc >= min_auc
    if passed and export:
        export()
    entry = (last[0] + 1, model, auc, ks, passed, model if passed else last[1])
    spark.createDataFrame([entry], RUN_SCHEMA).write.mode("append").parquet(folder)
    if not passed:
        raise ReleaseRejected(f"{model} stays out of service: its AUC of {auc} does not reach {min_auc}")


def release_classifier(spark: SparkSession, root: str, folder: str, min_auc: float = MIN_AUC) -> None:
    """Train on the tables at ``root`` and release the classifier; only a passing one is accepted for scoring."""
    trained = training.train_model(spark, root)
    scored = training.holdout_scores(spark, root, trained).withColumn("score", F.col("probability_of_default"))
    release(scored, trained.meta["model_id"], folder, lambda: training.accept_model(spark, trained), min_auc)
