"""Evaluation jobs: split, AUC, KS and the quality gate over gold applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import heuristic_risk
from riskloom.operators.ordered import binary_separation
from riskloom.operators.sampling import stratified_split as split_rows
from riskloom.plans.features import build_gold
from riskloom.sources.tables import append_table, materialize

MIN_AUC = 0.72
GATE_RUNS_TABLE = "quality_gate_runs"


def scored_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows with the unrounded interim score ``s``."""
    gold = build_gold(spark, root)
    return gold.withColumn("s", heuristic_risk("current_bureau_score", "total_late_payments"))


def _global(sep: DataFrame) -> DataFrame:
    """A one-row separation result with zero class counts when there are no rows at all."""
    return sep.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        "auc",
        "ks",
    )


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the interim score against the default label over all gold applicants (ties half)."""
    return _global(binary_separation(scored_gold(spark, root), "s", "target")).select(
        "positives", "negatives", "auc"
    )


def ks_statistic(spark: SparkSession, root: str) -> DataFrame:
    """KS separation (x100) of the interim score between defaulters and non-defaulters."""
    return _global(binary_separation(scored_gold(spark, root), "s", "target")).select("ks")


def stratified_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of gold applicants that keeps each class's share exactly."""
    gold = build_gold(spark, root).select("client_id", "target")
    return split_rows(gold, "client_id", "target", test, seed).select("client_id", "target", "split")


def gate(metrics: DataFrame, min_auc: float = MIN_AUC, min_ks: float | None = None) -> DataFrame:
    """Add ``passed`` = auc >= min_auc (and ks >= min_ks when given); a NULL auc fails."""
    ok = F.col("auc") >= F.lit(min_auc)
    if min_ks is not None:
        ok = ok & (F.col("ks") >= F.lit(min_ks))
    return metrics.withColumn("passed", F.coalesce(ok, F.lit(False)))


def quality_gate(spark: SparkSession, root: str, min_auc: float = MIN_AUC, min_ks: float | None = None) -> DataFrame:
    """AUC and KS of the interim score on the holdout, and whether it passes the gate.

    Every run, passing or not, is appended to the gate runs table; callers export
    only when ``passed`` is true.
    """
    gold = scored_gold(spark, root)
    holdout = split_rows(gold, "client_id", "target").where(F.col("split") == "test")
    metrics = _global(binary_separation(holdout, "s", "target")).select("auc", "ks")
    verdict = materialize(gate(metrics, min_auc, min_ks), "quality_gate")
    append_table(verdict.withColumn("recorded_at", F.current_timestamp()), GATE_RUNS_TABLE)
    return verdict
