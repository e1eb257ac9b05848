"""Isotonic calibration: the non-decreasing function of a score that is closest to observed 0/1 outcomes.

Neighbouring scores whose observed rates fall are pooled until the rates rise. That is done
first within ranges of scores, in parallel, and then over the pools of all ranges, which
gives the same pools as one pass. Pools of n outcomes have rising rates that are fractions
of whole numbers, so there are only about n^(2/3) of them however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Pool = tuple[float, float, int, int]  # lowest and highest score, positives, rows


def pooled(pools: Iterable[Pool]) -> list[Pool]:
    """Merge neighbouring pools, ordered by score, until the share of positives rises from each to the next."""
    kept: list[Pool] = []
    for low, high, positives, rows in pools:
        while kept and kept[-1][2] * rows >= positives * kept[-1][3]:
            low, _, more, others = kept.pop()
            positives, rows = positives + more, rows + others
        kept.append((low, high, positives, rows))
    return kept


def isotonic_pools(df: DataFrame, score: str, label: str) -> list[Pool]:
    """The pools of all scored rows, by rising score."""
    counts = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).alias("low")).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count(F.lit(1)).alias("rows"))

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["low"], batch["low"], batch["positives"].tolist(), batch["rows"].tolist(), strict=True))
        yield pd.DataFrame(pooled(rows), columns=["low", "high", "positives", "rows"])

    ranges = counts.repartitionByRange("low").sortWithinPartitions("low")
    found = ranges.mapInPandas(within, "low double, high double, positives long, rows long").toPandas().sort_values("low")
    return pooled(found.itertuples(index=False, name=None))


def calibrate(df: DataFrame, score: str, label: str, out: str = "calibrated_probability") -> DataFrame:
    """Add the share of positives in each row's pool, learnt from the same rows; NULL without a score."""
    pools = isotonic_pools(df, score, label)
    lows, rates = np.array([p[0] for p in pools]), np.array([p[2] / p[3] for p in pools])
    shared = df.sparkSession.sparkContext.broadcast((lows, rates))

    @F.pandas_udf("double")
    def rate(scores: pd.Series) -> pd.Series:
        lows, rates = shared.value
        place = np.searchsorted(lows, scores.to_numpy(dtype=float), side="right") - 1
        return pd.Series(rates[np.maximum(place, 0)] if len(rates) else np.nan, index=scores.index).where(scores.notna(), None)

    return df.withColumn(out, rate(score))
