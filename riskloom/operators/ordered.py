"""Distributed running sums, exact quantiles and rank-based metrics.

AUC, KS, Wasserstein distance and exact quantiles all need cumulative sums in
value order. A bare ``Window.orderBy`` funnels every row through one task, and
partitioning by a group (a feature, a class) gives one task per group. Here each
group is first cut into value ranges at approximate quantile boundaries; the
running sum is taken inside each range in parallel, and the totals of earlier
ranges (a table of groups x ranges rows, broadcast) are added back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fewest value ranges per group (a power of two).
RANGES = 256


def range_count(partitions: int) -> int:
    """Value ranges per group: a power of two that keeps all shuffle partitions busy.

    The broadcast offset table holds groups x ranges rows; each row finds its range by binary search.
    """
    return max(RANGES, 1 << (partitions - 1).bit_length())


def assign_range(df: DataFrame, order: str, bounds: str, ranges: int) -> DataFrame:
    """Add ``_range`` = number of entries of the sorted array ``bounds`` below ``order``.

    An unrolled binary search of log2(ranges) steps of plain column arithmetic,
    so it stays inside generated code.
    """
    df = df.withColumn("_range", F.lit(0))
    step = ranges // 2
    while step >= 1:
        cand = F.col("_range") + F.lit(step)
        df = df.withColumn(
            "_range", F.when(F.element_at(F.col(bounds), cand) < F.col(order), cand).otherwise(F.col("_range"))
        )
        step //= 2
    return df


def cumulative(
    df: DataFrame,
    by: list[str],
    order: str,
    sums: list[str],
    ranges: int | None = None,
) -> DataFrame:
    """Add inclusive running sums ``cum_<s>`` and ``next_<order>`` within each group.

    ``df`` must hold one row per (``by``, ``order``) value, e.g. counts per distinct
    value. ``next_<order>`` is the next larger value of the group, NULL for the last.
    """
    ranges = ranges or range_count(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / ranges for i in range(1, ranges)]
    sketch = F.percentile_approx(F.col(order), probs, 10 * ranges).alias("_bounds")
    bounds = df.groupBy(*by).agg(sketch) if by else df.agg(sketch)
    keyed = df.join(F.broadcast(bounds), by) if by else df.withColumn("_bounds", bounds.scalar())
    keyed = assign_range(keyed, order, "_bounds", ranges).drop("_bounds")

    inner = Window.partitionBy(*by, "_range").orderBy(order)
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.select(
        "*",
        *[F.sum(s).over(running).alias(f"_in_{s}") for s in sums],
        F.lead(order).over(inner).alias("_next_in"),
    )

    per_range = keyed.groupBy(*by, "_range").agg(
        *[F.sum(s).alias(f"_tot_{s}") for s in sums], F.min(order).alias("_first")
    )
    outer = Window.partitionBy(*by).orderBy("_range")
    before = outer.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *by,
        "_range",
        *[F.coalesce(F.sum(f"_tot_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
        F.lead("_first").over(outer).alias("_next_range"),
    )
    out = local.join(F.broadcast(offsets), [*by, "_range"])
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{s}") + F.col(f"_in_{s}")).alias(f"cum_{s}") for s in sums],
        F.coalesce(F.col("_next_in"), F.col("_next_range")).alias(f"next_{order}"),
    )


def _order_statistics(df: DataFrame, value: str, qs: list[float], by: list[str], nearest: bool) -> DataFrame:
    by = list(by or [])
    v = F.col(value)
    counts = (
        df.where(v.isNotNull() & ~F.isnan(v.cast("double")))
        .groupBy(*by, v.cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cum = cumulative(counts, by, "_v", ["_n"])
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"))
    wanted = totals.select("*", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    if nearest:
        pos = F.least(F.greatest(F.floor(F.col("q") * F.col("_total") + 0.5), F.lit(1)), F.col("_total")) - 1
        wanted = wanted.withColumn("_h", pos.cast("double"))
    else:
        wanted = wanted.withColumn("_h", F.col("q") * (F.col("_total") - 1))
    wanted = wanted.withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h"))
    wanted = wanted.select(*[F.col(c).alias(f"_w_{c}") for c in by], "q", "_h", "_lo", "_hi", "_total")
    start = F.col("cum__n") - F.col("_n")
    hit_lo = (start <= F.col("_lo")) & (F.col("_lo") < F.col("cum__n"))
    hit_hi = (start <= F.col("_hi")) & (F.col("_hi") < F.col("cum__n"))
    cond = [F.col(c) == F.col(f"_w_{c}") for c in by]
    match = hit_lo | hit_hi
    for c in cond:
        match = match & c
    joined = cum.join(F.broadcast(wanted), match)
    picked = joined.groupBy(*by, "q", "_h", "_lo", "_total").agg(
        F.max(F.when(hit_lo, F.col("_v"))).alias("_x_lo"),
        F.max(F.when(hit_hi, F.col("_v"))).alias("_x_hi"),
    )
    return picked.select(
        *by,
        "q",
        (F.col("_x_lo") + (F.col("_h") - F.col("_lo")) * (F.col("_x_hi") - F.col("_x_lo"))).alias("value"),
        F.col("_total").alias("n_values"),
    )


def exact_quantiles(df: DataFrame, value: str, qs: list[float], by: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles: for h = q (n - 1), x[floor h] + (h - floor h)(x[ceil h] - x[floor h]).

    NULL and NaN values are skipped; repeats count. Returns (``by``..., q, value,
    n_values) with one row per group and requested q. Nothing is gathered into
    one task: counts per distinct value are summed in value ranges as in ``cumulative``.
    """
    return _order_statistics(df, value, qs, by or [], nearest=False)


def nearest_rank_quantiles(df: DataFrame, value: str, qs: list[float], by: list[str] | None = None) -> DataFrame:
    """The value at 1-based position round(q n) (clamped to 1..n): a data value whose rank is
    as close to q n as any, so it meets every rank-error bound that can be met.

    Same layout as ``exact_quantiles``.
    """
    return _order_statistics(df, value, qs, by or [], nearest=True)


def binary_separation(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """AUC (ties count half) and KS x 100 of ``score`` against a 0/1 ``label``, per group.

    Returns (``by``..., positives, negatives, auc, ks); auc and ks are NULL when a
    class is absent. The AUC numerator is an exact integer, so the result does not
    depend on summation order: AUC = sum(pos * (2 cum_neg - neg)) / (2 P N).
    """
    by = list(by or [])
    s = F.col(score).cast("double")
    counts = (
        df.where(s.isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, s.alias("_s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) == 0).alias("_neg"),
        )
    )
    cum = cumulative(counts, by, "_s", ["_pos", "_neg"])
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    if by:
        per = cum.join(F.broadcast(totals), by)
    else:
        per = cum.select("*", totals.select("positives").scalar().alias("positives"),
                         totals.select("negatives").scalar().alias("negatives"))
    gap = F.abs(F.col("cum__pos") / F.col("positives") - F.col("cum__neg") / F.col("negatives"))
    agg = per.groupBy(*by).agg(
        F.first("positives").alias("positives"),
        F.first("negatives").alias("negatives"),
        F.sum(F.col("_pos").cast("decimal(18,0)") * (F.col("cum__neg") * 2 - F.col("_neg")).cast("decimal(19,0)")).alias("_num"),
        F.max(F.when((F.col("positives") > 0) & (F.col("negatives") > 0), gap)).alias("_gap"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        *by,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when(both, F.col("_num").cast("double") / (F.col("positives").cast("double") * F.col("negatives") * 2.0)).alias("auc"),
        F.when(both, F.col("_gap") * 100.0).alias("ks"),
    )
