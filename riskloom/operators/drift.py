"""Distribution drift between a baseline and current feature values.

Both sides are reduced to counts per (group, feature, distinct value) first;
every statistic is then computed from those counts and their running sums in
value order (``ordered.cumulative``), so no side is ever collected. A group is
one comparison window (a report, or a week). Against many groups the baseline is
summed up once, and each group looks its own values up in those sums.

Method ``auto`` picks, per feature, by baseline size n and the number d of
distinct values over both sides:

    d = 1                  constant        never drifted
    n > 1000, d > 5        wasserstein     W1 / max(stddev_pop(baseline), 0.001) >= 0.1
    n > 1000, d <= 5       jensen_shannon  distance (natural log) >= 0.1
    n <= 1000, d > 5       ks              sup |F_b - F_c| > 1.358 sqrt((n + m) / (n m))
    n <= 1000, d in 3..5   chi_square      homogeneity statistic > 5.991 / 7.815 / 9.488
    n <= 1000, d = 2       z               |two-proportion z| > 1.96

An empty side gives a NULL statistic and no drift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import FEATURES
from riskloom.operators.ordered import cumulative
from riskloom.sources.tables import materialize

LARGE_BASELINE = 1000
FEW_VALUES = 5
WASSERSTEIN_THRESHOLD = 0.1
JENSEN_SHANNON_THRESHOLD = 0.1
KS_COEFFICIENT = 1.358  # 5% two-sample KS critical value coefficient
Z_CRITICAL = 1.96
# 5% chi-square critical values for 2, 3 and 4 degrees of freedom (3, 4 and 5 distinct values).
CHI_SQUARE_CRITICAL = {3: 5.991, 4: 7.815, 5: 9.488}
STD_FLOOR = 0.001
DRIFT_SHARE = 0.5


def long_values(df: DataFrame, features: list[str] = FEATURES, keys: list[str] | None = None) -> DataFrame:
    """(keys..., feature, value) rows with NULL and NaN values dropped."""
    keys = list(keys or [])
    cols = [F.col(f).cast("double").alias(f) for f in features]
    long = df.select(*keys, *cols).unpivot(keys, features, "feature", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def baseline_counts(baseline: DataFrame, features: list[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """Baseline counts per (feature, value) and per-feature size and population stddev."""
    b_long = long_values(baseline, features)
    b_counts = b_long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("nb"))
    b_stats = b_long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("value").alias("std_b"))
    return b_counts, b_stats


def pool(b_counts: DataFrame, c_counts: DataFrame) -> DataFrame:
    """Counts of both sides per (feature, value)."""
    none = F.lit(0).cast("long")
    both = b_counts.withColumn("nc", none).unionByName(c_counts.select("feature", "value", F.col("nc").cast("long"), none.alias("nb")))
    return both.groupBy("feature", "value").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc"))


def current_counts(current: DataFrame, group: list[str], features: list[str] = FEATURES) -> DataFrame:
    """Counts per (group, feature, value)."""
    return long_values(current, features, group).groupBy(*group, "feature", "value").agg(F.count(F.lit(1)).alias("nc"))


def chi_square_critical(d: Column) -> Column:
    expr = F.lit(None).cast("double")
    for k, v in CHI_SQUARE_CRITICAL.items():
        expr = F.when(d == k, F.lit(v)).otherwise(expr)
    return expr


def drift_tests(pooled: DataFrame, b_stats: DataFrame, method: str = "auto") -> DataFrame:
    """One row per feature: method, baseline_rows, current_rows, statistic, drifted, plus the
    statistics of the other methods (see ``verdicts``)."""
    cum = cumulative(pooled, ["feature"], "value", ["nb", "nc"])
    totals = pooled.groupBy("feature").agg(
        F.sum("nb").alias("n"), F.sum("nc").alias("m"), F.count(F.lit(1)).alias("d"),
        F.min_by("nb", "value").alias("nb1"), F.min_by("nc", "value").alias("nc1"),
    )
    per = cum.join(F.broadcast(totals), "feature")  # one row per feature
    n, m = F.col("n"), F.col("m")
    gap = F.abs(F.try_divide("cum_nb", n) - F.try_divide("cum_nc", m))
    js_terms, chi_terms = value_terms()
    agg = per.groupBy("feature").agg(
        *[F.first(c).alias(c) for c in ("n", "m", "d", "nb1", "nc1")],
        F.coalesce(F.sum(F.when(F.col("next_value").isNotNull(), gap * (F.col("next_value") - F.col("value")))), F.lit(0.0)).alias("wasserstein_distance"),
        F.max(gap).alias("ks"),
        F.sum(js_terms).alias("divergence"),
        F.sum(chi_terms).alias("chi_square"),
    )
    return verdicts(agg.join(b_stats.select("feature", "std_b"), "feature", "left"), [], method)


def value_terms() -> tuple[Column, Column]:
    """What a value with counts ``nb`` of ``n`` and ``nc`` of ``m`` adds to twice the Jensen-Shannon divergence and to chi-square."""
    div, n, m = F.try_divide, F.col("n"), F.col("m")
    p, q = div("nb", n), div("nc", m)
    mid = (p + q) / 2
    kl = F.when(p > 0, p * F.log(div(p, mid))).otherwise(0.0) + F.when(q > 0, q * F.log(div(q, mid))).otherwise(0.0)
    share = div(F.col("nb") + F.col("nc"), n + m)
    e_b, e_c = n * share, m * share
    return kl, div((F.col("nb") - e_b) * (F.col("nb") - e_b), e_b) + div((F.col("nc") - e_c) * (F.col("nc") - e_c), e_c)


def baseline_sums(b_counts: DataFrame, values: DataFrame) -> DataFrame:
    """The baseline summed up to each (feature, value) of either side.

    ``upto`` is the number of baseline values up to ``value``, ``area`` the integral of that
    number over all smaller values, ``place`` the position among distinct values.
    """
    points = b_counts.unionByName(values.select("feature", "value", F.lit(0).cast("long").alias("nb")))
    points = points.groupBy("feature", "value").agg(F.sum("nb").alias("nb"))
    summed = cumulative(points, ["feature"], "value", ["nb"])
    step = F.coalesce(F.col("cum_nb") * (F.col("next_value") - F.col("value")), F.lit(0.0))
    steps = materialize(summed.select("feature", "value", "nb", F.col("cum_nb").alias("upto"), step.alias("step")), "baseline_sums")
    areas = cumulative(steps, ["feature"], "value", ["step"])
    return materialize(areas.select("feature", "value", "nb", "upto", (F.col("cum_step") - F.col("step")).alias("area")), "baseline_sums")


def value_at_rank(sums: DataFrame, ranks: DataFrame) -> DataFrame:
    """``feature, rank, cross, cross_area``: the baseline value that holds each rank (from 1), and the area before it."""
    held = sums.where("nb > 0").select("feature", F.col("upto").alias("rank"), F.lit(1).alias("held"))
    asked = ranks.select("feature", "rank", F.lit(0).alias("held"))
    order = held.unionByName(asked).groupBy("feature", "rank").agg(F.sum(F.col("held").cast("long")).alias("held"))
    counted = materialize(cumulative(order, ["feature"], "rank", ["held"]).select("feature", "rank", "held", "cum_held"), "baseline_ranks")
    places = counted.where("held > 0").select("feature", F.col("rank").alias("upto"), F.col("cum_held").alias("place"))
    values = sums.where("nb > 0").join(places, ["feature", "upto"]).select("feature", "place", F.col("value").alias("cross"), F.col("area").alias("cross_area"))
    wanted = counted.select("feature", "rank", (F.col("cum_held") - F.col("held") + 1).alias("place"))
    return wanted.join(values, ["feature", "place"]).drop("place")


def grouped_drift_tests(b_counts: DataFrame, b_stats: DataFrame, c_counts: DataFrame, group: list[str], method: str = "auto") -> DataFrame:
    """``drift_tests`` for many groups at once: one row per (group, feature) with current values.

    Between two neighbouring values of a group its distribution function stands still while the
    baseline's rises, and crosses it once at most. So the distance between both follows from the
    baseline's sums at the two values and at the crossing; what only the baseline holds is the rest of its total.
    """
    by = [*group, "feature"]
    c_counts = materialize(c_counts, "group_counts")
    sums = baseline_sums(b_counts, c_counts.select("feature", "value").distinct())
    sizes = c_counts.groupBy(*by).agg(F.sum("nc").alias("m"), F.min("value").alias("first"), F.min_by("nc", "value").alias("first_nc"))
    ends = sums.groupBy("feature").agg(
        F.sum("nb").alias("n"), F.count_if(F.col("nb") > 0).alias("d_b"), F.max("value").alias("last"),
        F.min(F.when(F.col("nb") > 0, F.struct("value", "nb"))).alias("least"))
    rows = cumulative(c_counts, by, "value", ["nc"]).join(F.broadcast(sizes), by).join(F.broadcast(ends), "feature")
    rows = rows.withColumn("next", F.coalesce("next_value", F.greatest("last", "value")))
    after = sums.select("feature", F.col("value").alias("next"), (F.col("upto") - F.col("nb")).alias("upto_next"), F.col("area").alias("area_next"))
    rows = rows.join(sums, ["feature", "value"]).join(after, ["feature", "next"])
    n, m = F.col("n"), F.col("m")
    # The rank at which the baseline reaches the group's share, in whole numbers.
    rank = F.expr("cast(cast(cum_nc as decimal(19)) * cast(n as decimal(18)) + m - 1 as decimal(38)) div cast(m as decimal(19))")
    crossing = (F.col("upto") < F.col("rank")) & (F.col("rank") <= F.col("upto_next"))
    rows = materialize(rows.withColumn("rank", rank), "group_sums")
    found = value_at_rank(sums, rows.where(crossing).select("feature", "rank").distinct())
    rows = rows.join(found, ["feature", "rank"], "left")

    div = F.try_divide
    here, then, share = div("upto", n), div("upto_next", n), F.col("cum_nc") / m
    def above(start: Column, end: Column, before: Column, upto: Column) -> Column:
        return div(upto - before, n) - share * (end - start)

    whole = above(F.col("value"), F.col("next"), F.col("area"), F.col("area_next"))
    split = (above(F.col("cross"), F.col("next"), F.col("cross_area"), F.col("area_next"))
             - above(F.col("value"), F.col("cross"), F.col("area"), F.col("cross_area")))
    opening = F.col("value") == F.col("first")
    distance = F.when(crossing, split).otherwise(F.abs(whole)) + F.when(opening, div("area", n)).otherwise(0.0)
    # The last value's stretch ends with the baseline, where both functions are 1.
    gap = F.greatest(F.abs(here - share), F.when(F.col("next_value").isNotNull(), F.abs(then - share)),
                     F.when(opening, div(F.col("upto") - F.col("nb"), n)))
    js_terms, chi_terms = value_terms()
    agg = rows.groupBy(*by).agg(
        *[F.first(c).alias(c) for c in ("n", "m", "d_b", "first", "first_nc", "least")],
        F.sum(distance).alias("wasserstein_distance"), F.max(gap).alias("ks"), F.sum(js_terms).alias("divergence"),
        F.sum(chi_terms).alias("chi_square"), F.sum("nb").alias("shared"), F.count_if(F.col("nb") == 0).alias("own"),
    )
    rest = n - F.col("shared")
    least, first = F.col("least.value"), F.col("first")
    agg = agg.withColumns({
        "d": F.col("d_b") + F.col("own"),
        "divergence": F.col("divergence") + F.coalesce(div(rest, n), F.lit(0.0)) * F.log(F.lit(2.0)),
        "chi_square": F.col("chi_square") + F.coalesce(div(rest * m, n), F.lit(0.0)),
        "nb1": F.when(least <= first, F.col("least.nb")).otherwise(0),
        "nc1": F.when(least < first, 0).otherwise(F.col("first_nc")),
    })
    return verdicts(agg.join(b_stats.select("feature", "std_b"), "feature", "left"), group, method)


def verdicts(agg: DataFrame, group: list[str], method: str) -> DataFrame:
    """The test result of each (group, feature) from its sums, with every method's statistic
    (wasserstein_distance, wasserstein, jensen_shannon, ks, ks_critical)."""
    div, n, m, d = F.try_divide, F.col("n"), F.col("m"), F.col("d")
    pool1 = div(F.col("nb1") + F.col("nc1"), n + m)
    spread = F.sqrt(pool1 * (1 - pool1) * (div(F.lit(1.0), n) + div(F.lit(1.0), m)))
    z = div(div(F.col("nb1"), n) - div(F.col("nc1"), m), spread)
    ks_critical = F.lit(KS_COEFFICIENT) * F.sqrt(div(n + m, n * m))
    wass = F.col("wasserstein_distance") / F.greatest(F.coalesce(F.col("std_b"), F.lit(0.0)), F.lit(STD_FLOOR))
    jensen_shannon = F.sqrt(F.greatest(F.col("divergence") / 2, F.lit(0.0)))
    large = n > LARGE_BASELINE
    auto = (
        F.when(d == 1, "constant")
        .when(large & (d > FEW_VALUES), "wasserstein")
        .when(large, "jensen_shannon")
        .when(d > FEW_VALUES, "ks")
        .when(d >= 3, "chi_square")
        .otherwise("z")
    )
    chosen = auto if method == "auto" else F.lit(method)
    empty = (n == 0) | (m == 0)
    statistic = (
        F.when(empty, F.lit(None).cast("double"))
        .when(chosen == "constant", F.lit(0.0))
        .when(chosen == "wasserstein", wass)
        .when(chosen == "jensen_shannon", jensen_shannon)
        .when(chosen == "ks", F.col("ks"))
        .when(chosen == "chi_square", F.col("chi_square"))
        .when(chosen == "z", z)
    )
    drifted = (
        F.when(empty | (chosen == "constant"), F.lit(False))
        .when(chosen == "wasserstein", statistic >= WASSERSTEIN_THRESHOLD)
        .when(chosen == "jensen_shannon", statistic >= JENSEN_SHANNON_THRESHOLD)
        .when(chosen == "ks", statistic > ks_critical)
        .when(chosen == "chi_square", statistic > chi_square_critical(d))
        .when(chosen == "z", F.abs(statistic) > Z_CRITICAL)
    )
    return agg.select(
        *group,
        "feature",
        chosen.alias("method"),
        n.cast("bigint").alias("baseline_rows"),
        m.cast("bigint").alias("current_rows"),
        statistic.alias("statistic"),
        F.coalesce(drifted, F.lit(False)).alias("drifted"),
        F.when(~empty, F.col("wasserstein_distance")).alias("wasserstein_distance"),
        F.when(~empty, wass).alias("wasserstein"),
        F.when(~empty, jensen_shannon).alias("jensen_shannon"),
        F.when(~empty, F.col("ks")).alias("ks"),
        F.when(~empty, ks_critical).alias("ks_critical"),
    )


def all_features(tests: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Make sure every feature has a row (a feature without any value on either side gets an empty test)."""
    spark = tests.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(tests, "feature", "left")
    return out.fillna({"baseline_rows": 0, "current_rows": 0, "drifted": False}).withColumn(
        "method", F.coalesce("method", F.lit("constant"))
    )


def column_drift(baseline: DataFrame, current: DataFrame, group: list[str] | None = None,
                 method: str = "auto", features: list[str] = FEATURES) -> DataFrame:
    """Per (group, feature) drift test between baseline and current values.

    ``current`` may carry ``group`` columns (e.g. a week): each group is compared with the whole baseline.
    """
    b_counts, b_stats = baseline_counts(baseline, features)
    c_counts = current_counts(current, list(group or []), features)
    if group:
        return grouped_drift_tests(b_counts, b_stats, c_counts, list(group), method)
    return all_features(drift_tests(pool(b_counts, c_counts), b_stats, method), features)


def dataset_drift(tests: DataFrame, group: list[str] | None = None, n_features: int = len(FEATURES),
                  share: float = DRIFT_SHARE) -> DataFrame:
    """Drifted feature count, drifted share and the dataset flag (share >= 0.5), per group.

    With no current rows at all the share is NULL and the flag false.
    """
    group = list(group or [])
    agg = tests.groupBy(*group).agg(
        F.count_if("drifted").alias("drifted_features"), F.max("current_rows").alias("_current")
    )
    s = F.when(F.col("_current") > 0, F.col("drifted_features") / F.lit(float(n_features)))
    return agg.select(
        *group,
        "drifted_features",
        s.alias("drift_share"),
        F.coalesce(s >= share, F.lit(False)).alias("dataset_drift"),
    )


def histogram(baseline: DataFrame, current: DataFrame, bins: int = 10, features: list[str] = FEATURES) -> DataFrame:
    """Counts per (feature, bin) of both sides over equal-width bins spanning the baseline.

    Bins 1..bins cover [lo, hi] (hi in the last bin); bin 0 holds values below lo and
    bin bins + 1 values above hi. When lo = hi every value equal to lo is in bin 1.
    """
    b_long = long_values(baseline, features).withColumn("side", F.lit("b"))
    c_long = long_values(current, features).withColumn("side", F.lit("c"))
    edges = b_long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    both = b_long.unionByName(c_long).join(F.broadcast(edges), "feature")
    v, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    w = (hi - lo) / F.lit(float(bins))
    guess = F.floor((v - lo) / w).cast("int") + 1
    inside = (
        F.when(v < lo + (guess - 1) * w, guess - 1)
        .when(v >= lo + guess * w, guess + 1)
        .otherwise(guess)
    )
    b = (
        F.when(v < lo, 0)
        .when(v > hi, bins + 1)
        .when(hi == lo, 1)
        .when(v == hi, bins)
        .otherwise(F.least(F.greatest(inside, F.lit(1)), F.lit(bins)))
    )
    return both.withColumn("bin", b.cast("int")).groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == "b").alias("baseline_count"),
        F.count_if(F.col("side") == "c").alias("current_count"),
    )
