"""Grouped statistics: shares, rates, histograms, quantiles, box statistics, correlations.

Everything is an aggregate Spark can split into partial and final steps; global figures
that parameterise a later step (edges, medians) are single-row aggregates read once.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.scalar import bin_by_edges, col_of, linspace


def scalar_aggregates(df: DataFrame, **aggs: Column) -> dict:
    """Evaluate a few whole-table aggregates (one small result row) and return them."""
    row = df.agg(*[a.alias(k) for k, a in aggs.items()]).first()
    return row.asDict() if row is not None else {k: None for k in aggs}


def shares_within(df: DataFrame, count_col: str, within: list[str], out: str = "share") -> DataFrame:
    """Each row's count divided by the total of its ``within`` group (window over the small result)."""
    w = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    return df.withColumn(out, F.col(count_col) / F.sum(count_col).over(w))


def value_counts(df: DataFrame, by: list[str], name: str = "count") -> DataFrame:
    """Rows per value combination; null values are kept as their own group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def equal_width_edges(df: DataFrame, col: str, bins: int) -> list[float]:
    """bins + 1 edges from the column's minimum to maximum (a single value gives one wide bin)."""
    mm = scalar_aggregates(df, lo=F.min(col), hi=F.max(col))
    lo, hi = mm["lo"], mm["hi"]
    if lo is None:
        return linspace(0.0, 1.0, bins)
    lo, hi = float(lo), float(hi)
    if lo == hi:
        return [lo] * (bins + 1)
    return linspace(lo, hi, bins)


def histogram(df: DataFrame, col: str, edges: list[float], by: list[str] | None = None,
              keep_empty: bool = True, rows: str | None = None) -> DataFrame:
    """Counts per bin (left-closed, last bin closed); values outside the edges are dropped.

    With ``keep_empty`` every (group, bin) appears, zero counts included.  Identical edges
    (a constant column) put every value in bin 1.  ``rows`` names a column that says how many
    rows a row of ``df`` stands for.
    """
    by = by or []
    nbins = len(edges) - 1
    if edges[0] == edges[-1]:
        binned = df.withColumn("bin", F.when(F.col(col) == edges[0], F.lit(1)))
    else:
        binned = df.withColumn("bin", bin_by_edges(col, edges))
    counts = binned.filter(F.col("bin").isNotNull()).groupBy(*by, "bin").agg(
        (F.sum(rows) if rows else F.count(F.lit(1))).alias("count"))
    if not keep_empty:
        return counts
    bins_array = F.array(*[F.struct(F.lit(i + 1).alias("bin"), F.lit(float(edges[i])).alias("lo"),
                                    F.lit(float(edges[i + 1])).alias("hi")) for i in range(nbins)])
    if by:
        grid = df.select(*by).distinct().select(*by, F.explode(bins_array).alias("_b"))
    else:
        grid = df.sparkSession.range(1).select(F.explode(bins_array).alias("_b"))
    grid = grid.select(*by, "_b.*")
    return (grid.join(counts, [*by, "bin"], "left")
                .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))


def exact_quantiles(df: DataFrame, by: list[str], col: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, linearly interpolated between order statistics.

    No group's values are gathered in one place: non-null values get their 1-based
    position within the group from a distributed running count (range partitioning plus
    per-partition offsets), a small table names the two positions each quantile needs
    (``h = (n - 1) p + 1``, its floor and ceiling), and only those rows are joined and
    combined.  Returns one row per group with a column per entry of ``probs``.
    """
    from reviewlens.operators.ranking import running_sum
    key = list(by) if by else ["_all"]
    vals = df.select(*by, F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    if not by:
        vals = vals.withColumn("_all", F.lit(0))
    vals = vals.withColumn("_one", F.lit(1)).withColumn("_tie", F.monotonically_increasing_id())
    ranked = running_sum(vals, key, [F.asc("_x"), F.asc("_tie")], "_one", "_pos")
    sizes = vals.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    targets = sizes.select(*key, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_q"), (F.lit(p) * (F.col("_n") - 1) + 1).alias("_h"))
        for name, p in probs.items()])).alias("t")).select(*key, "t._q", "t._h")
    targets = targets.select(*key, "_q", "_h", F.explode(F.array_distinct(F.array(
        F.floor("_h").cast("bigint"), F.ceil("_h").cast("bigint")))).alias("_pos"))
    # The target table has two rows per group and quantile: small, broadcast.
    picked = ranked.join(F.broadcast(targets), [*key, "_pos"])
    lo = F.min(F.struct(F.col("_pos"), F.col("_x")))["_x"]
    hi = F.max(F.struct(F.col("_pos"), F.col("_x")))["_x"]
    frac = F.first("_h") - F.floor(F.first("_h"))
    q = picked.groupBy(*key, "_q").agg((lo + (hi - lo) * frac).alias("_v"))
    wide = q.groupBy(*key).pivot("_q", list(probs)).agg(F.first("_v"))
    return wide.drop("_all") if not by else wide


def describe(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max and share of zeros per group."""
    c = F.col(col)
    basic = df.groupBy(*by).agg(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"), F.max(c).alias("max"), F.avg((c == 0).cast("double")).alias("zero_share"))
    quart = exact_quantiles(df, by, col, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    # One row per group on both sides.
    return basic.join(quart, by, "left").select(
        *by, "count", "mean", "std", "min", "q25", "q50", "q75", "max", "zero_share")


def box_stats(df: DataFrame, by: list[str], col: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within ``whisker`` IQRs, outlier count."""
    if not by:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    quart = exact_quantiles(df, by, col, {"q1": 0.25, "q2": 0.5, "q3": 0.75})
    quart = (quart.withColumn("_lo", F.col("q1") - whisker * (F.col("q3") - F.col("q1")))
                  .withColumn("_hi", F.col("q3") + whisker * (F.col("q3") - F.col("q1"))))
    # One row per group: the quartile table is as small as the number of groups.
    joined = df.join(F.broadcast(quart), by, "inner")
    c = F.col(col)
    inside = (c >= F.col("_lo")) & (c <= F.col("_hi"))
    return joined.groupBy(*by, "q1", "q2", "q3").agg(
        F.min(F.when(inside, c)).alias("low_whisker"),
        F.max(F.when(inside, c)).alias("high_whisker"),
        F.count_if(~inside & c.isNotNull()).cast("bigint").alias("outliers"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (x, y) after dropping rows with any null.

    One aggregate computes all pairwise population covariances and deviations; r is null
    for a constant column or fewer than two rows.
    """
    clean = df.select(*cols).dropna()
    aggs = [F.count(F.lit(1)).alias("_n")]
    for x in cols:
        aggs.append(F.stddev_pop(x).alias(f"_sd_{x}"))
        # A constant column is recognised exactly (its computed deviation may not be 0).
        aggs.append((F.min(x) == F.max(x)).alias(f"_const_{x}"))
    for x, y in product(cols, cols):
        aggs.append(F.covar_pop(x, y).alias(f"_cov_{x}__{y}"))
    row = clean.agg(*aggs)
    entries = []
    for x, y in product(cols, cols):
        den = F.col(f"_sd_{x}") * F.col(f"_sd_{y}")
        usable = (F.col("_n") >= 2) & ~F.col(f"_const_{x}") & ~F.col(f"_const_{y}") & (den > 0)
        r = F.when(usable, F.col(f"_cov_{x}__{y}") / den)
        # Clamp rounding overshoot; least/greatest skip nulls, so keep a null coefficient null.
        r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("coefficient")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
