"""Reports over the review study: cohort summaries, distributions, bootstrap intervals.

Cohorts are rows of the filtered, flagged review table: ``incentivized``, ``other``,
``whole`` (both), and within Electronics ``electronics_incentivized`` and
``electronics_other``.  A row belongs to two or three cohorts, so cohort membership is an
explode of at most three narrow rows; every metric then comes from one grouping-sets
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.scalar import bin_by_edges, linspace
from reviewlens.operators import bootstrap as B
from reviewlens.operators import stats as ST
from reviewlens.sources.stages import ensure_checkpoint_dir, saved

ELECTRONICS = "Electronics"
COHORTS = ["incentivized", "other", "whole", "electronics_incentivized", "electronics_other"]
PAIRED_COHORT = {"incentivized": "other", "other": "incentivized",
                 "electronics_incentivized": "electronics_other",
                 "electronics_other": "electronics_incentivized"}

# Edges of the compound-score histogram: ten bins of width 0.2 from -1 to 1.
COMPOUND_EDGES = [-1.0, -0.8, -0.6, -0.4, -0.2, 0.0, 0.2, 0.4, 0.6, 0.8, 1.0]

# The report metrics per grouping: (metric name, measure column or None for a row count).
METRICS = {
    "": [("avg_overall", "overall"), ("avg_compound", "compound_score"), ("avg_length", "word_count")],
    "overall": [("avg_compound_by_overall", "compound_score"), ("avg_length_by_overall", "word_count"),
                ("num_reviews_by_overall", None)],
    "price_tier": [("avg_length_by_price_tier", "word_count"), ("avg_overall_by_price_tier", "overall"),
                   ("num_reviews_by_price_tier", None)],
    "main_category": [("avg_compound_by_category", "compound_score"), ("avg_length_by_category", "word_count"),
                      ("num_reviews_by_category", None)],
}
MEASURES = ["overall", "compound_score", "word_count"]
REPLICATE_COLUMNS = ["review_id", "incentivized", "main_category", "price_tier", *MEASURES]


def cohort_label(incentivized: str = "incentivized") -> Column:
    return F.when(F.col(incentivized), F.lit("incentivized")).otherwise(F.lit("other"))


def explode_cohorts(df: DataFrame, electronics: str = ELECTRONICS) -> DataFrame:
    """One row per (review, cohort it belongs to)."""
    inc = F.col("incentivized")
    elec = F.when(F.col("main_category") == electronics,
                  F.when(inc, F.lit("electronics_incentivized")).otherwise(F.lit("electronics_other")))
    members = F.array_compact(F.array(F.lit("whole"), cohort_label(), elec))
    return df.withColumn("cohort", F.explode(members))


def report_metrics(cohort_rows: DataFrame, by: list[str], weight: Column | None = None) -> DataFrame:
    """The twelve report metrics as (``by``..., metric, key, value) in one grouping-sets pass.

    ``weight`` is the per-row bootstrap count (1 for the plain report).  A metric's key is
    the group value as text, '' for the overall means, null for a null group value.
    """
    w = weight if weight is not None else F.lit(1)
    df = cohort_rows.select(
        *by, w.alias("w"), *MEASURES,
        F.col("overall").cast("string").alias("k_overall"),
        F.col("price_tier").cast("string").alias("k_price_tier"),
        F.col("main_category").alias("k_main_category"))
    key_cols = {"": None, "overall": "k_overall", "price_tier": "k_price_tier", "main_category": "k_main_category"}
    sets = [list(by) + ([k] if k else []) for k in key_cols.values()]
    gid = (F.grouping("k_overall") * 4 + F.grouping("k_price_tier") * 2 + F.grouping("k_main_category"))
    aggs = [F.sum("w").alias("n"), gid.alias("gid")]
    for m in MEASURES:
        aggs.append(F.sum(F.when(F.col(m).isNotNull(), F.col("w") * F.col(m))).alias(f"s_{m}"))
        aggs.append(F.sum(F.when(F.col(m).isNotNull(), F.col("w"))).alias(f"c_{m}"))
    grouped = df.groupingSets(sets, *by, *[c for c in key_cols.values() if c]).agg(*aggs)
    # gid bits: k_overall (4), k_price_tier (2), k_main_category (1); a set bit = not grouped.
    gid_of = {"": 7, "overall": 3, "price_tier": 5, "main_category": 6}
    entries = []
    for grouping, metrics in METRICS.items():
        key = F.lit("") if not grouping else F.col(key_cols[grouping])
        for name, measure in metrics:
            value = (F.col("n").cast("double") if measure is None
                     else F.when(F.col(f"c_{measure}") > 0, F.col(f"s_{measure}") / F.col(f"c_{measure}")))
            entries.append(F.when(F.col("gid") == gid_of[grouping],
                                  F.struct(F.lit(name).alias("metric"), key.alias("key"), value.alias("value"))))
    return (grouped.filter(F.col("n") > 0)
                   .select(*by, F.explode(F.array_compact(F.array(*entries))).alias("e"))
                   .select(*by, "e.metric", "e.key", F.col("e.value").cast("double").alias("value")))


def compound_histogram(cohort_rows: DataFrame, by: list[str], weight: Column | None = None) -> DataFrame:
    """Weighted counts of compound_score in the ten histogram bins, every bin present."""
    w = weight if weight is not None else F.lit(1)
    binned = cohort_rows.select(*by, w.alias("w"), "compound_score")
    counts = (binned.withColumn("bin", bin_by_edges("compound_score", COMPOUND_EDGES))
                    .groupBy(*by).agg(*[F.sum(F.when(F.col("bin") == b, F.col("w")).otherwise(0)).alias(f"b{b}")
                                        for b in range(1, len(COMPOUND_EDGES))]))
    entries = [F.struct(F.lit(str(b)).alias("key"), F.col(f"b{b}").cast("double").alias("value"))
               for b in range(1, len(COMPOUND_EDGES))]
    return (counts.select(*by, F.explode(F.array(*entries)).alias("e"))
                  .select(*by, F.lit("compound_histogram").alias("metric"), "e.key", "e.value"))


def replicate_rows(scored: DataFrame, replicates: int = 10, seed: int = 1) -> DataFrame:
    """Cohort rows with Poisson bootstrap weights, one row per (review, cohort, replicate).

    Rows are copied per replicate (only the narrow measure columns) rather than carrying
    one weight column per replicate: the aggregate then keeps a handful of buffers and
    stays within whole-stage code generation, and rows drawn zero times are dropped early.
    """
    return B.poisson_replicates(explode_cohorts(scored.select(REPLICATE_COLUMNS)), "review_id", replicates, seed, salt=["cohort"])


def cohort_replicate_table(scored: DataFrame, replicates: int = 10, seed: int = 1) -> DataFrame:
    """(cohort, replicate, metric, key, value) for the 12 metrics and the compound histogram.

    The measures and then the table are saved, so that no review is scored and no replicate drawn again
    for every use of the table.
    """
    reps = replicate_rows(saved(scored.select(REPLICATE_COLUMNS)), replicates, seed)
    by = ["cohort", "replicate"]
    metrics = report_metrics(reps, by, F.col("w"))
    hist = compound_histogram(reps, by, F.col("w"))
    return saved(metrics.unionByName(hist)
                        .select("cohort", F.col("replicate").cast("int"), "metric", "key", "value"))


def complete_counts(replicate_table: DataFrame, replicates: int = 10) -> DataFrame:
    """Give count metrics a value in every replicate: a key no drawn row carries counts 0.

    Means stay defined only in the replicates that drew the key.  The grid is
    (cohort, metric, key) x replicates of the count metrics: small.
    """
    counts = replicate_table.filter(F.col("metric").startswith("num_reviews_by_"))
    keys = counts.select("cohort", "metric", "key").distinct()
    grid = keys.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    filled = (grid.alias("g").join(counts.alias("c"),
                                   (F.col("g.cohort") == F.col("c.cohort")) & (F.col("g.metric") == F.col("c.metric"))
                                   & F.col("g.key").eqNullSafe(F.col("c.key"))
                                   & (F.col("g.replicate") == F.col("c.replicate")), "left")
                  .select("g.cohort", F.col("g.replicate").cast("int").alias("replicate"), "g.metric", "g.key",
                          F.coalesce(F.col("c.value"), F.lit(0.0)).alias("value")))
    return replicate_table.filter(~F.col("metric").startswith("num_reviews_by_")).unionByName(filled)


def interval_report(replicate_table: DataFrame, confidence: float = 0.95, replicates: int = 10) -> DataFrame:
    """Bootstrap interval per (cohort, metric, key) and whether it separates from the paired cohort."""
    iv = B.replicate_interval(complete_counts(replicate_table, replicates), ["cohort", "metric", "key"], "value",
                              confidence)
    pair = F.create_map(*[x for k, v in PAIRED_COHORT.items() for x in (F.lit(k), F.lit(v))])
    other = iv.select(F.col("cohort").alias("_pc"), F.col("metric").alias("_pm"), F.col("key").alias("_pk"),
                      F.col("lower").alias("_pl"), F.col("upper").alias("_pu"))
    left = iv.withColumn("_pair", F.try_element_at(pair, F.col("cohort")))
    cond = ((F.col("_pair") == F.col("_pc")) & (F.col("metric") == F.col("_pm"))
            & F.col("key").eqNullSafe(F.col("_pk")))
    joined = left.join(other, cond, "left")
    separate = (F.col("lower") > F.col("_pu")) | (F.col("upper") < F.col("_pl"))
    significant = F.when(F.col("_pair").isNull() | F.col("_pl").isNull(), F.lit(None).cast("boolean")).otherwise(separate)
    return joined.select("cohort", "metric", "key", "estimate", "lower", "upper", significant.alias("significant"))


# ---------------------------------------------------------------- cohort tables

def global_summary(scored: DataFrame) -> DataFrame:
    rows = scored.withColumn("cohort", F.explode(F.array(F.lit("whole"), cohort_label())))
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_overall"),
        F.avg("word_count").alias("avg_length"), F.avg("compound_score").alias("avg_compound"))


def rating_counts(scored: DataFrame) -> DataFrame:
    counts = ST.value_counts(scored, ["incentivized", "overall"], "reviews")
    return ST.shares_within(counts, "reviews", ["incentivized"]).select(
        "incentivized", "overall", "reviews", F.col("share").cast("double"))


def rating_trend(scored: DataFrame) -> DataFrame:
    return scored.groupBy("incentivized", "year", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_overall"),
        F.avg("word_count").alias("avg_length"))


def helpfulness_by_rating(scored: DataFrame) -> DataFrame:
    return scored.groupBy("incentivized", "overall").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("helpful_ratio").alias("voted"),
        F.avg("helpful_ratio").alias("avg_ratio"), F.avg("helpful_tot").alias("avg_votes"))


def category_shares(scored: DataFrame) -> DataFrame:
    inc = F.col("incentivized")
    per = scored.groupBy("main_category").agg(
        F.count_if(inc).alias("incent_reviews"), F.count_if(~inc).alias("other_reviews"))
    # The window runs over one row per category.
    everything = Window.partitionBy(F.lit(0))
    return per.select("main_category", "incent_reviews", "other_reviews", *[
        F.try_divide(n, F.sum(n).over(everything)).alias(share)
        for n, share in (("incent_reviews", "incent_share"), ("other_reviews", "other_share"))])


def word_count_histogram(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Reviews are counted per length once; edges, bins and shares come from those counts."""
    ensure_checkpoint_dir(scored.sparkSession)
    lengths = ST.value_counts(scored, ["incentivized", "word_count"], "reviews").checkpoint()
    edges = ST.equal_width_edges(lengths, "word_count", bins)
    hist = ST.histogram(lengths, "word_count", edges, by=["incentivized"], rows="reviews")
    return ST.shares_within(hist, "count", ["incentivized"]).select(
        "incentivized", "bin", "lo", "hi", "count", "share")


def salesrank_sentiment_grid(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Reviews are counted per sales rank and sentiment bin once; the rank's edges come from those counts."""
    ensure_checkpoint_dir(scored.sparkSession)
    binned = scored.filter(F.col("sales_rank").isNotNull()).select(
        "sales_rank", bin_by_edges("compound_score", linspace(-1.0, 1.0, bins)).alias("ybin"))
    ranks = ST.value_counts(binned, ["sales_rank", "ybin"], "reviews").checkpoint()
    edges = ST.equal_width_edges(ranks, "sales_rank", bins)
    cells = ST.histogram(ranks.filter(F.col("ybin").isNotNull()), "sales_rank", edges, by=["ybin"],
                         keep_empty=False, rows="reviews")
    return cells.select(F.col("bin").alias("xbin"), "ybin", "count")


def tier_rating_intervals(scored: DataFrame, replicates: int = 10, seed: int = 1) -> DataFrame:
    narrow = scored.select("review_id", "incentivized", "price_tier", "overall")
    # One measure: the replicates are weight columns of the same rows (no row copies).
    reps = B.poisson_weight_columns(narrow, "review_id", replicates, seed, salt=["incentivized"])
    per = reps.groupBy("incentivized", "price_tier").agg(*[
        B.weighted_mean("overall", f"w{r}").alias(f"v{r}") for r in range(1, replicates + 1)])
    long = per.select("incentivized", "price_tier", F.explode(F.array(*[
        F.struct(F.lit(r).alias("replicate"), F.col(f"v{r}").alias("value")) for r in range(1, replicates + 1)])).alias("e"))
    return B.replicate_interval(long.select("incentivized", "price_tier", "e.*"), ["incentivized", "price_tier"], "value")


def sentiment_histogram_band(scored: DataFrame, replicates: int = 10, seed: int = 1) -> DataFrame:
    narrow = scored.select("review_id", "incentivized", "compound_score").withColumn("cohort", cohort_label())
    reps = B.poisson_replicates(narrow, "review_id", replicates, seed, salt=["cohort"])
    counts = compound_histogram(reps, ["cohort", "replicate"], F.col("w"))
    stats = counts.groupBy("cohort", "key").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("sd"))
    total = F.sum("m").over(Window.partitionBy("cohort"))
    z = B.z_value()
    return stats.select(
        "cohort", F.col("key").cast("int").alias("bin"),
        (F.col("m") / total).alias("estimate"),
        ((F.col("m") - z * F.col("sd")) / total).alias("lower"),
        ((F.col("m") + z * F.col("sd")) / total).alias("upper"))


def tier_stacked_shares(scored: DataFrame) -> DataFrame:
    counts = ST.value_counts(scored, ["price_tier", "incentivized"], "reviews")
    return ST.shares_within(counts, "reviews", ["price_tier"])


def phrase_intervals(rows: DataFrame, replicates: int = 1000, seed: int = 1) -> DataFrame:
    """Exact-size bootstrap (n draws with replacement per replicate) of three means per cohort."""
    measures = ["overall", "compound_score", "word_count"]
    cohorts = rows.select(F.when(F.col("flagged"), "phrase").otherwise("other").alias("cohort"), *measures)
    per = B.exact_size_means(cohorts, "cohort", measures, replicates, seed)
    long = per.select("cohort", "replicate", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("e")) \
        .select("cohort", "replicate", "e.measure", "e.value")
    return B.replicate_interval(long, ["cohort", "measure"], "value")
