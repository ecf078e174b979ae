"""Review-study jobs: each is ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw tables as Parquet (``product_reviews``, ``product_lines``,
``category_map``, ``word_lexicon``, ``stop_words``, ``word_forms``, ``disclosure_rules``).
Jobs that hand tables to others write them as stage tables under the session's shared
folder (see ``reviewlens.sources.stages``) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.operators import text as X
from reviewlens.operators import wrangle as W
from reviewlens.plans import review_reports as R
from reviewlens.plans.reviews import JOINED_COLUMNS, ReviewStudy
from reviewlens.sources import results
from reviewlens.sources.stages import StageStore
from reviewlens.sources.tables import SCHEMAS


def _staged(spark: SparkSession, data_dir: str, job: str, run: str | None = None) -> ReviewStudy:
    """Stages of a run of their own, or of the run called ``run``, which a later start takes up again."""
    return ReviewStudy(spark, data_dir, StageStore.named_run(spark, job, run) if run else StageStore.new_run(spark, job))


# ---------------------------------------------------------------- enrichment chain

def enrich_reviews(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Cleaned feed with UTC date parts, tokens, helpfulness and sentiment, written as Parquet."""
    return _staged(spark, data_dir, "enrich_reviews", run).enriched_reviews


def enrich_products(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Parsed products with tier, main category and sales rank; bad lines quarantined."""
    study = _staged(spark, data_dir, "enrich_products", run)
    products = study.products
    study.rejects  # the quarantine table is written with the products
    return products


def product_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata lines that are not one dict literal with a string asin."""
    return ReviewStudy(spark, data_dir).rejects


def join_reviews_products(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    return _staged(spark, data_dir, "join_reviews_products", run).joined


def filter_priced_categorized(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    return _staged(spark, data_dir, "filter_priced_categorized", run).filtered


def review_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ReviewStudy(spark, data_dir).tagged_filtered.select("review_id", "lemmas", "bigrams")
    return StageStore.new_run(spark, "review_bigrams").parquet("bigrams", out)


def flag_incentivized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incentive flag per filtered review; writes the incentivized reviews and the dead rules."""
    study = ReviewStudy(spark, data_dir)
    store = StageStore.new_run(spark, "flag_incentivized")
    scored = store.parquet("scored", study.scored)
    store.parquet("incentivized_reviews", scored.filter("incentivized").select(*JOINED_COLUMNS, "matched"))
    store.parquet("dead_rules", X.dead_rules(study.table("disclosure_rules"), study.table("stop_words")))
    return scored.select("review_id", "incentivized", "matched")


#: Jobs of the enrichment run in their order, each with the study's table that it writes.
ENRICHMENT_STAGES = {
    "enrich_reviews": "enriched_reviews",
    "enrich_products": "products",
    "join_reviews_products": "joined",
    "filter_priced_categorized": "filtered",
    "review_bigrams": "bigrams",
    "flag_incentivized": "flags",
}


def run_enrichment(study: ReviewStudy) -> DataFrame:
    """All enrichment jobs, one stage table after the other: (stage, rows, written_by).

    Give the study the store of a named run.  After a stop, a study with the same name goes on behind
    the last finished table; ``written_by`` tells which start of the run wrote each one.
    """
    done = []
    for stage, table in ENRICHMENT_STAGES.items():
        rows = getattr(study, table).count()
        done.append((stage, rows, study.store.written_by(table)))
    return study.spark.createDataFrame(done, "stage string, rows bigint, written_by int")


def review_word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ReviewStudy(spark, data_dir).tagged_filtered
    return (df.select("review_id", F.posexplode("tagged").alias("position", "t"))
              .select("review_id", (F.col("position") + 1).cast("int").alias("position"),
                      "t.token", "t.tag", "t.word_class", "t.lemma"))


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewStudy(spark, data_dir).enriched_reviews.select(
        "review_id", "positive_score", "negative_score", "neutral_score", "compound_score")


def flag_disclosure_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = ReviewStudy(spark, data_dir).enriched_reviews
    return reviews.select("review_id", *[c.alias(k) for k, c in X.flag_phrases("reviewText").items()])


def dead_disclosure_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    study = ReviewStudy(spark, data_dir)
    return X.dead_rules(study.table("disclosure_rules"), study.table("stop_words"))


def slice_electronics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electronics reviews with their flag; writes all, incentivized and other as three tables."""
    scored = ReviewStudy(spark, data_dir).scored
    cols = ["review_id", "incentivized", "asin", "overall", "word_count", "price_tier", "compound_score"]
    store = StageStore.new_run(spark, "slice_electronics")
    elec = store.parquet("electronics", scored.filter(F.col("main_category") == R.ELECTRONICS).select(*cols))
    store.parquet("electronics_incentivized", elec.filter("incentivized"))
    store.parquet("electronics_other", elec.filter(~F.col("incentivized")))
    return elec


# ---------------------------------------------------------------- feed and dump checks

def review_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_ids with more than one row, and whether those rows are exact copies."""
    raw = ReviewStudy(spark, data_dir).raw_reviews
    row = F.struct(*[F.col(c) for c in raw.columns])
    return (raw.groupBy("review_id")
               .agg(F.count(F.lit(1)).alias("occurrences"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
               .filter(F.col("occurrences") > 1)
               .select("review_id", "occurrences", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def product_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    products = ReviewStudy(spark, data_dir).products
    flat = F.flatten("categories")
    no_categories = (F.col("categories").isNull() | (F.size(flat) == 0)
                     | F.forall(flat, lambda c: c.isNull() | (c == "")))
    checks = {"title": F.col("title").isNull(), "price": F.col("price").isNull(),
              "categories": no_categories, "main_category": F.col("main_category").isNull(),
              "sales_rank": F.col("sales_rank").isNull(), "brand": F.col("brand").isNull()}
    agg = products.agg(F.count(F.lit(1)).alias("products"),
                       *[F.count_if(c).alias(name) for name, c in checks.items()])
    entries = [F.struct(F.lit(name).alias("column"), F.col(name).cast("bigint").alias("missing")) for name in checks]
    return (agg.select("products", F.explode(F.array(*entries)).alias("e"))
               .select("e.column", "e.missing", "products",
                       (F.col("e.missing") / F.col("products")).alias("share")))


def top_reviewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    study = ReviewStudy(spark, data_dir)
    counts = study.enriched_reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_overall"))
    top = counts.orderBy(F.desc("reviews"), F.asc("asin")).limit(k)
    titled = top.join(study.products.select("asin", "title"), "asin", "left")
    # The window runs over the k rows of the top-k only.
    rank = F.row_number().over(Window.orderBy(F.desc("reviews"), F.asc("asin")))
    return titled.select(rank.cast("int").alias("rank"), "asin", "title", "reviews", "avg_overall")


def price_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewlens.functions.scalar import price_tier_label
    products = ReviewStudy(spark, data_dir).products
    return products.groupBy("price_tier").agg(
        F.count(F.lit(1)).alias("products"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price")).select(
        "price_tier", price_tier_label("price_tier").alias("label"), "products", "min_price", "max_price")


def reviews_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    study = ReviewStudy(spark, data_dir)
    per_asin = study.enriched_reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    return W.cohort_complement(per_asin, study.products, "asin")


def fetch_reviewed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metadata lines whose asin is reviewed, written as gzip-compressed text."""
    study = ReviewStudy(spark, data_dir)
    lines = study.table("product_lines")
    asin = F.regexp_extract("line", r"""['"]asin['"]\s*:\s*[uU]?(['"])(.*?)\1""", 2)
    has_asin = F.col("line").rlike(r"""['"]asin['"]\s*:\s*[uU]?(['"])(.*?)\1""")
    keyed = lines.filter(has_asin).withColumn("asin", asin)
    kept = W.semi_join_keys(keyed, study.raw_reviews, "asin").select("file_name", "line")
    store = StageStore.new_run(spark, "fetch_reviewed_metadata")
    # Partitioned by dump file; every task writes its own part of each file's folder.
    path = store.text("reviewed_metadata", kept.select(F.col("line").alias("value"), "file_name"),
                      compression="gzip", partition_by=["file_name"])
    # The declared type keeps file names such as 001 as they are.
    back = spark.read.schema("value string, file_name string").text(path)
    return back.select("file_name", F.col("value").alias("line"))


def sample_review_records(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """A Bernoulli sample of the feed, saved as JSON lines: each row is kept on its own draw."""
    sample = ReviewStudy(spark, data_dir).raw_reviews.sample(fraction=fraction, seed=seed)
    path = StageStore.new_run(spark, "sample_review_records").json("review_sample", sample)
    return spark.read.schema(SCHEMAS["product_reviews"]).json(path)


# ---------------------------------------------------------------- cohort reports

def global_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.global_summary(ReviewStudy(spark, data_dir).scored)


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_counts(ReviewStudy(spark, data_dir).scored)


def rating_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_trend(ReviewStudy(spark, data_dir).scored)


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.helpfulness_by_rating(ReviewStudy(spark, data_dir).scored)


def category_cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_shares(ReviewStudy(spark, data_dir).scored)


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.word_count_histogram(ReviewStudy(spark, data_dir).scored)


def salesrank_sentiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.salesrank_sentiment_grid(ReviewStudy(spark, data_dir).scored)


def tier_cohort_stacked_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tier_stacked_shares(ReviewStudy(spark, data_dir).scored)


def bootstrap_tier_rating_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tier_rating_intervals(ReviewStudy(spark, data_dir).scored)


def bootstrap_sentiment_histogram_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_histogram_band(ReviewStudy(spark, data_dir).scored)


def phrase_cohort_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    filtered = ReviewStudy(spark, data_dir).filtered
    rows = filtered.withColumn("flagged", X.flag_phrases("reviewText")["flagged"])
    return R.phrase_intervals(rows)


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = R.explode_cohorts(ReviewStudy(spark, data_dir).scored)
    return R.report_metrics(rows, ["cohort"])


def cohort_replicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten Poisson replicates per cohort; one JSON results document per cohort, read back."""
    table = R.cohort_replicate_table(ReviewStudy(spark, data_dir).scored)
    store = StageStore.new_run(spark, "cohort_replicate_report")
    path = results.write_replicate_results(store, "replicate_results", table)
    return results.read_replicate_results(spark, path)


def review_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: every stage written, replicate results saved per cohort, intervals compared."""
    store = StageStore.new_run(spark, "review_bias_report")
    study = ReviewStudy(spark, data_dir, store)
    study.rejects
    scored = study.scored
    slices = scored.filter(F.col("main_category") == R.ELECTRONICS)
    store.parquet("electronics", slices)
    table = R.cohort_replicate_table(scored)
    path = results.write_replicate_results(store, "replicate_results", table)
    return R.interval_report(results.read_replicate_results(spark, path))


def compare_cohort_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incentivized and other intervals side by side per (scope, metric, key), with overlap.

    scope 'all' pairs the incentivized and other cohorts, 'electronics' the two Electronics
    cohorts; a side is null when its cohort has no row for that metric and key.
    """
    table = R.cohort_replicate_table(ReviewStudy(spark, data_dir).scored)
    iv = R.interval_report(table).filter(F.col("cohort") != "whole")
    scope = F.when(F.col("cohort").startswith("electronics_"), "electronics").otherwise("all")
    side = F.when(F.col("cohort").endswith("incentivized"), "incent").otherwise("other")
    wide = (iv.withColumn("scope", scope).withColumn("side", side)
              .groupBy("scope", "metric", "key").pivot("side", ["incent", "other"])
              .agg(F.first("estimate").alias("estimate"), F.first("lower").alias("lower"),
                   F.first("upper").alias("upper")))
    overlap = (F.col("incent_lower") <= F.col("other_upper")) & (F.col("other_lower") <= F.col("incent_upper"))
    return wide.withColumn("overlap", overlap)


# ---------------------------------------------------------------- approximate summaries

def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    probs = [0.25, 0.5, 0.75, 0.9]
    filtered = ReviewStudy(spark, data_dir).filtered
    q = filtered.groupBy("main_category").agg(
        F.percentile_approx("word_count", probs, 10000).alias("v"))
    return (q.select("main_category", F.posexplode("v").alias("i", "value"))
             .select("main_category", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("q"),
                     F.col("value").cast("bigint")))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = ReviewStudy(spark, data_dir).scored
    return scored.groupBy("main_category", "incentivized").agg(
        F.approx_count_distinct("reviewerID", 0.01).cast("bigint").alias("reviewers"))


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.01,
                        max_tracked: int = 10000) -> DataFrame:
    """Heavy-hitter products from one frequent-items sketch pass over the cleaned reviews.

    The sketch's count error is at most about 3.5 / max_tracked of all rows, far below the
    half-share margin, so every product at or above ``share`` is kept and none below half
    of it; the cut sits at three quarters of ``share``.
    """
    reviews = ReviewStudy(spark, data_dir).enriched_reviews
    k = int(2 / share)
    agg = reviews.agg(F.count(F.lit(1)).alias("n"),
                      F.expr(f"approx_top_k(asin, {k}, {max_tracked})").alias("top"))
    return (agg.select("n", F.explode("top").alias("t"))
               .filter(F.col("t.count") >= F.lit(0.75 * share) * F.col("n"))
               .select(F.col("t.item").alias("asin"), F.col("t.count").cast("bigint").alias("reviews")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Ids of the feed with more than one record, and whether all their records are equal.
REVIEW_KEY_REPEATS_SQL = """
SELECT review_id, count(*) AS occurrences,
       count(DISTINCT (asin, reviewerID, reviewerName, helpful, reviewText, overall, summary,
                       unixReviewTime, reviewTime, ingest_time)) = 1 AS identical
FROM product_reviews GROUP BY review_id HAVING count(*) > 1
"""

# Distinct disclosure rules holding a stop word (first word's stop word preferred).
DEAD_DISCLOSURE_RULES_SQL = """
SELECT DISTINCT r.first, r.second, coalesce(s1.word, s2.word) AS stop_word
FROM disclosure_rules r
LEFT JOIN stop_words s1 ON lower(r.first) = s1.word
LEFT JOIN stop_words s2 ON lower(r.second) = s2.word
WHERE s1.word IS NOT NULL OR s2.word IS NOT NULL
"""

# Phrase flags of the cleaned reviews (non-blank text, a review time, one row per id).
FLAG_DISCLOSURE_PHRASES_SQL = r"""
WITH clean AS (
  SELECT DISTINCT review_id, reviewText FROM product_reviews
  WHERE reviewText IS NOT NULL
    AND NOT regexp_matches(reviewText, '^[\t\n\x{0b}\f\r \p{Z}\x{85}\x{1c}-\x{1f}]*$')
    AND unixReviewTime IS NOT NULL AND unixReviewTime <> 0),
hits AS (
  SELECT review_id,
         CAST(contains(reviewText, 'unbiased review') AS INTEGER) + CAST(contains(reviewText, 'honest review') AS INTEGER)
       + CAST(contains(reviewText, 'in exchange for') AS INTEGER) + CAST(contains(reviewText, 'disclaimer') AS INTEGER) AS n
  FROM clean)
SELECT review_id, n > 0 AS flagged, CAST(n AS INTEGER) AS phrase_count FROM hits
"""

# Raw metadata lines whose quoted asin is reviewed somewhere in the feed.
FETCH_REVIEWED_METADATA_SQL = r"""
WITH keyed AS (
  SELECT file_name, line,
         CASE WHEN regexp_matches(line, '[''"]asin[''"]\s*:\s*[uU]?''')
              THEN regexp_extract(line, '[''"]asin[''"]\s*:\s*[uU]?''([^'']*)''', 1)
              ELSE regexp_extract(line, '[''"]asin[''"]\s*:\s*[uU]?"([^"]*)"', 1) END AS asin,
         regexp_matches(line, '[''"]asin[''"]\s*:\s*[uU]?(''[^'']*''|"[^"]*")') AS has_asin
  FROM product_lines)
SELECT file_name, line FROM keyed
WHERE has_asin AND asin IN (SELECT asin FROM product_reviews)
"""
