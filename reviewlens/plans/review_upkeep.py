"""Keeping the review tables in order: later deliveries, reposts, and what each step removes.

Jobs are ``job(spark, data_dir) -> DataFrame``; ``add_delivery`` works on a study of its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.plans.reviews import BLANK_TEXT, ENRICHED_REVIEW_COLUMNS, JOINED_COLUMNS, ReviewStudy, add_review_features, clean_reviews
from reviewlens.sources.stages import StageStore

OUTCOMES = ["no text", "no time", "no product", "no price", "no category", "incentivized", "other"]


def add_delivery(study: ReviewStudy, delivery: DataFrame, store: StageStore, name: str) -> DataFrame:
    """Enrich and flag the new reviews of ``delivery``, add them to the stored table, and return all of it.

    The table is what the deliveries of ``store`` have left, with the name of the delivery in column
    ``delivery``.  Reviews that the table holds already are left out before any work on their texts,
    so a delivery that comes again, under its own or another name, changes nothing.  A stop leaves no
    part of a delivery in the table.
    """
    for earlier in store.names("delivery-"):
        delivery = delivery.join(store.spark.read.parquet(store.location(earlier)).select("review_id"), "review_id", "left_anti")
    new = ReviewStudy(study.spark, study.data_dir, reviews=delivery, products=study.products)
    rows = new.scored.select(*JOINED_COLUMNS, "incentivized", "matched", F.lit(name).alias("delivery"))
    store.parquet(f"delivery-{name}", rows)
    return store.spark.read.parquet(*[store.location(n) for n in store.names("delivery-")])


def monthly_additions(table: DataFrame, delivery: str) -> DataFrame:
    """Reviews per month of the table, with how many of them ``delivery`` brought."""
    return table.groupBy("year", "month").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("incentivized")).alias("incent_reviews"),
        F.count_if(F.col("delivery") == delivery).alias("added"), F.avg("overall").alias("avg_overall"))


# ---------------------------------------------------------------- reposts

def split_reposts(reviews: DataFrame, store: StageStore) -> DataFrame:
    """One row per review that stays, with the number of its reposts.

    Reviews of one reviewer on one product with the same text, to the letter, are one review; the
    first to arrive stays (of several, the smallest id).  Writes the reviews without reposts, and the
    reposts with the id that they repeat.  Texts are compared by their SHA-256.
    """
    key = ["asin", "reviewerID", "_text"]
    rows = store.parquet("reviews", reviews.withColumn("_text", F.sha2("reviewText", 256)))
    groups = store.parquet("groups", rows.groupBy(*key).agg(
        F.min(F.struct("ingest_time", "review_id"))["review_id"].alias("kept_id"),
        (F.count("*") - 1).alias("reposts"), F.max("ingest_time").alias("last_arrival")))
    repeated = rows.select("review_id", *key).join(groups.filter("reposts > 0"), key).filter("review_id != kept_id")
    reposts = store.parquet("reposts", repeated.select("review_id", F.col("kept_id").alias("repeats_id")))
    store.parquet("without_reposts", rows.join(reposts, "review_id", "left_anti").drop("_text", "ingest_time"))
    return groups.select(F.col("kept_id").alias("review_id"), "asin", "reviewerID", "reposts", "last_arrival")


REPOSTS_SQL = """
WITH once AS (SELECT DISTINCT ON (review_id) * FROM product_reviews
              WHERE regexp_replace(reviewText, '\\s', '', 'g') <> '' AND unixReviewTime <> 0)
SELECT arg_min(review_id, (ingest_time, review_id)) AS review_id, asin, reviewerID,
       count(*) - 1 AS reposts, max(ingest_time) AS last_arrival
FROM once GROUP BY asin, reviewerID, reviewText
"""


# ---------------------------------------------------------------- losses

def losses(raw: DataFrame, products: DataFrame, flags: DataFrame) -> DataFrame:
    """Every review counted under the first step that removes it, or else under its cohort; always seven rows."""
    has_text = F.col("reviewText").isNotNull() & ~F.col("reviewText").rlike(BLANK_TEXT)
    reviews = raw.select("review_id", "asin", "overall", F.coalesce(has_text, F.lit(False)).alias("has_text"),
                         (F.coalesce("unixReviewTime", F.lit(0)) != 0).alias("has_time"))
    once = reviews.groupBy("review_id").agg(
        F.min(F.struct("asin", "overall", "has_text", "has_time")).alias("r"), F.count("*").alias("deliveries")).select("r.*", "review_id", "deliveries")
    known = products.select("asin", F.lit(True).alias("found"), "price", "main_category")
    steps = [~F.col("has_text"), ~F.col("has_time"), F.col("found").isNull(), ~F.coalesce(F.col("price") > 0, F.lit(False)),
             F.coalesce("main_category", F.lit("")) == "", F.coalesce("incentivized", F.lit(False))]
    outcome = F.coalesce(*[F.when(step, name) for step, name in zip(steps, OUTCOMES)], F.lit(OUTCOMES[-1]))
    counts = (once.join(known, "asin", "left").join(flags.select("review_id", "incentivized"), "review_id", "left")
                  .groupBy(outcome.alias("outcome")).agg(F.count("*").alias("reviews"), F.sum("deliveries").alias("deliveries"),
                                                         F.count("overall").alias("rated"), F.sum("overall").alias("total")))
    every = raw.sparkSession.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    full = every.join(counts, "outcome", "left").fillna(0, ["reviews", "deliveries"])
    everything = F.sum("reviews").over(Window.partitionBy(F.lit(0)))
    return full.select("outcome", "reviews", "deliveries", F.try_divide("reviews", everything).alias("share"),
                       F.try_divide("total", "rated").alias("avg_overall"))


# ---------------------------------------------------------------- jobs

def remove_reposted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove reviews that their author posted again under a new id, so that they don't count twice."""
    study = ReviewStudy(spark, data_dir)
    reviews = add_review_features(clean_reviews(study.raw_reviews), study.table("word_lexicon"))
    return split_reposts(reviews.select(*ENRICHED_REVIEW_COLUMNS, "ingest_time"), StageStore.new_run(spark, "remove_reposted_reviews"))


def review_losses_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """See how many reviews each cleaning and joining step removes, and whether that shifts the ratings."""
    store = StageStore.new_run(spark, "review_losses_by_step")
    products = store.parquet("products", ReviewStudy(spark, data_dir).products)
    study = ReviewStudy(spark, data_dir, products=products)
    return losses(study.raw_reviews, products, study.scored)
