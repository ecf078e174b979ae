"""The review chain: how its work is spread over tasks."""

from pyspark.sql import functions as F

from reviewlens.operators import text as X
from reviewlens.plans.reviews import ReviewStudy


def test_texts_of_one_product_are_worked_on_by_many_tasks(spark, sf001):
    study = ReviewStudy(spark, sf001)
    reviews = study.raw_reviews.withColumn("asin", F.lit("B000000001"))
    product = study.products.limit(1).withColumns({"asin": F.lit("B000000001"), "price": F.lit(5.0), "main_category": F.lit("Books")})
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = ReviewStudy(spark, sf001, reviews=reviews, products=product).filtered
        tasks = rows.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(tasks) == 8
    assert max(t["count"] for t in tasks) < 2 * min(t["count"] for t in tasks)


def test_words_lose_the_punctuation_around_them(spark):
    texts = ["(Good), don't!! :) ...", "a--b -- 'x' \U00010100y\U00010100 \U0001f600!", "?!", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", X.sentiment_words(F.col("text")).alias("w"))
    words = {r["i"]: r["w"] for r in rows.collect()}
    assert words == {0: ["Good", "don't", ":)", "..."], 1: ["a--b", "--", "x", "y", "\U0001f600"], 2: ["?!"], 3: []}
