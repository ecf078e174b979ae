"""Models of reviews: accuracy on reviews that they were not fitted on, and tables without training rows."""

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import review_models as M
from reviewlens.sources.stages import StageStore, path_exists

# The reviews below are made up for these tests.
SCHEMA = ("review_id long, reviewText string, overall double, incentivized boolean, price double, sales_rank long, main_category string, "
          "month int, word_count long, compound_score double, helpful_ratio double, price_tier int")


@pytest.fixture(scope="module")
def reviews(spark):
    rows = []
    for i in range(1500):
        paid, good = i % 5 == 0, i % 3 > 0
        text = f"{'sample sent by the seller' if paid else 'bought in a shop'} word{i % 50} {'works fine' if good else 'broke soon'}"
        rows.append((i, text if i % 97 else "", 5.0 if good else 2.0, paid, 1.0 + i % 40, None if i % 4 else i, "Toys" if i % 2 else "Books",
                     1 + i % 12, 8, 0.1, None, 1))
    return spark.createDataFrame(rows, SCHEMA)


def test_incentivized_reviews_score_higher(spark, reviews):
    store = StageStore.new_run(spark, "test_incentives")
    out = M.incentive_scores(reviews, store)
    assert out.count() == out.select("review_id").distinct().count() == 1500
    test = out.filter("split = 'test'").collect()
    paid, other = ([r.score for r in test if r.incentivized == flag] for flag in (True, False))
    better = sum((p > o) + (p == o) / 2 for p in paid for o in other)
    assert better >= 0.95 * len(paid) * len(other) > 0
    assert path_exists(spark, store.path("incentive_model"))
    missed = spark.read.parquet(store.location("unflagged_incentivized"))
    assert missed.count() == out.filter("not incentivized and score >= 0.5").count()


def test_ratings_are_explained_by_words(spark, reviews):
    unrated = reviews.withColumn("overall", F.when(F.col("review_id") != 7, F.col("overall")))
    out = M.rating_predictions(unrated, StageStore.new_run(spark, "test_ratings"))
    rows = out.collect()
    assert len(rows) == 1499 and all(1 <= r.predicted <= 5 for r in rows)
    mean = sum(r.overall for r in rows if r.split == "train") / sum(r.split == "train" for r in rows)
    test = [r for r in rows if r.split == "test"]
    assert sum((r.overall - r.predicted) ** 2 for r in test) < 0.3 * sum((r.overall - mean) ** 2 for r in test)


def test_without_training_reviews(spark, reviews):
    none = reviews.filter("false")
    assert M.incentive_scores(none, StageStore.new_run(spark, "test_none")).count() == 0
    assert M.rating_predictions(none, StageStore.new_run(spark, "test_none")).count() == 0
