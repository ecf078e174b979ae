"""Reports on the flagged reviews against SQL over the same table, and their laws on small rows."""

import pytest
from pyspark.sql import functions as F
from reviewlens.plans import review_upkeep as U
from reviewlens.plans import study
from reviewlens.plans.reviews import ReviewStudy
from reviewlens.sources.stages import StageStore
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def flagged(request, spark):
    """(data folder, folder of the flagged reviews, flagged reviews)"""
    data_dir = f"{data_root()}/{request.param}"
    store = StageStore.new_run(spark, "test_insights")
    table = store.parquet("scored", ReviewStudy(spark, data_dir).scored)
    return data_dir, store.location("scored"), table


def test_losses_add_up(spark, flagged):
    data_dir, _, table = flagged
    of = ReviewStudy(spark, data_dir)
    rows = {r.outcome: r for r in U.losses(of.raw_reviews, of.products, table).collect()}
    assert list(rows) and set(rows) == set(U.OUTCOMES)
    assert rows["incentivized"].reviews == table.filter("incentivized").count()
    assert rows["other"].reviews == table.filter("NOT incentivized").count()
    assert sum(r.deliveries for r in rows.values()) == of.raw_reviews.count()
    assert sum(r.share for r in rows.values()) == pytest.approx(1)
    nothing = U.losses(of.raw_reviews.filter("false"), of.products, table).collect()
    assert len(nothing) == 7 and all(r.reviews == 0 and r.share is None for r in nothing)


def test_reposts(spark):
    rows = [(1, "a", "r", "Same", 5), (2, "a", "r", "Same", 3), (3, "a", "r", "Same", 3), (4, "a", "r", "same", 1), (5, "b", "r", "Same", 1)]
    reviews = spark.createDataFrame(rows, "review_id long, asin string, reviewerID string, reviewText string, ingest_time int")
    store = StageStore.new_run(spark, "test_reposts")
    got = {(r.review_id, r.reposts, r.last_arrival) for r in U.split_reposts(reviews, store).collect()}
    assert got == {(2, 2, 5), (4, 0, 1), (5, 0, 1)}
    read = lambda name: spark.read.parquet(store.location(name))
    assert {tuple(r) for r in read("reposts").collect()} == {(1, 2), (3, 2)}
    assert {r.review_id for r in read("without_reposts").collect()} == {2, 4, 5}


def test_deliveries_add_up_to_one_run(spark, flagged):
    data_dir, _, table = flagged
    store = StageStore.new_run(spark, "test_deliveries")
    of = ReviewStudy(spark, data_dir)
    early = F.coalesce(F.col("review_id") % 3 > 0, F.lit(True))
    U.add_delivery(of, of.raw_reviews.filter(early), store, "a")
    U.add_delivery(of, of.raw_reviews, store, "b")
    both = U.add_delivery(of, of.raw_reviews, store, "c")
    columns = ["review_id", "asin", "incentivized", "overall", "compound_score"]
    assert both.count() == table.count()
    assert both.select(*columns).exceptAll(table.select(*columns)).isEmpty()
    assert both.filter("delivery = 'c'").isEmpty() and not both.filter("delivery = 'b'").isEmpty()


def test_mean_differences(spark):
    schema = "stage string, treat int, " + ", ".join(f"{f} double" for f in study.FEATURES)
    values = {"unmatched": [(1, 4.0), (1, 6.0), (0, 1.0), (0, 3.0)], "matched": [(1, 4.0), (0, 3.0)]}
    rows = [(stage, treat, v, *[1.0] * 7) for stage, arms in values.items() for treat, v in arms]
    got = {r.covariate: tuple(r)[1:] for r in study.mean_differences(spark.createDataFrame(rows, schema)).collect()}
    assert got["age"] == pytest.approx((3 / 2 ** 0.5, 1 / 2 ** 0.5, None))
    assert got["educ"] == (None, None, None)
