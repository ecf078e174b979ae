"""Named runs: finished tables are used again, partial ones never."""

from pathlib import Path

import pytest

from reviewlens.plans import review_jobs
from reviewlens.plans.reviews import ReviewStudy
from reviewlens.sources.stages import StageStore


def files(store):
    return {str(p): p.stat().st_mtime_ns for p in Path(store.run_dir.removeprefix("file:")).rglob("*")}


def test_a_partial_table_is_never_taken_for_a_finished_one(spark):
    first = StageStore.named_run(spark, "test", "partial")
    first.parquet("a", spark.range(3))
    spark.range(1).write.parquet(first.path("b"))  # stopped before the marker
    second = StageStore.named_run(spark, "test", "partial")
    assert second.parquet("a", spark.range(99)).count() == 3
    assert second.location("b") is None
    assert second.parquet("b", spark.range(5)).count() == 5
    before = files(second)
    third = StageStore.named_run(spark, "test", "partial")
    assert (third.parquet("a", spark.range(99)).count(), third.parquet("b", spark.range(99)).count()) == (3, 5)
    assert (third.written_by("a"), third.written_by("b"), third.written_by("c")) == (1, 2, None)
    assert files(third) == before


def test_a_failed_write_is_tried_again(spark):
    store = StageStore.named_run(spark, "test", "failed")

    def fail(path):
        spark.range(1).write.parquet(path)
        raise OSError

    with pytest.raises(OSError):
        store.commit("a", fail)
    assert StageStore.named_run(spark, "test", "failed").parquet("a", spark.range(4)).count() == 4


@pytest.mark.parametrize("name", ["", "..", "a/b", "../a", ".hidden"])
def test_names_stay_inside_the_folder_of_runs(spark, name):
    with pytest.raises(ValueError):
        StageStore.named_run(spark, "test", name)


def test_enrichment_goes_on_where_it_stopped(spark, sf001):
    def study():
        return ReviewStudy(spark, sf001, StageStore.named_run(spark, "test", "enrichment"))

    study().products  # the first start ends here
    found = {r["stage"]: (r["rows"], r["written_by"]) for r in review_jobs.run_enrichment(study()).collect()}
    assert list(found) == list(review_jobs.ENRICHMENT_STAGES)
    assert {s: w for s, (_, w) in found.items()} == {s: 1 if s == "enrich_products" else 2 for s in found}
    assert found["flag_incentivized"][0] == found["filter_priced_categorized"][0] == found["review_bigrams"][0]
    assert found["flag_incentivized"][0] == review_jobs.flag_incentivized(spark, sf001).count()
    before = files(study().store)
    assert {r["stage"]: (r["rows"], r["written_by"]) for r in review_jobs.run_enrichment(study()).collect()} == found
    assert files(study().store) == before
