"""Laws of the randomised and approximate queries, checked on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import review_jobs
from reviewlens.plans.reviews import ReviewStudy, clean_reviews


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return ReviewStudy(spark, sf001).scored.checkpoint(eager=True)


def test_tier_intervals_cover_full_cohort_mean(spark, sf001, scored):
    full = {(r.incentivized, r.price_tier): r.m for r in
            scored.groupBy("incentivized", "price_tier").agg(F.avg("overall").alias("m")).collect()}
    rows = review_jobs.bootstrap_tier_rating_intervals(spark, sf001).collect()
    assert {(r.incentivized, r.price_tier) for r in rows} == set(full)
    for r in rows:
        assert r.lower <= r.estimate <= r.upper
        assert abs(r.estimate - full[(r.incentivized, r.price_tier)]) <= 5 * (r.upper - r.lower) / 3.92 + 1e-9


def test_sentiment_band_shares_sum_to_one(spark, sf001):
    rows = review_jobs.bootstrap_sentiment_histogram_band(spark, sf001).collect()
    for cohort in {r.cohort for r in rows}:
        part = [r for r in rows if r.cohort == cohort]
        assert sorted(r.bin for r in part) == list(range(1, 11))
        assert abs(sum(r.estimate for r in part) - 1) < 1e-9
        assert all(r.lower <= r.estimate <= r.upper for r in part)


def test_phrase_intervals_are_tight(spark, sf001):
    filtered = ReviewStudy(spark, sf001).filtered
    from reviewlens.operators.text import flag_phrases
    flagged = filtered.withColumn("cohort", F.when(flag_phrases("reviewText")["flagged"], "phrase").otherwise("other"))
    full = {}
    for m in ["overall", "compound_score", "word_count"]:
        for r in flagged.groupBy("cohort").agg(F.avg(m).alias("v")).collect():
            full[(r.cohort, m)] = r.v
    for r in review_jobs.phrase_cohort_intervals(spark, sf001).collect():
        assert r.lower <= r.estimate <= r.upper
        assert abs(r.estimate - full[(r.cohort, r.measure)]) <= 0.2 * (r.upper - r.lower) / 3.92 + 1e-9


def test_bias_report_laws(spark, sf001):
    rows = review_jobs.review_bias_report(spark, sf001).collect()
    assert {r.cohort for r in rows} == {"incentivized", "other", "whole", "electronics_incentivized", "electronics_other"}
    for r in rows:
        assert r.lower <= r.estimate <= r.upper
        assert (r.significant is None) == (r.cohort == "whole") or r.significant is None


def test_sample_size_and_repeatability(spark, sf001):
    n = ReviewStudy(spark, sf001).raw_reviews.count()
    a = review_jobs.sample_review_records(spark, sf001)
    b = review_jobs.sample_review_records(spark, sf001)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert sorted(r.review_id for r in a.collect()) == sorted(r.review_id for r in b.collect())


def test_approximate_summaries_within_bounds(spark, sf001):
    reviews = ReviewStudy(spark, sf001).enriched_reviews
    n = reviews.count()
    exact = {r.asin: r["count"] for r in reviews.groupBy("asin").count().collect()}
    top = {r.asin: r.reviews for r in review_jobs.approx_top_products(spark, sf001).collect()}
    for asin, c in exact.items():
        if c >= 0.01 * n:
            assert asin in top
        if c < 0.005 * n:
            assert asin not in top
    for asin, est in top.items():
        assert abs(est - exact[asin]) <= 0.005 * n
    scored = ReviewStudy(spark, sf001).scored
    want = {(r.main_category, r.incentivized): r.n for r in
            scored.groupBy("main_category", "incentivized").agg(F.count_distinct("reviewerID").alias("n")).collect()}
    for r in review_jobs.approx_distinct_reviewers(spark, sf001).collect():
        assert abs(r.reviewers - want[(r.main_category, r.incentivized)]) <= 0.05 * want[(r.main_category, r.incentivized)]


def test_reviews_without_metadata_law(spark, sf001):
    missing = review_jobs.reviews_without_metadata(spark, sf001).agg(F.sum("reviews")).first()[0] or 0
    joined = ReviewStudy(spark, sf001).joined.count()
    assert missing + joined == ReviewStudy(spark, sf001).enriched_reviews.count()


def test_outcome_report_unmatched_stage_matches_pandas(spark, sf001):
    from reviewlens.plans import study
    from reviewlens.sources.tables import read_table
    pdf = read_table(spark, sf001, "study_subjects").toPandas()
    rows = {r.treat: r for r in study.matched_outcome_report(spark, sf001).filter("stage = 'unmatched'").collect()}
    for treat, g in pdf.groupby("treat"):
        r, x = rows[treat], g["re78"]
        assert r["count"] == len(x) and abs(r.mean - x.mean()) < 1e-6 and abs(r.std - x.std(ddof=1)) < 1e-6
        for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert abs(r[col] - x.quantile(p)) < 1e-6
        assert abs(r.zero_share - (x == 0).mean()) < 1e-12
    counts = {(r.stage, r.treat): r["count"] for r in study.matched_outcome_report(spark, sf001).collect()}
    assert counts[("matched", 0)] == counts[("matched", 1)]


def test_cohort_comparison_overlap_is_consistent(spark, sf001):
    rows = review_jobs.compare_cohort_intervals(spark, sf001).collect()
    assert rows and {r.scope for r in rows} <= {"all", "electronics"}
    for r in rows:
        if r.incent_lower is not None and r.other_lower is not None:
            separate = r.incent_lower > r.other_upper or r.other_lower > r.incent_upper
            assert r.overlap == (not separate)


def test_bias_report_estimates_near_full_cohort_metrics(spark, sf001):
    full = {(r.cohort, r.metric, r.key): r.value for r in review_jobs.metric_report(spark, sf001).collect()}
    report = review_jobs.review_bias_report(spark, sf001).collect()
    checked = 0
    for r in report:
        if r.metric == "compound_histogram":
            continue
        want = full[(r.cohort, r.metric, r.key)]
        if want is None:
            continue
        assert abs(r.estimate - want) <= 5 * (r.upper - r.lower) / 3.92 + 1e-9, (r, want)
        checked += 1
    assert checked > 100
