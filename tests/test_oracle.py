"""Each query with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from reviewlens.plans import rankings, review_jobs, review_upkeep, study, wrangling
from tests.oracle import compare

CASES = [
    ("review_key_repeats", review_jobs.review_key_repeats, review_jobs.REVIEW_KEY_REPEATS_SQL),
    ("dead_disclosure_rules", review_jobs.dead_disclosure_rules, review_jobs.DEAD_DISCLOSURE_RULES_SQL),
    ("flag_disclosure_phrases", review_jobs.flag_disclosure_phrases, review_jobs.FLAG_DISCLOSURE_PHRASES_SQL),
    ("fetch_reviewed_metadata", review_jobs.fetch_reviewed_metadata, review_jobs.FETCH_REVIEWED_METADATA_SQL),
    ("reconcile_report_totals", wrangling.reconcile_report_totals, wrangling.RECONCILE_REPORT_TOTALS_SQL),
    ("outbreak_monthly_averages", wrangling.outbreak_monthly_averages, wrangling.OUTBREAK_MONTHLY_AVERAGES_SQL),
    ("passenger_survival_rates", wrangling.passenger_survival_rates, wrangling.PASSENGER_SURVIVAL_RATES_SQL),
    ("passenger_age_split_rates", wrangling.passenger_age_split_rates, wrangling.PASSENGER_AGE_SPLIT_RATES_SQL),
    ("deck_survival_rates", wrangling.deck_survival_rates, wrangling.DECK_SURVIVAL_RATES_SQL),
    ("sample_counts_table", wrangling.sample_counts_table, wrangling.SAMPLE_COUNTS_TABLE_SQL),
    ("unemployment_long", wrangling.unemployment_long, wrangling.UNEMPLOYMENT_LONG_SQL),
    ("unemployment_breakdown", wrangling.unemployment_breakdown, wrangling.UNEMPLOYMENT_BREAKDOWN_SQL),
    ("ranking_entries_a", rankings.ranking_entries_a, rankings.RANKING_ENTRIES_A_SQL),
    ("ranking_entries_b", rankings.ranking_entries_b, rankings.RANKING_ENTRIES_B_SQL),
    ("ranking_name_match", rankings.ranking_name_match, rankings.RANKING_NAME_MATCH_SQL),
    ("fused_ranking", rankings.fused_ranking, rankings.FUSED_RANKING_SQL),
    ("ratio_stats_by_region", rankings.ratio_stats_by_region, rankings.RATIO_STATS_BY_REGION_SQL),
    ("best_schools_by_ratio", rankings.best_schools_by_ratio, rankings.BEST_SCHOOLS_BY_RATIO_SQL),
    ("earnings_box_stats", study.earnings_box_stats, study.EARNINGS_BOX_STATS_SQL),
    ("zero_earnings_rate", study.zero_earnings_rate, study.ZERO_EARNINGS_RATE_SQL),
    ("subject_group_labels", study.subject_group_labels, study.SUBJECT_GROUP_LABELS_SQL),
    ("remove_reposted_reviews", review_upkeep.remove_reposted_reviews, review_upkeep.REPOSTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    from tests.conftest import data_root
    import os
    data_dir = f"{data_root()}/{folder}" if os.path.isdir(f"{data_root()}/{folder}") else f"{data_root()}/../{folder}"
    ok, detail = compare(job(spark, data_dir), data_dir, sql)
    assert ok, detail
