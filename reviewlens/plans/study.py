"""Observational study of a job-training programme (``study_subjects``).

Propensity scores from a penalised logistic regression, optimal one-to-one matching on
them (overall and within ethnicity strata), covariate balance before and after matching,
and summaries of 1978 earnings per arm.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import matching as M
from reviewlens.operators import stats as ST
from reviewlens.operators import wrangle as W
from reviewlens.sources.stages import StageStore, ensure_checkpoint_dir
from reviewlens.sources.tables import read_table

FEATURES = ["age", "educ", "black", "hispan", "married", "nodegree", "re74", "re75"]
BINARY = ["black", "hispan", "married", "nodegree"]
NUMERIC = ["age", "educ", "re74", "re75"]
STRATA = ["black", "hispan"]


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_subjects")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.propensity_scores(subjects(spark, data_dir), "treat", FEATURES, "subject_id")


def pairs(spark: SparkSession, data_dir: str, strata: list[str] | None = None) -> DataFrame:
    s = scores(spark, data_dir)
    if strata:
        s = s.join(subjects(spark, data_dir).select("subject_id", *strata), "subject_id")
    return M.match_on_score(s, "subject_id", "treat", "score", strata)


def check_pairs(pairs_df: DataFrame, scored: DataFrame, strata: list[str] | None = None) -> dict:
    """No subject in two pairs, and min(treated, controls) pairs per stratum."""
    used = pairs_df.select(F.explode(F.array("treated_id", "control_id")).alias("id"))
    repeats = used.groupBy("id").count().filter("count > 1").count()
    key = list(strata or [])
    arms = scored.groupBy(*key).agg(F.sum("treat").alias("t"), F.count(F.lit(1)).alias("n"))
    want = arms.select(*key, F.least("t", F.col("n") - F.col("t")).alias("want"))
    got = pairs_df.groupBy(*key).agg(F.count(F.lit(1)).alias("got")) if key else \
        pairs_df.agg(F.count(F.lit(1)).alias("got"))
    if key:
        bad = want.join(got, key, "left").filter(F.coalesce("got", F.lit(0)) != F.col("want")).count()
    else:
        bad = int(want.first()["want"] != got.first()["got"])
    return {"repeated_subjects": repeats, "strata_with_wrong_count": bad}


def staged_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stage, subject_id) for all subjects and for the subjects of each matching."""
    ensure_checkpoint_dir(spark)
    subj = subjects(spark, data_dir)
    scored = scores(spark, data_dir)
    matched = M.match_on_score(scored, "subject_id", "treat", "score")
    strata = M.match_on_score(scored.join(subj.select("subject_id", *STRATA), "subject_id"),
                              "subject_id", "treat", "score", STRATA)
    members = lambda p, stage: p.select(F.explode(F.array("treated_id", "control_id")).alias("subject_id")) \
        .withColumn("stage", F.lit(stage))
    return (subj.select("subject_id", F.lit("unmatched").alias("stage"))
                .unionByName(members(matched, "matched")).unionByName(members(strata, "strata"))
                .checkpoint(eager=True))


# ---------------------------------------------------------------- jobs

def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores(spark, data_dir)


def match_on_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scores(spark, data_dir)
    p = M.match_on_score(scored, "subject_id", "treat", "score")
    store = StageStore.new_run(spark, "match_on_score")
    saved = store.parquet("pairs", p)
    checks = check_pairs(saved, scored)
    if any(checks.values()):
        raise RuntimeError(f"matching check failed: {checks}")
    return saved


def match_within_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pairs(spark, data_dir, STRATA)
    return p.select(*[F.col(c).cast("bigint") for c in STRATA], "treated_id", "control_id", "gap")


def covariate_balance(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    subj = subjects(spark, data_dir)
    sets = staged_sets(spark, data_dir).join(subj, "subject_id")
    arm = ["stage", "treat"]
    sizes = sets.groupBy(*arm).agg(F.count(F.lit(1)).alias("_n"))
    binary_long = sets.select(*arm, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("bin")) for f in BINARY])).alias("e")) \
        .select(*arm, "e.feature", "e.bin")
    binary_counts = binary_long.groupBy(*arm, "feature", "bin").agg(F.count(F.lit(1)).alias("_c"))
    # Every (stage, arm, binary feature) gets both bins, an empty one with share 0.
    grid = sizes.select(*arm, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(b).alias("bin")) for f in BINARY for b in (0, 1)])).alias("g")) \
        .select(*arm, "g.feature", "g.bin")
    parts = [grid.join(binary_counts, [*arm, "feature", "bin"], "left")
                 .withColumn("_c", F.coalesce("_c", F.lit(0)).cast("bigint"))]
    for f in NUMERIC:
        edges = ST.equal_width_edges(subj, f, bins)
        h = ST.histogram(sets.withColumn("feature", F.lit(f)), f, edges, by=[*arm, "feature"])
        parts.append(h.select(*arm, "feature", "bin", F.col("count").alias("_c")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.join(sizes, arm).select(
        "stage", F.col("treat").cast("bigint"), "feature", F.col("bin").cast("int"),
        (F.col("_c") / F.col("_n")).alias("share"))


def mean_differences(sets: DataFrame) -> DataFrame:
    """Standardized mean difference of each covariate between the arms, at every stage.

    The unit is the root of the mean of both arms' sample variances over all subjects, before and
    after matching.  Null where an arm is empty or nothing varies.
    """
    treated, control = F.col("treat") == 1, F.col("treat") == 0

    def sides(stat, f: str) -> list:
        return [stat(F.when(arm, F.col(f))) for arm in (treated, control)]

    entries = []
    for f in FEATURES:
        (mean_t, mean_c), (var_t, var_c) = sides(F.avg, f), sides(F.var_samp, f)
        entries.append(F.struct(F.lit(f).alias("covariate"), (mean_t - mean_c).alias("gap"), F.sqrt((var_t + var_c) / 2).alias("unit")))
    long = sets.groupBy("stage").agg(F.array(*entries).alias("e")).select("stage", F.explode("e").alias("e")).select("stage", "e.*")

    def at(stage: str, column: str):
        return F.max(F.when(F.col("stage") == stage, F.col(column)))

    return long.groupBy("covariate").agg(*[
        F.try_divide(at(stage, "gap"), at("unmatched", "unit")).alias(name)
        for name, stage in (("smd_before", "unmatched"), ("smd_matched", "matched"), ("smd_strata", "strata"))])


def matched_pairs_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """See how far each matching evens out the covariates of treated and control subjects."""
    return mean_differences(staged_sets(spark, data_dir).join(subjects(spark, data_dir), "subject_id"))


def matched_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = staged_sets(spark, data_dir).join(subjects(spark, data_dir), "subject_id")
    return ST.describe(sets, ["stage", "treat"], "re78")


def earnings_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.box_stats(subjects(spark, data_dir), ["treat"], "re78")


def earnings_log_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    pos = subjects(spark, data_dir).filter(F.col("re78") > 0)
    mm = ST.scalar_aggregates(pos, lo=F.min("re78"), hi=F.max("re78"))
    if mm["lo"] is None:
        edges = [1.0] * (bins + 1)
    else:
        lo, hi = math.log(mm["lo"]), math.log(mm["hi"])
        edges = [math.exp(lo + i * (hi - lo) / bins) for i in range(bins + 1)]
        edges[0], edges[-1] = float(mm["lo"]), float(mm["hi"])
    hist = ST.histogram(pos, "re78", edges, by=["treat"])
    sizes = pos.groupBy("treat").agg(F.count(F.lit(1)).alias("_n"))
    return hist.join(sizes, "treat").select(
        "treat", "bin", "lo", "hi", "count", (F.col("count") / F.col("_n")).alias("share"))


def zero_earnings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    subj = subjects(spark, data_dir)
    entries = [F.struct(F.lit("all").alias("feature"), F.lit(0).cast("bigint").alias("value"))] + \
              [F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("value")) for f in BINARY]
    long = subj.select("treat", "re78", F.explode(F.array(*entries)).alias("e")).select("treat", "re78", "e.*")
    return long.groupBy("treat", "feature", "value").agg(
        F.count(F.lit(1)).alias("subjects"), F.avg((F.col("re78") == 0).cast("double")).alias("rate"))


def subject_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    subj = subjects(spark, data_dir)
    group = W.indicator_label(["black", "hispan"], ["black", "hispanic"], "other")
    counts = subj.groupBy("treat", group.alias("group")).agg(F.count(F.lit(1)).alias("subjects"))
    return ST.shares_within(counts, "subjects", ["treat"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Quartiles of 1978 earnings per arm, whiskers within 1.5 IQR and the outlier count.
EARNINGS_BOX_STATS_SQL = """
WITH q AS (SELECT treat, quantile_cont(re78, 0.25) AS q1, quantile_cont(re78, 0.5) AS q2,
                  quantile_cont(re78, 0.75) AS q3 FROM study_subjects GROUP BY treat)
SELECT s.treat, q1, q2, q3,
       min(re78) FILTER (WHERE re78 >= q1 - 1.5 * (q3 - q1) AND re78 <= q3 + 1.5 * (q3 - q1)) AS low_whisker,
       max(re78) FILTER (WHERE re78 >= q1 - 1.5 * (q3 - q1) AND re78 <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       count(*) FILTER (WHERE re78 < q1 - 1.5 * (q3 - q1) OR re78 > q3 + 1.5 * (q3 - q1)) AS outliers
FROM study_subjects s JOIN q USING (treat) GROUP BY s.treat, q1, q2, q3
"""

# Share of subjects without 1978 earnings, per arm and per arm and binary covariate.
ZERO_EARNINGS_RATE_SQL = """
WITH long AS (
  SELECT treat, re78, 'all' AS feature, 0 AS value FROM study_subjects
  UNION ALL SELECT treat, re78, 'black', black FROM study_subjects
  UNION ALL SELECT treat, re78, 'hispan', hispan FROM study_subjects
  UNION ALL SELECT treat, re78, 'married', married FROM study_subjects
  UNION ALL SELECT treat, re78, 'nodegree', nodegree FROM study_subjects)
SELECT treat, feature, CAST(value AS BIGINT) AS value, count(*) AS subjects, avg(CASE WHEN re78 = 0 THEN 1.0 ELSE 0.0 END) AS rate
FROM long GROUP BY ALL
"""

# Decoded ethnicity group per arm with its share of the arm.
SUBJECT_GROUP_LABELS_SQL = """
WITH g AS (SELECT treat, CASE WHEN black = 1 THEN 'black' WHEN hispan = 1 THEN 'hispanic' ELSE 'other' END AS "group"
           FROM study_subjects)
SELECT treat, "group", count(*) AS subjects, count(*) / sum(count(*)) OVER (PARTITION BY treat) AS share
FROM g GROUP BY treat, "group"
"""
