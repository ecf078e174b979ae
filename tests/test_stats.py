"""Statistics, ranks, matching and propensity scores, checked against exact or brute-force answers."""

import random

import numpy as np
from pyspark.sql import functions as F
from reviewlens.operators import matching
from reviewlens.operators import ranking as RK
from reviewlens.operators import stats as ST
from reviewlens.operators.matching import match_on_score, propensity_scores
from reviewlens.plans import rankings
from reviewlens.plans.study import FEATURES
from reviewlens.plans.wrangling import monthly_averages
from reviewlens.sources import landing as L
from reviewlens.sources.tables import read_table


def test_describe_and_box_stats(spark):
    df = spark.createDataFrame([(1, float(x)) for x in (1, 2, 3, 10)], "g int, v double")
    d = ST.describe(df, ["g"], "v").first()
    assert (d.q25, d.q50, d.q75, d["count"], d["min"], d["max"]) == (1.75, 2.5, 4.75, 4, 1.0, 10.0)
    b = ST.box_stats(df, ["g"], "v").first()
    assert (b.low_whisker, b.high_whisker, b.outliers) == (1.0, 3.0, 1)


def test_correlation_matrix_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.x, r.y): r.coefficient for r in ST.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "c")] is None and got[("c", "c")] is None
    assert abs(got[("a", "b")] - np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1]) < 1e-12


def test_histogram_keeps_empty_bins(spark):
    df = spark.createDataFrame([("x", 0.1), ("x", 0.9), ("y", 0.95)], "g string, v double")
    got = sorted((r.g, r.bin, r["count"]) for r in ST.histogram(df, "v", [0.0, 0.5, 1.0], by=["g"]).collect())
    assert got == [("x", 1, 1), ("x", 2, 1), ("y", 1, 0), ("y", 2, 1)]


def test_ordinal_and_running_sum_match_pandas(spark):
    random.seed(3)
    rows = [(random.randint(0, 3), random.random(), i, random.choice([1, -1])) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, s double, id int, step int").repartition(7)
    got = RK.running_sum(df, ["g"], [F.asc("s"), F.asc("id")], "step", "cum", "cum_min").toPandas()
    import pandas as pd
    want = pd.DataFrame(rows, columns=["g", "s", "id", "step"]).sort_values(["g", "s", "id"])
    want["cum"] = want.groupby("g")["step"].cumsum()
    want["prev_min"] = want.groupby("g")["cum"].transform(lambda c: c.shift(1).cummin().fillna(0).clip(upper=0))
    merged = want.merge(got, on="id", suffixes=("", "_got"))
    assert (merged["cum"] == merged["cum_got"]).all()
    assert (merged["prev_min"] == merged["cum_min"]).all()
    ordered = RK.ordinal(df, [F.asc("s"), F.asc("id")], "o").toPandas().sort_values("o")
    assert list(ordered["o"]) == list(range(1, 501)) and ordered["s"].is_monotonic_increasing


def test_fused_rank_ties(spark):
    m = spark.createDataFrame([("a", 1, 10, "A", "A", 1, 2), ("b", 2, 20, "B", "B", 2, 1), ("c", 3, 30, "C", "C", 3, 3)],
                              "norm_name string, position_a bigint, position_b bigint, name_a string, name_b string, "
                              "rank_a int, rank_b int")
    got = {r.norm_name: (r.fused_rank, r.score) for r in rankings.fuse(m).collect()}
    assert got == {"a": (1, 0.25), "b": (1, 0.25), "c": (3, 1.0)}


def _optimal_cost(tr, co):
    s, l = (sorted(tr), sorted(co)) if len(tr) <= len(co) else (sorted(co), sorted(tr))
    f = [0.0] * (len(l) + 1)
    for i in range(1, len(s) + 1):
        g = [float("inf")] * (len(l) + 1)
        for j in range(1, len(l) + 1):
            g[j] = min(g[j - 1], f[j - 1] + abs(s[i - 1] - l[j - 1]))
        f = g
    return f[len(l)] if s else 0.0


def test_matching_equals_brute_force(spark):
    random.seed(11)
    rows, expect = [], {}
    for case in range(40):
        nt, nc = random.randint(0, 8), random.randint(0, 8)
        grid = random.choice([4, 50, 10 ** 6])
        tr = [random.randint(0, grid) / grid for _ in range(nt)]
        co = [random.randint(0, grid) / grid for _ in range(nc)]
        expect[case] = (_optimal_cost(tr, co), min(nt, nc))
        rows += [(case, case * 100 + i, 1, v) for i, v in enumerate(tr)]
        rows += [(case, case * 100 + 50 + i, 0, v) for i, v in enumerate(co)]
    # The worked example: nearest-first would cost 0.34.
    rows += [(99, 9900, 1, 0.40), (99, 9901, 1, 0.50), (99, 9950, 0, 0.20), (99, 9951, 0, 0.44), (99, 9952, 0, 0.90)]
    expect[99] = (0.26, 2)
    df = spark.createDataFrame(rows, "case int, id bigint, treat int, score double")
    pairs = match_on_score(df, "id", "treat", "score", ["case"]).collect()
    used = [x for p in pairs for x in (p.treated_id, p.control_id)]
    assert len(used) == len(set(used))
    got = {}
    for p in pairs:
        c, n = got.get(p.case, (0.0, 0))
        got[p.case] = (c + p.gap, n + 1)
    for case, (cost, n) in expect.items():
        gc, gn = got.get(case, (0.0, 0))
        assert gn == n and abs(gc - cost) < 1e-9, (case, cost, n, gc, gn)


def test_matching_in_chunks_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(matching, "CHUNK", 5)
    test_matching_equals_brute_force(spark)


def test_matching_of_one_large_block(spark, monkeypatch):
    """The smaller arm lies between two halves of the larger one, so that no row can be cut off."""
    monkeypatch.setattr(matching, "CHUNK", 250_000, raising=False)
    n = 200_000
    df = spark.range(3 * n).select(
        "id", ((F.col("id") >= n) & (F.col("id") < 2 * n)).cast("int").alias("treat"), (F.col("id") / (3 * n)).alias("score"))
    row = match_on_score(df, "id", "treat", "score").agg(
        F.count("*").alias("n"), F.countDistinct("control_id").alias("controls"), F.sum("gap").alias("gap")).first()
    # Each half of the treated rows pairs with the n / 2 controls next to it, n / 2 places away.
    assert (row.n, row.controls) == (n, n) and abs(row.gap - n * (n / 2) / (3 * n)) < 1e-3


def test_propensity_matches_newton_optimum(spark, sf001):
    subjects = read_table(spark, sf001, "study_subjects")
    pdf = subjects.toPandas().sort_values("subject_id")
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy(float) for f in FEATURES])
    y = pdf["treat"].to_numpy(float)
    w = np.zeros(x.shape[1])
    penalty = np.eye(x.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + penalty @ w
        hess = x.T @ (x * (p * (1 - p))[:, None]) + penalty
        w -= np.linalg.solve(hess, grad)
    exact = 1 / (1 + np.exp(-x @ w))
    got = propensity_scores(subjects, "treat", FEATURES, "subject_id").toPandas().sort_values("subject_id")
    assert np.max(np.abs(got["score"].to_numpy() - exact)) < 0.01
    assert abs(got["score"].mean() - y.mean()) < 0.01


def test_daily_average_by_month(spark):
    # Made-up report files: one country, two days in March.
    lines = [("reports/c/1.csv", 1, "date,variable,National,R1"), ("reports/c/1.csv", 2, "2019-03-01,conf_new,2,1"),
             ("reports/c/1.csv", 3, "2019-03-01,prob_new,4,Nr"), ("reports/c/1.csv", 4, "2019-03-01,prob_new,4,Nr"),
             ("reports/c/2.csv", 1, "Date,Variable,National,R1"), ("reports/c/2.csv", 2, '03/02/2019,Cases - confirmed (new),"6",-'),
             ("reports/c/2.csv", 3, "03/02/2019,pct,50%,1")]
    landing = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    got = {(r.measure, r.region): r.daily_average for r in monthly_averages(L.report_lines(landing)).collect()}
    assert got == {("new_cases", "National"): 6.0, ("new_cases", "R1"): 0.5}


def test_flagged_tsv_cells(spark):
    # Made-up yearly table with a flagged value and a missing mark.
    lines = [("tables/t.tsv", 1, "age,unit,sex,geo\\time\t1990 \t1991 "), ("tables/t.tsv", 2, "TOTAL,PC,T,AT\t4.8 i\t: ")]
    landing = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    got = sorted((r.year, r.value, r.flag) for r in L.flagged_tsv(landing, "tables/t.tsv").collect())
    assert got == [(1990, 4.8, "i"), (1991, None, None)]


def test_positions_and_running_sums_hold_over_many_partitions(spark):
    """A million rows in several range partitions, with a column that neither reading needs."""
    n = 1_000_000
    df = spark.range(n, numPartitions=8).select(
        "id", F.xxhash64("id").alias("s"), F.lit(1).alias("one"), F.repeat(F.col("id").cast("string"), 4).alias("extra"))
    summed = RK.running_sum(df, [], [F.asc("s"), F.asc("id")], "one", "pos")
    exact = summed.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(exact) == (n, n, 1, n)
    placed = RK.ordinal(df, [F.asc("s"), F.asc("id")], "pos").select("s", "pos", "extra")
    exact = placed.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.corr(F.col("s").cast("double"), "pos")).first()
    assert tuple(exact)[:4] == (n, n, 1, n) and exact[4] > 0.9999
