"""Report jobs on small rows with results worked out by hand."""

from pyspark.sql import functions as F

from reviewlens.operators.lookup import ArrayLookup
from reviewlens.operators.text import lexicon_entries
from reviewlens.plans import review_reports as R
from reviewlens.plans.rankings import detail_number


def reviews(spark, rows):
    return spark.createDataFrame(
        rows, "incentivized boolean, main_category string, word_count long, sales_rank long, compound_score double")


def test_length_histogram(spark):
    df = reviews(spark, [(True, "A", 0, None, 0.0), (True, "A", 10, None, 0.0), (True, "A", 10, None, 0.0),
                         (True, "A", 1, None, 0.0), (False, "A", 5, None, 0.0)])
    got = {(r["incentivized"], r["bin"]): (r["count"], r["share"]) for r in R.word_count_histogram(df).collect()}
    assert len(got) == 20
    filled = {k: v for k, v in got.items() if v[0]}
    assert filled == {(True, 1): (1, 0.25), (True, 2): (1, 0.25), (True, 10): (2, 0.5), (False, 6): (1, 1.0)}


def test_equal_lengths_fall_into_the_first_bin(spark):
    df = reviews(spark, [(True, "A", 7, None, 0.0)] * 3)
    assert [r["count"] for r in R.word_count_histogram(df).orderBy("bin").collect()] == [3] + [0] * 9


def test_rank_and_sentiment_grid(spark):
    df = reviews(spark, [(True, "A", 1, 0, -1.0), (True, "A", 1, 100, 1.0), (False, "A", 1, 100, 1.0),
                         (False, "A", 1, 50, 0.05), (False, "A", 1, None, 0.0)])
    got = {(r["xbin"], r["ybin"]): r["count"] for r in R.salesrank_sentiment_grid(df).collect()}
    assert got == {(1, 1): 1, (20, 20): 2, (11, 11): 1}


def test_category_shares_of_an_empty_cohort_are_null(spark):
    df = reviews(spark, [(False, "A", 1, 1, 0.0)] * 3 + [(False, "B", 1, 1, 0.0)])
    got = {r["main_category"]: tuple(r)[1:] for r in R.category_shares(df).collect()}
    assert got == {"A": (0, 3, None, 0.75), "B": (0, 1, None, 0.25)}


def test_detail_numbers_stay_inside_their_element(spark):
    page = ('<body><div class="total faculty"><div class="label">Faculty</div></div><div class="number">9</div>'
            '<div class="total faculty"><div class="number">8</div></div>'
            '<div class="total inter"><div><div class="label">x</div></div><p class="number"> 4,362 </p></div></body>')
    df = spark.createDataFrame([(page,), (None,), ("x" * 100_000 + page,)], "html string")
    got = df.select(*[detail_number("html", c) for c in ("total faculty", "total inter", "total student")]).collect()
    assert [tuple(r) for r in got] == [(None, 4362.0, None), (None, None, None), (None, 4362.0, None)]


def test_detail_numbers_below_any_number_of_elements(spark):
    deep = lambda n, inner: f'<DIV id="x" class="total inter">{"<div>" * n}{inner}{"</div>" * n}</DIV><div class="number">7</div>'
    pages = [(0, deep(60, '<div class="number">5</div>')), (1, deep(60, "")), (2, deep(0, "<span>1</span>"))]
    df = spark.createDataFrame(pages, "id int, html string").select("id", detail_number("html", "total inter").alias("n"))
    assert {r["id"]: r["n"] for r in df.collect()} == {0: 5.0, 1: None, 2: None}


def test_a_word_of_two_modifier_kinds_keeps_one_kind_and_its_weight(spark):
    lexicon = spark.createDataFrame([("so", "negation", -0.7), ("so", "booster", 0.3), ("so", "valence", 1.5)],
                                    "token string, kind string, weight double")
    assert tuple(lexicon_entries(lexicon).first()) == ("so", 1.5, "booster", 0.3)


def test_every_lookup_path_finds_the_same(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "k string, v long")
    df = spark.createDataFrame([(1, ["a", "x", "b", "a"]), (2, []), (3, None)], "id long, words array<string>")
    found = []
    for limits in ({}, {"max_held": 0}, {"max_held": 0, "max_broadcast": 0}):
        out = ArrayLookup(table, "k", ["v"], **limits).apply(df, "id", "words", "found")
        found.append([r[0] for r in out.orderBy("id").select(F.transform("found", lambda x: x["v"])).collect()])
    assert found == [[[1, None, 2, 1], [], None]] * 3


def test_replicate_reports_score_each_review_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(number):
        scored.add(1)
        return number % 10 / 10

    rows = spark.range(200).select(
        F.col("id").alias("review_id"), (F.col("id") % 3 == 0).alias("incentivized"), F.lit("Electronics").alias("main_category"),
        F.lit(1).alias("price_tier"), (F.col("id") % 5).cast("double").alias("overall"), score("id").alias("compound_score"),
        F.col("id").alias("word_count"))
    assert R.interval_report(R.cohort_replicate_table(rows)).count() > 0
    assert scored.value == 200
