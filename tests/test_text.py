"""Text operators: bigrams, disclosure flags and sentiment rules, on rows built here."""

from pyspark.sql import functions as F

from reviewlens.operators import text as X
from reviewlens.plans.reviews import add_bigrams, add_flags
from reviewlens.sources.tables import read_table


def test_adjacent_pairs(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b", "c"],)], "a array<string>")
    got = [[tuple(p) for p in r[0]] for r in df.select(X.adjacent_pairs("a")).collect()]
    assert got == [[], [], [("a", "b"), ("b", "c")]]


def test_disclosure_rules_are_ordered(spark, sf001):
    # Made-up review sentences.
    rows = [(1, ["I", "received", "it", "for", "free"]), (2, ["free", "to", "receive"]), (3, [])]
    df = spark.createDataFrame(rows, "review_id bigint, tokens array<string>")
    tagged = add_bigrams(df, read_table(spark, sf001, "stop_words"), read_table(spark, sf001, "word_forms"))
    flagged = {r.review_id: r for r in add_flags(tagged, read_table(spark, sf001, "disclosure_rules")).collect()}
    assert flagged[1].lemmas == ["receive", "free"] and flagged[1].incentivized
    assert flagged[1].matched == ["receive free"]
    assert not flagged[2].incentivized and flagged[2].matched == []
    assert flagged[3].bigrams == [] and not flagged[3].incentivized


def test_phrase_flags_are_case_sensitive(spark):
    df = spark.createDataFrame([("an honest review",), ("Honest Review",), (None,),
                                ("honest review, in exchange for a disclaimer",)], "t string")
    got = [tuple(r) for r in df.select(*[c.alias(k) for k, c in X.flag_phrases("t").items()]).collect()]
    assert got == [(True, 1), (False, 0), (False, 0), (True, 3)]


def test_sentiment_rules(spark, sf001):
    texts = ["not good", "good", "very good", "very GOOD", "very GOOD!!", "", "the box", "bad but good",
             "good but bad", "I love it :)", "never so bad"]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, t string")
    scored = X.sentiment_scores(df, "id", "t", read_table(spark, sf001, "word_lexicon"))
    got = {r.id: r for r in scored.collect()}
    c = lambda i: got[i].compound_score
    assert c(0) < 0 < c(1) < c(2) < c(3) < c(4)
    assert c(5) == 0 and c(6) == 0
    assert c(7) > 0 and c(8) < 0  # the clause after the contrast word weighs more
    assert c(9) > c(1)
    for r in got.values():
        shares = r.positive_score + r.negative_score + r.neutral_score
        assert -1 <= r.compound_score <= 1
        assert all(0 <= s <= 1 for s in (r.positive_score, r.negative_score, r.neutral_score))
        assert abs(shares - 1) < 1e-9 or shares == 0


def test_dead_rules_name_the_stop_word(spark):
    rules = spark.createDataFrame([("opinion", "own"), ("Own", "x"), ("free", "sample"), ("opinion", "own")],
                                  "first string, second string")
    stops = spark.createDataFrame([("own",), ("the",)], "word string")
    got = sorted(tuple(r) for r in X.dead_rules(rules, stops).collect())
    assert got == [("Own", "x", "own"), ("opinion", "own", "own")]
