"""Quality ranking and language codes: held-out accuracy on texts made here, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import language, quality

SYLLABLES = {"aa": ["the", "ing", "ou"], "bb": ["sch", "ung", "ie"], "cc": ["ción", "que", "ll"], "dd": ["eau", "oi", "é"]}


def sentence(rng, lang, n=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(lang, sentence(rng, lang, rng.randint(3, 60))) for lang in SYLLABLES for _ in range(60 if lang == "aa" else 12)]
    model = language.train(spark.createDataFrame(rows + [(None, "x y"), ("aa", None)], "lang string, text string"))
    assert model.languages == sorted(SYLLABLES)
    held_out = [(lang, sentence(rng, lang)) for lang in SYLLABLES for _ in range(25)]
    assert all(model.predict(text)[0] == lang for lang, text in held_out)
    mixed = spark.createDataFrame([(t,) for t in (None, "", "12 !?", sentence(rng, "bb", 90_000))], "text string")
    got = [r.language for r in language.identify(mixed, model).collect()]
    assert [g.lang for g in got] == ["und", "und", "und", "bb"]
    assert [g.ambiguous for g in got] == [True, True, True, False]


@pytest.mark.parametrize("n", [0, 1])
def test_language_model_of_few_languages(spark, n):
    rows = spark.createDataFrame([("aa", "the thing"), (None, "x")][1 - n:2 - n], "lang string, text string")
    assert language.train(rows).predict("the")[0] == ["und", "aa"][n]


@pytest.mark.parametrize("n", [2, 3, 7, 8, 60])
def test_codewords_differ(n):
    codes = language.codewords(n)
    apart = (codes.shape[1] - codes @ codes.T) / 2 + 1e9 * np.eye(n)
    assert codes.shape[0] == n and apart.min() >= max(1, codes.shape[1] // 5)


def test_quality_ranks_held_out_documents(spark):
    rng = random.Random(6)
    good = [sentence(rng, rng.choice(list(SYLLABLES)), rng.randint(5, 300)) + "." for _ in range(150)]
    bad = [" | ".join(sentence(rng, "aa").split()) for _ in range(20)] + [f"{sentence(rng, 'bb', 1)} " * 80 for _ in range(20)]
    rows = [(t, True) for t in good] + [(t, False) for t in bad] + [(None, None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, good boolean").withColumn("_draw", F.lit(1))
    train, test = df.filter(F.crc32("text") % 3 != 0), df.filter(F.crc32("text") % 3 == 0)
    model = quality.train(train.drop("good"), df, cut_probability=0.3)
    scored = test.select("good", quality.quality_score(model).alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == r.good for r in scored]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("x" * 500_000,)], "text string").select(quality.quality_score(model).alias("s")).collect()
    assert odd[0].s == odd[1].s and all(0 <= r.s <= 1 for r in odd)


@pytest.mark.parametrize("labels, expected", [([True], 1.0), ([False], 0.0), ([], 0.0)])
def test_quality_with_one_kind_of_label(spark, labels, expected):
    rows = spark.createDataFrame([(i, "a b", x) for i, x in enumerate(labels)], "doc_id long, text string, good boolean")
    model = quality.train(rows, rows)
    assert spark.createDataFrame([("a",)], "text string").select(quality.quality_score(model)).first()[0] == pytest.approx(expected)


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    rng = random.Random(9)
    texts = ["copied text"] * 300 + [sentence(rng, "aa", 40) for _ in range(20)] + [f"{sentence(rng, 'bb', 1)} " * 80 for _ in range(20)]
    rows = spark.createDataFrame([(i, t, i < 320) for i, t in enumerate(texts)], "doc_id long, text string, good boolean")
    model = quality.train(rows, rows, max_rows=38)
    scored = rows.select("good", quality.quality_score(model).alias("score")).collect()
    assert all((r.score >= 0.5) == r.good for r in scored)
