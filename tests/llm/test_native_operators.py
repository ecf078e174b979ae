"""Secrets, contamination, mixing and fingerprints against plain Python on rows made here."""

import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import contamination, mixing, secrets, simhash
from reviewlens.llm.text import n_words, words

DOCS = "doc_id long, text string, source string, spans int"


def docs(spark, texts, sources=None):
    """Documents with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, sources[i] if sources else "s", 1) for i, t in enumerate(texts)], DOCS)


def test_words_split_only_at_space_and_controls(spark):
    texts = ["A B  c\t\nD\x1cE ", "", None, " \r", "ÀB"]
    got = docs(spark, texts).orderBy("doc_id").select(words("text").alias("w"), n_words("text").alias("n")).collect()
    assert [r.w for r in got] == [["a b", "c", "d\x1ce"], [], [], [], ["Àb"]]
    assert [r.n for r in got] == [3, 0, 0, 0, 1]


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_secret_patterns_and_random_strings(spark):
    # All credentials below are made up for this test.
    rng = random.Random(5)
    key = lambda n: "".join(rng.choice(secrets.ALPHABET[:62]) for _ in range(n))
    long_word = lambda: "".join(rng.choice(["ment", "tion", "er", "lich", "con", "ver"]) for _ in range(7))
    texts = ["é😀 API_KEY = 'abc.123' secret=token:abcdef tokEN: \"x\"", "AKIA" + "Q7" * 9 + " " + "0f" * 12, None, "",
             "token=token=abcdef1 apikey:" + "9" * 40] + [f"say {long_word()} password={key(24)} and {long_word()}" for _ in range(60)]
    hidden = key(32)
    texts.append(f"plain words {hidden} and {long_word()}")
    table = docs(spark, texts)
    rows = secrets.find_secrets(secrets.scan(table), secrets.train(secrets.labelled_samples(table))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        assert sorted((s["start"], s["kind"], s["end"]) for s in row["base"]) == sorted(plain_spans(text))
        added = [text[s["start"]:s["end"]] for s in row["spans"] if s["kind"] == 3]
        assert added == ([hidden] if text and hidden in text else [])
    empty = docs(spark, [None]).filter("false")
    assert secrets.find_secrets(secrets.scan(empty), secrets.train(secrets.labelled_samples(empty))).count() == 0


def test_unseen_keys_are_told_from_uuids_and_identifiers(spark, sf001):
    # All keys and identifiers below are made up for this test.
    rng = random.Random(8)
    corpus = spark.read.parquet(f"{sf001}/documents.parquet")
    model = secrets.train(secrets.labelled_samples(corpus))
    letters = secrets.ALPHABET
    keys = ["q7Zk0VhT2mXw9LrB4nYc8Ds1"] + ["".join(rng.choice(a) for _ in range(rng.randint(20, 48)))
                                           for a in (letters[:62], letters[:64], letters[:26] + letters[52:62]) for _ in range(200)]
    parts = "customer order invoice shipping address report summary handler factory config number index table module".split()
    pick = lambda: [rng.choice(parts) for _ in range(rng.randint(4, 6))]
    plain = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(200)]
    for _ in range(100):
        plain += ["_".join(pick()), "".join(p.title() for p in pick()), "_".join(pick()).upper(), "/".join(pick()),
                  "-".join(pick()) + f"-{rng.randint(0, 9999)}", str(rng.getrandbits(90))]
    samples = spark.createDataFrame([(v, True) for v in keys] + [(v, False) for v in plain], "value string, secret boolean")
    flagged = samples.filter(secrets.random_score(F.col("value"), model) >= 6).collect()
    right = sum(r.secret for r in flagged)
    assert right / len(keys) >= 0.95 and right / len(flagged) >= 0.98
    assert keys[0] in {r.value for r in flagged}


def test_leaked_items_match_plain_containment(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [text(n) for n in (5, 8, 16, 17, 31, 32, 60, 120, 4)] + [None, ""]
    found = []
    for item in items[:9]:
        parts = item.split()
        for drop in (0, 1, len(parts) // 6, len(parts) // 4):
            found.append(f"{text(rng.randint(0, 400))} {' '.join(parts[drop:]).upper()}, {text(50)}")
    found += [None, "", found[0]]
    items_df = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(3, items[3])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.leaked_items(docs(spark, found), items_df).collect()}

    def shingles(t, n):
        w = re.findall(r"[^\W_]+", (t or "").lower())
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}

    expected = set()
    for i, item in enumerate(items):
        n = min(5, len((item or "").split()))
        own = shingles(item, n) if n else set()
        expected |= {(d, i) for d, t in enumerate(found) if own and len(own & shingles(t, n)) >= 0.8 * len(own)}
    assert any(i == 8 for _, i in expected)
    assert got == expected and len(got) > 15
    assert contamination.drop_contaminated(docs(spark, found), items_df).count() == len(found) - len({d for d, _ in got})


@pytest.mark.parametrize("bucket_rows", [3, 2_000])
def test_mix_meets_water_filled_targets(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(2)
    sizes = [("a", 30), ("b", 5), ("c", 400), (None, 60), ("empty", 0)]
    rows = [(s, " ".join("w" * rng.randint(1, 9))) for s, n in sizes for _ in range(n)] + [("a", None), ("empty", ""), ("a", "x x"), ("a", "x x")]
    df = docs(spark, [t for _, t in rows], [s for s, _ in rows])
    weights = mixing.cyclic_weights(df, [3.0, 1.0, 2.0])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}
    plan = mixing.schedule(df, weights).toPandas()
    own = {s: sum(len((t or "").split()) for x, t in rows if x == s) for s, _ in sizes}
    weight = {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * own[s], level * weight[s]) for s in own)
        low, high = (level, high) if total < 1.5 * sum(own.values()) else (low, level)
    for source, group in plan.groupby(plan.source.fillna("none")):
        name = None if source == "none" else source
        target = min(2 * own[name], level * weight[name])
        assert abs(group.target.iloc[0] - target) < 1e-3 and abs(group.taken.sum() - target) <= 1.5
    assert (plan.groupby("doc_id").taken.sum() <= 2 * plan.groupby("doc_id")["size"].first()).all()
    mixed = mixing.mix(df, weights)
    assert mixed.columns == df.columns
    assert abs(mixed.select(F.sum(n_words("text"))).first()[0] - 1.5 * sum(own.values())) < 25
    assert mixing.mix(df.filter("false"), weights).count() == 0


def test_fingerprints_follow_votes_and_close_pairs_are_complete(spark):
    rng = random.Random(3)
    base = " ".join(f"w{rng.randint(0, 80)}" for _ in range(200))
    near = [base.replace(f"w{i} ", f"v{i} ") for i in range(12)]
    texts = [base, base, None, "", "one"] + near + [" ".join(f"u{rng.randint(0, 80)}" for _ in range(100)) for _ in range(20)]
    prints = simhash.fingerprints(docs(spark, texts), ["doc_id"])
    bits = {r.doc_id: tuple(r.bits) for r in prints.collect()}
    assert bits[0] == bits[1] and bits[2] == bits[3] == (0, 0) != bits[4]
    whole = lambda b: (b[0] % 2**64) << 64 | (b[1] % 2**64)
    apart = lambda a, b: (whole(a) ^ whole(b)).bit_count()
    different = set(bits.values())
    expected = {(a, b, apart(a, b)) for a in different for b in different if a < b and apart(a, b) <= 20}
    got = {(tuple(r.bits_a), tuple(r.bits_b), r.distance) for r in simhash.close_pairs(prints, 20).collect()}
    assert got == expected and got


@pytest.mark.parametrize("bucket_rows", [1, 2, 2000])
def test_edited_text_takes_the_start_of_the_next_document(spark, bucket_rows):
    texts = ["0123456789é", "", "ab", "😀😀😀xyz", "q" * 50]
    df = docs(spark, texts)
    got = {r.doc_id: r for r in simhash.edited_texts(df, bucket_rows).collect()}
    for i, text in enumerate(texts):
        cut, following = len(text) // 3, texts[i - 1]
        assert got[i].edited == text[:len(text) - cut] + following[:cut]
        assert (got[i].n_chars, got[i].next_id) == (len(text), (i - 1) % len(texts))
