"""Near-duplicate groups against all pairs compared in plain Python."""

import random

import pytest

from reviewlens.llm import jaccard


def plain_groups(texts, size, threshold):
    def shingles(t):
        w = (t or "").encode().lower().split()
        n = min(size, len(w))
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= threshold * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("chunk", [5, 1000])
def test_groups_match_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard, "CHUNK", chunk)
    rng = random.Random(8)
    text = lambda n: [f"W{rng.randint(0, 999)}" for _ in range(n)]
    texts = [None, "", " ", "one", "ONE", "a b c", "a b c", "a b"]
    for _ in range(12):
        base = text(rng.choice([8, 40, 150]))
        for _ in range(rng.choice([2, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = "edited"
            if rng.random() < 0.3:
                base = copy
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    expected = plain_groups(texts, 4, 85)
    assert sorted(tuple(r) for r in jaccard.similar_documents(df).collect()) == expected
    assert len({g for _, _, g in expected}) < len(texts)


def test_large_groups_of_unlike_documents_are_spread(spark, monkeypatch):
    """Documents that share a long passage, but mostly too little to link."""
    largest, links = [], jaccard._links

    def counted(groups, *rest):
        largest.append(max(r["count"] for r in groups.groupBy("group").count().collect()))
        return links(groups, *rest)

    monkeypatch.setattr(jaccard, "CHUNK", 20)
    monkeypatch.setattr(jaccard, "_links", counted)
    passage = [f"p{i}" for i in range(90)]
    texts = [" ".join(passage + [f"own{i}x{k}" for k in range(30)]) for i in range(400)]
    texts += [t + " end" for t in texts[::9]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard.similar_documents(df).collect()) == plain_groups(texts, 4, 85)
    assert len(largest) == 2 and max(largest) <= 4 * jaccard.CHUNK


def test_no_rows_and_columns_stay(spark):
    df = spark.createDataFrame([], "doc_id long, text string, label string")
    assert jaccard.similar_documents(df).count() == 0
    copies = spark.createDataFrame([(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (2, None, None)], df.schema)
    kept = jaccard.keep_one_each(copies)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_repeated_rows_stay_single(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (7, "a b c d e f"), (9, None), (9, None), (None, "z")]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(4, 3, 4), (4, 3, 4), (7, 3, 4), (9, 0, 9), (9, 0, 9), (None, 1, None)], key=str)
