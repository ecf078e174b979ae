"""Ranked search against scores of all documents in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from reviewlens.llm import queries, ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k=10):
    """docs and items are (id, text); ids of items are unique."""
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, length = len(counted), sum(size for _, _, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    found = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(plain_terms(text)) if df[t]}
        scored = []
        for doc_id, c, size in counted:
            m = 100 - 90 + 90 * size * n // length
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return found


def rows(frame):
    return sorted((tuple(r[c] for c in ("item_id", "rank", "doc_id", "score")) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("block, shard, group", [(4, 30, 3), (128, 1 << 16, 1000)])
def test_ranking_matches_all_scores(spark, monkeypatch, tmp_path, block, shard, group):
    monkeypatch.setattr(ranked, "BLOCK", block)
    monkeypatch.setattr(ranked, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranked, "QUERIES_AT_ONCE", group)
    rng = random.Random(4)
    words = [f"W{int(rng.paretovariate(0.6)) % 400}" for _ in range(4000)]
    docs = [(i + 2**60, ". ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 30, 120])))) for i in range(400)]
    docs += [(5, docs[7][1]), (4, docs[7][1]), (4, docs[7][1]), (1, None), (2, ""), (3, "?! ."), (6, "Éa_éa x\x7fY"), (None, docs[9][1])]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 12, 40])))) for i in range(9)]
    items += [(50, docs[7][1]), (51, None), (52, "..."), (53, "nowhere"), (54, "y éa Éa"), (None, docs[9][1])]
    table = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, term string")
    index = ranked.build_index(table.repartition(3), str(tmp_path / "index"))
    found = ranked.search(index, spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == sorted(plain_search(docs, items), key=repr)


def test_blocks_that_cannot_reach_the_threshold_stay_packed(monkeypatch):
    """One rare term decides; the common term's blocks are read only around its documents."""
    monkeypatch.setattr(ranked, "BLOCK", 8)
    shard = ranked._Shard()
    for i in range(2000):
        shard.add(i, [b"common"] * (1 + (i % 500 == 3)) + [b"rare"] * 9 * (i % 500 == 3) + [b"other"] * 4)
    head, *lists = (row for table in shard.tables() for row in table.to_pylist())
    scale = ranked._length_scale(ranked._values(head["counts"], 2000), 2000, head["total"])
    made = []
    for row in lists:
        if row["term"] in ("common", "rare"):
            row["weight"] = 5000 if row["term"] == "rare" else 10
            made.append(ranked.Postings(type("Row", (), row), scale, (2000, head["total"])))
    docs, _ = ranked.best_documents(made, 4)
    assert sorted(docs.tolist()) == [3, 503, 1003, 1503]
    common = min(made, key=lambda p: p.bound)
    assert common.all is None and len(common.scores) == 4


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked.search(ranked.build_index(docs.limit(0), str(tmp_path / "none")), items).count() == 0
    assert ranked.search(ranked.build_index(docs, str(tmp_path / "one")), items.limit(0)).count() == 0


def test_query_over_all_documents(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    expected = plain_search([(r["doc_id"], r["text"]) for r in docs], [(r["item_id"], r["text"]) for r in items])
    assert rows(queries.benchmark_neighbours(spark, sf001)) == sorted(expected, key=repr)
