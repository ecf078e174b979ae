"""Groups of close fingerprints against all pairs compared in plain Python."""

import random
from itertools import combinations

import pytest
import xxhash

from reviewlens.llm import covering, queries
from reviewlens.llm.components import connect


def plain_print(text, size=4):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return group


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_a_mask_drops_any_positions_within_the_radius(radius):
    masks = covering.covering_masks(radius)
    for places in combinations(range(64), radius):
        differing = sum(1 << p for p in places)
        assert any(not differing & m for m in masks)


def test_fingerprints_of_long_and_short_texts(monkeypatch):
    monkeypatch.setattr(covering, "_HASHES_AT_ONCE", 7)
    rng = random.Random(2)
    texts = [None, "", " \t\n", "one", "Two words", "a b c", "a b c d", "É é e", "x\x00y z"]
    texts += [" ".join(rng.choice("abCdEfg") for _ in range(n)) for n in (5, 6, 40, 500)]
    assert [covering.fingerprint(t) for t in texts] == [plain_print(t) for t in texts]


@pytest.mark.parametrize("chunk", [3, 20_000])
def test_groups_of_crowded_buckets(spark, monkeypatch, chunk):
    """Clouds of close fingerprints, chains of them, and unlike ones that share the bits of a mask."""
    monkeypatch.setattr(covering, "CHUNK", chunk)
    rng = random.Random(5)
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = [0, (1 << 64) - 1]
    for _ in range(6):
        centre = rng.getrandbits(64)
        prints += [flip(centre, rng.randint(0, 4)) for _ in range(25)]
        for _ in range(8):
            centre = flip(centre, 4)
            prints.append(centre)
    mask, kept = covering.covering_masks(4)[9], rng.getrandbits(64)
    prints += [(kept & mask) | (rng.getrandbits(64) & ~mask) for _ in range(40)]
    prints = sorted(set(prints))
    table = spark.createDataFrame([(signed(p), i % 3 + 1) for i, p in enumerate(prints)], "bits long, copies long")
    roots = {r["bits"]: r["root"] for r in covering.link_prints(table, 4).collect()}
    groups = {}
    for i, g in enumerate(plain_groups(prints, 4)):
        groups.setdefault(g, []).append(signed(prints[i]))
    assert len(groups) > 40
    for members in groups.values():
        assert {roots.get(m, m) for m in members} == {min(members)}


def test_documents_with_odd_rows(spark):
    rng = random.Random(3)
    base = [f"w{rng.randint(0, 99)}" for _ in range(400)]
    edited = [*base[:200], "new", *base[201:]]
    rows = [(5, None, 1), (3, "", 1), (9, " ".join(base), 1), (9, " ".join(base), 1), (4, " ".join(edited), 2),
            (None, " ".join(base).upper(), 2), (8, "something else", 3), (None, "on its own", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    found = sorted(covering.near_duplicate_groups(docs).select("doc_id", "component_id").collect(), key=repr)
    assert (plain_print(rows[2][1]) ^ plain_print(rows[4][1])).bit_count() <= 4
    assert found == sorted([(5, 3), (3, 3), (9, 4), (9, 4), (4, 4), (None, 4), (8, 8), (None, None)], key=repr)
    assert covering.near_duplicate_groups(docs.limit(0)).count() == 0


def test_query_over_all_documents(spark, sf001):
    found = {r["doc_id"]: r for r in queries.close_fingerprint_groups(spark, sf001).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    ids = sorted(texts)
    prints = [plain_print(texts[i]) for i in ids]
    assert [found[i]["fingerprint"] for i in ids] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in ids] == [ids[g] for g in plain_groups(prints, 4)]


def test_a_long_chain_is_one_component(spark):
    """Many rounds: plans and their size estimates must not grow with them."""
    ids = list(range(1500))
    random.Random(1).shuffle(ids)
    found = connect(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert [tuple(r) for r in found.groupBy("root").count().collect()] == [(0, 1500)]
