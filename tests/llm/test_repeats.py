"""Removed passages against a count of every string of the given length."""

import random
from collections import Counter

import pytest

from reviewlens.llm import repeats


def plain_removal(texts):
    raw = [(t or "").encode() for t in texts]
    n = Counter(r[i:i + repeats.MATCH] for r in raw for i in range(len(r) - repeats.MATCH + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - repeats.MATCH + 1):
            if n[r[i:i + repeats.MATCH]] > 1:
                gone[i:i + repeats.MATCH] = b"\1" * repeats.MATCH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), runs, bytes(b for b, g in zip(r, gone) if not g)))
    return out


@pytest.mark.parametrize("group, piece", [(1000, 1 << 21), (2, 1000)])
def test_removal_matches_count_of_all_strings(spark, monkeypatch, group, piece):
    monkeypatch.setattr(repeats, "GROUP", group)
    monkeypatch.setattr(repeats, "PIECE", piece)
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [text(n) for n in (300, 370, 420, 700, 2000)]
    texts = [None, "", text(399), "xy " * 400, text(500) + "xy " * 300, "z" * 1500]
    for _ in range(40):
        parts = [text(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            parts += [p[rng.choice([0, 0, 30]):rng.choice([None, None, -45])], text(rng.randint(0, 300))]
        texts.append("".join(parts))
    texts += [texts[10], texts[11][:600] + "!" + texts[11][600:]]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = [tuple(r)[1:] for r in sorted(repeats.remove_repeats(df).collect())]
    assert [(*g[:3], bytes(g[3])) for g in got] == plain_removal(texts)
    assert repeats.remove_repeats(df.filter("false")).count() == 0


def test_maximal_repeats_are_reported_once_with_all_places():
    texts = [b"xabcdefy", b"zabcdefw", b"qabcdek"]
    assert sorted((n, sorted(p)) for n, p in repeats.maximal_repeats(texts, 4)) == [(5, [(2, 1)]), (6, [(0, 1), (1, 1)])]
