"""Byte model against a plain implementation that walks the contexts one by one."""

import math
import tracemalloc
from collections import Counter, defaultdict

import pytest

from reviewlens.llm import ppm


def plain_scores(training, texts, order=ppm.ORDER):
    follows = defaultdict(Counter)
    symbols = lambda t: [254] * order + list((t or "").encode().lower()) + [255]
    for text in training:
        s = symbols(text)
        for i in range(order, len(s)):
            for k in range(order + 1):
                follows[tuple(s[i - k:i])][s[i]] += 1

    def chance(context, symbol):
        excluded, p = set(), 1.0
        for k in range(order, -1, -1):
            seen = {x: n for x, n in follows[context[order - k:]].items() if x not in excluded}
            if seen:
                weight = sum(seen.values()) + len(seen)
                if symbol in seen:
                    return p * seen[symbol] / weight
                p *= len(seen) / weight
            excluded |= set(seen)
        return p / (257 - len(excluded))

    return [sum(math.log10(chance(tuple(s[i - order:i]), s[i])) for i in range(order, len(s))) for s in map(symbols, texts)]


@pytest.mark.parametrize("block_bytes", [40, 24 << 20])
def test_scores_match_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ppm, "BLOCK_BYTES", block_bytes)
    texts = ["the cat sat on the mat", "The Dog  sat\ton the log", None, "", "é😀 the", "zzz", "the the the", "the the the", "a b" * 40]
    rows = [(i, t, i % 3 == 1, 1.0) for i, t in enumerate(texts)]
    got = ppm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, value double")).toPandas().set_index("doc_id")
    training = [t for _, t, out, _ in rows if not out]
    words = Counter(w for t in training for w in [*(t or "").lower().split(), None])
    total, kinds = sum(words.values()), len(words)
    for (i, text, out, _), score in zip(rows, plain_scores(training, texts), strict=True):
        tokens = [*(text or "").lower().split(), None]
        row = got.loc[i]
        assert row.score == pytest.approx(score, abs=1e-9)
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (total + kinds + 1)) for w in tokens))
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out, len(tokens), sum(words[w] > 0 for w in tokens), total)


def test_memory_of_counting_follows_distinct_contexts():
    """Many pieces with the same contexts take little more memory than a few."""
    text = " ".join(str(i * i) for i in range(20_000)).encode()

    def peak(pieces):
        tracemalloc.start()
        keys, n = ppm.count_contexts(([text], i % 4 > 0) for i in range(pieces))
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n.sum() == (len(text) + 1) * pieces * 3 // 4 and (keys[1:] > keys[:-1]).all()
        return used

    assert peak(64) < 1.5 * peak(8)


def test_no_rows(spark):
    assert ppm.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
