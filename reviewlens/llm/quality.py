"""Quality scores learned from preference pairs (Bradley-Terry), cut at a score quantile.

A document is described by a dozen shares and lengths of its whole text.  Every pair of a
document marked good and one marked bad is a preference; logistic loss on the difference of
the two descriptions gives the weights of a linear score, so that the chance of preferring a
to b is the logistic function of their score difference.  The cut is the quantile of the
training scores at the share of bad documents, and scores are moved so that the cut lies at a
stated probability.

The model is fitted on a bounded sample: the labelled documents with the ``max_rows`` smallest
text hashes, and ``PAIRS_EACH`` pairs for each of them.  Equal texts are one text of the sample, which
counts as often as it occurs.  Only hashes and descriptions are moved between tasks, no texts.
Every document is then scored.

Null and empty texts are described by zeros and are scored like any other.  With labels of one
kind only there is nothing to prefer, and every document gets 1 (only good ones) or 0.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 20_000
PAIRS_EACH = 20
_MARKS = ".,;:'\"()-?"
_SYMBOLS = "".join(c for c in string.punctuation if c not in _MARKS).encode()
_SETS = [string.ascii_uppercase.encode(), string.digits.encode(), _SYMBOLS, _MARKS.encode(), b"!", b"|", b"\n"]


def describe(text: str | None) -> list[float]:
    """Length, repetition and make-up of a text, each about 0 to 1."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * (len(_SETS) + 6)
    n = len(words)
    lines = raw.split(b"\n")
    shares = [(len(raw) - len(raw.translate(None, chars))) / len(raw) for chars in _SETS]
    return [np.log1p(n) / 10, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines), len(raw) / n / 20, 1.0, *np.sqrt(shares)]


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    cut_probability: float

    def score(self, described: np.ndarray) -> np.ndarray:
        """Probability-like score; the cut has ``cut_probability``."""
        z = ((described - self.centre) / self.scale) @ self.weights - self.cut
        z += np.log(self.cut_probability / (1 - self.cut_probability))
        return 1 / (1 + np.exp(-np.clip(z, -700, 700)))


def fit(described: np.ndarray, good: np.ndarray, copies: np.ndarray | None = None, cut_probability: float = 0.5,
        penalty: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit by Newton steps on the pairs' logistic loss; row i stands for ``copies[i]`` equal ones."""
    width = described.shape[1]
    if good.all() or not good.any():
        cut = -np.inf if good.any() else np.inf
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), cut, cut_probability)
    copies = np.ones(len(good)) if copies is None else copies.astype(float)
    centre = np.average(described, axis=0, weights=copies)
    scale = np.sqrt(np.average((described - centre) ** 2, axis=0, weights=copies)) + 1e-6
    x = (described - centre) / scale
    rng = np.random.default_rng(seed)
    n = PAIRS_EACH * len(x)
    better, worse = (rng.choice(np.flatnonzero(kind), n, p=copies[kind] / copies[kind].sum()) for kind in (good, ~good))
    pairs, weights = x[better] - x[worse], np.zeros(width)
    for _ in range(50):
        lost = 1 / (1 + np.exp(np.clip(pairs @ weights, -500, 500)))
        slope = pairs.T @ lost / n - penalty * weights
        curve = (pairs * (lost * (1 - lost))[:, None]).T @ pairs / n + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    scores = x @ weights
    order = np.argsort(scores)
    at = int(np.searchsorted(np.cumsum(copies[order]), copies[~good].sum() - 0.5))
    return QualityModel(centre, scale, weights, float(scores[order[at:at + 2]].mean()), cut_probability)


def train(docs: DataFrame, labels: DataFrame, cut_probability: float = 0.5, max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) and their ``labels`` (doc_id, good); rows without either label are left out."""
    known = labels.filter(F.col("good").isNotNull()).select("doc_id", "good")
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("_draw"))
    lowest = hashed.select("doc_id", "_draw").join(known, "doc_id").select("_draw").distinct().orderBy("_draw").limit(max_rows)
    last = lowest.agg(F.max("_draw")).first()[0]

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t) for t in texts])

    chosen = hashed.filter(F.col("_draw") <= F.lit(last)).select("doc_id", "_draw", described("text").alias("described"))
    sample = (chosen.join(known, "doc_id").groupBy("_draw", "good").agg(F.any_value("described").alias("described"), F.count("*").alias("n"))
                    .toPandas().sort_values(["_draw", "good"]))
    values = np.array(sample["described"].tolist(), dtype=float).reshape(len(sample), len(describe(None)))
    return fit(values, sample["good"].to_numpy(bool), sample["n"].to_numpy(), cut_probability)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The score of a text column, 0 to 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            described = np.array([describe(t) for t in texts], dtype=float).reshape(len(texts), len(describe(None)))
            yield pd.Series(model.score(described))

    return score(F.col(text))
