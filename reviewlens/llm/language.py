"""Language identification with error-correcting output codes.

Each language has a codeword.  For every bit, a binary classifier over hashed three-byte
n-grams tells the languages with that bit set from the others (log-odds of the n-grams, each
language weighing the same).  Decoding adds up the exponential loss of each classifier against
each codeword, weighted by how well the classifier does on the languages' own n-grams, and
takes the nearest codeword.  A text is ambiguous when the second nearest is almost as near.

N-gram counts come from all training texts; what reaches the driver is one count per language
and bucket.  N-grams are taken from letters only, A-Z in lower case.

Null texts and texts without a letter get ``und``, score 0, and count as ambiguous.  So does
every text when no language was learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
UNKNOWN = "und"
PIECE = 1 << 22
_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], dtype=np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed n-grams."""
    raw = np.frombuffer(f" {text} ".encode(), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(raw) - 2, PIECE):
        b = _FOLD[raw[at:at + PIECE + 2]]
        grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(18), minlength=BUCKETS)
    return counts


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """n x bits matrix of -1 and 1: every split of up to 7 languages, else seeded random splits."""
    if n <= 7:
        splits = [[1 if (k >> i) & 1 else -1 for i in range(n)] for k in range(1, 2 ** (n - 1))]
        return np.array(splits, dtype=float).reshape(-1, n).T
    rng = np.random.default_rng(seed)
    bits = 15 * int(np.ceil(np.log2(n)))
    draws = [rng.choice([-1.0, 1.0], (n, bits)) for _ in range(50)]
    return max(draws, key=lambda m: -(m @ m.T - 2 * bits * np.eye(n)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    odds: np.ndarray
    bit_weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, ambiguous) of a text."""
        if text is None or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        counts = ngram_counts(text)
        margins = np.clip(counts @ self.odds / np.sqrt(counts.sum()), -20, 20)
        loss = np.exp(-self.codes * margins) @ self.bit_weights
        near = np.log(loss)
        chances = np.exp(near.min() - near)
        chances /= chances.sum()
        best, second = np.argsort(-chances, kind="stable")[:2]
        return self.languages[best], float(chances[best]), bool(chances[best] < 1.5 * chances[second])


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) that have both."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": counts[seen]})

    rows = labelled.select("text", "lang").dropna().mapInPandas(count, "lang string, bucket int, n long")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[table["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), table["bucket"].to_numpy(int)] = table["n"]
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((1, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    codes = codewords(len(languages))
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    ones = codes > 0
    odds = np.stack([np.log(shares[bit].mean(axis=0) / shares[~bit].mean(axis=0)) for bit in ones.T], axis=1)
    strength = ((shares @ odds) * codes).min(axis=0)
    return LanguageModel(languages, codes, odds, np.clip(strength, 0.05, None) / np.clip(strength, 0.05, None).sum())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``language``: struct of lang, score and ambiguous."""
    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return docs.withColumn("language", predict(F.col(text)))
