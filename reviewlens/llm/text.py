"""Words, shingles and sizes of texts, shared by the corpus operators.

A word is a maximal run of characters other than the space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text in order, A-Z in lower case; an empty array when there are none."""
    parts = F.split(F.translate(whole(text), _UPPER, _LOWER), _GAP)
    return F.filter(parts, lambda w: w != "")


def n_words(text: str | Column) -> Column:
    return F.size(F.filter(F.split(whole(text), _GAP), lambda w: w != "")).cast("bigint")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row.

    Spark computes an argument of a higher-order function anew wherever the expression repeats it;
    a lambda's variable is computed before.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(tokens: Column, n: int) -> Column:
    """64-bit hashes of all runs of ``n`` tokens, in order; empty when there are fewer tokens."""
    def runs(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashed) - n)
        found = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(n)]))
        return F.when(F.size(hashed) >= n, found).otherwise(F.array().cast("array<bigint>"))

    return once(F.transform(tokens, lambda w: F.xxhash64(w)), runs)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts, from which jobs size their blocks."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
