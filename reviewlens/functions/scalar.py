"""Scalar column expressions shared by the jobs.

All of them are built from native Spark functions, so they stay inside whole-stage
code generation (higher-order functions excepted) and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier edges: a price p > 0 gets the number of edges strictly below it.
PRICE_TIER_EDGES = [0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 200, 500, 1000]

# Word characters for tokenising: Unicode letters, digits and the underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- dates

def epoch_day(epoch_seconds: str | Column) -> Column:
    """Calendar date (UTC) of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col_of(epoch_seconds) / F.lit(86400)).cast("int"))


def date_parts(epoch_seconds: str | Column) -> dict[str, Column]:
    """UTC timestamp and its day, month and year for an epoch-seconds column."""
    c = col_of(epoch_seconds)
    day = epoch_day(c)
    return {
        "review_ts": F.timestamp_seconds(c),
        "day": F.dayofmonth(day),
        "month": F.month(day),
        "year": F.year(day),
    }


# ---------------------------------------------------------------- numbers

def helpfulness(pair: str | Column) -> dict[str, Column]:
    """``[helpful, total]`` votes as two columns and their ratio (null when total is 0)."""
    c = col_of(pair)
    pos = F.get(c, 0).cast("bigint")
    tot = F.get(c, 1).cast("bigint")
    return {
        "helpful_pos": pos,
        "helpful_tot": tot,
        "helpful_ratio": F.try_divide(pos.cast("double"), tot.cast("double")),
    }


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when either is null or den is 0."""
    d = col_of(den).cast("double")
    return F.when(d != 0, col_of(num).cast("double") / d)


def price_tier(price: str | Column, edges: list[float] = PRICE_TIER_EDGES) -> Column:
    """Right-closed price tier: 0 for a missing or non-positive price, else edges below it."""
    p = col_of(price).cast("double")
    edge_array = F.array(*[F.lit(float(e)) for e in edges])
    return (F.when(p.isNull() | (p <= 0), F.lit(0))
             .otherwise(F.size(F.filter(edge_array, lambda e: e < p))).cast("int"))


def price_tier_label(tier: str | Column, edges: list[float] = PRICE_TIER_EDGES) -> Column:
    """Text label of a tier: 'lo - hi', '1000+' for the open top tier, 'none' for tier 0."""
    t = col_of(tier)
    expr = F.when(t == 0, F.lit("none"))
    for i in range(1, len(edges)):
        expr = expr.when(t == i, F.lit(f"{int(edges[i - 1])} - {int(edges[i])}"))
    return expr.when(t == len(edges), F.lit(f"{int(edges[-1])}+"))


def parse_number(c: str | Column) -> Column:
    """'=12' -> 12, '20,409' -> 20409, ' 1 234 ' -> 1234; null when not a number."""
    return F.regexp_replace(col_of(c), r"[=,\s]", "").try_cast("double")


def parse_percent(c: str | Column) -> Column:
    """'38%' -> 0.38; null when not a number."""
    return F.regexp_replace(col_of(c), r"[%\s]", "").try_cast("double") / F.lit(100.0)


# ---------------------------------------------------------------- strings

def tokenize(text: str | Column) -> Column:
    """Maximal runs of Unicode letters, digits and underscores, in order, case kept."""
    return F.regexp_extract_all(F.coalesce(col_of(text), F.lit("")), F.lit(WORD_PATTERN), 0)


def first_char(c: str | Column) -> Column:
    return F.substring(col_of(c), 1, 1)


def last_word(c: str | Column) -> Column:
    """Last space-separated word; null stays null."""
    return F.substring_index(F.trim(col_of(c)), " ", -1)


def _accent_table() -> tuple[str, str]:
    """Accented letter -> base letter, from each character's canonical decomposition (NFD).

    Covers the Latin blocks U+00C0..U+024F and U+1E00..U+1EFF; a character whose
    decomposition does not start with an ASCII letter is left alone.
    """
    import unicodedata
    src, dst = [], []
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        for code in block:
            ch = chr(code)
            base = unicodedata.normalize("NFD", ch)[:1]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def strip_accents(c: str | Column) -> Column:
    """Replace accented Latin letters by their base letter (é -> e)."""
    return F.translate(col_of(c), _ACCENTED, _PLAIN)


def normalize_name(c: str | Column) -> Column:
    """Cut at the first '(', remove every 'The ', strip accents, keep ASCII letters only."""
    cut = F.substring_index(col_of(c), "(", 1)
    no_the = F.replace(cut, F.lit("The "), F.lit(""))
    return F.regexp_replace(strip_accents(no_the), r"[^A-Za-z]", "")


# ---------------------------------------------------------------- repeatable randomness

def poisson1_weight(u: Column, max_k: int = 12) -> Column:
    """Turn a uniform u into a Poisson(1) count by comparing with cumulative probabilities."""
    import math
    cdf, p, edges = 0.0, math.exp(-1.0), []
    for k in range(max_k):
        cdf += p
        edges.append(cdf)
        p = p / (k + 1)
    expr = F.when(u < F.lit(edges[0]), F.lit(0))
    for k in range(1, max_k):
        expr = expr.when(u < F.lit(edges[k]), F.lit(k))
    return expr.otherwise(F.lit(max_k))


def hash_uniform(*parts: str | Column) -> Column:
    """A fast repeatable uniform in [0, 1) from xxhash64 of the given columns (53 bits)."""
    h = F.xxhash64(*[col_of(p) for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def bin_by_edges(x: str | Column, edges: list[float]) -> Column:
    """Bin number 1..len(edges)-1 for left-closed bins with a closed last bin; null outside."""
    c = col_of(x).cast("double")
    lower_edges = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    inside = (c >= F.lit(float(edges[0]))) & (c <= F.lit(float(edges[-1])))
    return F.when(inside, F.size(F.filter(lower_edges, lambda e: e <= c))).cast("int")


def linspace(lo: float, hi: float, bins: int) -> list[float]:
    """bins + 1 evenly spaced edges from lo to hi, the last exactly hi."""
    step = (hi - lo) / bins
    return [lo + i * step for i in range(bins)] + [float(hi)]
