"""Find secrets in texts: fixed patterns, and Markov models of random strings.

Three kinds come from patterns: ``assign`` (a value given to a password, token, key or the
like), ``access`` (cloud access keys) and ``hex`` (long lower-case hexadecimal runs).

The fourth, ``random``, comes from character Markov models of random strings and of ordinary
identifiers.  A run of 20 or more key characters is a secret when the logarithm of
the ratio of its likelihoods reaches a threshold.  The models are trained from labelled
samples that don't depend on the patterns: strings drawn from the usual key alphabets, against
UUIDs and identifiers in which the corpus's own words are joined.  Their counts are a table of
character pairs, at most 67 x 67 for each kind of sample, whatever the corpus.

All steps are Spark SQL expressions within a row.  Positions are code points, ends exclusive.
Null texts count as empty and have no secrets; repeated rows are judged one by one, and texts of
any length are searched whole.  Input columns called ``base``, ``candidates`` or ``spans`` are replaced.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.text import once, whole

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SIDE = len(ALPHABET) + 1
FALL_BACK = 500.0
PAIRS_PER_KIND = 100_000.0
MADE = 5_000  # strings drawn for each key alphabet, and UUIDs
KEY_ALPHABETS = {"base64": ALPHABET[:64], "letters and digits": ALPHABET[:62],
                 "capitals and digits": ALPHABET[:26] + ALPHABET[52:62], "small letters and digits": ALPHABET[26:62]}
PLAIN_WORD = r"(?<![a-z0-9+/=])[a-z]{2,20}(?![a-z0-9+/=])"


def matches(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches: array of (start, kind, end, value)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    gaps = F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")

    def step(state, x):
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["all"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    parts = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("all"), values.alias("value"))
    folded = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.size(found) > 0, folded).otherwise(none)


def scan(docs: DataFrame) -> DataFrame:
    """Adds ``base`` (pattern matches) and ``candidates`` (runs of key characters outside them)."""
    text = whole("text")
    assigned = F.filter(matches(text, ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= 6)
    rows = docs.withColumn("base", F.concat(assigned, matches(text, ACCESS, 1), matches(text, HEX, 2)))
    free = F.filter(matches(text, CANDIDATE, 3), lambda c: ~F.exists(
        F.col("base"), lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"])))
    return rows.withColumn("candidates", free)


def random_strings(spark: SparkSession, number: int = MADE, length: int = 40) -> DataFrame:
    """(kind, value): repeatable strings of characters drawn evenly from each key alphabet."""
    def drawn(kind: str, letters: str) -> Column:
        letter = lambda i: F.substr(F.lit(letters), F.pmod(F.xxhash64("id", i, F.lit(kind)), F.lit(len(letters))).cast("int") + 1, F.lit(1))
        value = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(length)), letter), "")
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    return spark.range(number).select(F.inline(F.array(*[drawn(k, letters) for k, letters in KEY_ALPHABETS.items()])))


def ordinary_strings(docs: DataFrame, number: int = MADE) -> DataFrame:
    """(kind, value): each word of the texts in the usual forms of identifiers, and UUIDs."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(whole("text")), F.lit(PLAIN_WORD), 0))
    w, title, capitals = F.col("w"), F.initcap("w"), F.upper("w")
    forms = {"joined": F.concat_ws("_", w, w), "title": F.concat(w, title, title), "capitals": F.concat_ws("_", capitals, capitals),
             "path": F.concat_ws("/", w, w), "numbered": F.concat_ws("-", w, w, F.pmod(F.hash("w"), F.lit(10_000)).cast("string"))}
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in forms.items()])
    identifiers = docs.select(F.explode(found).alias("w")).distinct().select(F.inline(kinds))
    digits = F.md5(F.col("id").cast("string"))
    parts = [F.substring(digits, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    uuids = docs.sparkSession.range(number).select(F.lit("uuid").alias("kind"), F.concat_ws("-", *parts).alias("value"))
    return identifiers.unionByName(uuids)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """(kind, value, secret) for training, with the words of all texts of ``docs``."""
    return (random_strings(docs.sparkSession).withColumn("secret", F.lit(True))
            .unionByName(ordinary_strings(docs).withColumn("secret", F.lit(False))))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _pairs(value: Column) -> Column:
    codes = _codes(value)
    following = F.slice(codes, F.lit(2), F.greatest(F.size(codes) - 1, F.lit(0)))
    joined = F.zip_with(codes, following, lambda a, b: a * _SIDE + b)
    return F.slice(joined, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0)))


def train(samples: DataFrame) -> dict[bool, list[list[float]]]:
    """One Markov model for each kind of sample, by label: the log-chance of every character pair.

    Rare first characters fall back on how common the second one is.  Both labels must occur.
    """
    pairs = samples.select("secret", "kind", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts: dict[tuple[bool, str], np.ndarray] = {}
    for r in pairs.groupBy("secret", "kind", "pair").agg(F.count("*").alias("n")).collect():
        counts.setdefault((r["secret"], r["kind"]), np.zeros((_SIDE, _SIDE)))[divmod(r["pair"], _SIDE)] = r["n"]
    models: dict[bool, list[list[float]]] = {True: [], False: []}
    for (secret, _), n in sorted(counts.items()):
        n = n * PAIRS_PER_KIND / n.sum()
        second = 0.5 * n.sum(axis=0) / n.sum() + 0.5 / _SIDE
        models[secret].append(np.log((n + FALL_BACK * second) / (n.sum(axis=1, keepdims=True) + FALL_BACK)).ravel().tolist())
    return models


def random_score(value: Column, models: dict[bool, list[list[float]]]) -> Column:
    """Log-likelihood ratio of the best model of each label: above 0 a string is more like a random one."""
    def likelihood(pairs: Column, label: bool) -> Column:
        tables = F.from_json(F.lit(json.dumps(models[label])), "array<array<double>>")
        return F.array_max(F.transform(tables, lambda chances: F.aggregate(
            pairs, F.lit(0.0), lambda total, p: total + F.get(chances, p))))

    return once(_pairs(value), lambda pairs: likelihood(pairs, True) - likelihood(pairs, False))


def find_secrets(scanned: DataFrame, models: dict[bool, list[list[float]]], threshold: float = 6.0) -> DataFrame:
    """Adds ``spans``: all secrets as (start, kind, end, value), by start, then kind."""
    found = F.filter("candidates", lambda c: random_score(c["value"], models) >= threshold)
    return scanned.withColumn("spans", F.sort_array(F.concat("base", found)))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
