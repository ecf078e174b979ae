"""Find and remove long passages that occur more than once, byte by byte.

A byte goes when it lies in a string of ``MATCH`` bytes that also starts somewhere else, in another
document or the same one.  Strings never run over the end of a document.

Each string of that length is looked up under its anchor: the run of ``GRAM`` bytes in it with the
smallest hash.  Equal strings have equal anchors, so everything that could match a string lies in
the group of its anchor.  An occurrence of an anchor has a context, the stretch of text that all
strings with this anchor cover.  Contexts that occur twice are repeated as a whole.

Among the different contexts of an anchor, an enhanced suffix array finds the rest.  Suffixes are
sorted, and one scan with a stack walks the tree of their common-prefix intervals.  An interval
whose suffixes are preceded by different bytes is a maximal repeat, and all its occurrences are
reported.  Anchors with more than ``GROUP`` different contexts, such as the start of a passage found
in very many documents, are spread over the cluster instead: their strings are hashed and counted.

Null texts count as empty.  Repeated rows repeat each other.  Texts below ``MATCH`` bytes stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text import whole
from reviewlens.sources.stages import StageStore

MATCH, GRAM = 400, 200
GROUP = 1000
PIECE = 1 << 21
_PLACE = 24  # low bits that hold a position while hashes are compared
_rng = np.random.default_rng(31)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_rng.integers(1, 1 << 62)) * 2 + 1


class _Hashes:
    """Hashes of any stretch of a text, from running sums of its bytes times powers of an odd number."""

    powers = inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, raw: np.ndarray):
        if len(self.powers) <= len(raw):
            n = max(len(raw) + 1, PIECE + MATCH)
            for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(_Hashes, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[raw] * self.powers[:len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return h ^ (h >> np.uint64(29))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        x = np.minimum(x[:len(x) - reach], x[reach:])
        reach *= 2
    return np.minimum(x[:len(x) - (width - reach)], x[width - reach:]) if width > reach else x


def anchors(raw: np.ndarray) -> np.ndarray:
    """Rows of (anchor hash, context hash, first string's start, context's end) of a text."""
    if len(raw) < MATCH:
        return np.zeros((4, 0), dtype=np.int64)
    found = []
    for at in range(0, len(raw) - MATCH + 1, PIECE):
        part = raw[at:at + PIECE + MATCH - 1]
        hashes = _Hashes(part)
        places = np.arange(len(part) - GRAM + 1)
        grams = hashes.of(places, places + GRAM)
        ranked = (grams >> np.uint64(_PLACE) << np.uint64(_PLACE)) | places.astype(np.uint64)
        chosen = (_sliding_min(ranked, MATCH - GRAM + 1) & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        end = np.append(first[1:], len(chosen)) - 1 + MATCH
        where = chosen[first]
        context = hashes.of(first, end) ^ ((where - first).astype(np.uint64) << np.uint64(32) | (end - first).astype(np.uint64))
        found.append(np.stack([grams[where].view(np.int64), context.view(np.int64), first + at, end + at]))
    return np.concatenate(found, axis=1)


def maximal_repeats(texts: Sequence[bytes], length: int = MATCH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(length, occurrences) of maximal repeats of ``length`` bytes or more; an occurrence is (text, start).

    An occurrence is reported with the longest repeat that starts there.
    """
    # Suffixes that share their first ``length`` bytes with no other are in no interval.
    heads: dict[bytes, list[tuple[int, int]]] = {}
    for t, text in enumerate(texts):
        for s in range(len(text) - length + 1):
            heads.setdefault(text[s:s + length], []).append((t, s))
    for places in heads.values():
        if len(places) > 1:
            yield from _intervals(texts, places, length)


def _intervals(texts: Sequence[bytes], places: list[tuple[int, int]], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats among the suffixes at ``places``, which share their first ``length`` bytes."""
    tails = sorted((texts[t][s + length:], t, s) for t, s in places)

    def common(x: bytes, y: bytes) -> int:
        low, high = 0, min(len(x), len(y))
        if x[:high] == y[:high]:
            return length + high
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if x[:middle] == y[:middle] else (low, middle - 1)
        return length + low

    stack: list[list] = []  # common length, bytes before, occurrences not yet reported
    for i, (tail, t, s) in enumerate(tails, 1):
        depth = common(tail, tails[i][0]) if i < len(tails) else 0
        lefts, waiting = {texts[t][s - 1] if s else (-1, t)}, [(t, s)]
        while stack and stack[-1][0] > depth:
            top = stack.pop()
            top[1] |= lefts
            top[2] += waiting
            if len(top[1]) > 1:
                yield top[0], top[2]
                top[2] = []
            lefts, waiting = top[1], top[2]
        if depth:
            if stack and stack[-1][0] == depth:
                stack[-1][1] |= lefts
                stack[-1][2] += waiting
            else:
                stack.append([depth, lefts, waiting])


def _repeats_of_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats within each anchor's contexts; rows come sorted by anchor, and one group at a time is held."""
    rows = (row for batch in batches for row in zip(batch["anchor"].tolist(), batch["context"].tolist(), batch["bytes"]))
    found: list[tuple[int, int, int, int]] = []
    columns = ["anchor", "context", "low", "high"]
    for anchor, group in groupby(rows, key=itemgetter(0)):
        _, contexts, texts = zip(*group)
        for length, places in maximal_repeats(texts, MATCH):
            found += [(anchor, contexts[t], start, start + length) for t, start in places]
        if len(found) > 100_000:
            yield pd.DataFrame(found, columns=columns)
            found = []
    yield pd.DataFrame(found, columns=columns, dtype="int64")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(row, spans): byte ranges of each row of ``docs`` (row, text) that repeated strings cover, in order."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, sizes = [], []
            for text in batch["text"]:
                rows.append(anchors(np.frombuffer(text.encode(), dtype=np.uint8)))
                sizes.append(rows[-1].shape[1])
            columns = np.concatenate(rows, axis=1) if rows else np.zeros((4, 0), dtype=np.int64)
            yield pd.DataFrame(dict(zip(["anchor", "context", "low", "high"], columns)) | {"row": np.repeat(batch["row"].to_numpy(), sizes)})

    store = StageStore.new_run(docs.sparkSession, "repeats")
    found = store.parquet("anchors", docs.mapInPandas(find, "anchor long, context long, low long, high long, row long"))
    contexts = found.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("row", "low", "high")).alias("at"))
    groups = contexts.groupBy("anchor").agg(F.sum("n").alias("rows"), F.count("*").alias("kinds"), F.min("n").alias("least"))
    contexts = store.parquet("contexts", contexts.join(groups.filter("rows > 1"), "anchor"))

    open_groups = contexts.filter("kinds > 1 AND least = 1").select("anchor", "context", "kinds", "at.*")
    text = docs.select("row", F.encode("text", "UTF-8").alias("_all")).dropDuplicates(["row"])
    cut = F.substring(F.col("_all"), (F.col("low") + 1).cast("int"), (F.col("high") - F.col("low")).cast("int"))
    pieces = store.parquet("pieces", open_groups.join(text, "row").select("anchor", "context", "kinds", cut.alias("bytes")))
    # Most groups are tiny: a task goes through many of them in one call.
    small = pieces.filter(F.col("kinds") <= GROUP).select("anchor", "context", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    small = small.mapInPandas(_repeats_of_groups, "anchor long, context long, low long, high long")
    strings = pieces.filter(F.col("kinds") > GROUP).select(
        "anchor", "context", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - MATCH)).alias("low"))
    strings = strings.select("anchor", "context", "low", F.xxhash64(F.substring(F.col("bytes"), F.col("low") + 1, F.lit(MATCH))).alias("string"))
    often = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).filter("n > 1")
    large = strings.join(often, ["anchor", "string"]).select("anchor", "context", F.col("low").cast("bigint"), (F.col("low") + MATCH).cast("bigint").alias("high"))
    whole_contexts = contexts.filter("n > 1").select("anchor", "context", F.lit(0).cast("bigint").alias("low"), (F.col("at.high") - F.col("at.low")).alias("high"))
    covers = small.unionByName(large).unionByName(whole_contexts).groupBy("anchor", "context").agg(
        F.collect_set(F.struct("low", "high")).alias("covers"))
    spans = found.join(covers, ["anchor", "context"]).select("row", F.transform("covers", lambda c: F.struct(
        (F.col("low") + c["low"]).alias("low"), (F.col("low") + c["high"]).alias("high"))).alias("spans"))
    return spans.groupBy("row").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): ``kept`` has the remaining bytes of each text."""
    texts = docs.select("doc_id", whole("text").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("row", "text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, ranges in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw, kept, at, runs = text.encode(), [], 0, 0
                for span in ranges if ranges is not None else ():
                    if span["low"] > at or not runs:
                        kept.append(raw[at:span["low"]])
                        runs += 1
                    at = max(at, span["high"])
                rest = b"".join([*kept, raw[at:]])
                out.append((doc_id, len(raw), len(raw) - len(rest), runs, rest))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def fingerprint(kept: DataFrame) -> DataFrame:
    """Replaces ``kept`` by its SHA-256, ``kept_sha256``."""
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

