"""Link documents whose sets of word shingles overlap, with signature trees.

Documents with equal sets count as one.  The others are dealt into groups that hold everything
they could link to: each set has 32 keys of four minimum hashes, and two sets at the threshold of
0.85 share a key with a chance of all but 5 in 100,000,000,000.  Only groups of two or more sets
are looked at, and only for them are the sets themselves shuffled.

Within a group, a signature tree finds the links.  Its nodes hold the bitmaps of their sets'
shingles combined by OR, and the range of set sizes.  Two nodes are walked down together only
while the overlap that their bitmaps and sizes allow could still reach the threshold, and only
while they aren't one component already.  What is left at the leaves is compared exactly.

First every set joins the largest group it is in, which connects most copies.  Then all groups that
still hold several components are searched.  Their sets are dealt into blocks of about ``CHUNK``, the largest
component apart from the rest, and each pair of blocks that could hold a new link is a task of its own.

Texts with fewer words than a shingle have their whole sequence as one.  Texts without words and
null texts have no shingle and link with nothing.  Repeated rows fall together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connect
from reviewlens.sources.stages import ensure_checkpoint_dir

BANDS, ROWS = 32, 4
CHUNK = 1000
BITMAP = 4096
LEAF = 4
_MIX = np.random.default_rng(23).integers(1, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, size: int, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    n = min(size, len(h))
    mixed = np.full(len(h) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        mixed = (mixed ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def group_keys(shingles: np.ndarray) -> list[int]:
    """One key for each band of minimum hashes."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096, None] * _MIX[0] + _MIX[1]
        low = np.minimum(low, (part ^ (part >> np.uint64(32))).min(axis=0))
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(low.reshape(BANDS, ROWS))]


def describe(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, keys) of every document."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, size, hashes)
                out.append((doc_id, len(s), xxhash.xxh3_128_hexdigest(s.tobytes()), group_keys(s) if len(s) else []))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_id", "keys"])

    return docs.select("doc_id", "text").mapInPandas(rows, "doc_id long, n_shingles long, set_id string, keys array<long>")


class _Node:
    """Bitmaps combined by OR, sizes, and how many shingles at most share a bit with another."""

    def __init__(self, members: list[int], bitmaps: list[int], sizes: list[int]):
        self.members, self.one, self.children = members, len(members) == 1, []
        if len(members) <= LEAF:
            self.bits, self.shared = 0, 0
            for i in members:
                self.bits |= bitmaps[i]
                self.shared = max(self.shared, sizes[i] - bitmaps[i].bit_count())
            self.low, self.high = min(sizes[i] for i in members), max(sizes[i] for i in members)
        else:
            half = len(members) // 2
            self.children = a, b = [_Node(part, bitmaps, sizes) for part in (members[:half], members[half:])]
            self.bits, self.shared = a.bits | b.bits, max(a.shared, b.shared)
            self.low, self.high = min(a.low, b.low), max(a.high, b.high)


class SignatureTree:
    """Joins the components of sets that overlap enough; with two ``sides``, only across them."""

    def __init__(self, sets: list[np.ndarray], labels: list[int], threshold: int, sides: list[int] | None = None):
        self.sets, self.threshold, self.parent = sets, threshold, {x: x for x in labels}
        self.labels, self.sizes, self.bitmaps = labels, [len(s) for s in sets], []
        for s in sets:
            bits = np.zeros(BITMAP, dtype=np.uint8)
            bits[(s >> np.uint64(20)) % np.uint64(BITMAP)] = 1
            self.bitmaps.append(int.from_bytes(np.packbits(bits).tobytes()))
        self.shared = [n - b.bit_count() for n, b in zip(self.sizes, self.bitmaps)]
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), self.sizes[i]))
        parts = [[i for i in order if sides[i] == side] for side in sorted(set(sides))] if sides else [order]
        nodes = [_Node(part, self.bitmaps, self.sizes) for part in parts]
        if len(nodes) == 2:
            self._between(*nodes)
        else:
            self._within(nodes[0])

    def root(self, label: int) -> int:
        while self.parent[label] != label:
            self.parent[label] = label = self.parent[self.parent[label]]
        return label

    def _one(self, node: _Node) -> bool:
        """Whether all sets of the node are in one component."""
        if not node.one:
            first = self.root(self.labels[node.members[0]])
            node.one = all(self.root(self.labels[i]) == first for i in node.members)
        return node.one

    def _within(self, node: _Node) -> None:
        if self._one(node):
            return
        if node.children:
            for child in node.children:
                self._within(child)
            self._between(*node.children)
        else:
            for k, i in enumerate(node.members):
                for j in node.members[:k]:
                    self._compare(i, j)

    def _between(self, a: _Node, b: _Node) -> None:
        t = self.threshold
        if 100 * a.high < t * b.low or 100 * b.high < t * a.low:
            return
        overlap = min((a.bits & b.bits).bit_count() + min(a.shared, b.shared), a.high, b.high)
        if (100 + t) * overlap < t * (a.low + b.low):
            return
        if self._one(a) and self._one(b) and self.root(self.labels[a.members[0]]) == self.root(self.labels[b.members[0]]):
            return
        if a.children and (len(a.members) >= len(b.members) or not b.children):
            for child in a.children:
                self._between(child, b)
        elif b.children:
            for child in b.children:
                self._between(a, child)
        else:
            for i in a.members:
                for j in b.members:
                    self._compare(i, j)

    def _compare(self, i: int, j: int) -> None:
        a, b = self.root(self.labels[i]), self.root(self.labels[j])
        if a != b:
            # Most pairs are ruled out by their bitmaps, which is far cheaper than comparing the sets.
            most = (self.bitmaps[i] & self.bitmaps[j]).bit_count() + min(self.shared[i], self.shared[j])
            if (100 + self.threshold) * most < self.threshold * (self.sizes[i] + self.sizes[j]):
                return
            shared = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
            if 100 * shared >= self.threshold * (len(self.sets[i]) + len(self.sets[j]) - shared):
                self.parent[max(a, b)] = min(a, b)


def _links(groups: DataFrame, texts: DataFrame, size: int, threshold: int) -> DataFrame:
    """Pairs of components (a, b) that a link joins; ``groups`` has group, side, rep and label."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            yield pd.DataFrame({"rep": batch["rep"], "shingles": [shingle_set(t, size, hashes).tobytes() for t in batch["text"]]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        labels = rows["label"].tolist()
        tree = SignatureTree([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]], labels, threshold, rows["side"].tolist())
        found = sorted({(x, tree.root(x)) for x in labels if tree.root(x) != x})
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    needed = texts.join(groups.select("rep").distinct(), "rep").mapInPandas(sets, "rep long, shingles binary")
    return groups.join(needed, "rep").groupBy("group").applyInPandas(join, "a long, b long").distinct()


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    roots = connect(links).select(F.col("node").alias("label"), "root")
    return labels.join(roots, "label", "left").select("rep", F.coalesce("root", "label").alias("label"))


def _block_pairs(rows: DataFrame) -> DataFrame:
    """(rep, label, group, side): the sets of each key in pairs of blocks.

    The first blocks hold the largest component, whose sets need no comparison with each other.
    Every other block meets all blocks.  Its own sets are compared where it meets block 0.
    """
    own = F.ceil(F.col("top.n") / CHUNK)
    others = F.ceil((F.col("members") - F.col("top.n")) / CHUNK)
    place = F.xxhash64("rep")
    rows = rows.withColumn("own", own).withColumn("last", own + others - 1).withColumn(
        "block", F.when(F.col("label") == F.col("top.label"), F.pmod(place, own)).otherwise(own + F.pmod(place, others)))
    start = F.when(F.col("block") < F.col("own"), F.col("own")).otherwise(F.lit(0).cast("bigint"))
    rows = rows.withColumn("met", F.explode(F.sequence(start, "last"))).filter("met != block")
    low, high = F.least("block", "met"), F.greatest("block", "met")
    return rows.select("rep", "label", F.struct("key", low.alias("low"), high.alias("high")).alias("group"),
                       F.when(low == 0, 0).otherwise((F.col("block") == high).cast("int")).alias("side"))


def similar_documents(docs: DataFrame, size: int = 4, threshold: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents link when their sets overlap by ``threshold`` percent.

    ``component_id`` is the smallest doc_id reachable by links.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = describe(docs, size).checkpoint()
    sets = described.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("rep"))
    reps = described.join(sets.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("rep"), F.explode(F.array_distinct("keys")).alias("key"))
    sizes = reps.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    memberships = reps.join(sizes, "key").distinct().checkpoint()
    texts = docs.select(F.col("doc_id").alias("rep"), "text")
    labels = memberships.select("rep", F.col("rep").alias("label")).distinct()

    largest = memberships.groupBy("rep").agg(F.max(F.struct("members", "key")).alias("g")).select("rep", "g.*")
    chunk = F.pmod(F.xxhash64("rep"), F.ceil(F.col("members") / CHUNK))
    first = largest.select("rep", F.col("rep").alias("label"), F.struct("key", chunk.alias("chunk")).alias("group"), F.lit(0).alias("side")).checkpoint()
    labels = _relabel(labels, _links(first, texts, size, threshold).checkpoint()).checkpoint()

    rows = memberships.join(labels, "rep")
    by_label = rows.groupBy("key", "label").agg(F.count("*").alias("n"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("who"))
    split = by_label.groupBy("key").agg(F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("kinds"),
                                        F.sum("who").alias("who"), F.sum("n").alias("members")).filter("kinds > 1")
    # Many keys hold the same sets; one of them is enough.
    split = split.groupBy("who", "members").agg(F.min("key").alias("key"), F.min_by("top", "key").alias("top"))
    rest = _block_pairs(rows.drop("members").join(split, "key")).checkpoint()
    labels = _relabel(labels, _links(rest, texts, size, threshold).checkpoint())

    classes = sets.join(labels, "rep", "left").select("set_id", F.coalesce("label", "rep").alias("component_id"))
    return described.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """The documents without those that are linked to one with a smaller id."""
    found = similar_documents(docs, size, threshold)
    return docs.join(found.filter("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
