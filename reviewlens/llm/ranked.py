"""Ranked lexical search with Block-Max MaxScore over an inverted index in shards.

``build_index`` cuts the documents into shards, each small enough for one task, and writes a table
with one row per shard and term: the term's postings in blocks of ``BLOCK`` documents, and for each
block its last document, its highest term count and its shortest document.  One more row per shard,
with an empty term, holds the documents' ids and lengths.

``search`` joins the queries' terms to that table, so only their postings are read, and ranks every
shard on its own:

1. The documents with the query's strongest term are scored first.  Their k-th best score is a
   threshold for all others.
2. Terms whose highest possible scores can't reach it together are non-essential: a document that
   has no other term is never looked at.
3. For the other documents, non-essential terms are added from the strongest to the weakest.  The
   maximum of the block a document would be in tells whether it can still reach the threshold;
   blocks that no remaining document needs stay packed.

The shards' best k are then merged.  Queries are dealt into groups of ``QUERIES_AT_ONCE``, so a task
holds one shard's lists for one group.

Terms are runs of ASCII letters and digits and all characters beyond ASCII, A-Z in lower case.  A
document's score for a term of weight w is w * ((10^9 * tf) div (1000 * tf + 8 * m)), where m grows from 10
with the document's length; w falls with the number of documents that hold the term.

Null and empty texts have no terms and are never found.  Rows that share an id are documents of
their own.  Queries without terms, or whose terms no document has, get no rows; queries that share
an id are one query with the terms of both.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.sources.stages import shared_root

BLOCK = 128
SHARD_DOCS = 1 << 16
SHARD_POSTINGS = 1 << 21
QUERIES_AT_ONCE = 1_000
#: Bytes to lower case, and all ASCII other than letters and digits to spaces.
_FOLD = bytes(ord(" ") if b < 128 and not chr(b).isalnum() else b for b in range(256)).lower()

_INDEX = "shard long, term string, df long, total long, docs binary, counts binary, last binary, most binary, shortest binary"
_NAMES = [c.split()[0] for c in _INDEX.split(", ")]
_KINDS = [pa.int64(), pa.string(), pa.int64(), pa.int64(), *[pa.binary()] * 5]


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _narrow(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the smallest width that holds them all."""
    return values.astype(next(f"<u{w}" for w in (1, 2, 4, 8) if int(values.max(initial=0)) < 1 << (8 * w)))


def _values(data: bytes, size: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Part of a list of ``size`` integers, whose width follows from the number of bytes."""
    stop = size if stop is None else min(stop, size)
    width = len(data) // size
    return np.frombuffer(data, f"<u{width}", stop - start, start * width).astype(np.int64)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``; ``starts`` also has the end of the last."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


class _Shard:
    """Postings of the documents met so far."""

    def __init__(self):
        self.number: dict[bytes, int] = {}
        self.ids, self.lengths, self.terms, self.counts, self.postings = [], [], [], [], 0

    def add(self, doc_id: int | None, words: list[bytes]) -> None:
        found = Counter(words)
        number = self.number
        self.terms.append(np.fromiter((number.setdefault(t, len(number)) for t in found), np.int64, len(found)))
        self.counts.append(np.fromiter(found.values(), np.int64, len(found)))
        self.ids.append(doc_id)
        self.lengths.append(len(words))
        self.postings += len(found)

    def tables(self) -> Iterator[pa.RecordBatch]:
        """The row of the documents, then one row for each term."""
        shard, lengths = uuid.uuid4().int >> 65, np.array(self.lengths)
        ids = np.array([i or 0 for i in self.ids], dtype="<i8")
        known = np.packbits([i is not None for i in self.ids]).tobytes()
        yield pa.record_batch([pa.array([x], kind) for x, kind in zip(
            (shard, "", len(ids), int(lengths.sum()), ids.tobytes(), _narrow(lengths).tobytes(), known, None, None), _KINDS)], _NAMES)

        term = np.concatenate(self.terms)
        order = np.argsort(term, kind="stable")
        docs = np.repeat(np.arange(len(ids)), [len(t) for t in self.terms])[order]
        counts = np.concatenate(self.counts)[order]
        starts = np.append(0, np.cumsum(np.bincount(term, minlength=len(self.number))))
        sizes = np.diff(starts)
        blocks = np.append(0, np.cumsum(-(-sizes // BLOCK)))
        heads = np.repeat(starts[:-1], np.diff(blocks)) + BLOCK * (np.arange(blocks[-1]) - np.repeat(blocks[:-1], np.diff(blocks)))
        yield pa.record_batch([
            pa.array(np.full(len(sizes), shard)), pa.array(list(self.number), pa.binary()).cast(pa.string()),
            pa.array(sizes), pa.array(np.add.reduceat(counts, starts[:-1])), _lists(_narrow(docs), starts), _lists(_narrow(counts), starts),
            _lists(_narrow(docs[np.append(heads[1:], len(docs)) - 1]), blocks), _lists(_narrow(np.maximum.reduceat(counts, heads)), blocks),
            _lists(_narrow(np.minimum.reduceat(lengths[docs], heads)), blocks)], _NAMES)


def build_index(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The index of all documents (doc_id, text), written to ``folder`` and read back."""
    spark = docs.sparkSession
    folder = folder or f"{shared_root(spark)}/index-{uuid.uuid4().hex}"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms(text.as_py())
                if words:
                    shard.add(doc_id, words)
                if len(shard.ids) >= SHARD_DOCS or shard.postings >= SHARD_POSTINGS:
                    yield from shard.tables()
                    shard = _Shard()
        if shard.ids:
            yield from shard.tables()

    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(index, _INDEX).write.parquet(folder)
    return spark.read.schema(_INDEX).parquet(folder)


class Postings:
    """One term's list in one shard, with the parameters of its scores."""

    def __init__(self, row, scale: np.ndarray, mean: tuple[int, int]):
        self.weight, self.size, self.docs, self.counts, self.scale = row.weight, row.df, row.docs, row.counts, scale
        blocks = -(-row.df // BLOCK)
        self.last = _values(row.last, blocks)
        self.maxima = self.weight * _saturated(_values(row.most, blocks), _length_scale(_values(row.shortest, blocks), *mean))
        self.bound = int(self.maxima.max())
        self.scores: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.all: tuple[np.ndarray, np.ndarray] | None = None

    def _read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        docs = _values(self.docs, self.size, start, stop)
        return docs, self.weight * _saturated(_values(self.counts, self.size, start, stop), self.scale[docs])

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the whole list."""
        if self.all is None:
            self.all = self._read(0, self.size)
        return self.all

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.scores:
            self.scores[number] = self._read(number * BLOCK, (number + 1) * BLOCK)
        return self.scores[number]

    def block_bounds(self, docs: np.ndarray) -> np.ndarray:
        """The most that each document can score, read from the blocks' maxima."""
        at = np.searchsorted(self.last, docs)
        return np.append(self.maxima, 0)[at]

    def scores_of(self, docs: np.ndarray) -> np.ndarray:
        """Scores of some documents in ascending order; only the blocks they could be in are unpacked."""
        if self.all is None:
            at = np.searchsorted(self.last, docs)
            blocks = np.unique(at[at < len(self.last)]).tolist()
            if not blocks:
                return np.zeros(len(docs), dtype=np.int64)
            if 4 * len(blocks) > len(self.last):
                held, scores = self.whole()
            else:
                held, scores = (np.concatenate(x) for x in zip(*map(self.block, blocks)))
        else:
            held, scores = self.all
        place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[place] == docs, scores[place], 0)


def _length_scale(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    return 10 + 90 * lengths * n_docs // n_terms


def _saturated(counts: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 8 * scale)


def best_documents(lists: list[Postings], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the k best, with their scores; ties with the k-th stay."""
    lists = sorted(lists, key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in lists]).tolist()
    first = np.empty(0, dtype=np.int64)
    for strong in reversed(lists):
        first = np.union1d(first, strong.whole()[0])
        if len(first) >= k:
            break
    scores = sum(p.scores_of(first) for p in lists)
    least = max(1, int(np.partition(scores, -k)[-k]) if len(first) >= k else 1)
    weak = next((i for i, r in enumerate(reach) if r >= least), len(lists))
    if weak == len(lists):
        keep = scores >= least
        return first[keep], scores[keep]

    held, added = (np.concatenate(x) for x in zip(*(p.whole() for p in lists[weak:])))
    docs, place = np.unique(held, return_inverse=True)
    partial = np.zeros(len(docs), dtype=np.int64)
    np.add.at(partial, place, added)
    for i in range(weak - 1, -1, -1):
        keep = partial + reach[i] >= least
        docs, partial = docs[keep], partial[keep]
        keep = partial + lists[i].block_bounds(docs) + (reach[i - 1] if i else 0) >= least
        docs, partial = docs[keep], partial[keep]
        partial = partial + lists[i].scores_of(docs)
    keep = (partial >= least) & ~np.isin(docs, first)
    docs, scores = np.append(first, docs[keep]), np.append(scores, partial[keep])
    return docs[scores >= least], scores[scores >= least]


def _query_terms(queries: DataFrame) -> DataFrame:
    """(query, term): the different terms of each query; ``query`` holds the id as JSON, so null is one too."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"query": batch["query"], "term": [[t.decode() for t in set(terms(x))] for x in batch["text"]]})

    rows = queries.select(F.to_json(F.struct("item_id")).alias("query"), "text").mapInPandas(cut, "query string, term array<string>")
    return rows.select("query", F.explode("term").alias("term")).distinct()


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of each query (item_id, text)."""
    n_docs, n_terms = index.filter("term = ''").agg(
        F.coalesce(F.sum("df"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    groups = queries.count() // QUERIES_AT_ONCE + 1
    asked = _query_terms(queries).withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups)))
    holders = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("bigint")
    wanted = asked.groupBy("group", "term").agg(F.collect_list("query").alias("queries")).join(
        holders.select("term", weight.alias("weight")), "term")
    heads = asked.select("group").distinct().select(
        F.lit("").alias("term"), "group", F.array().cast("array<string>").alias("queries"), F.lit(0).cast("bigint").alias("weight"))

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        is_head = rows["term"] == ""
        head = rows[is_head].iloc[0]
        ids, known = np.frombuffer(head["docs"], "<i8"), np.unpackbits(np.frombuffer(head["last"], np.uint8)).astype(bool)
        scale = _length_scale(_values(head["counts"], len(ids)), n_docs, n_terms)
        lists: dict[str, list[Postings]] = {}
        for row in rows[~is_head].itertuples():
            postings = Postings(row, scale, (n_docs, n_terms))
            for query in row.queries:
                lists.setdefault(query, []).append(postings)
        parts = [pd.DataFrame({"query": [], "doc_id": [], "score": []})]
        for query, own in lists.items():
            docs, scores = best_documents(own, k)
            best = np.lexsort((ids[docs], ~known[docs], -scores))[:k]
            found = pd.arrays.IntegerArray(ids[docs[best]], ~known[docs[best]])
            parts.append(pd.DataFrame({"query": query, "doc_id": found, "score": scores[best]}))
        return pd.concat(parts[1:] or parts)

    lists = index.join(wanted.unionByName(heads), "term")
    heaps = lists.groupBy("group", "shard").applyInPandas(rank, "query string, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    item = F.from_json("query", f"item_id {queries.schema['item_id'].dataType.simpleString()}")["item_id"]
    return (heaps.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                 .select(item.alias("item_id"), "rank", "doc_id", "score"))
