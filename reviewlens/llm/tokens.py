"""Token ids of documents in Huffman-coded files.

A token file set is a folder with two Parquet tables, written and read by Spark:

* ``codebook``: ``id`` and ``length``, the code length of every id that occurs.  Lengths come from
  the id counts of the whole corpus.
* ``blocks``: ``part`` and ``block`` (their order is the order of the ids), ``doc_ids``,
  ``doc_tokens`` (ids of each document), ``checkpoints`` (bit offsets) and ``data`` (coded ids).
  Blocks hold whole documents and are decoded on their own.

Documents are in ascending id order, null ids first.  Each ends with an end id.  Null and empty
texts have the end id alone.  An empty corpus gives empty tables.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.huffman import Codebook, code_lengths
from reviewlens.llm.text import text_bytes, whole

PART_BYTES = 32 << 20
BLOCK_IDS = 1 << 20
CACHED_BYTES = 48 << 20
#: Bytes that Python takes for a word and its ids beside their characters.
WORD_OVERHEAD = 200
#: New words that one call encodes, and words whose ids are put together at once.
LEARNED_WORDS, JOINED_WORDS = 1 << 12, 1 << 18
#: A space before white space, or at the end: there a text can't be cut into words on its own.
_JOINED = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
_SPACE = "\u0120"  # how byte-level vocabularies write a space


def _cuts_at_spaces(definition: str) -> bool:
    """Whether the tokenizer never merges across a single space that a word follows."""
    d = json.loads(definition)
    split, model = d.get("pre_tokenizer") or {}, d["model"]
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and model.get("type", "BPE") == "BPE" and _SPACE in model["vocab"]
            and not d.get("normalizer") and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in d.get("added_tokens", [])))


class _Ids(dict):
    """Ids of the words met so far, each with the space before it, as bytes.

    New words are encoded many in one call and cut apart at the ids that begin with a space.  When the words
    held take half of ``CACHED_BYTES``, they become the older half, from which words still in use come back.
    """

    def __init__(self, definition: str, kind: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.kind, self.held, self.older = Tokenizer.from_str(definition), kind, 0, {}
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.kind)

    def encode(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def of(self, words: list[str]) -> bytes:
        return b"".join(self.each(words))

    def each(self, words: list[str]) -> list[bytes]:
        """The ids of every word."""
        found = {}
        for at in range(0, len(words), LEARNED_WORDS):
            some = set(words[at:at + LEARNED_WORDS])
            if self.held > CACHED_BYTES // 2:
                self.older = dict(self)
                self.clear()
                self.held = 0
            new = [w for w in some if w not in self]
            back = {w: self.older[w] for w in new if w in self.older}
            self.update(back)
            self.held += sum(len(w) + len(ids) + WORD_OVERHEAD for w, ids in back.items())
            if len(back) < len(new):
                self._learn([w for w in new if w not in back])
            found.update((w, self[w]) for w in some)
        return [found[w] for w in words]

    def _learn(self, words: list[str]) -> None:
        ids = self._ids(" " + " ".join(words))
        data, width = ids.tobytes(), np.dtype(self.kind).itemsize
        edges = [*(np.flatnonzero(self.begins[ids]) * width).tolist(), len(data)]
        self.update(zip(words, (data[i:j] for i, j in zip(edges, edges[1:])), strict=True))
        self.held += sum(map(len, words)) + len(data) + WORD_OVERHEAD * len(words)


def _encode_texts(known: _Ids, texts: pa.Array, cuts: bool, end: bytes) -> Iterator[bytes]:
    """Ids of each text and of its end.  Every different word of the texts is looked up once."""
    joined = pc.match_substring_regex(texts, _JOINED) if cuts else pa.repeat(True, len(texts))
    split = pc.split_pattern(pc.if_else(joined, "", texts), " ")
    starts, words = split.offsets.to_numpy(), split.flatten().dictionary_encode()
    # A text begins with a word that has no space before it, or is encoded in one piece.
    first = pc.if_else(joined, texts, words.take(pa.array(starts[:-1])).cast(pa.string()))
    coded = known.each(words.dictionary.to_pylist())
    codes = words.indices.to_numpy().copy()
    codes[starts[:-1]] = np.arange(len(coded), len(coded) + len(texts))
    coded += [known.encode(text) for text in first.to_pylist()]
    flat = np.frombuffer(b"".join(coded), dtype=known.kind)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // np.dtype(known.kind).itemsize
    del coded
    places = np.cumsum(sizes) - sizes
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + JOINED_WORDS, "right")) - 1)
        some = codes[starts[at]:starts[upto]]
        n = sizes[some]
        ends = np.cumsum(n)
        ids = flat[np.repeat(places[some] - ends + n, n) + np.arange(n.sum())]
        edges = np.append(0, ends)[starts[at:upto + 1] - starts[at]].tolist()
        yield from (ids[i:j].tobytes() + end for i, j in zip(edges, edges[1:]))
        at = upto


@lru_cache(maxsize=1)
def _known(definition: str, kind: str) -> _Ids:
    """One for each Python worker, which serves many tasks: they share the words they have met."""
    return _Ids(definition, kind)


def tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """(part, row, doc_id, ids): little-endian ids of each document, in ascending ``doc_id`` order.

    ``definition`` is the text of a tokenizer file; ids take 2 bytes where the vocabulary allows it.
    """
    from tokenizers import Tokenizer

    kind = id_type(Tokenizer.from_str(definition).get_vocab_size(), end_id)
    cuts = _cuts_at_spaces(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype=kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, row, part = _known(shared.value, kind), 0, TaskContext.get().partitionId()
        for batch in batches:
            n = len(batch)
            coded = pa.array(_encode_texts(known, batch["text"], cuts, end), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(part, pa.int32()), n), pa.array(range(row, row + n), pa.int64()), batch["doc_id"].cast(pa.int64()), coded],
                ["part", "row", "doc_id", "ids"])
            row += n

    parts = text_bytes(docs) // PART_BYTES + 1
    texts = docs.select("doc_id", whole("text").alias("text"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, "part int, row long, doc_id long, ids binary")


def id_type(vocabulary: int, end_id: int) -> str:
    return "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"


def count_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs: one number per id of the vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                more = np.bincount(np.frombuffer(ids, dtype=kind))
                total, more = (total, more) if len(total) >= len(more) else (more, total)
                total[:len(more)] += more
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    table = tokens.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(table["id"].max()) + 1 if len(table) else 0, dtype=np.int64)
    counts[table["id"].to_numpy(int)] = table["n"]
    return counts


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text) and write a token file set into the new folder ``folder``."""
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    tokenize(docs, definition, end_id).write.parquet(f"{folder}/ids")
    tokens = spark.read.parquet(f"{folder}/ids")
    from tokenizers import Tokenizer

    kind = id_type(Tokenizer.from_str(definition).get_vocab_size(), end_id)
    lengths = code_lengths(count_ids(tokens, kind))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"id": used, "length": lengths[used].astype(int)}), "id long, length int").coalesce(1).write.parquet(f"{folder}/codebook")
    shared = spark.sparkContext.broadcast(lengths)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = Codebook.of(shared.value)

        def block(part, row, doc_ids, ids):
            flat = np.frombuffer(b"".join(ids), dtype=kind)
            data, checkpoints = book.encode(flat)
            sizes = [len(x) // np.dtype(kind).itemsize for x in ids]
            return pd.DataFrame({"part": [part], "block": [row], "doc_ids": [doc_ids], "doc_tokens": [sizes],
                                 "checkpoints": [checkpoints], "data": [data]})

        rows: list = []
        size = 0
        for batch in batches:
            for part, row, doc_id, ids in zip(batch["part"], batch["row"], batch["doc_id"], batch["ids"]):
                if rows and (size >= BLOCK_IDS * 2 or part != rows[0][0] or row != rows[-1][1] + 1):
                    yield block(*rows[0][:2], [r[2] for r in rows], [r[3] for r in rows])
                    rows, size = [], 0
                rows.append((part, row, None if pd.isna(doc_id) else int(doc_id), ids))
                size += len(ids)
        if rows:
            yield block(*rows[0][:2], [r[2] for r in rows], [r[3] for r in rows])

    blocks = tokens.mapInPandas(code, "part int, block long, doc_ids array<long>, doc_tokens array<long>, checkpoints array<long>, data binary")
    blocks.write.parquet(f"{folder}/blocks")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token file set: ``start`` counts the ids of all documents before.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{folder}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, dtype=np.uint8)
    lengths[book["id"].to_numpy(int)] = book["length"]
    shared = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codebook.of(shared.value)
        for batch in batches:
            for b in batch.itertuples():
                ends = np.cumsum(b.doc_tokens)
                ids = codes.decode(b.data, b.checkpoints, int(ends[-1]))
                yield pd.DataFrame({
                    "doc_id": pd.array(b.doc_ids, dtype="Int64"), "start": b.before + ends - b.doc_tokens, "n_tokens": b.doc_tokens,
                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, b.doc_tokens)]})

    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda s, x: s + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_part"))
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_block", F.coalesce(F.sum("n").over(in_part), F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("_part") + F.col("_block")).alias("before"))
    return blocks.join(starts, ["part", "block"]).mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def new_folder(spark: SparkSession) -> str:
    """A fresh folder for a token file set below the session's shared folder."""
    from reviewlens.sources.stages import shared_root

    return f"{shared_root(spark)}/tokens-{uuid.uuid4().hex}"


def checksums(read_back: DataFrame) -> DataFrame:
    """Replaces ``ids`` by their unsigned CRC-32, ``ids_crc32``."""
    return read_back.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
