"""Score texts by prediction by partial matching (PPM) over bytes, trained on the corpus.

The model is a trie of byte contexts: for every context of up to ``ORDER`` bytes, how often each
byte followed it in the training texts.  A byte is predicted from the longest known context.  If
it never followed there, the model escapes to the next shorter one: the escape weighs as much as
the number of different bytes seen, and those bytes are excluded further down.  Below the empty
context, all bytes not yet seen are equally likely.  A text's score is the log10 probability of its
bytes (A-Z in lower case) and of its end.

A context and the byte after it are packed into one integer, so the trie is a table, built level
by level with joins and grouping, and never has to fit one machine.  Texts are dealt into blocks of
bounded size.  A block asks only for the distinct contexts and words that occur in it, and gets
their probabilities and counts by a join.

For comparison, each text also gets the score of a plain word model with add-one smoothing.

Null texts count as empty: their end alone is scored.  Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.text import text_bytes, whole
from reviewlens.sources.stages import StageStore

ORDER = 5
BLOCK_BYTES = 24 << 20
START, END = 254, 255  # bytes that no UTF-8 text holds
END_WORD = b"\xff"
PIECE = 1 << 21


def contexts(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts packed with the ``order`` bytes before it, and where each text begins."""
    raw = np.frombuffer(b"".join(bytes([START]) * order + t + bytes([END]) for t in texts), dtype=np.uint8).astype(np.int64)
    packed = raw[order:].copy()
    for back in range(1, order + 1):
        packed |= raw[order - back:len(raw) - back] << (8 * back)
    sizes = np.array([len(t) + 1 for t in texts])
    return packed[raw[order:] != START], np.cumsum(sizes) - sizes


def _pieces(texts: list[bytes]) -> list[list[int]]:
    """Positions of the texts, in runs of about ``PIECE`` bytes."""
    runs, size = [[]], 0
    for i, text in enumerate(texts):
        if size > PIECE:
            runs.append([])
            size = 0
        runs[-1].append(i)
        size += len(text)
    return runs


def _word_key(word: bytes) -> int:
    """Negative, so that it never meets a packed context."""
    return -1 - (xxhash.xxh3_64_intdigest(word) >> 1)


def _sum_by_key(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts in order, with the sums of their counts."""
    keys, n = (np.concatenate(columns) for columns in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(n, first)


def count_contexts(pieces: Iterable[tuple[list[bytes], bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct packed contexts of the texts in order, with their count in the pieces marked as training.

    Counts of like size are summed as soon as there are two, so that memory follows the distinct contexts.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for texts, training in pieces:
        keys, n = np.unique(contexts(texts)[0], return_counts=True)
        held.append((keys, n * training))
        while len(held) > 1 and len(held[-2][0]) < 2 * len(held[-1][0]):
            held.append(_sum_by_key([held.pop(), held.pop()]))
    return _sum_by_key(held)


def count_block(rows: pd.DataFrame) -> pd.DataFrame:
    """(block, key, n): distinct contexts and words of a block, with their count in training texts."""
    texts = [t.encode().lower() for t in rows["text"]]
    held_out = rows["held_out"].to_numpy(bool)
    chosen = (([texts[i] for i in run if held_out[i] != training], training) for run in _pieces(texts) for training in (True, False))
    keys, n = count_contexts(piece for piece in chosen if piece[0])
    words: Counter = Counter()
    for text, out in zip(texts, held_out):
        if not out:
            words.update(text.split())
            words[END_WORD] += 1
    for text, out in zip(texts, held_out):
        if out:
            words.update(dict.fromkeys((*text.split(), END_WORD), 0))
    word_keys, word_n = _sum_by_key([(np.array([_word_key(w) for w in words]), np.array(list(words.values())))])
    return pd.DataFrame({"block": rows["block"].iloc[0], "key": np.concatenate([word_keys, keys]), "n": np.concatenate([word_n, n])})


def predictions(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(key, value): log10 probability of each packed context's last byte; ``counts`` has key and n."""
    level = None
    for k in range(order + 1):
        entries = counts.select(F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("key"), "n")
        entries = entries.groupBy("key").agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("key", 8))
        if level is None:
            entries = entries.withColumns({"n_s": F.lit(0), "total_s": F.lit(0), "kinds_s": F.lit(0), "lower_s": F.lit(0.0)})
        else:
            shorter = level.select(F.col("key").alias("short"), *[F.col(c).alias(f"{c}_s") for c in ("n", "total", "kinds", "lower")])
            entries = entries.withColumn("short", F.col("key").bitwiseAND(F.lit((1 << 8 * k) - 1))).join(shorter, "short")
        same = Window.partitionBy("context")
        entries = entries.withColumns({
            "total": F.sum("n").over(same), "kinds": F.sum((F.col("n") > 0).cast("bigint")).over(same),
            "excluded": F.sum(F.when(F.col("n") > 0, F.col("n_s")).otherwise(0)).over(same)})
        if k == 0:
            lower = 1.0 / F.greatest(F.lit(257) - F.col("kinds"), F.lit(1))
        else:
            lower = _chance("n_s", F.col("total_s") - F.col("excluded"), F.col("kinds_s") - F.col("kinds"), "lower_s")
        level = entries.select("key", "n", "total", "kinds", lower.alias("lower"))
    return level.select("key", F.log10(_chance("n", F.col("total"), F.col("kinds"), "lower")).alias("value"))


def _chance(n: str, total: Column, kinds: Column, lower: str) -> Column:
    """Chance of a byte seen ``n`` times among ``total`` of ``kinds`` bytes, or of escaping and finding it below."""
    weight = total + kinds
    return (F.when(weight <= 0, F.col(lower)).when(F.col(n) > 0, F.col(n) / weight)
             .otherwise(kinds / weight * F.col(lower)))


def _score_block(n_words: int, kinds: int):
    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(answers["key"].to_numpy())
        keys, values = answers["key"].to_numpy()[order], answers["value"].to_numpy()[order]
        del order
        texts = [t.encode().lower() for t in rows["text"]]
        scores, out = np.zeros(len(texts)), []
        for run in _pieces(texts):
            packed, starts = contexts([texts[i] for i in run])
            scores[run] = np.add.reduceat(values[np.searchsorted(keys, packed)], starts)
        counted: dict[bytes, float] = {}
        for text in texts:
            words = [*text.split(), END_WORD]
            new = [w for w in set(words) if w not in counted]
            counted.update(zip(new, values[np.searchsorted(keys, [_word_key(w) for w in new])] if new else []))
            n = np.fromiter(map(counted.__getitem__, words), dtype=float, count=len(words))
            out.append((len(words), int((n > 0).sum()), float(np.log10((n + 1) / (n_words + kinds + 1)).sum())))
        result = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score"])
        return result.assign(doc_id=rows["doc_id"].to_numpy(), held_out=rows["held_out"].to_numpy(), train_tokens=n_words, score=scores)

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text; learn from the rows where ``held_out`` is false.

    ``docs`` has doc_id, text and held_out.  Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score.
    """
    store = StageStore.new_run(docs.sparkSession, "text-likelihoods")
    blocks = text_bytes(docs) // BLOCK_BYTES + 1
    dealt = docs.select("doc_id", "held_out", whole("text").alias("text")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    asked = store.parquet("asked", dealt.groupBy("block").applyInPandas(count_block, "block int, key long, n long"))
    counts = store.parquet("counts", asked.groupBy("key").agg(F.sum("n").alias("n")))
    words = counts.filter("key < 0")
    n_words, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    known = predictions(counts.filter("key >= 0")).unionByName(words.select("key", F.col("n").cast("double").alias("value")))
    answers = asked.select("block", "key").join(known, "key")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _score_block(n_words, kinds),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
