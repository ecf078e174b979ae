"""SimHash fingerprints of documents, and a search for all close fingerprints.

A text's terms are its pairs of neighbouring words, weighted by how often they occur.  Each
term's hash votes on the sign of every fingerprint bit, so texts that share most of their terms
agree in most bits.  Votes are sums of 32-bit counters, two to a long, which Spark adds before
and after the shuffle.

The search cuts fingerprints into one block more than the chosen radius.  Two fingerprints
within the radius agree in at least one block, so one table per block, joined on that block,
finds every pair.  Equal fingerprints are searched once.

Texts of one word have that word as their term; null and empty texts have none and get the
all-zero fingerprint.  Rows that share an id count as one document.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.text import once, words

HALVES = 2
_LANES = 0x0000000100000001


def _terms(text: str) -> Column:
    def pairs(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - 2, F.lit(0))
        found = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(hashed, i), F.get(hashed, i + 1)))
        return F.when(F.size(hashed) > 0, found).otherwise(F.array().cast("array<bigint>"))

    return once(F.transform(words(text), lambda w: F.xxhash64(w)), pairs)


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, bits): ``bits`` is an array of longs with 64 fingerprint bits each."""
    terms = docs.select(*keys, F.explode_outer(_terms(text)).alias("_t"))
    hashes = terms.select(*keys, F.col("_t").isNotNull().cast("bigint").alias("_w"),
                          *[F.xxhash64("_t", F.lit(h)).alias(f"_h{h}") for h in range(HALVES)])
    votes = [F.coalesce(F.sum(F.shiftright(f"_h{h}", k).bitwiseAND(F.lit(_LANES)) * F.col("_w")), F.lit(0)).alias(f"_v{h}_{k}")
             for h in range(HALVES) for k in range(32)]
    counted = hashes.groupBy(*keys).agg(F.sum("_w").alias("_n"), *votes)

    def bit(h: int, k: int) -> list[Column]:
        low = F.col(f"_v{h}_{k}").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftright(f"_v{h}_{k}", 32)
        return [F.when(v * 2 > F.col("_n"), F.lit(1 << at if at < 63 else -(1 << 63))).otherwise(F.lit(0))
                for v, at in ((low, k), (high, k + 32))]

    halves = [reduce(lambda a, b: a.bitwiseOR(b), [b for k in range(32) for b in bit(h, k)]) for h in range(HALVES)]
    return counted.select(*keys, F.array(*halves).alias("bits"))


def as_text(bits: str | Column) -> Column:
    """The fingerprint in hexadecimal."""
    return F.array_join(F.transform(bits, lambda b: F.lpad(F.lower(F.hex(b)), 16, "0")), "")


def distance(a: str | Column, b: str | Column) -> Column:
    """Number of differing bits."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated cosine of the two texts' term vectors, 0 to 1: equal texts have 1, unrelated ones about 0."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793) * distance(a, b) / (64.0 * HALVES)))


def close_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """(bits_a, bits_b, distance): all pairs of different fingerprints within ``radius`` bits."""
    width, blocks = 64 * HALVES, radius + 1
    binary = F.array_join(F.transform("bits", lambda b: F.lpad(F.bin(b), 64, "0")), "")
    edges = [width * i // blocks for i in range(blocks + 1)]
    tables = F.array(*[F.struct(F.lit(i).alias("block"), F.substring(binary, lo + 1, hi - lo).alias("value"))
                       for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    rows = prints.select("bits").distinct().select("bits", F.explode(tables).alias("t")).select("bits", "t.*")
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, ["block", "value"]).filter("a.bits < b.bits")
    return (pairs.select(F.col("a.bits").alias("bits_a"), F.col("b.bits").alias("bits_b"))
                 .withColumn("distance", distance("bits_a", "bits_b"))
                 .filter(F.col("distance") <= radius).distinct())


def edited_texts(docs: DataFrame, bucket_rows: int = 2000) -> DataFrame:
    """(doc_id, next_id, n_chars, text, edited): the last third of each text is replaced by the start of the next.

    The next document is the one with the next lower id; after the lowest comes the highest.
    Documents are dealt into ranges of ids, each sorted on its own, so every text is moved once.
    A small table holds the first document of each range, which follows the range above.
    """
    ranges = docs.count() // bucket_rows + 1
    shares = [i / ranges for i in range(1, ranges)]
    edges = docs.approxQuantile("doc_id", shares, 0.1 / ranges) if shares else []
    cuts = F.from_json(F.lit(json.dumps(sorted({int(e) for e in edges}))), "array<bigint>")
    # The number of cuts below the id, found by halving.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(edges).bit_length()))]) if edges else F.array().cast("array<int>")
    rows = docs.select("doc_id", "text", F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(cuts, at + step - 1) < F.col("doc_id"), at + step).otherwise(at)).alias("_range"))
    tops = rows.groupBy("_range").agg(F.max("doc_id").alias("doc_id"))
    above = Window.orderBy(F.desc("_range"))
    everything = above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = tops.select(F.coalesce(F.lag("_range").over(above), F.min("_range").over(everything)).alias("_range"), "doc_id")
    heads = docs.join(F.broadcast(follows), "doc_id").groupBy("_range").agg(
        F.first("doc_id").alias("_head_id"), F.first("text").alias("_head"))
    down = Window.partitionBy("_range").orderBy(F.desc("doc_id"))
    chained = rows.withColumn("_next", F.lead(F.struct("doc_id", "text")).over(down)).join(heads, "_range").select(
        "doc_id", "text", F.coalesce("_next", F.struct(F.col("_head_id").alias("doc_id"), F.col("_head").alias("text"))).alias("_next"))
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - third), F.substring(F.col("_next.text"), F.lit(1), third))
    return chained.select("doc_id", F.col("_next.doc_id").alias("next_id"), length.cast("bigint").alias("n_chars"), "text", edited.alias("edited"))
