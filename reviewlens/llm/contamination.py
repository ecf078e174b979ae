"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is leaked into a document when the document holds at least a share ``threshold`` of
the item's distinct five-word shingles.  Items are partitioned by size (powers of two).  Each
item keeps its smallest shingle hashes, as many as its partition needs: more than the largest
item of the partition may miss.  A document that leaks an item therefore holds at least one of
its kept hashes, however long the document is, and the search misses nothing.  Every candidate
pair is then verified by counting the item's shingles in the document.

Words are runs of letters and digits, lower-cased, so punctuation and spacing don't matter.
An item with fewer than five words is one shingle of that length, found wherever a document has the
same words in a row.  Null and empty texts match nothing.
Repeated items or documents give each pair once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text import shingle_hashes, whole
from reviewlens.sources.stages import ensure_checkpoint_dir

SHINGLE = 5
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(whole(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: str, lengths: list[int]) -> Column:
    """Hashes of all runs of words with one of these lengths."""
    return F.concat(*[shingle_hashes(_words(text), n) for n in lengths])


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """(item_id, length, item_shingles, kept): kept has the smallest hashes, as many as the size class needs."""
    sized = items.select("item_id", "text", F.least(F.size(_words("text")), F.lit(SHINGLE)).alias("length"))
    shingles = F.coalesce(*[F.when(F.col("length") == n, _shingles("text", [n])) for n in range(1, SHINGLE + 1)], F.array())
    rows = sized.select("item_id", "length", F.array_sort(F.array_distinct(shingles)).alias("item_shingles"))
    rows = rows.filter(F.size("item_shingles") > 0)
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("item_shingles").cast("double"))) + 1) - 1
    may_miss = F.floor(largest * (1 - threshold) + 1e-9).cast("int")
    return rows.withColumn("kept", F.slice("item_shingles", F.lit(1), may_miss + 1))


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, item_shingles, shared, containment) of every leaked item."""
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = item_sketches(items, threshold).checkpoint()
    lengths = sorted(r["length"] for r in sketches.select("length").distinct().collect()) or [SHINGLE]
    keys = sketches.select("item_id", F.explode("kept").alias("shingle")).distinct()
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    held = docs.select("doc_id", F.explode(_shingles("text", lengths)).alias("shingle"))
    candidates = held.join(keys, "shingle").select("doc_id", "item_id").distinct().checkpoint()
    texts = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id")
    texts = texts.select("doc_id", _shingles("text", lengths).alias("doc_shingles"))
    pairs = candidates.join(sketches.select("item_id", "item_shingles"), "item_id").join(texts, "doc_id")
    n, shared = F.size("item_shingles"), F.size(F.array_intersect("item_shingles", "doc_shingles"))
    verified = pairs.select("doc_id", "item_id", n.alias("item_shingles"), shared.alias("shared"),
                            (shared / n).alias("containment"))
    return verified.filter(F.col("containment") >= threshold).groupBy("doc_id", "item_id").agg(
        F.first("item_shingles").alias("item_shingles"), F.max("shared").alias("shared"),
        F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that leak no item."""
    return docs.join(leaked_items(docs, items, threshold).select("doc_id").distinct(), "doc_id", "left_anti")
