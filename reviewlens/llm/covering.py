"""Near-duplicate groups of documents: fingerprints linked by covering locality-sensitive hashing.

A document's 64-bit fingerprint is the majority vote of the hashes of its word shingles.  Two
documents are linked when their fingerprints differ in at most ``radius`` bits, and a group is
what links reach.

The search keeps one table for each of 2^(radius+1) - 1 bit masks.  Every bit position has a label,
a vector of radius+1 bits, and mask v keeps the positions whose label has an odd product with v.
The labels of ``radius`` differing bits can't span the whole space, so some mask drops them all:
there the two fingerprints have the same key.  No pair within the radius is missed.

Groups are found without comparing all members of a bucket.  Fingerprints near the bucket's most
frequent one are linked to it first.  After that only members of different groups are compared,
and all but the largest group of a bucket visit the others, in chunks of bounded size.

Shingles are ``size`` words with A-Z in lower case, joined by spaces; a shorter text is one shingle.
Null and empty texts have the fingerprint zero and are linked like any other.  Repeated rows keep
one result each.  Rows without an id are grouped too, but never name a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connect
from reviewlens.sources.stages import ensure_checkpoint_dir

BITS = 64
CHUNK = 20_000
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, size: int = 4, seed: int = 42) -> int:
    """Bits that are set in over half of the text's shingle hashes (XXH64)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8", len(words) - size + 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """(doc_id, bits): the fingerprint of every whole text, as a signed long."""
    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, size) for t in texts), np.uint64, len(texts)).view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks of which one at least drops any ``radius`` positions; each keeps about half of all bits."""
    labels = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(bits) if ((i % labels + 1) & v).bit_count() % 2) for v in range(1, labels + 1)]


def _differ(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_prints(prints: DataFrame, radius: int) -> DataFrame:
    """(bits, root) for every fingerprint that has another within reach; ``prints`` has bits (unique) and copies."""
    bucket = ["table", "key"]
    signed = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    keys = F.array(*[F.col("bits").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])
    rows = prints.select("bits", "copies", F.posexplode(keys).alias(*bucket))
    shared = rows.join(rows.groupBy(*bucket).count().filter("count > 1").drop("count"), bucket).checkpoint()

    hubs = shared.groupBy(*bucket).agg(F.max_by("bits", "copies").alias("hub"))
    near = shared.join(hubs, bucket).filter((F.col("bits") != F.col("hub")) & (_differ("bits", "hub") <= radius))
    first = connect(near.select(F.col("bits").alias("a"), F.col("hub").alias("b")).distinct())

    members = shared.join(first.withColumnRenamed("node", "bits"), "bits", "left").select(
        *bucket, "bits", F.coalesce("root", "bits").alias("root"))
    mixed = (members.groupBy(*bucket, "root").count().groupBy(*bucket)
                    .agg(F.count("*").alias("roots"), F.sum("count").alias("n"), F.max_by("root", "count").alias("main"))
                    .filter("roots > 1").select(*bucket, "main", F.ceil(F.col("n") / CHUNK).alias("chunks")))
    rest = members.join(mixed, bucket)
    at_home = rest.select(*bucket, F.pmod(F.xxhash64("bits"), F.col("chunks")).alias("chunk"),
                          F.col("bits").alias("bits_b"), F.col("root").alias("b"), (F.col("root") == F.col("main")).alias("in_main"))
    visiting = rest.filter("root != main").select(
        *bucket, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("chunk"),
        F.col("bits").alias("bits_a"), F.col("root").alias("a"))
    bridges = visiting.join(at_home, [*bucket, "chunk"]).filter(
        (F.col("a") != F.col("b")) & (F.col("in_main") | (F.col("a") < F.col("b"))) & (_differ("bits_a", "bits_b") <= radius))
    second = connect(bridges.select("a", "b").distinct())

    known = first.select(F.col("node").alias("bits"), "root").unionByName(second.select(F.col("node").alias("bits"), F.col("node").alias("root")))
    moved = second.select(F.col("node").alias("root"), F.col("root").alias("to"))
    # A root that the second step moved stands in both tables, with the same final root.
    return known.join(moved, "root", "left").select("bits", F.coalesce("to", "root").alias("root")).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, bits, component_id): the smallest id that links reach from each document, itself included."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, size).checkpoint()
    unique = prints.groupBy("bits").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")).checkpoint()
    roots = unique.join(link_prints(unique, radius), "bits", "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    groups = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(roots.join(groups, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")
