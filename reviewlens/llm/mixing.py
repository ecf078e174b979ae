"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled but repeatable order, served at a rate
in proportion to its target.  A document's virtual finish time is the number of source words
served up to its end, divided by the source's target.  At virtual time 1 every source has
served its target, so the words served in total are the budget: sorting by finish time and
cutting there truncates the mix at its budget.

A source may be read more than once (``max_epochs``); later readings follow the first in the
queue.  The order comes from hashes of whole rows, so reruns agree whatever the partitioning.
Queues are numbered in buckets of bounded size with a small table of offsets, so a source that
holds most of the corpus is spread over many tasks.

Null sources form one source of their own.  Null and empty texts have size 0 and are never
taken.  Repeated rows are separate documents.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.text import n_words
from reviewlens.sources.stages import ensure_checkpoint_dir

BUCKET_ROWS = 2_000


def cyclic_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """(source, weight): sources by code point, null last, take the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select("source").distinct().select(
        "source", F.element_at(pattern, (turn % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Words to take of each source: (source, source_size, n_docs, target).

    The budget is shared by weight.  No target exceeds ``max_epochs`` times its source, and
    what is over goes to the others by weight.  Sources are filled in the order of limit by
    weight: once one stays below its limit, so do all after it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    rows = (totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source"))
                  .select("t.*", "w.weight", (F.col("source_size") * float(max_epochs)).alias("limit")))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rate = rest / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("rate", rate).withColumn("full", F.col("rate") * F.col("weight") >= F.col("limit"))
    level = F.max(F.when(~F.col("full"), F.col("rate"))).over(everything)
    return rows.select("source", "source_size", "n_docs", F.when(F.col("full"), F.col("limit"))
                       .otherwise(F.least(F.col("limit"), level * F.col("weight"))).alias("target"))


def schedule(docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, max_epochs: int = 2,
             seed: int = 17, keep: list[str] | None = None) -> DataFrame:
    """One row per document and reading, with its virtual times and the words the mix takes.

    Returns the columns ``keep`` (``doc_id`` by default) and source, size, source_size, target,
    epoch, start_time, finish_time, and taken (words served before virtual time 1; a document
    that is being served at that time counts with the words served so far).
    """
    keep = keep or ["doc_id"]
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(*keep, "source", n_words("text").alias("size"),
                        F.xxhash64(F.lit(seed), *keep, "text").alias("_draw")).checkpoint()
    targets = source_targets(sized, weights, budget_share, max_epochs)
    queue = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.*", "t.source_size", "t.target",
        F.pmod("_draw", F.ceil(F.col("n_docs") / BUCKET_ROWS)).alias("_bucket"))
    heads = queue.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    by_bucket = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select("source", "_bucket", F.coalesce(F.sum("_sum").over(by_bucket), F.lit(0)).alias("_before"))
    in_bucket = Window.partitionBy("source", "_bucket").orderBy("_draw", "size", *keep)
    queue = queue.withColumn("_end", F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    placed = queue.alias("q").join(heads.alias("h"), F.expr("q.source <=> h.source AND q._bucket = h._bucket")).select(
        "q.*", "h._before", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
    start = F.col("epoch") * F.col("source_size") + F.col("_before") + F.col("_end") - F.col("size")
    served = F.least(F.col("size").cast("double"), F.greatest(F.lit(0.0), F.col("target") - start))
    return placed.select(
        *keep, "source", "size", "source_size", "target", "epoch",
        F.try_divide(start, "target").alias("start_time"),
        F.try_divide(start + F.col("size"), "target").alias("finish_time"),
        F.round(served).cast("bigint").alias("taken"))


def mix(docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, max_epochs: int = 2,
        seed: int = 17) -> DataFrame:
    """The mixed corpus: whole documents in the order of their virtual finish times.

    A document is in the mix when the greater part of it is served by virtual time 1, so each
    source is within half a document of its target.  Documents read twice appear twice.
    """
    columns = docs.columns
    keep = [c for c in columns if c != "source"]
    plan = schedule(docs.withColumn("_key", F.xxhash64(*columns)).select("_key", "source", "text"),
                    weights, budget_share, max_epochs, seed, keep=["_key"])
    plan = plan.filter((F.col("size") > 0) & (F.col("start_time") + F.col("finish_time") <= 2.0))
    # Equal rows share a key: number them, so that each meets its own place in the plan.
    copies = Window.partitionBy("_key")
    plan = plan.select("_key", "epoch", "finish_time", F.row_number().over(
        Window.partitionBy("_key", "epoch").orderBy("finish_time")).alias("_copy"))
    rows = docs.withColumn("_key", F.xxhash64(*columns)).withColumn("_copy", F.row_number().over(copies.orderBy("_key")))
    return (rows.join(plan, ["_key", "_copy"])
                .repartitionByRange("finish_time", "_key", "epoch")
                .sortWithinPartitions("finish_time", "_key", "epoch").select(*keep, "source").select(*columns))
