"""Ranks, rescaled positions and top-k without single-task windows.

``ordinal`` gives every row its 1-based position in a total order.  It sorts with a range
partitioning (many tasks), tags rows with ``monotonically_increasing_id`` (partition id in
the high bits, row in the low bits), counts rows per partition (a table as small as the
number of partitions) and adds each partition's offset.

The tagged rows are checkpointed before they are counted: the count and the rows then come
from one and the same partitioning, whatever columns either of them needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.sources.stages import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _fixed(tagged: DataFrame) -> DataFrame:
    """The rows with their partition tags written down, so that every reader sees the same tags."""
    ensure_checkpoint_dir(tagged.sparkSession)
    return tagged.checkpoint()


def ordinal(df: DataFrame, order: list[Column], out: str = "ordinal") -> DataFrame:
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_row", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    tagged = _fixed(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
    return (tagged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
                  .withColumn(out, (F.col("_off") + F.col("_row") + 1).cast("bigint"))
                  .drop("_mid", "_part", "_row", "_off"))


def rescale(position: str | Column, n: str | Column) -> Column:
    """Position 1..n mapped evenly onto [0, 1]; 0 when n = 1."""
    p = F.col(position) if isinstance(position, str) else position
    m = F.col(n) if isinstance(n, str) else n
    return F.when(m > 1, (p - 1) / (m - 1)).otherwise(F.lit(0.0))


def min_rank(df: DataFrame, value: str, ordinal_col: str, out: str) -> DataFrame:
    """Rank with ties sharing the lowest position (1, 2, 2, 4), from exact ordinals."""
    firsts = df.groupBy(value).agg(F.min(ordinal_col).alias(out))
    return df.join(firsts, value)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of a total order with their rank 1..k (the window sees k rows only)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_sum(df: DataFrame, partition: list[str], order: list[Column], value: str,
                out: str, min_out: str | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` within ``partition`` in ``order``, without one task
    per partition group.

    Rows are range-partitioned on (partition, order) and tagged with their Spark partition
    and row; each Spark partition sums locally.  Only groups that reach over a border between Spark
    partitions need offsets, and there are fewer of them than borders.  With ``min_out`` it also returns the
    running minimum of the sum over all earlier rows of the group (0 before the first row).
    """
    tagged = (df.repartitionByRange(*[F.col(p) for p in partition], *order)
                .sortWithinPartitions(*[F.col(p) for p in partition], *order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = _fixed(tagged.withColumn("_part", F.shiftright("_mid", 33)))
    local_w = Window.partitionBy("_part", *partition).orderBy("_mid")
    tagged = tagged.withColumn("_local", F.sum(value).over(local_w))
    if min_out:
        tagged = tagged.withColumn("_lmin_prev", F.coalesce(
            F.min("_local").over(local_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(None)))
    parts = tagged.groupBy(*partition, "_part").agg(F.sum(value).alias("_tot"), F.min("_local").alias("_lmin"))
    part_w = Window.partitionBy(*partition).orderBy("_part")
    parts = parts.withColumn("_off", F.coalesce(F.sum("_tot").over(part_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if min_out:
        parts = parts.withColumn("_gmin_prev", F.least(F.lit(0), F.coalesce(
            F.min(F.col("_off") + F.col("_lmin")).over(part_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    parts = parts.withColumn("_reach", F.count(F.lit(1)).over(Window.partitionBy(*partition))).filter("_reach > 1")
    offsets = parts.select(F.col("_part").alias("_at"), *[F.col(p).alias(f"_of_{p}") for p in partition],
                           "_off", *(["_gmin_prev"] if min_out else []))
    same = F.col("_part") == F.col("_at")
    for p in partition:
        same = same & F.col(p).eqNullSafe(F.col(f"_of_{p}"))
    joined = tagged.join(F.broadcast(offsets), same, "left").drop("_at", *[f"_of_{p}" for p in partition])
    joined = joined.fillna(0, ["_off"] + (["_gmin_prev"] if min_out else []))
    joined = joined.withColumn(out, F.col("_off") + F.col("_local"))
    if min_out:
        joined = joined.withColumn(min_out, F.least(
            F.col("_gmin_prev"), F.coalesce(F.col("_off") + F.col("_lmin_prev"), F.col("_gmin_prev"))))
    return joined.drop("_mid", "_part", "_local", "_off", "_lmin_prev", "_gmin_prev")
