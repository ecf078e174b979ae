"""Replicate results files: one JSON document per cohort.

A document is the list of replicates, each ``{"replicate": r, "metrics": {metric:
[{"key": k, "value": v}, ...]}}``.  A document's size is bounded by replicates x metrics x
group values (categories, tiers, ratings), not by the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.stages import StageStore

RESULTS_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("replicate", T.IntegerType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())])))),
]))


def write_replicate_results(store: StageStore, name: str, table: DataFrame) -> str:
    """Write (cohort, replicate, metric, key, value) as one JSON document per cohort."""
    per_metric = table.groupBy("cohort", "replicate", "metric").agg(
        F.collect_list(F.struct("key", "value")).alias("rows"))
    per_rep = per_metric.groupBy("cohort", "replicate").agg(
        F.array_sort(F.collect_list(F.struct("metric", "rows"))).alias("metrics"))
    per_cohort = per_rep.groupBy("cohort").agg(
        F.array_sort(F.collect_list(F.struct("replicate", "metrics"))).alias("reps"))
    per_cohort = per_cohort.withColumn("doc", F.transform("reps", lambda r: F.struct(
        r["replicate"].alias("replicate"), F.map_from_entries(r["metrics"]).alias("metrics"))))
    docs = per_cohort.select("cohort", F.to_json("doc").alias("value")).repartition("cohort")
    return store.text(name, docs, partition_by=["cohort"])


def read_replicate_results(spark: SparkSession, path: str) -> DataFrame:
    """Read replicate documents back as a long (cohort, replicate, metric, key, value) table."""
    docs = (spark.read.option("basePath", path).text(path)
            .withColumn("cohort", F.col("cohort").cast("string")))
    reps = docs.select("cohort", F.explode(F.from_json("value", RESULTS_SCHEMA)).alias("r"))
    metrics = reps.select("cohort", F.col("r.replicate").alias("replicate"),
                          F.explode("r.metrics").alias("metric", "rows"))
    return (metrics.select("cohort", "replicate", "metric", F.explode("rows").alias("x"))
                   .select("cohort", F.col("replicate").cast("int"), "metric", "x.key", "x.value"))
