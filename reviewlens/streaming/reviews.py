"""Structured Streaming jobs over the review feed.

Every job takes a streaming DataFrame of feed records (any source: files landing in a
folder, a message bus) and writes to a sink folder with a checkpoint folder, so a stopped
job restarts where it left off.

* De-duplication keeps the ids seen in Spark's checkpointed state (``dropDuplicates``).
* Work that needs windows or joins per record (sentiment, bigram flags) runs per
  micro-batch in ``foreachBatch``; each batch is committed once under its batch id, and a
  replayed batch finds its commit and is skipped, so no row is lost or written twice.
* Running per-product statistics are a stateful aggregation in update mode; each batch
  appends the changed products, and the table view keeps the latest row per product.
* Monthly counts are a watermarked aggregation in append mode: a month is emitted once the
  watermark passes its end plus the lateness allowance, and later arrivals are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions import scalar as S
from reviewlens.operators import text as X
from reviewlens.plans import reviews as RV
from reviewlens.sources.stages import StageStore, path_exists
from reviewlens.sources.tables import SCHEMAS

DEDUP_COLUMNS = ["review_id", "asin", "reviewerID", "reviewText", "overall", "unixReviewTime", "ingest_time"]
STREAM_ENRICHED_COLUMNS = ["review_id", "asin", "overall", "review_ts", "word_count", "helpful_ratio", "compound_score"]


def review_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Feed records as they land as Parquet files in ``folder``."""
    return (spark.readStream.schema(SCHEMAS["product_reviews"])
                 .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def valid_reviews(stream: DataFrame) -> DataFrame:
    """Records with a non-blank text and a review time (the batch cleaning rule, per record)."""
    blank = F.col("reviewText").rlike(RV.BLANK_TEXT)
    ok = F.col("reviewText").isNotNull() & ~blank & F.col("unixReviewTime").isNotNull() & (F.col("unixReviewTime") != 0)
    return stream.filter(ok)


def _use_rocksdb_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _batch_committer(spark: SparkSession, sink: str, transform):
    """foreachBatch function writing ``transform(batch)`` once per batch id."""
    store = StageStore(spark, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.parquet(f"batch_{batch_id:012d}", transform(batch))

    return write


def committed_batches(spark: SparkSession, sink: str) -> list[str]:
    """Folders of the committed batches of a ``foreachBatch`` sink, in batch order."""
    if not path_exists(spark, sink):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = {s.getPath().getName().split(".")[0] for s in fs.listStatus(path) if s.isDirectory()}
    store = StageStore(spark, sink)
    found = [store.location(name) for name in sorted(names) if name.startswith("batch_")]
    return [folder for folder in found if folder]


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    folders = committed_batches(spark, sink)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders).withColumn(
        "_batch", F.regexp_extract(F.input_file_name(), r"batch_(\d+)", 1).cast("bigint"))


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- jobs

def dedup_reviews(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pass each review_id on once: the first copy to arrive."""
    _use_rocksdb_state(stream.sparkSession)
    out = stream.dropDuplicates(["review_id"]).select(*DEDUP_COLUMNS)
    return _start(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, once)


def enrich_reviews(stream: DataFrame, lexicon: DataFrame, sink: str, checkpoint: str,
                   once: bool = True) -> StreamingQuery:
    """Enrich arriving reviews and append them, each review_id once across all batches."""
    spark = stream.sparkSession
    _use_rocksdb_state(spark)
    fresh = valid_reviews(stream).dropDuplicates(["review_id"])

    def transform(batch: DataFrame) -> DataFrame:
        return RV.enrich_review_rows(batch, lexicon).select(*STREAM_ENRICHED_COLUMNS)

    writer = fresh.writeStream.foreachBatch(_batch_committer(spark, sink, transform))
    return _start(writer, checkpoint, once)


def product_rating_stats(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running review count, rated count, mean rating and latest review per product."""
    spark = stream.sparkSession
    _use_rocksdb_state(spark)
    fresh = valid_reviews(stream).dropDuplicates(["review_id"])
    stats = fresh.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("rated"),
        F.avg("overall").alias("avg_overall"),
        F.max(F.timestamp_seconds("unixReviewTime")).alias("last_review"))
    writer = stats.writeStream.outputMode("update").foreachBatch(_batch_committer(spark, sink, lambda b: b))
    return _start(writer, checkpoint, once)


def latest_product_stats(spark: SparkSession, sink: str) -> DataFrame:
    """The current table: for each product, its row from the latest batch that changed it."""
    log = read_batches(spark, sink, "asin string, reviews bigint, rated bigint, avg_overall double, last_review timestamp")
    latest = log.groupBy("asin").agg(F.max_by(F.struct("reviews", "rated", "avg_overall", "last_review"), "_batch").alias("s"))
    return latest.select("asin", "s.*")


def incentivized_alerts(stream: DataFrame, products: DataFrame, stop_words: DataFrame, word_forms: DataFrame,
                        rules: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Flag arriving reviews of priced, categorised products by their lemma pairs; append alerts."""
    spark = stream.sparkSession
    _use_rocksdb_state(spark)
    fresh = valid_reviews(stream).dropDuplicates(["review_id"])
    priced = RV.keep_priced_categorized(products)

    def transform(batch: DataFrame) -> DataFrame:
        rows = RV.clean_reviews(batch).withColumn("tokens", S.tokenize("reviewText"))
        flagged = RV.add_flags(RV.add_bigrams(rows, stop_words, word_forms), rules)
        joined = flagged.filter("incentivized").join(priced.select("asin", "main_category"), "asin")
        return joined.select("review_id", "asin", "main_category", "matched")

    writer = fresh.writeStream.foreachBatch(_batch_committer(spark, sink, transform))
    return _start(writer, checkpoint, once)


def monthly_counts(stream: DataFrame, products: DataFrame, sink: str, checkpoint: str,
                   allowance: str = "31 days", once: bool = True) -> StreamingQuery:
    """Reviews per (review month, main category); a month closes after ``allowance``.

    The event time of a review is the end of its review month, so the watermark passes a
    month once the stream has moved ``allowance`` beyond that month's end; reviews for a
    closed month arriving later are dropped.
    """
    _use_rocksdb_state(stream.sparkSession)
    priced = RV.keep_priced_categorized(products).select("asin", "main_category")
    day = S.epoch_day("unixReviewTime")
    rows = (valid_reviews(stream)
            .withColumn("month", F.trunc(day, "month"))
            .withColumn("month_end", F.to_timestamp(F.add_months(F.trunc(day, "month"), 1)))
            .join(priced, "asin"))
    counted = (rows.withWatermark("month_end", allowance)
                   .dropDuplicates(["review_id", "month_end"])
                   .groupBy("month_end", "month", "main_category")
                   .agg(F.count(F.lit(1)).alias("reviews")))
    out = counted.select("month", "main_category", "reviews")
    return _start(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, once)
