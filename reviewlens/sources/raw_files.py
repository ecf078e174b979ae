"""Raw deliveries as they arrive: reviews as JSON lines, the product dump as plain text lines.

``load_files`` turns both into the tables that the jobs of the review study read, in the folder of one
run.  With the lookup tables beside them, ``store.run_dir`` is the ``data_dir`` of the jobs that follow.

A line is a record when it is exactly one JSON object whose values fit the declared types.  Absent
keys give null, keys that aren't declared are ignored, and texts keep their case, white space and
line breaks.  Every other line, blank ones included, goes unchanged to a quarantine table with the
name of its file; it never gives a partial row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.stages import StageStore
from reviewlens.sources.tables import SCHEMAS

_BAD = "_unreadable"


class LoadedFiles(NamedTuple):
    reviews: DataFrame
    unreadable: DataFrame
    product_lines: DataFrame


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) of all text files below ``path``; only a line feed ends a line."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def json_records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """(file_name, line, record): ``line`` is null for records, and ``record`` for unreadable lines."""
    fields = T.StructType([*schema.fields, T.StructField(_BAD, T.StringType())])
    record = F.from_json("line", fields, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD})
    # The parser stops after the first value of a line; what follows shows in an array of the whole line.
    values = F.size(F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<string>"))
    parsed = lines.select("file_name", "line", record.alias("_record"), values.alias("_values"))
    good = F.coalesce((F.col("_values") == 1) & F.col(f"_record.{_BAD}").isNull(), F.lit(False))
    whole = F.struct(*[F.col(f"_record.{f.name}") for f in schema.fields])
    return parsed.select("file_name", F.when(~good, F.col("line")).alias("line"), F.when(good, whole).alias("record"))


def load_files(store: StageStore, reviews_path: str, products_path: str) -> LoadedFiles:
    """Load a delivery into ``product_reviews``, ``product_lines`` and a table of unreadable reviews.

    Every line is parsed once.  Loading again in a run of the same name takes up the finished tables.
    """
    spark = store.spark
    parsed = store.parquet("parsed_reviews", json_records(text_lines(spark, reviews_path), SCHEMAS["product_reviews"]))
    return LoadedFiles(
        store.parquet("product_reviews.parquet", parsed.filter("record IS NOT NULL").select("record.*")),
        store.parquet("unreadable_reviews", parsed.filter("record IS NULL").select("file_name", "line")),
        store.parquet("product_lines.parquet", text_lines(spark, products_path)))
