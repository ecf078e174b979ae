"""Declared schemas of the raw input tables and a reader that applies them.

Every table is read with its schema stated up front, so no job depends on inference
and a changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "product_reviews": _struct(
        ("review_id", _L), ("asin", _S), ("reviewerID", _S), ("reviewerName", _S),
        ("helpful", T.ArrayType(_L)), ("reviewText", _S), ("overall", _D), ("summary", _S),
        ("unixReviewTime", _L), ("reviewTime", _S), ("ingest_time", T.TimestampType())),
    "product_lines": _struct(("file_name", _S), ("line", _S)),
    "category_map": _struct(("category", _S), ("main_category", _S)),
    "disclosure_rules": _struct(("first", _S), ("second", _S)),
    "word_lexicon": _struct(("token", _S), ("kind", _S), ("weight", _D)),
    "word_forms": _struct(("form", _S), ("tag", _S), ("n", _L), ("lemma", _S)),
    "stop_words": _struct(("word", _S)),
    "landing_files": _struct(("path", _S), ("line_no", _L), ("line", _S)),
    "ranking_docs": _struct(("source", _S), ("page", _L), ("body", _S)),
    "ranking_pages": _struct(("url", _S), ("html", _S)),
    "study_subjects": _struct(
        ("subject_id", _L), ("treat", _L), ("age", _L), ("educ", _L), ("black", _L),
        ("hispan", _L), ("married", _L), ("nodegree", _L), ("re74", _D), ("re75", _D), ("re78", _D)),
    "labelled_posts": _struct(("post_id", _L), ("label", _S), ("text", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
