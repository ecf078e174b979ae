"""Product metadata dump: one Python dict literal per line.

Lines are read with Python's own literal parser, which accepts literals only and runs nothing, in
Arrow batches.  A line is a product record when it is one dict literal whose ``asin`` is a string;
all other lines go to a rejects table with their file name.  Fields of an unexpected type count as
absent; a price given as text is read as a number.
"""

from __future__ import annotations

import ast
import json
import math
import warnings
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCT_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("salesRank", T.MapType(T.StringType(), T.LongType())),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("brand", T.StringType()),
    T.StructField("related", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def _text(value: object) -> str | None:
    """A string, with surrogate pairs from two escapes joined to one character."""
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None


def _price(value: object) -> float | None:
    try:
        number = float(value) if isinstance(value, (int, float, str)) and not isinstance(value, bool) else math.nan
    except (ValueError, OverflowError):
        return None
    return number if math.isfinite(number) else None


def _texts(value: object) -> list[str | None] | None:
    return [_text(x) for x in value] if isinstance(value, (list, tuple)) else None


def product_record(line: str | None) -> str | None:
    """The line's product record as JSON, or None when it isn't one."""
    try:
        record = ast.literal_eval(line or "")
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(record, dict) or not isinstance(record.get("asin"), str):
        return None
    ranks, lists, related = (record.get(k) for k in ("salesRank", "categories", "related"))
    return json.dumps({
        **{k: _text(record.get(k)) for k in ("asin", "title", "imUrl", "brand")},
        "price": _price(record.get("price")),
        "salesRank": {_text(k): v for k, v in ranks.items() if isinstance(k, str) and type(v) is int and abs(v) < 1 << 63}
        if isinstance(ranks, dict) else None,
        "categories": [_texts(x) for x in lists] if isinstance(lists, (list, tuple)) else None,
        "related": {_text(k): _texts(v) for k, v in related.items() if isinstance(k, str)} if isinstance(related, dict) else None,
    })


def read_product_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line, record): the record as JSON, null for lines that aren't one.

    The parser counts as non-deterministic, so that filters on its result do not parse every line again.
    """
    @F.pandas_udf("string")
    def records(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", SyntaxWarning)
            for batch in batches:
                yield pd.Series([product_record(line) for line in batch], dtype=object)

    return lines.select("file_name", "line", records.asNondeterministic()("line").alias("record"))


def split_product_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records and rejected lines of ``read_product_lines``."""
    good = parsed.filter(F.col("record").isNotNull()).select("file_name", "line", F.from_json("record", PRODUCT_SCHEMA).alias("_rec"))
    return good.select("file_name", "line", "_rec.*"), parsed.filter(F.col("record").isNull()).select("file_name", "line")
