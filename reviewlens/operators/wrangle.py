"""Generic table steps of the analyses, as DataFrame -> DataFrame functions.

They are thin on purpose: each names one cleaning or reshaping step so jobs read as a
sequence of steps, and each stays a native Spark expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str], keep_others: bool = False) -> DataFrame:
    """Select the mapped columns under their new names (names with '.' are quoted)."""
    picked = [F.col(f"`{old}`").alias(new) for old, new in mapping.items()]
    others = [F.col(f"`{c}`") for c in df.columns if c not in mapping] if keep_others else []
    return df.select(*picked, *others)


def drop_incomplete(df: DataFrame, cols: list[str], falsy: bool = False) -> DataFrame:
    """Drop rows with a null in ``cols``; with ``falsy`` also '', 0 and empty arrays."""
    out = df.na.drop(subset=cols)
    if falsy:
        for c in cols:
            dtype = df.schema[c].dataType.typeName()
            if dtype == "string":
                out = out.filter(F.col(c) != "")
            elif dtype == "array":
                out = out.filter(F.size(c) > 0)
            elif dtype in ("integer", "long", "double", "float", "short", "decimal"):
                out = out.filter(F.col(c) != 0)
    return out


def filter_values(df: DataFrame, col: str, values: list, negate: bool = False) -> DataFrame:
    cond = F.col(col).isin(*values)
    return df.filter(~cond if negate else cond)


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls (and NaN in floating columns) by a constant per column."""
    out = df
    for c, v in defaults.items():
        col = F.col(c)
        if df.schema[c].dataType.typeName() in ("double", "float"):
            col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        out = out.withColumn(c, F.coalesce(col, F.lit(v)))
    return out


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns, a value that does not convert becoming null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def recode_values(df: DataFrame, col: str, table: DataFrame) -> DataFrame:
    """Replace values found in the first column of ``table`` (no value twice) by its second; others stay."""
    old, new = table.columns
    renamed = table.select(F.col(old).alias(col), F.col(new).alias("_recoded"))
    return df.join(renamed, col, "left").withColumn(col, F.coalesce("_recoded", col)).drop("_recoded")


def indicator_label(columns: list[str], labels: list[str], rest: str) -> Column:
    """Decode a one-hot group to a label; rows with none of them get ``rest``."""
    expr = None
    for c, label in zip(columns, labels):
        expr = F.when(F.col(c) == 1, F.lit(label)) if expr is None else expr.when(F.col(c) == 1, F.lit(label))
    return expr.otherwise(F.lit(rest))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats; absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def align_tables(frames: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Results side by side on their keys (full outer join); value columns get the frame's prefix."""
    renamed = [f.select(*keys, *[F.col(c).alias(f"{name}_{c}") for c in f.columns if c not in keys])
               for name, f in frames.items()]
    return reduce(lambda a, b: a.join(b, keys, "full"), renamed)


def key_repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row (no rows when the key is unique)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def missing_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Null count and share per column, in one aggregate."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("missing"),
                                                   (F.col(c) / F.col("_n")).alias("share")) for c in cols])).alias("e")) \
              .select("e.*")


def group_rate(df: DataFrame, by: list[str], condition: Column, name: str = "rate") -> DataFrame:
    """Share of rows meeting ``condition`` per group, with the group's row count."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(condition.cast("double")).alias(name))


def semi_join_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows whose key is in ``keys`` (keys de-duplicated first, so a hot key costs nothing)."""
    return df.join(keys.select(on).distinct(), on, "left_semi")


def cohort_complement(df: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` outside the cohort."""
    return df.join(cohort.select(key).distinct(), key, "left_anti")


def join_left_lookup(df: DataFrame, lookup: DataFrame, on: str, patches: DataFrame | None = None) -> DataFrame:
    """Left join to a de-duplicated lookup, optionally extended by extra rows."""
    table = lookup.dropDuplicates([on])
    if patches is not None:
        table = table.unionByName(patches.join(table.select(on), on, "left_anti"), allowMissingColumns=True)
    return df.join(table, on, "left")
