"""Lookups of array elements in reference tables.

Lexicons, stop lists, tag tables and rule lists are lookup tables.  A table of at most
``MAX_HELD_KEYS`` keys travels with the plan as a hash table, so every row resolves its own
elements at a cost that does not depend on the table's size, and nothing is shuffled.  A larger
one is joined: explode with positions, a broadcast (size-checked) or shuffled join, and a
regroup per row id.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

MAX_HELD_KEYS = 50_000
MAX_BROADCAST_KEYS = 2_000_000


def bounded_rows(df: DataFrame, max_rows: int) -> list[Row] | None:
    """The rows of ``df`` if there are at most ``max_rows`` of them, else None."""
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


class HashTable:
    """String key -> struct(values) as a constant array of small maps, each for the keys of some hash values."""

    def __init__(self, rows: list[Row], schema: StructType, key: str, values: list[str]):
        """``rows`` carry the key's Spark hash as ``_hash``."""
        self.size = max(len(rows), 1)
        slots: list[dict] = [{} for _ in range(self.size)]
        for row in rows:
            slots[row["_hash"] % self.size][row[key]] = {v: row[v] for v in values}
        value_type = StructType([schema[v] for v in values])
        self.slots = F.from_json(F.lit(json.dumps(slots)), ArrayType(MapType(StringType(), value_type)))

    def get(self, key: Column) -> Column:
        return F.try_element_at(F.get(self.slots, F.pmod(F.hash(key), F.lit(self.size))), key)


class ArrayLookup:
    """Resolve each element of an array column against a string key -> struct(values) table.

    A table of more than ``max_held`` keys is joined to the exploded array, which is then
    regrouped per row id.  It is broadcast when it holds at most ``max_broadcast`` keys
    (checked by counting), so the large side is never shuffled for the join; when the input is
    already hash-partitioned by the row id the regrouping and the join back need no shuffle either.
    """

    def __init__(self, table: DataFrame, key: str, values: list[str],
                 max_held: int = MAX_HELD_KEYS, max_broadcast: int = MAX_BROADCAST_KEYS):
        self.table = table.select(key, *values).dropna(subset=[key]).dropDuplicates([key])
        self.key = key
        self.values = values
        rows = bounded_rows(self.table.withColumn("_hash", F.hash(key)), max_held)
        self.held = HashTable(rows, self.table.schema, key, values) if rows is not None else None
        self.broadcast = rows is None and self.table.count() <= max_broadcast

    def apply(self, df: DataFrame, id_col: str, array_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: for each element of ``array_col``, its struct of values or null."""
        if self.held is not None:
            return df.withColumn(out_col, F.transform(F.col(array_col), self.held.get))
        exploded = df.select(id_col, F.posexplode(array_col).alias("_pos", "_k"))
        right = self.table.select(F.col(self.key).alias("_k"), F.struct(*self.values).alias("_v"))
        if self.broadcast:
            right = F.broadcast(right)
        value_type = right.schema["_v"].dataType.simpleString()
        regrouped = (exploded.join(right, "_k", "left")
                     .groupBy(id_col)
                     .agg(F.array_sort(F.collect_list(F.struct("_pos", "_v"))).alias("_pv")))
        # The regrouped side has a row per input row: it grows with the data and is never
        # broadcast; both sides are partitioned by the row id, so the merge join only sorts.
        return (df.join(regrouped.hint("shuffle_merge"), id_col, "left")
                  .withColumn(out_col, F.when(F.col(array_col).isNotNull(),
                                              F.coalesce(F.transform("_pv", lambda x: x["_v"]),
                                                         F.array().cast(f"array<{value_type}>"))))
                  .drop("_pv"))
