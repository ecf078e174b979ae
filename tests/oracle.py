"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["product_reviews", "product_lines", "category_map", "disclosure_rules", "word_lexicon",
          "word_forms", "stop_words", "landing_files", "ranking_docs", "ranking_pages",
          "study_subjects", "labelled_posts"]


def duck(data_dir: str, sql: str, views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, folder in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder.removeprefix('file:')}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return "|".join(str(_norm(x, digits)) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    if isinstance(v, bool):
        return bool(v)
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str, digits: int = 6, views: dict[str, str] | None = None) -> tuple[bool, str]:
    """``views`` names further tables by the folders that hold them."""
    cols, expected = duck(data_dir, sql, views)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = bag(got, digits), bag(expected, digits)
    if a == b:
        return True, ""
    only_spark = list((a - b).items())[:5]
    only_sql = list((b - a).items())[:5]
    return False, f"rows spark={sum(a.values())} sql={sum(b.values())}; only spark {only_spark}; only sql {only_sql}"
