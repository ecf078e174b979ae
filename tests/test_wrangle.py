"""Generic table steps on rows built here."""

from pyspark.sql import functions as F

from reviewlens.operators import wrangle as W


def test_cleaning_steps(spark):
    df = spark.createDataFrame([(1, "a", 2.0, [1]), (2, "", 0.0, []), (3, None, float("nan"), None)],
                               "id int, s string, x double, arr array<int>")
    assert W.drop_incomplete(df, ["s"]).count() == 2
    assert [r.id for r in W.drop_incomplete(df, ["s", "x", "arr"], falsy=True).collect()] == [1]
    filled = {r.id: (r.s, r.x) for r in W.fill_missing(df, {"s": "unknown", "x": -1.0}).collect()}
    assert filled[3] == ("unknown", -1.0)
    cast = W.cast_columns(spark.createDataFrame([("12",), ("x",)], "v string"), {"v": "int"})
    assert [r.v for r in cast.collect()] == [12, None]
    rec = W.recode_values(spark.createDataFrame([("a",), ("b",)], "v string"), "v",
                          spark.createDataFrame([("a", "A"), ("c", "C")], "old string, new string"))
    assert sorted(r.v for r in rec.collect()) == ["A", "b"]


def test_reshaping_steps(spark):
    a = spark.createDataFrame([(1, 10)], "k int, v int")
    b = spark.createDataFrame([(2, "x")], "k int, w string")
    assert W.union_by_name([a, b]).count() == 2
    aligned = {r.k: (r.a_v, r.b_w) for r in W.align_tables({"a": a, "b": b}, ["k"]).collect()}
    assert aligned == {1: (10, None), 2: (None, "x")}
    dup = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k int, s string")
    assert [tuple(r) for r in W.key_repeats(dup, ["k"]).collect()] == [(1, 2)]
    assert W.cohort_complement(dup, spark.createDataFrame([(1,)], "k int"), "k").count() == 1
    assert W.semi_join_keys(dup, spark.createDataFrame([(1,), (1,)], "k int"), "k").count() == 2
    miss = {r.column: r.missing for r in W.missing_report(b.unionByName(a, allowMissingColumns=True), ["w", "v"]).collect()}
    assert miss == {"w": 1, "v": 1}
    labels = spark.createDataFrame([(1, 0), (0, 1), (0, 0)], "black int, hispan int") \
        .select(W.indicator_label(["black", "hispan"], ["black", "hispanic"], "other").alias("g"))
    assert [r.g for r in labels.collect()] == ["black", "hispanic", "other"]
    renamed = W.project_rename(spark.createDataFrame([(1, 2)], "`home.dest` int, b int"), {"home.dest": "home_dest"})
    assert renamed.columns == ["home_dest"]
