"""Scalar expressions and the product-line parser on small rows built here."""

from pyspark.sql import functions as F

from reviewlens.functions import scalar as S
from reviewlens.plans.reviews import main_category
from reviewlens.sources.product_lines import read_product_lines, split_product_lines


def values(spark, data, schema, expr):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_price_tier_edges(spark):
    prices = [(None,), (0.0,), (0.01,), (10.0,), (10.01,), (100.0,), (1000.0,), (1001.0,), (-3.0,)]
    assert values(spark, prices, "p double", S.price_tier("p")) == [0, 0, 1, 1, 2, 10, 13, 14, 0]
    tiers = [(0,), (1,), (11,), (13,), (14,)]
    assert values(spark, tiers, "t int", S.price_tier_label("t")) == ["none", "0 - 10", "100 - 200", "500 - 1000", "1000+"]


def test_helpfulness(spark):
    rows = [([1, 2],), ([0, 0],), ([3, 2],), (None,), ([5],)]
    df = spark.createDataFrame(rows, "h array<bigint>").select(*[c.alias(k) for k, c in S.helpfulness("h").items()])
    got = [tuple(r) for r in df.collect()]
    assert got == [(1, 2, 0.5), (0, 0, None), (3, 2, 1.5), (None, None, None), (5, None, None)]


def test_tokenize_keeps_unicode_letters_and_underscore(spark):
    assert values(spark, [("café isn't a_b",), ("",), (None,)], "t string", S.tokenize("t")) == \
        [["café", "isn", "t", "a_b"], [], []]


def test_normalize_name(spark):
    names = [("The Université de Test-Ville (UTV)",), ("Straße 9",), ("Univ. of The Arts",)]
    assert values(spark, names, "n string", S.normalize_name("n")) == ["UniversitedeTestVille", "Strae", "UnivofArts"]


def test_date_parts_are_utc(spark):
    df = spark.createDataFrame([(886118400,), (1405296000,)], "e bigint")
    got = df.select(*[c.alias(k) for k, c in S.date_parts("e").items()]).collect()
    assert [(r.year, r.month, r.day) for r in got] == [(1998, 1, 30), (2014, 7, 14)]


def test_bins_left_closed_last_closed(spark):
    rows = [(-1.0,), (0.0,), (1.0,), (2.0,), (None,)]
    assert values(spark, rows, "x double", S.bin_by_edges("x", [-1.0, 0.0, 1.0])) == [1, 2, 2, None, None]


def test_product_lines_parse_and_reject(spark):
    # Made-up metadata lines covering each accepted and rejected form.
    lines = [
        ("f1", "{'asin': 'A1', 'title': 'Caf\\xe9', 'price': 12.5, 'salesRank': {'Toys': 7}, 'categories': [['Toys', 'Games']]}"),
        ("f1", "{'asin': u'A2', 'price': None, 'title': \"Tom's\"}"),
        ("f1", "{'brand': 'x', 'asin': 'A3', 'categories': [[]], 'salesRank': {}}"),
        ("f2", "{'asin': 'A4', 'title': ' Woo"),
        ("f2", ""),
        ("f2", "{'asin': 'A5'} extra"),
        ("f2", "{'asin': 5}"),
        ("f2", "{'title': 'no key'}"),
        ("f2", "{'asin': None, 'title': 'x'}"),
    ]
    good, rejects = split_product_lines(read_product_lines(spark.createDataFrame(lines, "file_name string, line string")))
    got = {r.asin: r for r in good.collect()}
    assert set(got) == {"A1", "A2", "A3"}
    assert got["A1"].title == "Café" and got["A1"].price == 12.5 and got["A1"].salesRank == {"Toys": 7}
    assert got["A2"].price is None and got["A2"].title == "Tom's"
    assert got["A3"].categories == [[]]
    assert rejects.count() == 6


def test_main_category_first_mapped_name_in_list_order(spark):
    products = spark.createDataFrame(
        [("p1", [["x", "b"], ["a"]]), ("p2", [[]]), ("p3", None), ("p4", [[""], ["a"]])],
        "asin string, categories array<array<string>>")
    cmap = spark.createDataFrame([("a", "A"), ("b", "B")], "category string, main_category string")
    got = {r.asin: r.main_category for r in main_category(products, cmap).collect()}
    assert got == {"p1": "B", "p2": None, "p3": None, "p4": "A"}


def test_product_lines_are_parsed_once(spark, capsys):
    lines = spark.createDataFrame([("f", "{'asin': 'A', 'price': 2}"), ("f", "{}")], "file_name string, line string")
    good, _ = split_product_lines(read_product_lines(lines))
    good.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r["asin"] for r in good.collect()] == ["A"]


def test_product_lines_keep_strings_and_odd_fields(spark):
    long = "x" * 100_000
    lines = [
        "{'asin': 'A1', 'title': 'Sizes: None, True, All', 'price': '9.99', 'related': ['a'],}",
        "{'asin': 'A2', 'title': '\\U0001f600 caf\\xe9 \\ud83d\\ude00', 'salesRank': {'Toys': 3}}",
        "{'asin': 'A3', 'title': '" + long + "'}",
        "{'asin': 7}", "{'asin': 'A4'} {}", "[" * 5000,
    ]
    good, rejects = split_product_lines(read_product_lines(spark.createDataFrame([("f", x) for x in lines], "file_name string, line string")))
    got = {r.asin: r for r in good.collect()}
    assert set(got) == {"A1", "A2", "A3"} and rejects.count() == 3
    assert (got["A1"].title, got["A1"].price, got["A1"].related) == ("Sizes: None, True, All", 9.99, None)
    assert (got["A2"].title, got["A2"].salesRank) == ("\U0001f600 caf\xe9 \U0001f600", {"Toys": 3})
    assert got["A3"].title == long


def test_csv_cells_keep_their_places(spark):
    from reviewlens.sources.landing import csv_cells

    lines = [",a,b", "a,,", '"x, ""y""",2', ""]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(csv_cells("line")).collect()
    assert [r[0] for r in got] == [["", "a", "b"], ["a", "", ""], ['x, "y"', "2"], [""]]
