"""The school directory against a plain merge of the two rankings' entries."""

import pytest

from reviewlens.functions.scalar import normalize_name
from reviewlens.plans import rankings


def plain_directory(a, b, patches):
    names_b = {r["norm"] for r in b}
    out, used, regions = [], set(), {}
    for r in a:
        if r["country"] is not None and r["region"] is not None:
            regions[r["country"]] = min(r["region"], regions.get(r["country"], r["region"]))
    for r in a:
        key, how = r["norm"], "name"
        if key is not None and key not in names_b and key.replace("University", "Univ") in names_b:
            key, how = key.replace("University", "Univ"), "alias"
        partners = [x for x in b if key is not None and x["norm"] == key]
        for x in partners:
            used.add(x["position"])
            out.append((r["position"], x["position"], r["name"], r["country"] if r["country"] is not None else x["location"],
                        r["region"], r["rank"], x["rank"], how))
        if not partners:
            out.append((r["position"], None, r["name"], r["country"], r["region"], r["rank"], None, None))
    for x in b:
        if x["position"] not in used:
            region = regions.get(x["location"], patches.get(x["location"]))
            out.append((None, x["position"], x["name"], x["location"], region, None, x["rank"], None))
    return sorted(out, key=repr)


def entries(frame):
    return frame.withColumn("norm", normalize_name("name")).collect()


def test_directory_of_schools_with_aliases_and_patches(spark):
    a = spark.createDataFrame([
        (1, "Old University", 1, "Peru", "South"), (2, "New University (NU)", 2, "Peru", "Andes"), (3, None, 3, None, None),
        (4, "Both University", 4, "Chad", None), (5, "The Both University", 5, None, "Africa")],
        "position long, name string, rank int, country string, region string")
    b = spark.createDataFrame([
        (1, "Old Univ.", 9, "Peru"), (2, "Néw University", 8, "Peru"), (3, None, 7, "Peru"), (4, "Both Univ", 6, "Mali"),
        (5, "Both University", 5, "Mali"), (6, "Lone", 4, "Chad"), (7, "Far", 3, "Luxembourg"), (8, "Old Univ", 2, None)],
        "position long, name string, rank int, location string")
    patches = {"Luxembourg": "Europe", "Peru": "unused"}
    table = spark.createDataFrame(list(patches.items()), "country string, region string")
    found = rankings.directory(a, b, rankings.university_aliases(a, b), table).collect()
    assert sorted(map(tuple, found), key=repr) == plain_directory(entries(a), entries(b), patches)
    assert {r["matched_by"] for r in found} == {"name", "alias", None}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_directory_of_the_saved_rankings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    a, b = rankings.ranking_entries_a(spark, data_dir), rankings.ranking_entries_b(spark, data_dir)
    found = sorted(map(tuple, rankings.school_directory(spark, data_dir).collect()), key=repr)
    assert found == plain_directory(entries(a), entries(b), rankings.REGION_PATCHES)
    pairs = {(r["position_a"], r["position_b"]) for r in rankings.ranking_name_match(spark, data_dir).collect()}
    assert {(r[0], r[1]) for r in found if r[-1] == "name"} == pairs
