"""Raw deliveries: typed rows, quarantined lines, and jobs that read the loaded tables."""

import datetime as dt
import json

from reviewlens.plans import review_jobs
from reviewlens.sources.raw_files import load_files
from reviewlens.sources.stages import StageStore
from reviewlens.sources.tables import SCHEMAS

# Made-up reviews and damaged lines.
GOOD = [
    ({"review_id": 1, "asin": "B1", "reviewerID": "R", "reviewText": " Good\r\ntea  é\U0001f600\t", "overall": 5.0, "helpful": [1, 2],
      "unixReviewTime": 1_400_000_000, "ingest_time": "2014-05-14T01:02:03.000045Z"},
     (1, "B1", "R", None, [1, 2], " Good\r\ntea  é\U0001f600\t", 5.0, None, 1_400_000_000, None,
      dt.datetime(2014, 5, 14, 1, 2, 3, 45))),
    ({"asin": "", "reviewText": "", "helpful": [], "overall": 4, "unknown": {"a": [1]}},
     (None, "", None, None, [], "", 4.0, None, None, None, None)),
    ({"review_id": None}, (None,) * 11),
]
BAD = ['{"review_id": 1', '{"review_id": "x", "asin": "B"}', "", "  ", "[]", "null", "7", '{"review_id": 1}{"review_id": 2}',
       '{"review_id": 1}, {"review_id": 2}', '[{"review_id": 1}]', '{"review_id": 1} rest', '{"helpful": [1, "a"]}', '{"ingest_time": "soon"}']


def test_lines_give_whole_rows_or_go_to_quarantine(spark, tmp_path):
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a.json").write_text("\n".join(json.dumps(r) for r, _ in GOOD) + "\n", newline="")
    (tmp_path / "in" / "more" / "b.json").write_text("\n".join([*BAD, json.dumps(GOOD[0][0], ensure_ascii=False)]), newline="")
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "001").write_text("{'asin': 'B1',\r'x': 1}\n\nother", newline="")
    loaded = load_files(StageStore(spark, str(tmp_path / "run")), str(tmp_path / "in"), str(tmp_path / "dump"))
    expected = [row for _, row in GOOD] + [GOOD[0][1]]
    assert sorted((tuple(r) for r in loaded.reviews.collect()), key=repr) == sorted(expected, key=repr)
    assert sorted(map(tuple, loaded.unreadable.collect())) == sorted(("b.json", line) for line in BAD)
    assert sorted(map(tuple, loaded.product_lines.collect())) == [("001", ""), ("001", "other"), ("001", "{'asin': 'B1',\r'x': 1}")]


def test_jobs_read_the_folder_of_the_loaded_tables(spark, tmp_path):
    for name, lines in (("in", [json.dumps(GOOD[0][0])] * 2), ("dump", ["{'asin': 'B1', 'title': 'Tea'}", "cut {"])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x").write_text("\n".join(lines))
    store = StageStore(spark, str(tmp_path / "run"))
    load_files(store, str(tmp_path / "in"), str(tmp_path / "dump"))
    spark.createDataFrame([], SCHEMAS["category_map"]).write.parquet(f"{store.run_dir}/category_map.parquet")
    assert [tuple(r) for r in review_jobs.review_key_repeats(spark, store.run_dir).collect()] == [(1, 2, True)]
    assert [tuple(r) for r in review_jobs.product_line_rejects(spark, store.run_dir).collect()] == [("x", "cut {")]
