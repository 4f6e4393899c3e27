"""Jobs over folders of JSON-lines files: located errors, and a report that grows with the folder."""

from __future__ import annotations

import json

import pytest

from termsift.operators import report as R
from termsift.plans.incremental import refresh_report
from termsift.plans.presence import presence_top_terms
from termsift.sources import jsonl
from termsift.sources.snapshots import SnapshotTable
from tests.oracle import assert_same_rows
from tests.test_streaming import files_under


def line(text, category="a"):
    """A made-up review line."""
    return json.dumps({"reviewText": text, "category": category})


@pytest.fixture
def small_splits(spark):
    """Splits of 1 kB, so that a small file is read by many tasks."""
    names = {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.files.openCostInBytes": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


def test_first_invalid_line_of_a_file_in_many_splits(spark, scratch_dir, small_splits):
    folder = f"{scratch_dir}/in"
    good, texts = line("a good review\twith a tab"), {}
    texts["long.json"] = "\n".join([good] * 150 + ["", " \t\r", '{"category": "a"}', "[1]"] + [good] * 100 + ["{"]) + "\n"
    texts["first.json"] = "null\n" + good
    texts["fine part.json"] = f"[{good}, {good}]\r\n{good}\n"
    texts["empty.json"] = ""
    spark.sparkContext._jvm.java.io.File(folder).mkdirs()
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(text)
    assert spark.read.text(folder).rdd.getNumPartitions() > 8
    assert_same_rows(jsonl.check_files(spark, folder).collect(), [
        ("long.json", 255, 2, 3, 250, 153, "missing_text"), ("first.json", 2, 0, 1, 1, 1, "not_object"),
        ("fine part.json", 2, 0, 0, 3, None, None), ("empty.json", 0, 0, 0, 0, None, None)])
    with pytest.raises(Exception, match="invalid JSON line .*json: "):
        jsonl.scan_jsonl(spark, folder).collect()


def test_report_counts_every_file_once(spark, scratch_dir, monkeypatch):
    folder, out, docs = f"{scratch_dir}/in", f"{scratch_dir}/out", []

    def arrive(name, rows):
        spark.sparkContext._jvm.java.io.File(folder).mkdirs()
        with open(f"{folder}/{name}", "w") as f:
            f.write("\n".join([*(line(*r) for r in rows), "{broken"]) + "\n")
        docs.extend(rows)

    def expected():
        top = presence_top_terms(spark.createDataFrame(docs, "text string, category string"), ["the"])
        return R.report_lines(top).collect()

    arrive("1.json", [("the good cable", "a"), ("bad cable", "b"), ("good sound", "a")])
    assert_same_rows(refresh_report(spark, folder, ["the"], out).collect(), expected())
    arrive("2 b.json", [("bad lens", "b"), ("sharp lens", "c")])
    with monkeypatch.context() as patch:  # the run dies before it commits
        patch.setattr(SnapshotTable, "mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_report(spark, folder, ["the"], out)
    assert_same_rows(refresh_report(spark, folder, ["the"], out).collect(), expected())
    before = files_under(scratch_dir)
    assert_same_rows(refresh_report(spark, folder, ["the"], out).collect(), expected())
    assert files_under(scratch_dir) == before
