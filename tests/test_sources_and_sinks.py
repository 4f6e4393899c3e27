"""Readers and writers: round trips through files written by the test."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from termsift.functions.text import occurrence_terms
from termsift.operators import report as R
from termsift.plans.occurrence import occurrence_frequencies
from termsift.plans.presence import presence_pairs
from termsift.profiles import AS_WRITTEN, TEXTBOOK
from termsift.sources import jsonl, sinks, stopwords
from tests.oracle import assert_same_rows

# Made-up documents with repeats, mixed case, stopwords and a line break.
DOCS = [("a", "The cat sat on the mat"), ("a", "The the CAT cat"), ("b", "dogs\nand cats"),
        ("b", "A dog, a DOG and the dog"), ("b", ""), ("c", "the")]


def test_report_text_round_trip(spark, scratch_dir):
    report = spark.createDataFrame([(2, "b y:1.000000"), (1, "a x:2.000000"), (3, "x y")],
                                   "line_no int, line string")
    sinks.write_report_text(report, f"{scratch_dir}/report")
    (part,) = glob.glob(f"{scratch_dir}/report/part-*")
    assert open(part, encoding="utf-8").read().split("\n")[:3] == [
        "a x:2.000000", "b y:1.000000", "x y"]


def test_report_tsv_has_no_key_for_the_dictionary(spark, scratch_dir):
    keyed = spark.createDataFrame([("a", "x:2.000000"), (None, "x")], "key string, value string")
    sinks.write_report_tsv(keyed, f"{scratch_dir}/tsv")
    lines = sorted(spark.read.text(f"{scratch_dir}/tsv").collect())
    assert [r.value for r in lines] == ["a\tx:2.000000", "x"]


def test_report_json_round_trip_keeps_line_breaks(spark, scratch_dir):
    report = spark.createDataFrame([(1, 'a one\ntwo:1.000000 "q"'), (2, "one\ntwo")],
                                   "line_no int, line string")
    sinks.write_report_json(report, f"{scratch_dir}/json")
    back = sinks.read_json_lines_report(spark, f"{scratch_dir}/json")
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in report.collect())


def test_keyed_report_matches_report_lines(spark):
    top = spark.createDataFrame([("a", "x", 2.0, 1), ("a", "y", 1.0, 2), ("b", "x", 0.5, 1)],
                                "category string, term string, chi2 double, rank int")
    keyed = {r.key: r.value for r in R.keyed_report(top).collect()}
    assert keyed == {"a": "x:2.000000 y:1.000000", "b": "x:0.500000", None: "x x y"}


def test_stopword_file_is_stripped_and_deduplicated(spark, scratch_dir):
    path = f"{scratch_dir}/stop.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("the\n  a \t\r\n\nTHE\nthe\n and \n")
    words = sorted(r.word for r in stopwords.read_stopword_file(spark, path).collect())
    assert words == ["THE", "a", "and", "the"]


def test_stopword_table_gives_the_same_counts_as_a_list(spark):
    docs = spark.createDataFrame(DOCS, "category string, text string")
    words = ["the", "and", "a"]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    for profile in (TEXTBOOK, AS_WRITTEN):
        assert_same_rows(presence_pairs(docs, table, profile).collect(),
                         presence_pairs(docs, words, profile).collect())
        assert_same_rows(occurrence_frequencies(docs, table, profile).collect(),
                         occurrence_frequencies(docs, words, profile).collect())


def test_long_stopword_lists_work_in_the_row_and_as_a_table(spark):
    table = spark.range(10_001).selectExpr("concat('w', char(97 + id % 26), id) AS word").unionByName(
        spark.createDataFrame([("the",)], "word string"))
    words = stopwords.resolve(table)
    assert len(words) == 10_002
    docs = spark.createDataFrame([("x", "the good good"), ("y", "the bad")], "category string, text string")
    in_row = docs.select(occurrence_terms(F.col("text"), words).alias("terms")).collect()
    assert [r.terms for r in in_row] == [["good", "good"], ["bad"]]
    assert_same_rows(presence_pairs(docs, table).collect(), presence_pairs(docs, words).collect())


def test_json_lines_files_round_trip(spark, scratch_dir):
    # Made-up raw lines, including a blank one and a malformed one.
    lines = ['{"reviewText": "good pan", "category": "Cookware"}', "",
             '{"reviewText": "bad', '{"reviewText": "ok", "category": "Tools"}\r']
    path = f"{scratch_dir}/reviews.jsonl"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    classified = jsonl.classify(jsonl.read_lines(spark, path))
    good = sorted((r.review_text, r.category) for r in jsonl.records(classified).collect())
    assert good == [("good pan", "Cookware"), ("ok", "Tools")]
    assert [r.reason for r in jsonl.quarantine(classified).collect()] == ["malformed"]


def test_scan_jsonl_files(spark, scratch_dir):
    # Made-up review lines: a clean file, then one with a truncated line.
    good = f"{scratch_dir}/good.jsonl"
    with open(good, "w", encoding="utf-8") as f:
        f.write('{"reviewText": "fine", "category": "A"}\n\n'
                '[{"reviewText": "x", "category": "B"}, {"reviewText": 3, "category": "C"}]\n')
    rows = sorted((r.review_text, r.category) for r in jsonl.scan_jsonl(spark, good).collect())
    assert rows == [("3", "C"), ("fine", "A"), ("x", "B")]
    bad = f"{scratch_dir}/bad.jsonl"
    with open(bad, "w", encoding="utf-8") as f:
        f.write('{"reviewText": "fine", "category": "A"}\n{"reviewText": "cut\n')
    try:
        jsonl.scan_jsonl(spark, bad).collect()
    except Exception as error:
        assert "malformed" in str(error)
    else:
        raise AssertionError("a truncated line must fail the read")


def test_numbers_keep_their_text_and_keys_may_repeat(spark):
    # Made-up lines: numbers in several spellings, a repeated key, text after the value.
    lines = [(i, "f", i, line) for i, line in enumerate([
        '{"reviewText": "was 1.50, \\"5\\"", "category": 7}', '{"reviewText": 1.50, "category": 7.0}',
        '{"reviewText": 1e3, "category": 12345678901234567890123456789012345678901234567890}',
        '{"reviewText": "a", "reviewText": "b", "category": "c", "unixReviewTime": 86400}',
        '{"reviewText": "a", "category": "c"} x', '{"reviewText": 01, "category": "c"}', '{"reviewText": true, "category": "c"}'])]
    classified = jsonl.classify(spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string"))
    rows = {r.line_id: (r.review_text, r.category) for r in jsonl.records(classified).collect()}
    assert rows == {0: ('was 1.50, "5"', "7"), 1: ("1.50", "7.0"), 2: ("1e3", "1234567890" * 5), 3: ("b", "c")}
    assert {r.line_id: r.reason for r in jsonl.quarantine(classified).collect()} == {
        4: "malformed", 5: "malformed", 6: "missing_text"}
