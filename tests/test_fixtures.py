"""Hand-checkable cases: every expected value here was worked out by hand from
the definitions of the statistics, under both profiles."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from termsift.functions import stats
from termsift.functions import text as T
from termsift.operators import report as R
from termsift.operators import selection
from termsift.plans.occurrence import occurrence_ranked
from termsift.plans.presence import presence_cells, presence_scores, presence_top_terms
from termsift.profiles import AS_WRITTEN, TEXTBOOK
from termsift.sources import jsonl

STOP = ["the"]

# Six made-up product reviews (category, text).
F1 = [("audio", "loud bass speaker"), ("audio", "loud speaker cable"),
      ("garden", "green hose cable"), ("garden", "green rake"),
      ("toys", "loud robot robot"), ("toys", "the 42 x")]

# (category, term, rank, a, b, c, d textbook, score textbook, d as written,
#  score as written, observed, expected, occurrence score)
F1_EXPECTED = [
    ("audio", "speaker", 1, 2, 0, 0, 4, 6.0, 4, 6.0, 2, 0.857143, 1.523810),
    ("audio", "loud", 2, 2, 1, 0, 3, 3.0, 5, 3.333333, 2, 1.285714, 0.396825),
    ("audio", "bass", 3, 1, 0, 1, 4, 2.4, 6, 2.571429, 1, 0.428571, 0.761905),
    ("audio", "cable", 4, 1, 1, 1, 3, 0.375, 7, 0.84375, 1, 0.857143, 0.023810),
    ("garden", "green", 1, 2, 0, 0, 4, 6.0, 4, 6.0, 2, 0.714286, 2.314286),
    ("garden", "hose", 2, 1, 0, 1, 4, 2.4, 6, 2.571429, 1, 0.357143, 1.157143),
    ("garden", "rake", 3, 1, 0, 1, 4, 2.4, 6, 2.571429, 1, 0.357143, 1.157143),
    ("garden", "cable", 4, 1, 1, 1, 3, 0.375, 7, 0.84375, 1, 0.714286, 0.114286),
    ("toys", "robot", 1, 1, 0, 1, 4, 2.4, 6, 2.571429, 2, 0.428571, 5.761905),
    ("toys", "loud", 2, 1, 2, 1, 2, 0.0, 8, 0.4, 1, 0.642857, 0.198413),
]


def corpus(spark, rows):
    return spark.createDataFrame(rows, "category string, text string")


def by_pair(rows, *cols):
    return {(r["category"], r["term"]): tuple(r[c] for c in cols) for r in rows}


def test_f1_cells_and_scores_textbook(spark):
    docs = corpus(spark, F1)
    cells = by_pair(presence_cells(docs, STOP).collect(), "a", "b", "c", "d", "n")
    top = by_pair(presence_top_terms(docs, STOP).collect(), "chi2", "rank")
    assert len(cells) == len(F1_EXPECTED)
    for cat, term, rank, a, b, c, d, score, *_ in F1_EXPECTED:
        assert cells[(cat, term)] == (a, b, c, d, 6)
        assert top[(cat, term)][0] == pytest.approx(score, abs=1e-6)
        assert top[(cat, term)][1] == rank


def test_f1_scores_as_written(spark):
    docs = corpus(spark, F1)
    cells = by_pair(presence_cells(docs, STOP, AS_WRITTEN).collect(), "d")
    scores = by_pair(presence_scores(docs, STOP, AS_WRITTEN).collect(), "chi2")
    for cat, term, _, _, _, _, _, _, d_aw, score_aw, *_ in F1_EXPECTED:
        assert cells[(cat, term)] == (d_aw,)
        assert scores[(cat, term)][0] == pytest.approx(score_aw, abs=1e-6)


def test_f1_occurrence(spark):
    got = by_pair(occurrence_ranked(corpus(spark, F1), STOP).collect(),
                  "observed", "expected", "score")
    for cat, term, *_, observed, expected, score in F1_EXPECTED:
        o, e, s = got[(cat, term)]
        assert o == observed
        assert e == pytest.approx(expected, abs=1e-6)
        assert s == pytest.approx(score, abs=1e-6)


def test_f1_report_at_k2(spark):
    docs = corpus(spark, F1)
    top = presence_top_terms(docs, STOP, k=2)
    lines = [r.line for r in R.report_lines(top, documents=F.lit(6)).orderBy("line_no").collect()]
    assert lines == ["audio speaker:6.000000 loud:3.000000",
                     "garden green:6.000000 hose:2.400000",
                     "toys robot:2.400000 loud:0.000000",
                     "green hose loud loud robot speaker"]


def test_cut_ties_and_dictionary(spark):
    top = presence_top_terms(corpus(spark, F1), STOP)
    ties = selection.cutoff_ties(presence_scores(corpus(spark, F1), STOP), k=2).collect()
    assert [(r.category, r.score, r.tied_terms, r.kept_terms) for r in ties] == [
        ("garden", 2.4, 2, 1)]
    distinct = selection.merged_dictionary(top, distinct=True).orderBy("position").collect()
    assert [r.term for r in distinct] == sorted({row[1] for row in F1_EXPECTED})


@pytest.mark.parametrize("text,tokens", [
    ("mp3 player, don't!", ["mp", "player", "don", "t", ""]),
    ("a\\b c/d", ["a\\b", "c", "d"]),
    ("<br>x|y^z`w", ["<br>x|y^z`w"]),
    ("ab٣cd ef²gh", ["ab", "cd", "ef²gh"]),
    ("5€ §9 wi-fi", ["", "wi", "fi"]),
    ("it’s a b", ["it’s", "a b"]),
    ("", [""]),
])
def test_f2_delimiters(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "text string")
    for profile in (TEXTBOOK, AS_WRITTEN):
        assert df.select(T.raw_tokens(F.col("text"), profile)).first()[0] == tokens


def test_f2_line_breaks_split_only_in_textbook(spark):
    df = spark.createDataFrame([("one\ntwo\tthree\r\nfour",)], "text string")
    assert df.select(T.raw_tokens(F.col("text"), TEXTBOOK)).first()[0] == [
        "one", "two", "three", "four"]
    assert df.select(T.raw_tokens(F.col("text"), AS_WRITTEN)).first()[0] == [
        "one\ntwo", "three\r\nfour"]


def test_f3_order_of_case_folding(spark):
    df = spark.createDataFrame([("The the Good good good GOOD w",)], "text string")
    text = F.col("text")
    assert sorted(df.select(T.presence_terms(text, STOP, TEXTBOOK)).first()[0]) == ["good"]
    assert sorted(df.select(T.presence_terms(text, STOP, AS_WRITTEN)).first()[0]) == [
        "good", "good", "good", "the"]
    assert sorted(df.select(T.occurrence_terms(text, STOP, TEXTBOOK)).first()[0]) == ["good"] * 4
    assert sorted(df.select(T.occurrence_terms(text, STOP, AS_WRITTEN)).first()[0]) == [
        "good"] * 4 + ["the"]


def test_f3_unicode_folding(spark):
    df = spark.createDataFrame([("İ ΟΔΟΣ Straße",)], "text string")
    for profile in (TEXTBOOK, AS_WRITTEN):
        assert sorted(df.select(T.presence_terms(F.col("text"), STOP, profile)).first()[0]) == [
            "straße", "οδος"]


@pytest.mark.parametrize("rows,pair,textbook,as_written", [
    ([("a", "xx yy"), ("a", "xx")], ("a", "xx"), None, None),
    ([("a", "xx yy"), ("a", "xx")], ("a", "yy"), None, 0.666667),
    ([("a", "xx"), ("b", "xx")], ("a", "xx"), None, 0.666667),
    ([("a", "xx"), ("b", "")], ("a", "xx"), 2.0, 2.0),
    ([("a", "Good good GOOD")] + [("b", "other")] * 5, ("a", "good"), 6.0, -18.0),
])
def test_f4_degenerate_corpora(spark, rows, pair, textbook, as_written):
    docs = corpus(spark, rows)
    for profile, want in ((TEXTBOOK, textbook), (AS_WRITTEN, as_written)):
        got = by_pair(presence_scores(docs, STOP, profile).collect(), "chi2")[pair][0]
        if want is None:
            assert got is None
        else:
            assert got == pytest.approx(want, abs=1e-6)


def test_f4_category_without_terms_gets_no_line(spark):
    docs = corpus(spark, [("a", "xx"), ("b", "")])
    top = presence_top_terms(docs, STOP)
    lines = [r.line for r in R.report_lines(top, documents=F.lit(2)).orderBy("line_no").collect()]
    assert lines == ["a xx:2.000000", "xx"]


def test_f4_empty_corpus_gives_no_report(spark):
    docs = corpus(spark, [])
    top = presence_top_terms(docs, STOP)
    assert top.count() == 0
    assert R.report_lines(top, documents=F.lit(0)).count() == 0


# Made-up raw lines: a good one, an array of two, numbers, and bad lines.
LINES = [
    (1, '{"reviewText": "fine pan", "category": "Cookware", "overall": 5.0}'),
    (2, '[{"reviewText": "a", "category": "X"}, {"reviewText": "b", "category": "Y"}]'),
    (3, '{"reviewText": 42, "category": 7}'),
    (4, '   \t\r'),
    (5, '{"reviewText": "cut off'),
    (6, '{"category": "Cookware"}'),
    (7, '{"reviewText": null, "category": "Cookware"}'),
    (8, '{"reviewText": "no label"}'),
    (9, 'null'),
    (10, '[]'),
    (11, '[{"reviewText": "a", "category": "X"}, 3]'),
    (12, '{"reviewText": "ok", "category": "Tools"}\r'),
]


def lines_df(spark, rows):
    return spark.createDataFrame(
        [(i, "f.json", i, line) for i, line in rows],
        "line_id long, file_name string, line_no long, line string")


def test_f5_ingest_accepts_and_quarantines(spark):
    classified = jsonl.classify(lines_df(spark, LINES))
    good = sorted((r.line_id, r.item, r.review_text, r.category)
                  for r in jsonl.records(classified).collect())
    assert good == [(1, 0, "fine pan", "Cookware"), (2, 0, "a", "X"), (2, 1, "b", "Y"),
                    (3, 0, "42", "7"), (12, 0, "ok", "Tools")]
    bad = sorted((r.line_id, r.reason) for r in jsonl.quarantine(classified).collect())
    assert bad == [(5, "malformed"), (6, "missing_text"), (7, "missing_text"),
                   (8, "missing_category"), (9, "not_object"), (10, "not_object"),
                   (11, "not_object")]


def test_f5_strict_read_fails_on_a_bad_line(spark):
    with pytest.raises(Exception, match="invalid JSON line 5"):
        jsonl.strict_records(lines_df(spark, LINES[:5])).collect()
    rows = jsonl.strict_records(lines_df(spark, [LINES[0], LINES[3]])).collect()
    assert [(r.review_text, r.category) for r in rows] == [("fine pan", "Cookware")]


@pytest.mark.parametrize("a,d,n", [(50_000, 50_000, 100_000),
                                   (71_400_000, 71_400_000, 142_800_000)])
def test_f6_no_overflow(spark, a, d, n):
    df = spark.createDataFrame([(a, 0, 0, d, n)], "a long, b long, c long, d long, n long")
    got = df.select(stats.chi2("a", "b", "c", "d", "n")).first()[0]
    assert math.isclose(got, n, rel_tol=1e-12)


def test_agrees_with_spark_ml_chi_square_test(spark):
    """Spark ML's test of independence, one term against one-versus-rest labels,
    gives the same statistic for every term of the audio category."""
    docs = corpus(spark, F1)
    scores = by_pair(presence_scores(docs, STOP).collect(), "chi2")
    vocab = sorted({t for _, t in scores})
    rows = []
    for category, text in F1:
        words = set(text.split()) - set(STOP)
        rows.append((1.0 if category == "audio" else 0.0,
                     Vectors.dense([1.0 if t in words else 0.0 for t in vocab])))
    test = ChiSquareTest.test(spark.createDataFrame(rows, ["label", "features"]),
                              "features", "label").first()
    for i, term in enumerate(vocab):
        if ("audio", term) in scores:
            assert test.statistics[i] == pytest.approx(scores[("audio", term)][0], abs=1e-9)
