"""Single steps of the selection pipeline, each run on its own over stored tables.

These expose what the end-to-end jobs do in between - the stopword scan, the
corpus projection, each per-document token step, the three total lookups of the
contingency table and the report writers - so each can be inspected and tested
in isolation.  Per-document steps run on the shared ``documents`` table, whose
``doc_id`` is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators import report as R
from termsift.plans import corpora, reports
from termsift.plans import sql_text as S
from termsift.plans.occurrence import occurrence_ranked
from termsift.plans.presence import presence_cells, presence_top_terms
from termsift.profiles import TEXTBOOK
from termsift.session import new_work_dir, spread, stored
from termsift.sources import sinks
from termsift.sources.stopwords import stopword_words
from termsift.sources.tables import read_table


def scan_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word)``: the review stopword list read from its raw lines."""
    lines = read_table(spark, data_dir, "stopword_lines")
    return stopword_words(lines, corpora.REVIEW_STOPWORDS)


def project_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(text, category)``: the reviews that are documents, repeats kept.

    Reviews without a text or category are set aside; a job for which they are
    an error uses :func:`termsift.operators.documents.strict_corpus`.
    """
    return corpora.reviews_corpus(spark, data_dir)


def _document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return spread(docs.where(F.col("text").isNotNull())).select(
        "doc_id", T.raw_tokens(F.col("text"), TEXTBOOK).alias("tokens"))


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, tokens)``: each document's raw tokens once each, case kept,
    sorted by code point."""
    return _document_tokens(spark, data_dir).select(
        "doc_id", F.sort_array(F.array_distinct("tokens")).alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, tokens)``: raw tokens minus the ``minimal`` stopwords by exact,
    case-sensitive match, once each, sorted by code point."""
    stop = corpora.stopword_list(spark, data_dir, corpora.SHARED_STOPWORDS)
    return _document_tokens(spark, data_dir).select(
        "doc_id", F.sort_array(F.array_distinct(T.without(F.col("tokens"), stop))).alias("tokens"))


def filter_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, tokens)``: raw tokens of at least two code points, in order."""
    return _document_tokens(spark, data_dir).select(
        "doc_id", T.long_enough(F.col("tokens")).alias("tokens"))


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, tokens)``: raw tokens lower-cased with full Unicode rules, in order."""
    return _document_tokens(spark, data_dir).select(
        "doc_id", T.folded(F.col("tokens")).alias("tokens"))


def _review_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every pair, with its totals joined from counts that one read of the text gave."""
    docs = corpora.reviews_corpus(spark, data_dir)
    return presence_cells(docs, corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS))


def attach_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, term, a, n_t)``: each pair with the documents holding its term."""
    return _review_cells(spark, data_dir).select("category", "term", "a", (F.col("a") + F.col("b")).alias("n_t"))


def attach_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, term, a, n_c)``: each pair with its category's documents."""
    return _review_cells(spark, data_dir).select("category", "term", "a", (F.col("a") + F.col("c")).alias("n_c"))


def attach_corpus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, term, a, n)``: each pair with all documents of the corpus."""
    return _review_cells(spark, data_dir).select("category", "term", "a", "n")


def _numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the single text file under ``path`` in file order, numbered from 1."""
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("_pos"), "value")
    return lines.select(F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"),
                        F.col("value").alias("line"))


def sink_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence report written as text lines, read back as ``(line_no, line)``."""
    out = new_work_dir(spark, "report_text")
    docs = corpora.reviews_corpus(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    top = stored(presence_top_terms(docs, stop), "selection")
    report = R.report_lines(top, documents=reports.some(docs))
    sinks.write_report_text(report, out)
    return _numbered_text(spark, out)


def sink_report_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed report written as tab-separated lines, read back as ``(key, value)``:
    a line without a tab is the unkeyed dictionary."""
    out = new_work_dir(spark, "report_tsv")
    docs = corpora.reviews_corpus(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    sinks.write_report_tsv(R.keyed_report(stored(presence_top_terms(docs, stop), "selection")),
                           out)
    line = F.col("value")
    tab = F.instr(line, "\t")
    return spark.read.text(out).select(
        F.when(tab > 0, F.substring_index(line, "\t", 1)).alias("key"),
        F.when(tab > 0, F.expr("substr(value, instr(value, '\t') + 1)")).otherwise(line)
        .alias("value"))


def sink_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occurrence report written as JSON string lines, read back as
    ``(line_no, line)``."""
    out = new_work_dir(spark, "report_json")
    docs = corpora.reviews_corpus(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    top = stored(occurrence_ranked(docs, stop), "selection")
    report = R.report_lines(top, "score", documents=reports.some(docs))
    sinks.write_report_json(report, out)
    lines = _numbered_text(spark, out)
    return lines.select("line_no", F.from_json(F.concat(F.lit("["), "line", F.lit("]")),
                                               "array<string>")[0].alias("line"))


# DuckDB statements of what the steps above return, over the same tables.

SCAN_STOPWORDS_SQL = S.with_(S.stopwords(corpora.REVIEW_STOPWORDS)) + "SELECT word FROM stop"

PROJECT_CORPUS_SQL = S.with_(S.REVIEW_DOCUMENTS) + "SELECT text, category FROM docs"

_TOKENS = (f"WITH d AS (SELECT doc_id, {S.split('text')} AS tokens FROM documents "
           "WHERE text IS NOT NULL)\n")

DISTINCT_TERMS_SQL = _TOKENS + "SELECT doc_id, list_sort(list_distinct(tokens)) AS tokens FROM d"

REMOVE_STOPWORDS_SQL = (
    f"WITH {S.stopwords(corpora.SHARED_STOPWORDS)},\n"
    "sw AS (SELECT coalesce(list(word), []) AS words FROM stop),\n"
    f"d AS (SELECT doc_id, {S.split('text')} AS tokens FROM documents WHERE text IS NOT NULL)\n"
    "SELECT doc_id, list_sort(list_distinct(list_filter(tokens, lambda x: "
    "NOT list_contains(words, x)))) AS tokens FROM d, sw")

FILTER_MIN_LENGTH_SQL = (_TOKENS + "SELECT doc_id, list_filter(tokens, lambda x: length(x) >= 2) "
                                   "AS tokens FROM d")

FOLD_CASE_SQL = _TOKENS + f"SELECT doc_id, list_transform(tokens, lambda x: {S.fold('x')}) AS tokens FROM d"

_PAIRS = S.with_(S.stopwords(corpora.REVIEW_STOPWORDS), S.REVIEW_DOCUMENTS, S.PRESENCE_POSTINGS,
                 S.POSTING_COUNTS)

ATTACH_TERM_TOTALS_SQL = (_PAIRS + "SELECT category, term, a, "
                                   "(sum(a) OVER (PARTITION BY term))::BIGINT AS n_t FROM a")

ATTACH_CATEGORY_TOTALS_SQL = _PAIRS + "SELECT category, term, a, n_c FROM a JOIN nc USING (category)"

ATTACH_CORPUS_TOTAL_SQL = (_PAIRS + "SELECT category, term, a, (SELECT count(*) FROM docs)::BIGINT "
                                    "AS n FROM a")

SINK_REPORT_TEXT_SQL = reports.PRESENCE_REPORT_SQL

SINK_REPORT_TSV_SQL = reports.KEYED_REPORT_SQL

SINK_REPORT_JSON_SQL = reports.OCCURRENCE_REPORT_SQL
