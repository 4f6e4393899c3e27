"""Jobs over raw review JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsift.operators.documents import corpus
from termsift.plans import corpora
from termsift.plans.reports import write_presence_report
from termsift.session import new_work_dir, spread
from termsift.sources import jsonl
from termsift.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, table: str = "review_lines") -> DataFrame:
    return spread(read_table(spark, data_dir, table))


def ingest_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> str:
    """Parse every line once, writing accepted records and quarantined lines;
    returns the output folder."""
    out = out or new_work_dir(spark, "review_lines")
    jsonl.ingest(jsonl.classify(_lines(spark, data_dir)), out)
    return out


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted review records, one per object of every valid line."""
    return jsonl.read_accepted(spark, ingest_lines(spark, data_dir))


def quarantined_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected non-blank lines with the first reason that applies."""
    return jsonl.read_quarantined(spark, ingest_lines(spark, data_dir))


def scan_jsonl_strict(spark: SparkSession, data_dir: str, table: str = "archive_lines") -> DataFrame:
    """``(review_text, category)`` as the legacy job reads them: any bad line
    fails the whole read."""
    return jsonl.strict_records(_lines(spark, data_dir, table))


def jsonl_presence_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Main job from raw JSON lines: parse, quarantine bad lines, score, write the report."""
    out = out or new_work_dir(spark, "jsonl_presence_report")
    ingested = ingest_lines(spark, data_dir, f"{out}/ingest")
    docs = spread(corpus(jsonl.read_accepted(spark, ingested), "review_text", "category"))
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    return write_presence_report(spark, docs, stop, out)


# DuckDB statement of the strict read.  Every archived line is one object with string fields.
SCAN_JSONL_STRICT_SQL = ("SELECT line->>'$.reviewText' AS review_text, line->>'$.category' AS category FROM archive_lines "
                         "WHERE trim(line, ' \t\r') <> ''")
