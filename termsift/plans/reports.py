"""Report jobs: the main job's text report and the tables it is made of.

Each job that ends in a report writes it under a fresh folder of the session's
shared work folder and returns the written rows, so the report is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import report as R
from termsift.operators import selection
from termsift.operators.documents import strict_corpus
from termsift.plans import corpora
from termsift.plans import sql_text as S
from termsift.plans.occurrence import occurrence_ranked
from termsift.plans.presence import presence_top_terms
from termsift.profiles import DEFAULT_K, Profile
from termsift.session import new_work_dir, spread, stored
from termsift.sources import jsonl, sinks, stopwords
from termsift.sources.tables import read_table


def _selection(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
               profile: str = "textbook", stopword_list: str = corpora.REVIEW_STOPWORDS):
    docs = corpora.reviews_corpus(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, stopword_list)
    return docs, presence_top_terms(docs, stop, k, Profile.of(profile))


def _stored_selection(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                      profile: str = "textbook",
                      stopword_list: str = corpora.REVIEW_STOPWORDS):
    """The selection written once to the work folder: a report reads it twice
    (category lines and dictionary line), and it holds at most ``k`` rows per
    category."""
    docs, top = _selection(spark, data_dir, k, profile, stopword_list)
    return docs, stored(top, "selection")


def _persisted(spark: SparkSession, report: DataFrame, out: str) -> DataFrame:
    report.write.mode("errorifexists").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def some(docs: DataFrame):
    """Whether there is any document, as a count of at most one row."""
    return docs.limit(1).agg(F.count(F.lit(1))).scalar()


def write_presence_report(spark: SparkSession, docs: DataFrame, stop, out: str, k: int = DEFAULT_K,
                          profile: str = "textbook") -> DataFrame:
    """The report of the best ``k`` presence chi-square terms per category of
    ``docs (text, category)``, written to ``out/report`` as text in line order.
    Returns ``(line_no, line)``."""
    top = stored(presence_top_terms(docs, stop, k, Profile.of(profile)), "selection")
    table = _persisted(spark, R.report_lines(top, documents=some(docs)), out)
    sinks.write_report_text(table, f"{out}/report")
    return table


def presence_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                    profile: str = "textbook", stopword_list: str = corpora.REVIEW_STOPWORDS,
                    out: str | None = None) -> DataFrame:
    """Main job: the presence report of the reviews.

    Reviews are read with a declared schema; rows without text or category are
    written aside under ``out/set_aside``.
    """
    out = out or new_work_dir(spark, "presence_report")
    reviews = read_table(spark, data_dir, "reviews")
    (reviews.where(F.col("review_text").isNull() | F.col("category").isNull())
            .write.mode("errorifexists").parquet(f"{out}/set_aside"))
    return write_presence_report(spark, corpora.reviews_corpus(spark, data_dir),
                                 corpora.stopword_list(spark, data_dir, stopword_list), out, k, profile)


def presence_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job under the legacy job's semantics."""
    return presence_report(spark, data_dir, profile="as_written")


def report_from_files(spark: SparkSession, reviews: str | list[str], stopword_file: str, out: str,
                      k: int = DEFAULT_K, profile: str = "textbook") -> DataFrame:
    """Main job over files: JSON-lines files (or folders of them) and a stopword file.

    Reading is strict: one invalid line fails the job, and no report is written.
    """
    docs = strict_corpus(jsonl.strict_records(spread(jsonl.read_lines(spark, reviews))), "review_text", "category")
    stop = stopwords.resolve(stopwords.read_stopword_file(spark, stopword_file))
    return write_presence_report(spark, docs, stop, out, k, profile)


def keyed_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, profile: str = "textbook",
                 stopword_list: str = corpora.REVIEW_STOPWORDS, out: str | None = None) -> DataFrame:
    """Three-step variant: ``(key, value)`` per category plus the unkeyed dictionary,
    also written as tab-separated lines."""
    out = out or new_work_dir(spark, "keyed_report")
    _, top = _stored_selection(spark, data_dir, k, profile, stopword_list)
    table = _persisted(spark, R.keyed_report(top), out)
    sinks.write_report_tsv(table, f"{out}/report")
    return table


def keyed_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed report under the legacy job's semantics."""
    return keyed_report(spark, data_dir, profile="as_written")


def occurrence_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, profile: str = "textbook",
                      stopword_list: str = corpora.REVIEW_STOPWORDS, out: str | None = None) -> DataFrame:
    """Archived job: best ``k`` terms per category by occurrence score as a report,
    each line also written as one JSON string."""
    out = out or new_work_dir(spark, "occurrence_report")
    docs = corpora.reviews_corpus(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, stopword_list)
    top = stored(occurrence_ranked(docs, stop, k, Profile.of(profile)), "selection")
    table = _persisted(spark, R.report_lines(top, "score", documents=some(docs)), out)
    sinks.write_report_json(table, f"{out}/report")
    return table


def occurrence_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occurrence report with stopwords removed before case folding."""
    return occurrence_report(spark, data_dir, profile="as_written")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category lines in code-point order, then the dictionary line."""
    docs, top = _stored_selection(spark, data_dir)
    return R.report_lines(top, documents=some(docs))


def category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report line per category with a ranked term."""
    return R.category_lines(_selection(spark, data_dir)[1])


def dictionary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every selected term, repeats kept, sorted and space-joined."""
    return R.dictionary_line(_selection(spark, data_dir)[1])


def sorted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the report numbered in code-point order."""
    return selection.sorted_categories(_selection(spark, data_dir)[1])


def merged_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All selected terms in code-point order, one row per selection."""
    return selection.merged_dictionary(_selection(spark, data_dir)[1])


def merged_dictionary_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct selected terms in code-point order."""
    return selection.merged_dictionary(_selection(spark, data_dir)[1], distinct=True)


# DuckDB statements of what the jobs above return, over the same tables.

def _selection_sql(*ctes: str, as_written: bool = False) -> str:
    postings = S.AS_WRITTEN_POSTINGS if as_written else S.PRESENCE_POSTINGS
    return S.with_(S.stopwords(corpora.REVIEW_STOPWORDS), S.REVIEW_DOCUMENTS, postings,
                   S.cells(1 if as_written else -1), S.SCORED, S.ranked(), *ctes)


_ITEMS = f"string_agg(term || ':' || {S.six_decimals('chi2')}, ' ' ORDER BY rank)"
_DICTIONARY = "coalesce(string_agg(term, ' ' ORDER BY term), '')"

PRESENCE_REPORT_SQL = _selection_sql() + S.report()

PRESENCE_REPORT_AS_WRITTEN_SQL = _selection_sql(as_written=True) + S.report()

REPORT_LINES_SQL = PRESENCE_REPORT_SQL

_KEYED = (f"SELECT category AS key, {_ITEMS} AS value FROM ranked GROUP BY category "
          f"UNION ALL SELECT NULL, {_DICTIONARY} FROM ranked")

KEYED_REPORT_SQL = _selection_sql() + _KEYED

KEYED_REPORT_AS_WRITTEN_SQL = _selection_sql(as_written=True) + _KEYED


def _occurrence_sql(tokens: str) -> str:
    return S.with_(S.stopwords(corpora.REVIEW_STOPWORDS), S.REVIEW_DOCUMENTS, tokens, S.expected(),
                   S.OCCURRENCE_SCORED, S.ranked("occ", "score")) + S.report(score="score")


OCCURRENCE_REPORT_SQL = _occurrence_sql(S.TOKENS)

OCCURRENCE_REPORT_AS_WRITTEN_SQL = _occurrence_sql(S.AS_WRITTEN_TOKENS)

CATEGORY_LINES_SQL = (_selection_sql()
                      + f"SELECT category, category || ' ' || {_ITEMS} AS line FROM ranked "
                        "GROUP BY category")

DICTIONARY_LINE_SQL = _selection_sql() + f"SELECT {_DICTIONARY} AS line FROM ranked"

SORTED_CATEGORIES_SQL = (_selection_sql()
                         + "SELECT row_number() OVER (ORDER BY category)::INTEGER AS line_no, "
                           "category FROM (SELECT DISTINCT category FROM ranked) c")

MERGED_DICTIONARY_SQL = (_selection_sql()
                         + "SELECT row_number() OVER (ORDER BY term)::INTEGER AS position, term "
                           "FROM ranked")

MERGED_DICTIONARY_DISTINCT_SQL = (_selection_sql()
                                  + "SELECT row_number() OVER (ORDER BY term)::INTEGER AS position, "
                                    "term FROM (SELECT DISTINCT term FROM ranked) t")
