"""Table maintenance jobs: stopword sets, latest review versions, merged counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import partial, scoring, selection
from termsift.plans import sql_text as S
from termsift.plans.presence import cells_from_counts
from termsift.operators.versions import merge_latest
from termsift.session import new_work_dir, stored
from termsift.sources.snapshots import SnapshotTable
from termsift.sources.stopwords import stopword_set as clean_stopwords
from termsift.sources.tables import read_table


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``(list_name, word)`` sets from raw stopword file lines."""
    return clean_stopwords(read_table(spark, data_dir, "stopword_lines"))


def upsert_latest(store: SnapshotTable, batch: DataFrame, version: int | None = None) -> int:
    """Merge ``batch`` into the latest-version table: a stored row is replaced
    only by one with a later ``arrived_at``."""
    return store.commit({"data": merge_latest(store.read("data"), batch)}, version)


def reviews_latest_versions(spark: SparkSession, data_dir: str,
                            out: str | None = None) -> DataFrame:
    """One row per review: its latest version, kept in a stored table.

    The reviews are merged into an empty table; merging them again would change
    nothing, because the merge keeps the latest row per key.
    """
    store = SnapshotTable(spark, out or new_work_dir(spark, "reviews_latest"))
    upsert_latest(store, read_table(spark, data_dir, "reviews"))
    return store.read("data")


def merge_partial_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge all partial counts into a stored count table; returns the table."""
    store = SnapshotTable(spark, out or new_work_dir(spark, "merged_counts"))
    partial.merge_into(store, read_table(spark, data_dir, "partial_counts"))
    counts = store.read("data")
    if counts is None:
        return spark.createDataFrame([], "category string, term string, n long")
    return counts


def partial_counts_top_terms(spark: SparkSession, data_dir: str, k: int = 75) -> DataFrame:
    """Reduce side of the main job: best ``k`` chi-square terms from partial counts."""
    counts = stored(partial.merged_counts(read_table(spark, data_dir, "partial_counts")), "counts")
    scores = scoring.chi2_scores(cells_from_counts(counts))
    return selection.top_terms(scores, k).select("category", "term", "chi2",
                                                 F.col("rank").cast("int"))


# DuckDB statements of what the jobs above return, over the same tables.

STOPWORD_SET_SQL = (f"SELECT DISTINCT list_name, {S.strip('line')} AS word FROM stopword_lines "
                    f"WHERE {S.strip('line')} <> ''")

REVIEWS_LATEST_VERSIONS_SQL = (
    "SELECT review_id, reviewer_id, asin, category, review_text, summary, rating, helpful_votes, "
    "total_votes, review_time, arrived_at FROM reviews "
    "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC) = 1")

MERGE_PARTIAL_COUNTS_SQL = ("SELECT category, term, sum(n)::BIGINT AS n FROM partial_counts "
                            "GROUP BY category, term")

PARTIAL_COUNTS_TOP_TERMS_SQL = (
    S.with_(S.cells(counts=(
        "a AS (SELECT category, term, sum(n)::BIGINT AS a FROM partial_counts "
        "WHERE term IS NOT NULL GROUP BY ALL),\n"
        "nc AS (SELECT category, sum(n)::BIGINT AS n_c FROM partial_counts "
        "WHERE term IS NULL GROUP BY ALL)")), S.SCORED, S.ranked())
    + "SELECT category, term, chi2, rank FROM ranked")
