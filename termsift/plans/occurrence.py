"""Occurrence statistics: token counts with repeats and the Pearson cell score.

Tokens are the presence terms without the per-document distinct step.  The
score ``(O - E)^2 / E`` ranks terms but is not a significance test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import counts as C
from termsift.operators import documents as D
from termsift.operators import scoring, selection
from termsift.plans import corpora
from termsift.plans import sql_text as S
from termsift.plans.presence import presence_top_terms, small_totals
from termsift.profiles import DEFAULT_K, DEFAULT_MIN_LENGTH, TEXTBOOK, Profile
from termsift.session import stored


def occurrence_frequencies(docs: DataFrame, stopwords=None, profile: Profile = TEXTBOOK,
                           min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """``(category, term, observed)`` token occurrences."""
    rows = D.postings(docs, stopwords, Profile.of(profile), min_length, repeats=True)
    return C.category_term_frequency(rows)


def occurrence_expected(docs: DataFrame, stopwords=None, profile: Profile = TEXTBOOK,
                        min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """``(category, term, observed, expected)``.

    The frequencies feed three aggregates (term, category and corpus totals),
    so they are stored once instead of tokenising the corpus three times.
    """
    freq = stored(occurrence_frequencies(docs, stopwords, profile, min_length), "frequencies")
    return scoring.expected_frequency(freq, small_totals(C.category_token_totals(freq)))


def occurrence_ranked(docs: DataFrame, stopwords=None, k: int = DEFAULT_K,
                      profile: Profile = TEXTBOOK,
                      min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """``(category, term, score, observed, expected, rank)``: best ``k`` by score."""
    expected = occurrence_expected(docs, stopwords, profile, min_length)
    scored = scoring.occurrence_scores(expected, keep=True)
    top = selection.top_terms(scored, k, score_col="score")
    return top.select("category", "term", "score", "observed", "expected",
                      F.col("rank").cast("int"))


def _frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpora.reviews_corpus(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    return occurrence_frequencies(docs, stop)


def _reviews(spark: SparkSession, data_dir: str):
    return (corpora.reviews_corpus(spark, data_dir),
            corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS))


def category_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences of each term in each category."""
    return _frequencies(spark, data_dir)


def category_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving tokens per category."""
    return C.category_token_totals(_frequencies(spark, data_dir))


def term_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term across all categories."""
    return C.term_token_totals(_frequencies(spark, data_dir))


def corpus_token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All surviving tokens T of the corpus."""
    return C.corpus_token_total(_frequencies(spark, data_dir))


def expected_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected occurrences of each pair under independence."""
    return occurrence_expected(*_reviews(spark, data_dir))


def occurrence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson cell score of every observed pair."""
    return scoring.occurrence_scores(occurrence_expected(*_reviews(spark, data_dir)))


def occurrence_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per category by occurrence score, with O and E."""
    docs, stop = _reviews(spark, data_dir)
    return occurrence_ranked(docs, stop)


def statistic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many selected terms presence and occurrence share."""
    docs, stop = _reviews(spark, data_dir)
    presence = presence_top_terms(docs, stop).select("category", "term", F.lit(1).alias("p"),
                                                     F.lit(0).alias("o"))
    occurrence = occurrence_ranked(docs, stop).select("category", "term", F.lit(0).alias("p"),
                                                      F.lit(1).alias("o"))
    pairs = (presence.unionByName(occurrence).groupBy("category", "term")
             .agg(F.max("p").alias("p"), F.max("o").alias("o")))
    return pairs.groupBy("category").agg(
        F.sum("p").cast("long").alias("presence_terms"),
        F.sum("o").cast("long").alias("occurrence_terms"),
        F.sum(F.col("p") * F.col("o")).cast("long").alias("shared_terms"))


# DuckDB statements of what the jobs above return, over the same tables.

def _token_sql(*ctes: str) -> str:
    return S.with_(S.stopwords(corpora.REVIEW_STOPWORDS), S.REVIEW_DOCUMENTS, S.TOKENS,
                   S.expected(), *ctes)


CATEGORY_TERM_FREQUENCY_SQL = _token_sql() + "SELECT category, term, observed FROM freq"

CATEGORY_TOKEN_TOTALS_SQL = (_token_sql()
                             + "SELECT category, sum(observed)::BIGINT AS t_c FROM freq "
                               "GROUP BY category")

TERM_TOKEN_TOTALS_SQL = (_token_sql()
                         + "SELECT term, sum(observed)::BIGINT AS t_t FROM freq GROUP BY term")

CORPUS_TOKEN_TOTAL_SQL = _token_sql() + "SELECT coalesce(sum(observed), 0)::BIGINT AS t FROM freq"

EXPECTED_FREQUENCY_SQL = _token_sql() + "SELECT category, term, observed, expected FROM expected"

OCCURRENCE_SCORES_SQL = (_token_sql(S.OCCURRENCE_SCORED)
                         + "SELECT category, term, score FROM occ")

OCCURRENCE_TOP_TERMS_SQL = (
    _token_sql(S.OCCURRENCE_SCORED, S.ranked("occ", "score", extra=", observed, expected"))
    + "SELECT category, term, score, observed, expected, rank FROM ranked")

STATISTIC_AGREEMENT_SQL = (
    f"WITH p AS ({S.presence_top(S.REVIEW_DOCUMENTS, corpora.REVIEW_STOPWORDS)}),\n"
    f"o AS ({OCCURRENCE_TOP_TERMS_SQL})\n"
    "SELECT coalesce(p.category, o.category) AS category, count(p.term)::BIGINT AS presence_terms, "
    "count(o.term)::BIGINT AS occurrence_terms, "
    "count(*) FILTER (WHERE p.term IS NOT NULL AND o.term IS NOT NULL)::BIGINT AS shared_terms "
    "FROM p FULL JOIN o ON p.category = o.category AND p.term = o.term GROUP BY 1")
