"""Presence chi-square: the main job and the tables along its way.

The text is read once, and everything else is derived from the stored counts:

    scan -> tokenise in the row -> explode terms, plus one null term per document
      == shuffle by (category, term) ==  counts, stored
    counts -> cell A, term totals, category totals -> cells -> chi2 -> top-k per task
      == shuffle by category ==          final top-k
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.operators import counts as C
from termsift.operators import documents as D
from termsift.operators import scoring, selection
from termsift.profiles import DEFAULT_K, DEFAULT_MIN_LENGTH, TEXTBOOK, Profile
from termsift.session import stored


def presence_counts(docs: DataFrame, stopwords=None, profile: Profile = TEXTBOOK,
                    min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Single-pass ``(category, term, n)`` counts; null term = documents of the category."""
    profile = Profile.of(profile)
    return C.single_pass_counts(D.postings_with_documents(docs, stopwords, profile, min_length))


def presence_pairs(docs: DataFrame, stopwords=None, profile: Profile = TEXTBOOK,
                   min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """``(category, term, a)``: documents of the category holding the term."""
    rows = D.postings(docs, stopwords, Profile.of(profile), min_length)
    return rows.groupBy("category", "term").agg(F.count(F.lit(1)).alias("a"))


def category_totals(docs: DataFrame) -> DataFrame:
    """``(category, n_c)``: documents per category, those without terms included."""
    return docs.groupBy("category").agg(F.count(F.lit(1)).alias("n_c"))


def small_totals(totals: DataFrame) -> DataFrame:
    """Category totals stored once, so Spark knows their true size when it
    chooses how to join them."""
    return stored(totals, "category_totals")


def presence_cells(docs: DataFrame, stopwords=None, profile: Profile = TEXTBOOK,
                   min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Contingency cells of every observed pair, from one pass over the text."""
    counts = stored(presence_counts(docs, stopwords, profile, min_length), "counts")
    return cells_from_counts(counts, profile)


def cells_from_counts(counts: DataFrame, profile: Profile = TEXTBOOK) -> DataFrame:
    """Contingency cells from a single-pass counts table ``(category, term, n)``
    whose null-term rows hold category totals.

    The table is read several times, so it should be a stored one.
    """
    return scoring.cells(C.term_category_counts(counts),
                         small_totals(C.category_counts(counts)), Profile.of(profile))


def presence_scores(docs: DataFrame, stopwords=None, profile: Profile = TEXTBOOK,
                    min_length: int = DEFAULT_MIN_LENGTH, keep_cells: bool = False) -> DataFrame:
    """``(category, term, chi2)`` of every observed pair."""
    cells = presence_cells(docs, stopwords, profile, min_length)
    return scoring.chi2_scores(cells, keep_cells=keep_cells)


def presence_top_terms(docs: DataFrame, stopwords=None, k: int = DEFAULT_K,
                       profile: Profile = TEXTBOOK,
                       min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """``(category, term, chi2, rank)``: the best ``k`` terms of every category."""
    scores = presence_scores(docs, stopwords, profile, min_length)
    return selection.top_terms(scores, k).select("category", "term", "chi2",
                                                 F.col("rank").cast("int"))
