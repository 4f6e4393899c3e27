"""Document and token counts, and their marginals.

All counts are hash aggregations with a partial (map-side) step, so a frequent
pair is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_pass_counts(marked_postings: DataFrame) -> DataFrame:
    """``(category, term, n)``: cell A per pair, and per category under a null term
    the number of its documents.

    The input is :func:`termsift.operators.documents.postings_with_documents`,
    so both counts come from one scan and one shuffle.
    """
    return marked_postings.groupBy("category", "term").agg(F.count(F.lit(1)).alias("n"))


def term_category_counts(counts: DataFrame) -> DataFrame:
    """``(category, term, a)``: documents of the category holding the term."""
    return counts.where(F.col("term").isNotNull()).select("category", "term",
                                                          F.col("n").alias("a"))


def category_counts(counts: DataFrame) -> DataFrame:
    """``(category, n_c)``: documents per category, those without terms included."""
    return counts.where(F.col("term").isNull()).select("category", F.col("n").alias("n_c"))


def corpus_size(category_totals: DataFrame) -> DataFrame:
    """One row ``(n)``: all documents, as the sum of the category counts."""
    return category_totals.agg(F.coalesce(F.sum("n_c"), F.lit(0)).cast("long").alias("n"))


def term_counts(pair_counts: DataFrame) -> DataFrame:
    """``(term, n_t)``: documents holding the term in any category."""
    return pair_counts.groupBy("term").agg(F.sum("a").alias("n_t"))


def category_term_frequency(token_rows: DataFrame) -> DataFrame:
    """``(category, term, observed)``: token occurrences per category and term."""
    return token_rows.groupBy("category", "term").agg(F.count(F.lit(1)).alias("observed"))


def category_token_totals(frequencies: DataFrame) -> DataFrame:
    """``(category, t_c)``: surviving tokens per category."""
    return frequencies.groupBy("category").agg(F.sum("observed").alias("t_c"))


def term_token_totals(frequencies: DataFrame) -> DataFrame:
    """``(term, t_t)``: occurrences of each term in all categories."""
    return frequencies.groupBy("term").agg(F.sum("observed").alias("t_t"))


def corpus_token_total(frequencies: DataFrame) -> DataFrame:
    """One row ``(t)``: all surviving tokens, 0 for an empty corpus."""
    return frequencies.agg(F.coalesce(F.sum("observed"), F.lit(0)).cast("long").alias("t"))
