"""Ranking and selection of the best terms per category.

Ranking is ``row_number`` within the category by score descending, then term by
code point, so ties are broken the same way on every run.  The filter on the
rank directly above the window lets Spark limit each category to ``k`` rows
inside every task before the shuffle by category (``WindowGroupLimit``), so a
category holding a third of the corpus still moves only ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.profiles import DEFAULT_K
from termsift.session import stored


def _order(score_col: str, by: Sequence[str] = ()):
    return (Window.partitionBy(*by, "category")
            .orderBy(F.col(score_col).desc(), F.col("term").asc()))


def top_terms(scores: DataFrame, k: int = DEFAULT_K, score_col: str = "chi2",
              by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``scores`` ranked 1..k within their category (and ``by`` groups);
    null scores unranked."""
    ranked = (scores.where(F.col(score_col).isNotNull())
                    .withColumn("rank", F.row_number().over(_order(score_col, by))))
    return ranked.where(F.col("rank") <= k)


def cutoff_ties(scores: DataFrame, k: int = DEFAULT_K, score_col: str = "chi2") -> DataFrame:
    """Categories whose ranks ``k`` and ``k + 1`` hold exactly equal scores.

    ``tied_terms`` counts the category's terms with that score, ``kept_terms``
    those of them ranked within ``k``.  Only the score at the cut is looked up,
    so no category's full ranking is gathered.
    """
    ranked = top_terms(scores, k + 1, score_col)
    # One row per tied category, stored so Spark knows how few they are.
    at_cut = stored(
        ranked.groupBy("category")
              .agg(F.max(F.when(F.col("rank") == k, F.col(score_col))).alias("s_k"),
                   F.max(F.when(F.col("rank") == k + 1, F.col(score_col))).alias("s_k1"))
              .where(F.col("s_k") == F.col("s_k1"))
              .select("category", F.col("s_k").alias("score")),
        "cut_scores")
    tied = (scores.join(at_cut, "category")
                  .where(F.col(score_col) == F.col("score"))
                  .groupBy("category", "score")
                  .agg(F.count(F.lit(1)).alias("tied_terms")))
    kept = (ranked.where(F.col("rank") <= k).join(at_cut, "category")
                  .where(F.col(score_col) == F.col("score"))
                  .groupBy("category").agg(F.count(F.lit(1)).alias("kept_terms")))
    return tied.join(kept, "category").select("category", "score", "tied_terms", "kept_terms")


def sorted_categories(selection: DataFrame) -> DataFrame:
    """``(line_no, category)``: categories with a ranked term in code-point order.

    The input has at most ``k`` rows per category; only the distinct categories
    reach the single numbering task.
    """
    cats = selection.select("category").distinct()
    return cats.select(F.row_number().over(Window.orderBy("category")).alias("line_no"),
                       "category")


def merged_dictionary(selection: DataFrame, distinct: bool = False) -> DataFrame:
    """``(position, term)``: all selected terms in code-point order.

    A term chosen by several categories repeats once per category unless
    ``distinct``.  Its size is bounded by ``k`` times the number of categories.
    """
    terms = selection.select("term")
    if distinct:
        terms = terms.distinct()
    return terms.select(F.row_number().over(Window.orderBy("term")).alias("position"), "term")
