"""Contingency cells and scores of every observed (category, term) pair.

Only pairs seen at least once are scored; the dense term x category grid is
never built.  Term and category totals reach each pair through joins, which
Spark broadcasts when small and whose hot keys adaptive execution splits; the
corpus total is a scalar subquery evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions import stats
from termsift.operators import counts as C
from termsift.profiles import TEXTBOOK, Profile


def cells(pairs: DataFrame, totals: DataFrame, profile: Profile = TEXTBOOK,
          by: Sequence[str] = ()) -> DataFrame:
    """``(*by, category, term, a, b, c, d, n)`` from pair counts and category totals.

    ``pairs`` holds ``(*by, category, term, a)`` and ``totals`` holds
    ``(*by, category, n_c)``; ``by`` names optional outer groups (a month, say),
    each scored as a corpus of its own.  ``b = n_t - a``, ``c = n_c - a`` and
    ``d = n - a - b - c`` (``textbook``) or ``n - a + b + c`` (``as_written``).
    ``pairs`` is read twice, for the term totals too, so it should be a stored table.
    """
    keys = list(by)
    term_totals = pairs.groupBy(*keys, "term").agg(F.sum("a").alias("n_t"))
    with_term = pairs.join(term_totals, [*keys, "term"])
    if keys:
        grand = totals.groupBy(*keys).agg(F.sum("n_c").alias("n"))
        with_term = with_term.join(totals, [*keys, "category"]).join(grand, keys)
    else:
        n = totals.agg(F.sum("n_c")).scalar()
        with_term = with_term.join(totals, "category").withColumn("n", n.cast("long"))
    b = F.col("n_t") - F.col("a")
    c = F.col("n_c") - F.col("a")
    d = F.col("n") - F.col("a") + F.lit(profile.d_sign) * (b + c)
    return with_term.select(*keys, "category", "term", "a", b.alias("b"), c.alias("c"),
                            d.alias("d"), F.col("n").cast("long").alias("n"))


def contingency_table(counts: DataFrame, profile: Profile = TEXTBOOK) -> DataFrame:
    """``(category, term, a, b, c, d, n)`` from a single-pass counts table
    ``(category, term, n)`` whose null-term rows hold category totals."""
    return cells(C.term_category_counts(counts), C.category_counts(counts), profile)


def chi2_scores(cells: DataFrame, keep_cells: bool = False) -> DataFrame:
    """Add ``chi2``; null when the denominator is zero."""
    score = stats.chi2("a", "b", "c", "d", "n").alias("chi2")
    if keep_cells:
        return cells.select("*", score)
    return cells.select("category", "term", score)


def expected_frequency(frequencies: DataFrame, category_totals: DataFrame | None = None
                       ) -> DataFrame:
    """``(category, term, observed, expected)`` with ``expected = t_t * t_c / T``.

    ``category_totals`` may hold ``(category, t_c)`` already; by default it is
    derived from ``frequencies``, which is read several times and should be stored.
    """
    t_c = C.category_token_totals(frequencies) if category_totals is None else category_totals
    total = frequencies.agg(F.sum("observed")).scalar()
    return (frequencies.join(C.term_token_totals(frequencies), "term")
                       .join(t_c, "category")
                       .select("category", "term", "observed",
                               F.try_divide(F.col("t_t").cast("double") * F.col("t_c").cast("double"),
                                            total.cast("double")).alias("expected")))


def occurrence_scores(expected: DataFrame, keep: bool = False) -> DataFrame:
    """Add ``score = (O - E)^2 / E`` per observed pair."""
    score = stats.pearson_cell("observed", "expected").alias("score")
    if keep:
        return expected.select("*", score)
    return expected.select("category", "term", score)
