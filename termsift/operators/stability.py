"""How surely a selected term would be selected again: a bootstrap over documents.

A resample draws N documents with replacement from all N.  Documents of a category that hold the
same terms are interchangeable, so they are one row with a count, and every row carries the number
of times each resample drew it.  All resamples are then counted together in one aggregation:

    terms per document == shuffle by (category, terms) == distinct documents, with draws, stored
    draws of the selected terms -> a score that each resample's selection cannot fall below
    draws of all terms that may reach it == shuffle by (category, term) == scores, top-k per resample
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions import stats
from termsift.operators import selection
from termsift.profiles import DEFAULT_K
from termsift.session import stored

RESAMPLES = 200
DOCUMENTS_PER_BLOCK = 200_000


def with_draws(docs: DataFrame, resamples: int = RESAMPLES, seed: int = 1,
               per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """``(category, terms, documents, draws)`` from ``docs (category, terms)``.

    ``documents`` counts the rows equal in category and terms, ``draws`` how often each resample
    drew one of them.  The draws are multinomial: first over blocks of documents, which only need
    the blocks' sizes, then row by row within each block.  Blocks follow from the documents alone,
    so the order and partitioning of the input do not matter.
    """
    groups = docs.select("category", F.sort_array("terms").alias("terms")).groupBy("category", "terms").agg(
        F.count(F.lit(1)).alias("documents"))
    groups = stored(groups, "distinct-documents")
    n = groups.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    blocks = 1 + n // per_block
    groups = groups.withColumn("block", F.pmod(F.xxhash64("category", "terms"), F.lit(blocks)).cast("int"))
    sizes = np.zeros(blocks, dtype=np.int64)
    for r in groups.groupBy("block").agg(F.sum("documents").alias("n")).collect():  # one row per block
        sizes[r.block] = r.n
    shares = np.random.default_rng(seed).multinomial(n, sizes / max(n, 1), size=resamples) if n else None

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = None
        for batch in batches:
            draws = []
            for at, documents in zip(batch.pop("block"), batch["documents"]):
                if at != block:
                    block, left, open_draws = at, sizes[at], shares[:, at].copy()
                    rng = np.random.default_rng([seed, at])
                drawn = rng.binomial(open_draws, documents / left)
                open_draws -= drawn
                left -= documents
                draws.append(drawn)
            yield batch.assign(draws=draws)

    ordered = groups.repartition("block").sortWithinPartitions("block", "category", "terms")
    return ordered.mapInPandas(draw, "category string, terms array<string>, documents long, draws array<long>")


def _added(rows: DataFrame, keys: list[str], column: str, resamples: int) -> DataFrame:
    """Element-wise sums of the array ``column`` per ``keys``."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(resamples)]).alias(column))


def _resampled_selections(drawn: DataFrame, terms: DataFrame, totals: DataFrame, n: int, k: int,
                          resamples: int) -> DataFrame:
    """``(resample, category, term, chi2, rank)``: the best ``k`` of ``terms`` in every resample."""
    postings = drawn.select("category", F.explode("terms").alias("term"), F.col("draws").alias("a"))
    pairs = stored(_added(postings.join(terms, "term", "left_semi"), ["category", "term"], "a", resamples), "resampled-pairs")
    n_t = _added(pairs.select("term", F.col("a").alias("n_t")), ["term"], "n_t", resamples)
    cells = pairs.join(n_t, "term").join(totals, "category").select(
        "category", "term", F.explode(F.arrays_zip(F.sequence(F.lit(0), F.lit(resamples - 1)).alias("resample"), "a", "n_t", "n_c")).alias("x"))
    a, b, c = F.col("x.a"), F.col("x.n_t") - F.col("x.a"), F.col("x.n_c") - F.col("x.a")
    scores = cells.where(a > 0).select(F.col("x.resample").alias("resample"), "category", "term",
                                       stats.chi2(a, b, c, F.lit(n) - a - b - c, F.lit(n)).alias("chi2"))
    return selection.top_terms(scores, k, by=["resample"])


def _reachable(pairs: DataFrame, chosen: DataFrame, totals: DataFrame, floor: DataFrame, n: int) -> DataFrame:
    """``(term)``: the chosen terms, and all that may score at least ``floor`` in some resample.

    A term found in m of the n documents scores at most ``m * n / (n - m)`` times the odds for or
    against the category, which it reaches when all its documents lie inside or outside.  A resample
    draws more than ``m + t`` of its documents with a probability below 1e-12 (Bernstein's
    inequality), where t is the margin below.
    """
    m = F.sum("a").cast("double")
    most = m + 9.3 + F.sqrt(85 + 55.3 * m)
    n_t = pairs.groupBy("term").agg(F.least(most, F.lit(float(n))).alias("most"))
    odds = F.array_max(F.transform("n_c", lambda x: F.greatest(F.try_divide(n - x, x), F.try_divide(x, n - x))))
    bound = F.try_divide(F.col("most") * n, n - F.col("most")) * F.col("odds")
    limits = totals.select("category", odds.alias("odds")).join(floor, "category", "left")
    near = pairs.join(n_t, "term").join(limits, "category").where(
        F.col("floor").isNull() | bound.isNull() | (bound >= F.col("floor")))
    return near.select("term").union(chosen.select("term")).distinct()


def selection_shares(docs: DataFrame, chosen: DataFrame, k: int = DEFAULT_K, resamples: int = RESAMPLES,
                     seed: int = 1) -> DataFrame:
    """``chosen (category, term, ...)`` with ``selected_share``: the share of resamples that select the pair.

    ``docs`` holds ``(category, terms)``, the distinct terms of each document, and ``chosen`` the
    best ``k`` terms per category by presence chi-square; it is read several times.  With 200
    resamples the standard error of a share is at most 0.036.
    """
    drawn = stored(with_draws(docs, resamples, seed), "draws")
    n = drawn.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    totals = stored(_added(drawn.select("category", F.col("draws").alias("n_c")), ["category"], "n_c", resamples), "resampled-totals")
    # The k-th best of the chosen terms alone: a resample's own selection ends no lower.
    last = _resampled_selections(drawn, chosen.select("term").distinct(), totals, n, k, resamples).where(F.col("rank") == k)
    floor = stored(last.groupBy("category").agg(F.min("chi2").alias("floor"), F.count(F.lit(1)).alias("found"))
                   .where(F.col("found") == resamples).select("category", "floor"), "floors")
    pairs = stored(drawn.select("category", F.explode("terms").alias("term"), "documents")
                   .groupBy("category", "term").agg(F.sum("documents").alias("a")), "pairs")
    terms = stored(_reachable(pairs, chosen, totals, floor, n), "reachable-terms")
    times = (_resampled_selections(drawn, terms, totals, n, k, resamples)
             .groupBy("category", "term").agg(F.count(F.lit(1)).alias("times")))
    return chosen.join(times, ["category", "term"], "left").withColumn(
        "selected_share", F.coalesce("times", F.lit(0)) / resamples).drop("times")
