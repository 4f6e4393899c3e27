"""Misspellings of far more common terms.

Two terms are one edit apart exactly if one is the other without a code point, or both are equal
without the code point at the same place.  So every term is filed under these shortened forms,
and of each form only the most common term is kept: it is the only one that can be the answer.
Terms meet through an equality join, and pairs of similar terms are never listed.

Spark takes a table of shortened forms for as small as the terms it comes from, though it has some
twenty times their rows.  The joins therefore ask for a merge, so that no side is gathered in the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.session import spread, stored


def _without(term: Column, i: Column) -> Column:
    """``term`` without its code point number ``i``, from 1."""
    return F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term)))


def _forms(term: Column, whole: str, shortened: str) -> Column:
    """Keys of a term: itself, each form without a code point, and the latter with its place."""
    places = F.sequence(F.lit(1), F.length(term))
    key = lambda kind, form: F.struct(kind.cast("int").alias("kind"), form.alias("form"))
    return F.array_distinct(F.concat(
        F.array(key(F.lit(int(whole)), term)), F.transform(places, lambda i: key(F.lit(int(shortened)), _without(term, i))),
        F.transform(places, lambda i: key(-i, _without(term, i)))))


def nearest_common(counts: DataFrame, least_length: int = 5, ratio: int = 10) -> DataFrame:
    """The most common term, ``ratio`` times as common at least, that one edit makes of each term.

    ``counts (term, documents)`` is read twice, so it should be a stored table.
    """
    # A term as it stands (kind 1) meets those with one code point more (2), and the reverse.
    common = counts.where(F.col("documents") >= ratio).select(
        F.explode(_forms(F.col("term"), "1", "2")).alias("key"), F.struct((-F.col("documents")).alias("less"), "term").alias("held"))
    best = common.groupBy("key").agg(F.min("held").alias("held"))
    asked = counts.where(F.length("term") >= least_length).select(
        "term", "documents", F.explode(_forms(F.col("term"), "2", "1")).alias("key"))
    return (asked.join(best.hint("merge"), "key").where(-F.col("held.less") >= ratio * F.col("documents"))
            .groupBy("term", "documents").agg(F.min("held").alias("held"))
            .select("term", "documents", F.col("held.term").alias("correction"), (-F.col("held.less")).alias("correction_documents")))


def misspellings(term_counts: DataFrame, least_length: int = 5, ratio: int = 10) -> DataFrame:
    """``(term, documents, correction, correction_documents)`` from ``term_counts (term, n_t)``.

    A term of at least ``least_length`` code points is a misspelling of one that ``ratio`` times
    as many documents hold and that one edit leads to.  Of several the most common is taken, then
    the smallest.  A correction that is itself misspelt is followed to its own.
    """
    counts = stored(term_counts.select("term", F.col("n_t").alias("documents")), "term-counts")
    found = stored(nearest_common(spread(counts), least_length, ratio), "misspellings")
    # Each step multiplies the count by the ratio, so the longest chain has few links; a turn halves it.
    while True:
        further = found.select(F.col("term").alias("correction"), F.col("correction").alias("next"), F.col("correction_documents").alias("next_documents"))
        joined = found.join(further.hint("merge"), "correction", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return found
        found = stored(joined.select("term", "documents", F.coalesce("next", "correction").alias("correction"),
                                     F.coalesce("next_documents", "correction_documents").alias("correction_documents")), "misspellings")
