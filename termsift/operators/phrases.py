"""Frequent phrases of any length, mined level by level.

A phrase can only be frequent if all shorter phrases inside it are.  So a phrase is counted only where
frequent ones of the last length overlap without a gap.  Each turn doubles the length, which keeps the
number of turns small even when many documents share a long passage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.session import stored

LONGEST_STEP = 16


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``(category, phrase, a)``: documents per category that hold each phrase of two or more
    neighbouring tokens which at least ``least`` documents hold.

    ``docs`` has a unique ``doc``, a ``category`` and the ``tokens`` in text order, none with a space.
    """
    last = F.size("tokens") - 1
    pairs = F.when(last > 0, F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.concat_ws(
        " ", F.get("tokens", i), F.get("tokens", i + 1))))
    docs = stored(docs.select("doc", "category", pairs.alias("phrases")), "word-pairs")
    frequent = stored(docs.select(F.explode(F.array_distinct("phrases")).alias("phrase")).groupBy("phrase")
                      .count().where(F.col("count") >= least).select("phrase"), "frequent-phrases")
    found = stored(docs.select("doc", "category", F.posexplode("phrases").alias("pos", "phrase")).join(frequent, "phrase")
                   .select("doc", "category", "pos", "phrase", F.lit(2).alias("words")), "phrases")
    length, levels = 2, [found]
    while not found.where(F.col("words") == length).isEmpty():
        step = min(length, LONGEST_STEP)
        order = Window.partitionBy("doc").orderBy("pos")
        longer = [F.when(F.lead("pos", j).over(order) == F.col("pos") + j, F.struct(
            F.concat_ws(" ", "phrase", F.substring_index(F.lead("phrase", j).over(order), " ", -j)).alias("phrase"),
            F.lit(length + j).alias("words"))) for j in range(1, step + 1)]
        candidates = stored(found.where(F.col("words") == length).select("doc", "category", "pos", F.array_compact(F.array(*longer)).alias("p"))
                            .select("doc", "category", "pos", F.explode("p").alias("p")).select("doc", "category", "pos", "p.*"), "longer-phrases")
        frequent = stored(candidates.select("doc", "phrase").distinct().groupBy("phrase").count()
                          .where(F.col("count") >= least).select("phrase"), "frequent-phrases")
        found = stored(candidates.join(frequent, "phrase").select(*found.columns), "phrases")
        length += step
        levels.append(found)
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every.select("doc", "category", "phrase").distinct().groupBy("category", "phrase").agg(F.count(F.lit(1)).alias("a"))
