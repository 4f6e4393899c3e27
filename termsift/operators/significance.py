"""Terms whose link to a category is statistically significant, with false-discovery control.

The q-value of a test needs its rank among all tests.  The distinct scores are sorted over
range partitions; every partition then needs only the number of tests before it and the least
value after it, which a table of one row per partition holds.  No task sees all tests.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from termsift.operators.scoring import chi2_scores
from termsift.session import stored


@F.pandas_udf(DoubleType())
def p_value(chi2: pd.Series) -> pd.Series:
    """Probability that a chi-square variable with one degree of freedom is at least ``chi2``."""
    return chi2.map(lambda x: math.erfc(math.sqrt(x / 2)))


def tested_pairs(cells: DataFrame, least_expected: float = 5) -> DataFrame:
    """``(category, term, chi2, over_represented)`` of the pairs whose four expected counts are
    all at least ``least_expected``, for which the test holds."""
    a, b, c, d, n = (F.col(x).cast("double") for x in "abcdn")
    least = least_expected * n
    enough = ((a + b) * (a + c) >= least) & ((a + b) * (b + d) >= least) & ((c + d) * (a + c) >= least) & ((c + d) * (b + d) >= least)
    wide = "decimal(19,0)"
    over = F.col("a").cast(wide) * F.col("d").cast(wide) > F.col("b").cast(wide) * F.col("c").cast(wide)
    return chi2_scores(cells.where(enough), keep_cells=True).select("category", "term", "chi2", over.alias("over_represented"))


def q_values(tested: DataFrame) -> DataFrame:
    """``(chi2, p_value, q_value)`` for every distinct score of ``tested``, a stored table.

    The q-value is the least ``x * m / (tests with p <= x)`` over all p-values x not below the
    test's own, m being the number of tests.
    """
    # Equal scores are counted first, so a score that very many pairs share is one row.
    scores = stored(tested.groupBy("chi2").agg(F.count(F.lit(1)).alias("tests")).withColumn("p_value", p_value("chi2")), "scores")
    ranged = stored(scores.repartitionByRange("p_value").withColumn("part", F.spark_partition_id()), "ranged-scores")
    parts = Window.orderBy("part")
    before = ranged.groupBy("part").agg(F.sum("tests").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    m = ranged.agg(F.sum("tests")).scalar()
    # These windows take equal p-values together.
    rank = F.col("before") + F.sum("tests").over(Window.partitionBy("part").orderBy("p_value"))
    ratios = stored(ranged.join(before, "part").select("part", "chi2", "p_value", (F.col("p_value") * m / rank).alias("ratio")), "ratios")
    after = ratios.groupBy("part").agg(F.min("ratio").alias("least")).select(
        "part", F.min("least").over(parts.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    within = F.min("ratio").over(Window.partitionBy("part").orderBy(F.desc("p_value")))
    return ratios.join(after, "part").select("chi2", "p_value", F.least(within, "after").alias("q_value"))


def significant_pairs(cells: DataFrame, rate: float = 0.05, least_expected: float = 5) -> DataFrame:
    """``(category, term, chi2, p_value, q_value, over_represented)`` of the tested pairs that are
    significant when at most a share ``rate`` of all findings may be false."""
    tested = stored(tested_pairs(cells, least_expected), "tested-pairs")
    found = q_values(tested).where(F.col("q_value") <= rate)
    return tested.join(found, "chi2").select("category", "term", "chi2", "p_value", "q_value", "over_represented")
