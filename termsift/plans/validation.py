"""Validation reports over the reviews table."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termsift.plans import sql_text as S
from termsift.sources.tables import read_table

_SPACES = re.compile(r"\s+")


def normalise_label(label: str | None) -> str | None:
    """NFKC, full case folding, runs of white space to one space, edges trimmed."""
    if label is None:
        return None
    folded = unicodedata.normalize("NFKC", label).casefold()
    return _SPACES.sub(" ", folded).strip(" ")


@F.pandas_udf(StringType())
def normalised_label(labels: pd.Series) -> pd.Series:
    return labels.map(normalise_label)


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category labels that collapse together under normalisation.

    Rows are first counted per raw label, so the Python normaliser sees each
    distinct label once, whatever the size of the table.
    """
    reviews = read_table(spark, data_dir, "reviews")
    labels = (reviews.where(F.col("category").isNotNull())
                     .groupBy(F.col("category").alias("label"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    normalised = labels.withColumn("normalised", normalised_label("label"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalised"))
    return (normalised.withColumn("_labels", variants).where(F.col("_labels") >= 2)
                      .select("normalised", "label", "rows"))


def review_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of five data checks on the reviews table.

    One aggregation over all columns gives every distinct row with its number
    of copies (nulls compare equal); its partial step combines copies inside
    each task, so a heavily repeated row costs one shuffled row per task.
    Superseded versions come from two more aggregations - distinct rows per
    (review_id, arrived_at), then per review_id the total and the count at the
    latest arrival - so a review with very many versions is combined in every
    task instead of being sorted in one.
    """
    reviews = read_table(spark, data_dir, "reviews")
    rows = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    text = F.col("review_text")

    def failing(condition):
        return F.coalesce(F.sum(F.when(condition, copies)), F.lit(0)).cast("long")

    flags = rows.agg(
        failing(text.isNull()).alias("null_review_text"),
        failing(F.col("category").isNull()).alias("null_category"),
        failing(text.rlike(r"(?U)^\s*$")).alias("blank_review_text"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("long").alias("repeated_row"))
    versions = rows.groupBy("review_id", "arrived_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_review = versions.groupBy("review_id").agg(
        (F.sum("_rows") - F.max_by("_rows", "arrived_at")).alias("_superseded"))
    superseded = per_review.agg(F.coalesce(F.sum("_superseded"), F.lit(0))).scalar()
    summary = flags.select("*", superseded.cast("long").alias("superseded_version"))
    checks = ["null_review_text", "null_category", "blank_review_text", "repeated_row",
              "superseded_version"]
    pairs = ", ".join(f"'{c}', {c}" for c in checks)
    return summary.selectExpr(f"stack({len(checks)}, {pairs}) as (check, failing)").select(
        "check", F.col("failing").cast("long"))


# DuckDB statement of what review_quality_checks returns, over the same table.

REVIEW_QUALITY_CHECKS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM reviews),\n"
    "c AS (SELECT count(*) FILTER (WHERE review_text IS NULL) AS null_review_text,\n"
    "  count(*) FILTER (WHERE category IS NULL) AS null_category,\n"
    f"  count(*) FILTER (WHERE regexp_matches(review_text, '^{S.WHITE_SPACE}*$')) "
    "AS blank_review_text,\n"
    "  count(*) - (SELECT count(*) FROM d) AS repeated_row,\n"
    "  (SELECT count(*) FROM d WHERE arrived_at < (SELECT max(r.arrived_at) FROM reviews r "
    "WHERE r.review_id = d.review_id)) AS superseded_version FROM reviews)\n"
    "SELECT name AS \"check\", CAST(value AS BIGINT) AS failing FROM c UNPIVOT "
    "(value FOR name IN (null_review_text, null_category, blank_review_text, repeated_row, "
    "superseded_version))")
