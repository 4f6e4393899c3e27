"""The text report: one line per category, then the merged dictionary line.

A category line is the category, then for each ranked term a space and
``term:score`` with six decimals.  The dictionary line holds every selected
term, repeats kept, in code-point order.  Each category's line is built from at
most ``k`` rows, and the numbering runs over one row per category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.stats import six_decimals


def ranked_items(selection: DataFrame, score_col: str = "chi2") -> DataFrame:
    """``(category, items)``: the ranked ``term:score`` items, space-joined in rank order."""
    items = F.struct(F.col("rank"), F.concat(F.col("term"), F.lit(":"),
                                             six_decimals(score_col)).alias("item"))
    grouped = selection.groupBy("category").agg(F.sort_array(F.collect_list(items)).alias("items"))
    return grouped.select("category",
                          F.array_join(F.transform("items", lambda s: s["item"]), " ").alias("items"))


def category_lines(selection: DataFrame, score_col: str = "chi2") -> DataFrame:
    """``(category, line)`` for every category with a ranked term."""
    return ranked_items(selection, score_col).select(
        "category", F.concat(F.col("category"), F.lit(" "), F.col("items")).alias("line"))


def dictionary_line(selection: DataFrame) -> DataFrame:
    """One row ``(line)``: all selected terms sorted and space-joined ("" if none)."""
    return selection.agg(F.array_join(F.sort_array(F.collect_list("term")), " ").alias("line"))


def report_lines(selection: DataFrame, score_col: str = "chi2",
                 documents: Column | None = None) -> DataFrame:
    """``(line_no, line)``: category lines in code-point order, then the dictionary.

    ``documents`` is the corpus size as a column; when it is zero the report is
    empty, otherwise the dictionary line is always present.
    """
    cats = category_lines(selection, score_col).select(F.lit(0).alias("section"), "category", "line")
    dictionary = dictionary_line(selection).select(F.lit(1).alias("section"),
                                                   F.lit(None).cast("string").alias("category"),
                                                   "line")
    if documents is not None:
        dictionary = dictionary.where(documents > 0)
    lines = cats.unionByName(dictionary)
    number = F.row_number().over(Window.orderBy("section", "category")).cast("int")
    return lines.select(number.alias("line_no"), "line")


def keyed_report(selection: DataFrame, score_col: str = "chi2") -> DataFrame:
    """``(key, value)``: the category's ranked items under its name, and the
    dictionary under a null key.  Rows have no defined order."""
    values = ranked_items(selection, score_col).select(F.col("category").alias("key"),
                                                       F.col("items").alias("value"))
    dictionary = dictionary_line(selection).select(F.lit(None).cast("string").alias("key"),
                                                   F.col("line").alias("value"))
    return values.unionByName(dictionary)
