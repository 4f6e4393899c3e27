"""Stopword lists from raw file lines.

A list arrives as lines of a file.  A word is a line with its edge white space
removed; empty lines vanish and repeats collapse.  Case is kept, so ``THE`` and
``the`` are different words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import strip_edges


def stopword_set(lines: DataFrame, line_col: str = "line",
                 list_col: str | None = "list_name") -> DataFrame:
    """Clean ``(list_name, word)`` rows from raw lines of one or more lists."""
    keys = [F.col(list_col).alias("list_name")] if list_col else []
    word = strip_edges(F.col(line_col)).alias("word")
    return (lines.select(*keys, word).where(F.col("word") != "").distinct())


def stopword_words(lines: DataFrame, list_name: str | None = None,
                   line_col: str = "line", list_col: str = "list_name") -> DataFrame:
    """The words of one list (or of a file with no list column) as ``(word)``."""
    if list_name is not None:
        lines = lines.where(F.col(list_col) == list_name)
        return stopword_set(lines, line_col, list_col).select("word")
    return stopword_set(lines, line_col, None)


def read_stopword_file(spark, path: str) -> DataFrame:
    """Read a plain text file of one word per line as ``(word)``."""
    return stopword_set(spark.read.text(path), "value", None)


def resolve(words: DataFrame | list[str] | None) -> list[str]:
    """The words of one list, in order, whatever their number.

    A stopword list is a file that people write, so it is read whole and goes to
    the tasks with the plan.  The operators on postings also take a DataFrame of
    words and then apply it as an anti join.
    """
    if words is None or isinstance(words, (list, tuple, set, frozenset)):
        return sorted(set(words)) if words else []
    return sorted({r.word for r in words.select("word").collect()})
