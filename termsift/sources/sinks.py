"""Report writers.

A report is small - one line per category plus the dictionary line - so each
writer produces a single file in line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report_text(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(line_no, line)`` as bare text lines in ``line_no`` order."""
    report.repartition(1).sortWithinPartitions("line_no").select("line").write.mode(mode).text(path)


def write_report_tsv(keyed: DataFrame, path: str) -> None:
    """Write ``(key, value)`` as ``key<TAB>value`` lines; a null key writes the value alone."""
    line = F.concat_ws("\t", F.col("key"), F.col("value")).alias("value")
    keyed.repartition(1).select(line).write.mode("errorifexists").text(path)


def json_string(line) -> "F.Column":
    """The text as one JSON string literal (quotes, escapes and all)."""
    return F.regexp_extract(F.to_json(F.array(line)), r"^\[(.*)\]$", 1)


def write_report_json(report: DataFrame, path: str) -> None:
    """Write each report line as one JSON string per output line, in order."""
    (report.repartition(1).sortWithinPartitions("line_no")
           .select(json_string(F.col("line")).alias("value"))
           .write.mode("errorifexists").text(path))


def read_json_lines_report(spark, path: str) -> DataFrame:
    """Read a report written by :func:`write_report_json` back into ``(line)``."""
    raw = spark.read.text(path)
    return raw.select(F.from_json(F.concat(F.lit("["), "value", F.lit("]")),
                                  "array<string>")[0].alias("line"))
