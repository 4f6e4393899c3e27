"""Parquet tables read with declared schemas.

Declaring the schema keeps the read independent of file footers and lets the
scan prune to the columns a job uses.  Paths are always given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("helpful_votes", T.IntegerType()),
    T.StructField("total_votes", T.IntegerType()),
    T.StructField("review_time", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

REVIEW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("category_path", T.ArrayType(T.StringType())),
    T.StructField("price", T.DoubleType()),
    T.StructField("listed_at", T.TimestampType()),
])

STOPWORD_LINES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PARTIAL_COUNTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("task_id", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("n", T.LongType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])

CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
    T.StructField("p_size", T.IntegerType()),
    T.StructField("p_retailprice", T.DoubleType()),
])

SCHEMAS = {
    "reviews": REVIEWS,
    "review_lines": REVIEW_LINES,
    "archive_lines": REVIEW_LINES,
    "products": PRODUCTS,
    "stopword_lines": STOPWORD_LINES,
    "partial_counts": PARTIAL_COUNTS,
    "documents": DOCUMENTS,
    "labels": LABELS,
    "conversations": CONVERSATIONS,
    "part": PART,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
