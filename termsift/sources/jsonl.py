"""Review records from raw JSON lines, with bad lines set aside.

Each line is parsed into Spark's ``VARIANT`` type, which tells apart a
malformed line, a JSON scalar, an object and an array, and the type of every
field.  Values are then taken out with a declared record schema.  No Python
runs per line.

Numbers are kept as they are written, so ``7`` and ``7.0`` stay different
categories: a valid line is parsed again with its numbers in quotes.  Of a
repeated key, which JSON permits, the last value counts.

A line is accepted when it is one object, or a non-empty array of objects, and
every object has ``reviewText`` and ``category`` that are strings or numbers.
Otherwise the first reason that applies is recorded: ``malformed``,
``not_object``, ``missing_text``, ``missing_category``.  Lines that are empty
after removing edge spaces, tabs and carriage returns are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsift import session

# The record schema: (output column, JSON key, type).  Other keys are ignored.
RECORD_FIELDS = (
    ("review_text", "reviewText", "string"),
    ("category", "category", "string"),
    ("asin", "asin", "string"),
    ("reviewer_id", "reviewerID", "string"),
    ("rating", "overall", "double"),
    ("unix_review_time", "unixReviewTime", "double"),
)

RECORD = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review_time", T.TimestampType()),
])

# A string (its content is group 1) or, outside strings, a number (group 2).
STRING_OR_NUMBER = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"|(-?[0-9][0-9.eE+-]*+)'

REASONS = ("malformed", "not_object", "missing_text", "missing_category")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text_like(v: Column) -> Column:
    """A present, non-null string or number; numbers are strings by now."""
    return v.isNotNull() & (_kind(v) == "STRING")


def _time(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds.try_cast("bigint"))


def read_lines(spark, paths: str | list[str]) -> DataFrame:
    """Raw JSON-lines files as ``(line_id, file_name, line_no, line)``.

    ``line_id`` is unique within the read; ``line_no`` is left null because a
    split file is read by several tasks without line numbers.  Only the final
    line feed is removed, so a trailing carriage return stays in the line.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    return raw.select(F.monotonically_increasing_id().alias("line_id"),
                      F.input_file_name().alias("file_name"),
                      F.lit(None).cast("long").alias("line_no"),
                      F.col("value").alias("line"))


def cleaned_line(line: Column) -> Column:
    return F.regexp_replace(line, r"^[ \t\r]+|[ \t\r]+$", "")


def classify(lines: DataFrame, line_col: str = "line", keep_blank: bool = False) -> DataFrame:
    """Add ``items`` (the line's objects as variants) and ``reason`` (null when
    accepted); blank lines are dropped, or kept with null ``items`` and ``reason``.

    Sets the session to accept repeated keys."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = cleaned_line(F.col(line_col))
    parsed = lines.withColumn("_text", text)
    if not keep_blank:
        parsed = parsed.where(F.col("_text") != "")
    # As the only element of an array, so anything after the value is an error too.
    whole = F.try_parse_json(F.concat(F.lit("["), "_text", F.lit("]"))).cast("array<variant>")
    quoted = F.try_parse_json(F.regexp_replace("_text", STRING_OR_NUMBER, '"$1$2"'))
    parsed = parsed.withColumn("_v", F.when(F.size(whole) == 1, quoted)).withColumn("_kind", _kind(F.col("_v")))
    items = (F.when(F.col("_kind").startswith("OBJECT"), F.array(F.col("_v")))
              .when(F.col("_kind").startswith("ARRAY"), F.col("_v").cast("array<variant>")))
    parsed = parsed.withColumn("items", items)
    objects = (F.coalesce(F.size("items"), F.lit(0)) > 0) & F.forall(
        "items", lambda x: _kind(x).startswith("OBJECT"))
    has_text = F.forall("items", lambda x: _text_like(F.try_variant_get(x, "$.reviewText", "variant")))
    has_category = F.forall("items", lambda x: _text_like(F.try_variant_get(x, "$.category", "variant")))
    reason = (F.when(F.col("_text") == "", F.lit(None))
               .when(F.col("_v").isNull(), "malformed")
               .when(~F.coalesce(objects, F.lit(False)), "not_object")
               .when(~has_text, "missing_text")
               .when(~has_category, "missing_category"))
    return parsed.withColumn("reason", reason).drop("_text", "_v", "_kind")


def records(classified: DataFrame) -> DataFrame:
    """One row per object of every accepted line, in the declared record schema."""
    accepted = classified.where(F.col("reason").isNull())
    exploded = accepted.select("line_id", F.posexplode("items").alias("item", "_x"))
    x = F.col("_x")
    values = {out: F.try_variant_get(x, f"$.{key}", kind) for out, key, kind in RECORD_FIELDS}
    return exploded.select(
        "line_id", F.col("item").cast("int").alias("item"),
        values["review_text"].alias("review_text"), values["category"].alias("category"),
        values["asin"].alias("asin"), values["reviewer_id"].alias("reviewer_id"),
        values["rating"].alias("rating"),
        _time(values["unix_review_time"]).alias("review_time"))


def quarantine(classified: DataFrame) -> DataFrame:
    """``(line_id, file_name, line_no, reason)`` of every rejected line."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_name",
                                                               "line_no", "reason")


def strict_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(review_text, category)`` of every object; any invalid line fails the job.

    The check is a filter, so it runs however the result is consumed.
    """
    classified = classify(lines, line_col)
    of_file = F.concat(F.lit(" of "), F.col("file_name")) if "file_name" in lines.columns else F.lit("")
    fail = F.raise_error(F.concat(F.lit("invalid JSON line "), F.col("line_id").cast("string"),
                                  F.coalesce(of_file, F.lit("")), F.lit(": "), F.col("reason")))
    checked = classified.where(F.when(F.col("reason").isNotNull(), fail).otherwise(F.lit(True))
                              .cast("boolean"))
    return records(checked).select("review_text", "category")


def scan_jsonl(spark, paths: str | list[str]) -> DataFrame:
    """``(review_text, category)`` of every review object in JSON-lines files;
    the job fails on the first invalid line, blank lines are skipped."""
    return strict_records(read_lines(spark, paths))


def ingest(classified: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write accepted records to ``out/status=accepted`` and rejected lines to
    ``out/status=quarantined`` in one pass over the input.

    Each line becomes an array of output rows - one per object when accepted,
    one quarantine row otherwise - which is exploded, so the lines are read and
    parsed once.
    """
    x_fields = {out_name: (key, kind) for out_name, key, kind in RECORD_FIELDS}

    def record(x, i):
        def get(name):
            key, kind = x_fields[name]
            return F.try_variant_get(x, f"$.{key}", kind)
        return F.struct(
            F.lit("accepted").alias("status"), F.col("line_id").alias("line_id"),
            i.cast("int").alias("item"), get("review_text").alias("review_text"),
            get("category").alias("category"), get("asin").alias("asin"),
            get("reviewer_id").alias("reviewer_id"), get("rating").alias("rating"),
            _time(get("unix_review_time")).alias("review_time"),
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("long").alias("line_no"),
            F.lit(None).cast("string").alias("reason"))

    rejected = F.struct(
        F.lit("quarantined").alias("status"), F.col("line_id").alias("line_id"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD.fields[1:]],
        F.col("file_name").alias("file_name"), F.col("line_no").alias("line_no"),
        F.col("reason").alias("reason"))
    rows = F.when(F.col("reason").isNull(), F.transform("items", record)).otherwise(
        F.array(rejected))
    both = classified.select(F.explode(rows).alias("r")).select("r.*")
    both.write.mode(mode).partitionBy("status").parquet(out)


def _with_status(spark, out: str, status: str, fields: list[T.StructField]) -> DataFrame:
    """Rows of one status; none, rather than an error, when no line had it."""
    schema = T.StructType([*fields, T.StructField("status", T.StringType())])
    rows = spark.read.schema(schema).parquet(out).where(F.col("status") == status)
    return rows.select(*[f.name for f in fields])


def read_accepted(spark, out: str) -> DataFrame:
    return _with_status(spark, out, "accepted", list(RECORD.fields))


def read_quarantined(spark, out: str) -> DataFrame:
    return _with_status(spark, out, "quarantined", [
        T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()), T.StructField("reason", T.StringType())])


def file_names(spark, folder: str) -> DataFrame:
    """``(path, file_name)`` of every file in a folder, empty ones included; no content is read."""
    names = [n for n in session.list_files(spark, folder) if not n.startswith(("_", "."))]
    return spark.createDataFrame([(f"{folder}/{n}", n) for n in names], "path string, file_name string")


def check_files(spark, folder: str) -> DataFrame:
    """Per file of a folder, whether a strict read would pass, and the first line that fails it.

    Returns ``(file_name, lines, blank_lines, invalid_lines, documents, first_invalid_line, reason)``.
    Lines end at line feeds and are numbered by their place in the file.  A large file is read by several
    tasks, each of which knows only the places within its own split; the lines of the splits before
    it are added from a table of one row per split.
    """
    # Spark gives file names as in a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    raw = spark.read.option("lineSep", "\n").text(folder).select(
        F.monotonically_increasing_id().alias("row"), name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    rows = classify(raw, keep_blank=True)
    blank, invalid = cleaned_line(F.col("line")) == "", F.col("reason").isNotNull()
    # Rows of a split are numbered without gaps, so a difference of numbers is a difference of lines.
    splits = rows.groupBy("file_name", "start").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(blank).alias("blank"), F.count_if(invalid).alias("invalid"),
        F.sum(F.when(~blank & ~invalid, F.size("items")).otherwise(0)).alias("documents"),
        F.min("row").alias("first"), F.min(F.when(invalid, F.struct("row", "reason"))).alias("bad"))
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    line_no = F.coalesce(before, F.lit(0)) + F.col("bad.row") - F.col("first") + 1
    found = splits.withColumn("bad", F.when(F.col("bad").isNotNull(), F.struct(line_no.alias("line_no"), F.col("bad.reason")))).groupBy("file_name").agg(
        *(F.sum(c).alias(c) for c in ("lines", "blank", "invalid", "documents")), F.min("bad").alias("bad"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return file_names(spark, folder).join(found, "file_name", "left").select(
        "file_name", count("lines").alias("lines"), count("blank").alias("blank_lines"), count("invalid").alias("invalid_lines"),
        count("documents").alias("documents"), F.col("bad.line_no").alias("first_invalid_line"), F.col("bad.reason").alias("reason"))
