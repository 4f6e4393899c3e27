"""Licence notices found by a canonical digest.

A notice may differ from the known text in case, punctuation, spacing, copyright lines and
equivalent spellings.  All of these are normalised away.  The digest of what remains is then
joined to the digests of known texts, so a match is a match of entire texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm.license_texts import LICENSES

# Spellings that mean the same, after punctuation has gone: (spelling, what it is read as).
EQUIVALENTS = [("licence", "license"), ("licenced", "licensed"), ("licences", "licenses"), ("sublicence", "sublicense"),
               ("acknowledgement", "acknowledgment"), ("organisation", "organization"), ("favour", "favor"), ("whilst", "while"),
               ("judgement", "judgment"), ("fulfil", "fulfill"), ("http", "https"), ("copyright owner", "copyright holder"),
               ("copyright owners", "copyright holders"), ("non infringement", "noninfringement"), ("per cent", "percent"),
               ("version 3 0", "version 3"), ("version 2 0", "version 2"), ("v3", "version 3"), ("v2", "version 2"),
               ("v3 0", "version 3"), ("v2 0", "version 2"), ("gnu gpl", "gnu general public license"),
               ("released under", "licensed under"), ("distributed under", "licensed under"), ("available under", "licensed under"),
               ("licensed under the", "licensed under"), ("this work is licensed", "licensed"), ("this software is licensed", "licensed"), ("this project is licensed", "licensed")]
# What follows "copyright" in a notice, unlike in a sentence of a licence: a sign, or a year or its placeholder.
YEAR = r"[\[<({]?(?:yyyy|year|\d{4})\b"
NOTICE = rf"(?:copyright[ \t:]*(?:\(c\)|©|{YEAR})|\(c\)[ \t]*{YEAR}|©)"
# A notice fills a line.  Where the terms follow on the same line, the line is longer.
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\p{{N}}\n]*{NOTICE}[^\n]{{0,200}}$"
STARTS_OF_TERMS = ("permission is hereby", "permission to use", "redistribution and use", "this software is provided")
LEADING_NOTICE = rf"^(?:copyright )?(?:c )?(?:yyyy|year|\d{{4}}) .*?(?={'|'.join(STARTS_OF_TERMS)})"


def canonical(text: Column, notices: bool = False) -> Column:
    """Text in lower case without punctuation and, unless ``notices``, without copyright lines;
    lines stay apart, words are set apart by one space."""
    text = F.lower(text)
    text = text if notices else F.regexp_replace(text, COPYRIGHT_LINE, "")
    return F.regexp_replace(F.replace(text, F.lit("©"), F.lit("(c)")), r"[^\p{L}\p{N}\n]+", " ")


def one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def respelled(text: Column) -> Column:
    """Equivalent spellings made one, in canonical text on one line."""
    text = F.concat(F.lit(" "), text, F.lit(" "))
    for spelling, same in EQUIVALENTS:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {same} "))
    return F.trim(text)


def first_word(text: Column) -> Column:
    return F.substring_index(text, " ", 1)


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] = LICENSES) -> DataFrame:
    """``(license_id, digest, first)`` of known licence texts, one row per digest: each text as it stands
    and without its copyright lines.  The list is part of the program or passed to it, so it is small enough to
    send to every task."""
    forms = F.array(*(respelled(one_line(canonical(F.col("text"), notices))) for notices in (True, False)))
    known = spark.createDataFrame(texts, "license_id string, text string").select("license_id", F.explode(forms).alias("text"))
    return known.groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.min("license_id").alias("license_id"), F.min(first_word(F.col("text"))).alias("first"))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, license_id, line_no, whole_text)``: one row per notice found.

    Looked up are every text as a whole and every line on its own.  ``line_no`` is the line of a
    notice, from 1; it is 0, and ``whole_text`` true, where the text holds nothing else.  Null and
    empty texts have no notice, and repeated rows are all searched.

    A whole text may be broken into lines in any way.  It is looked up as it stands, for licences whose own
    copyright notice is part of them, and without notices, for those that everyone adds a notice to.

    Only what starts as a known text can, before or after respelling, is digested.
    """
    firsts = {row["first"] for row in known.select("first").distinct().collect()} | {spelling.split()[0] for spelling, _ in EQUIVALENTS}
    text = F.col("text").cast("string")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("written"), canonical(text).alias("text"))
    parts = plain.select("doc_id", "written", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("line_no", "part"))
    start = F.translate(F.substring(F.ltrim("part", F.lit(" \n")), 1, 64), "\n", " ")
    starts = parts.where(first_word(start).isin(*sorted(firsts | {"copyright", "c"})))
    digest = lambda part: F.sha2(respelled(part), 256)
    whole = F.col("line_no") == 0
    digests = starts.select(
        "doc_id", "line_no", digest(F.regexp_replace(one_line(F.col("part")), LEADING_NOTICE, "")).alias("digest"),
        F.when(whole, digest(one_line(canonical(F.col("written"), notices=True)))).alias("as_written"))
    other = F.broadcast(known.select(F.col("digest").alias("as_written"), F.col("license_id").alias("other_id")))
    found = digests.join(F.broadcast(known), "digest", "left").join(other, "as_written", "left")
    return found.withColumn("license_id", F.coalesce("license_id", "other_id")).where("license_id IS NOT NULL").select(
        "doc_id", "license_id", "line_no", whole.alias("whole_text"))
