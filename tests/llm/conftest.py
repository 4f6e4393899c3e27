"""Small document tables with every odd row the operators must bear."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

PROSE = "The quick brown fox jumps over the lazy dog near the old river bank. "

# Invented for the tests: nulls, blanks, repeated rows, white space of all kinds, long text.
ODD_TEXTS = [
    (1, PROSE * 3), (2, PROSE * 3), (3, None), (4, ""), (5, " \t\r\n\x0b\x0c"), (None, PROSE), (7, "a"),
    (7, "a"), (8, "日本語 テスト 🎉"), (9, "x <|endoftext|> y"), (10, "word " * 30_000), (11, "z" * 5_000),
    (12, "a  b\n\n c \n "), (13, "\x00\x1c\x85\xa0é"), (14, "Ça a été l'été où il FAIT 1234 ½."), (15, "12345 !!"),
]


def documents(spark, rows):
    """A table whose further columns are named like those the operators make."""
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *(F.lit(None).cast("string").alias(c) for c in (
        "digest", "key", "mask", "print", "node", "root", "ids", "start", "measured", "row", "kept", "group_size", "score", "languages")))


@pytest.fixture(scope="session")
def odd(spark):
    return documents(spark, ODD_TEXTS)


@pytest.fixture(scope="session")
def none(spark):
    return documents(spark, []).limit(0)
