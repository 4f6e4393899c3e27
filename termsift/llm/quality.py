"""Line-first cleaning: bad lines are removed, then documents that lost too much go.

Every line is judged on its own by rules for punctuation, navigation and boilerplate.  A
document is rejected when the lines that remain hold too little of its text, or when basic
measures of the whole text fail.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
ENDS = tuple(".!?:;…。！？»”\"')")
# Phrases that mark notices of a site rather than text, compared in lower case.
BOILERPLATE = re.compile(r"all rights reserved|accept (?:all )?cookies|use of cookies|enable javascript|javascript is disabled|"
                         r"privacy policy|terms of (?:use|service)|subscribe to our newsletter|click here to|lorem ipsum|"
                         r"sign in to your account|powered by wordpress|(?:copyright|\(c\)|©) *(?:\(c\)|©)? *\d{4}\b|"
                         r"alle rechte vorbehalten|tous droits r[ée]serv[ée]s|todos los derechos reservados|tutti i diritti riservati")
# Words that menus are made of, and signs that stand between their items.
MENU = frozenset("home about contact products services news blog shop login logout register search menu help faq sitemap archive "
                 "previous next back forward startseite kontakt impressum suche accueil recherche inicio contacto buscar".split())
BETWEEN_ITEMS = frozenset("/ | > » › • · ← → « ‹ <".split())
MOST_SYMBOLS = 0.1    # per word of a line
MOST_REPEATED = 0.5   # share of a line's words that repeat an earlier word next to them
MOST_LOST = 0.4       # share of a document's words on removed lines
LEAST_WORDS = 50
NOTICE_WORDS = 15     # words of a line per boilerplate phrase; longer lines only mention it
SHORT_LINE = 12       # words; only longer lines need punctuation


def line_fault(line: str) -> str | None:
    """The rule a line breaks: ``navigation``, ``symbols``, ``capitals``, ``repetition``,
    ``punctuation`` or ``boilerplate``; None for a good or blank line."""
    words = line.split()
    n = len(words)
    if not n:
        return None
    bars = line.count("|") + line.count("»") + line.count(" > ")
    items = [w.lower() for w in words if w not in BETWEEN_ITEMS] if n <= SHORT_LINE else []
    # A menu needs two of its words, so that a heading such as "Contact" stays.
    if (bars and 4 * bars >= n) or (sum(map(MENU.__contains__, items)) >= max(2, 0.6 * len(items)) and not line.rstrip().endswith(ENDS)):
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > MOST_SYMBOLS * n + 1:
        return "symbols"
    if n >= 5:
        if line.isupper():
            return "capitals"
        if sum(map(str.__eq__, words, words[1:])) > MOST_REPEATED * n:
            return "repetition"
        if n > SHORT_LINE and not line.rstrip().endswith(ENDS) and not any(w.endswith(ENDS) or w[-1] == "," for w in words):
            return "punctuation"
    if n <= NOTICE_WORDS * len(BOILERPLATE.findall(line.lower())):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of three that the text has twice or more, the first included."""
    runs = list(zip(words, words[1:], words[2:]))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    inside = bytearray(len(words))
    for i, run in enumerate(runs):
        if counts[run] > 1:
            inside[i:i + 3] = b"\1\1\1"
    return sum(inside)


def judge(text: str | None) -> tuple:
    """Measures of one text and its cleaned form, in the order of ``MEASURES``."""
    text = text or ""
    words = text.encode().split()  # white space is space and U+0009 to U+000D
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(WHITE_SPACE)]
    n, duplicates, again = len(words), len(filled) - len(set(filled)), repeated_words(words)
    kept, lost, faults, seen = [], 0, 0, set()
    for line in lines:
        fault = line_fault(line)
        if fault is None and duplicates and line.strip(WHITE_SPACE):
            fault = "repeated" if line in seen else None
            seen.add(line)
        if fault is None:
            kept.append(line)
        else:
            lost += len(line.encode().split())  # as n counts them
            faults += 1
    failed = n < LEAST_WORDS or 100 * again > 50 * n
    return (n, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), duplicates, again, failed,
            not failed and lost <= MOST_LOST * n, faults, lost, "\n".join(kept) if faults else text)


MEASURES = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
            ("n_repeat_words", "long"), ("base_failed", "boolean"), ("kept", "boolean"), ("n_removed_lines", "long"),
            ("n_removed_words", "long"), ("clean_text", "string")]


def clean(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` added (or replaced).

    ``clean_text`` is the text without its bad and repeated lines; a text without any is
    unchanged.  ``base_failed`` marks texts of fewer than 50 words, null and empty ones
    included, and those where over half the words lie in repeated runs of three.  ``kept`` is
    false for them and for texts that lost over two fifths of their words.
    """
    names = [c for c in docs.columns if c.lower() not in {name for name, _ in MEASURES}]
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    schema = pa.struct([(name, kinds[kind]) for name, kind in MEASURES])

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        made = [pa.array([dict(zip(schema.names, judge(text.as_py()))) for text in texts.slice(start, 1000)], schema)
                for start in range(0, len(texts), 1000)]
        return pa.concat_arrays(made) if made else pa.array([], schema)

    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    return docs.select(row, measured(F.col("text").cast("string")).alias("measured")).select("row.*", "measured.*")
