"""Tokenisation as Spark column expressions.

Everything here returns a :class:`~pyspark.sql.Column`, so tokenising runs
inside the JVM next to the scan; no Python code runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termsift.profiles import DEFAULT_MIN_LENGTH, TEXTBOOK, Profile

# The punctuation that separates tokens, besides space, tab and every Unicode
# decimal digit.  These must stay exactly as listed for results to agree with
# the legacy job.  Everything else, such as < > \ ^ ` | curly quotes or the
# no-break space, is part of a token.
DELIMITER_PUNCTUATION = "!\"#$%&'()*+,-./:;=?@[]_{}~§€"


def delimiter_pattern(split_line_breaks: bool = True) -> str:
    """Regular expression matching one maximal run of delimiters.

    Each character is written as a ``\\x{hh}`` escape so the same pattern means
    the same thing to Java regular expressions and to RE2.  ``\\p{Nd}`` covers
    non-ASCII digits such as ``٣``, which ``\\d`` misses in Java.
    """
    chars = " \t" + ("\r\n" if split_line_breaks else "") + DELIMITER_PUNCTUATION
    escaped = "".join(f"\\x{{{ord(c):x}}}" for c in chars)
    return f"[\\p{{Nd}}{escaped}]+"


def raw_tokens(text: Column, profile: Profile = TEXTBOOK) -> Column:
    """The pieces between delimiter runs, in order, before any filter.

    A leading or trailing run gives an empty first or last piece, and empty
    text gives ``[""]``.
    """
    return F.split(text, delimiter_pattern(profile.split_line_breaks), -1)


def long_enough(tokens: Column, min_length: int = DEFAULT_MIN_LENGTH) -> Column:
    """Drop tokens shorter than ``min_length`` code points (measured as given)."""
    return F.filter(tokens, lambda t: F.length(t) >= min_length)


def folded(tokens: Column) -> Column:
    """Unicode lower-casing of every token; accents are kept."""
    return F.transform(tokens, lambda t: F.lower(t))


def without(tokens: Column, stopwords: Sequence[str] | None) -> Column:
    """Remove tokens equal to a stopword (exact, case-sensitive match).

    The list becomes a hash set built once per task (``InSet``), so each token
    costs one lookup.  Repeats of other tokens are kept.
    """
    if not stopwords:
        return tokens
    words = sorted(set(stopwords))
    return F.filter(tokens, lambda t: ~t.isin(words))


def presence_terms(
    text: Column,
    stopwords: Sequence[str] | None = None,
    profile: Profile = TEXTBOOK,
    min_length: int = DEFAULT_MIN_LENGTH,
) -> Column:
    """The terms whose presence a document contributes to the counts.

    ``textbook``: split, length filter, fold, stopwords, distinct - each term
    appears once.  ``as_written``: split, distinct and stopwords on the raw
    pieces, then length filter and fold, so ``Good good`` gives ``good`` twice.
    """
    pieces = raw_tokens(text, profile)
    if profile.fold_first:
        terms = folded(long_enough(pieces, min_length))
        return F.array_distinct(without(terms, stopwords))
    kept = without(F.array_distinct(pieces), stopwords)
    return folded(long_enough(kept, min_length))


def occurrence_terms(
    text: Column,
    stopwords: Sequence[str] | None = None,
    profile: Profile = TEXTBOOK,
    min_length: int = DEFAULT_MIN_LENGTH,
) -> Column:
    """Every surviving token occurrence of a document, repeats kept.

    ``textbook`` folds before removing stopwords; ``as_written`` removes them
    from the raw pieces first.
    """
    pieces = raw_tokens(text, profile)
    if profile.fold_first:
        return without(folded(long_enough(pieces, min_length)), stopwords)
    return folded(long_enough(without(pieces, stopwords), min_length))


def strip_edges(value: Column) -> Column:
    """Remove leading and trailing Unicode white space (tab, CR, no-break space...)."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
