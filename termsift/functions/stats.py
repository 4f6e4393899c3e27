"""Statistics as Spark column expressions.

Cells are cast to double before any product: the numerator of the statistic
grows like N to the fifth power and would overflow 64-bit integers at about
eleven thousand documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def chi2(a: Column | str, b: Column | str, c: Column | str, d: Column | str,
         n: Column | str) -> Column:
    """2x2 chi-square without continuity correction; null on a zero denominator.

    ``n * (ad - bc)^2 / ((a + b)(c + d) * (a + c)(b + d))``, evaluated in this
    order so other engines given the same order agree to the last bit.
    """
    a, b, c, d, n = (_d(x) for x in (a, b, c, d, n))
    det = a * d - b * c
    denominator = ((a + b) * (c + d)) * ((a + c) * (b + d))
    return F.try_divide(n * (det * det), denominator)


def pearson_cell(observed: Column | str, expected: Column | str) -> Column:
    """One Pearson cell, ``(O - E)^2 / E``; a ranking score, not a test."""
    o, e = _d(observed), _d(expected)
    diff = o - e
    return F.try_divide(diff * diff, e)


def six_decimals(score: Column | str) -> Column:
    """Score text with exactly six decimals, rounded half away from zero."""
    return F.round(_d(score), 6).cast("decimal(38,6)").cast("string")
