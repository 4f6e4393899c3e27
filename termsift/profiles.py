"""Semantic profiles of the scoring pipeline.

``textbook`` follows the published definition of the 2x2 chi-square test:
tokens are split at line breaks too, case is folded before deduplication and
stopword removal, and cell D is ``N - A - B - C``.

``as_written`` reproduces what the legacy batch job really computes:
deduplication and stopword removal happen on the raw pieces before case folding
(so ``Good good`` yields two postings of ``good``), line breaks are not
delimiters, and cell D is ``N - A + B + C``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    split_line_breaks: bool
    fold_first: bool
    d_sign: int

    @staticmethod
    def of(name: "str | Profile") -> "Profile":
        if isinstance(name, Profile):
            return name
        try:
            return _PROFILES[name]
        except KeyError:
            raise ValueError(f"unknown profile {name!r}; use 'textbook' or 'as_written'") from None


TEXTBOOK = Profile("textbook", split_line_breaks=True, fold_first=True, d_sign=-1)
AS_WRITTEN = Profile("as_written", split_line_breaks=False, fold_first=False, d_sign=1)

_PROFILES = {p.name: p for p in (TEXTBOOK, AS_WRITTEN)}

DEFAULT_K = 75
DEFAULT_MIN_LENGTH = 2
