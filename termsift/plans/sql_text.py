"""Shared pieces of the DuckDB SQL that states what each job returns.

Jobs keep a SQL constant beside their code; tests run it with DuckDB over the
same Parquet tables (registered as views under their table names) and compare
it with the Spark result.  The SQL is a second, independent statement of the
semantics: it tokenises with the same delimiter pattern, but counts, joins and
ranks with its own plan.

DuckDB lower-cases two characters differently from Spark (and Python): the
dotted capital I, which becomes ``i`` plus a combining dot, and a final
capital sigma, which becomes ``ς``.  :func:`fold` spells both out before
``lower``.
"""

from __future__ import annotations

from termsift.functions.text import delimiter_pattern

WHITE_SPACE = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"


def fold(x: str) -> str:
    """Full Unicode lower-casing of ``x`` as Spark does it."""
    dotted = f"replace({x}, 'İ', 'i̇')"
    final_sigma = f"regexp_replace({dotted}, '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g')"
    return f"lower({final_sigma})"


def strip(x: str) -> str:
    """``x`` without leading and trailing Unicode white space."""
    return f"regexp_replace({x}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def split(x: str, line_breaks: bool = True) -> str:
    return f"regexp_split_to_array({x}, '{delimiter_pattern(line_breaks)}')"


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def stopwords(list_name: str) -> str:
    """CTE ``stop(word)``: the cleaned words of one list."""
    return (f"stop AS (SELECT DISTINCT {strip('line')} AS word FROM stopword_lines "
            f"WHERE list_name = '{list_name}' AND {strip('line')} <> '')")


def documents(source: str) -> str:
    """CTE ``docs(doc, text, category)`` numbering the rows of ``source``."""
    return f"docs AS (SELECT row_number() OVER () AS doc, text, category FROM ({source}) s)"


REVIEW_DOCUMENTS = documents(
    "SELECT review_text AS text, category FROM reviews "
    "WHERE review_text IS NOT NULL AND category IS NOT NULL")


def pieces(line_breaks: bool = True, name: str = "pieces") -> str:
    """CTE ``pieces(doc, category, piece)``: raw tokens of every document."""
    return (f"{name} AS (SELECT doc, category, unnest({split('text', line_breaks)}) AS piece "
            f"FROM docs)")


# Textbook presence: length filter, fold, stopwords, one row per document and term.
PRESENCE_POSTINGS = (
    pieces(True) + ",\n"
    f"postings AS (SELECT DISTINCT doc, category, {fold('piece')} AS term FROM pieces "
    f"WHERE length(piece) >= 2 AND {fold('piece')} NOT IN (SELECT word FROM stop))")

# As written: distinct raw pieces, stopwords on raw pieces, length filter, fold;
# every resulting item is a posting, so a document can post a term twice.
AS_WRITTEN_POSTINGS = (
    pieces(False, "raw_pieces") + ",\n"
    "distinct_pieces AS (SELECT DISTINCT doc, category, piece FROM raw_pieces),\n"
    f"postings AS (SELECT doc, category, {fold('piece')} AS term FROM distinct_pieces "
    f"WHERE piece NOT IN (SELECT word FROM stop) AND length(piece) >= 2)")

# Every surviving token occurrence (textbook steps without the distinct).
TOKENS = (
    pieces(True) + ",\n"
    f"tokens AS (SELECT doc, category, {fold('piece')} AS term FROM pieces "
    f"WHERE length(piece) >= 2 AND {fold('piece')} NOT IN (SELECT word FROM stop))")

# The same with stopwords removed from the raw pieces, before folding.
AS_WRITTEN_TOKENS = (
    pieces(False) + ",\n"
    f"tokens AS (SELECT doc, category, {fold('piece')} AS term FROM pieces "
    "WHERE length(piece) >= 2 AND piece NOT IN (SELECT word FROM stop))")


def chi2_expression(a="a", b="b", c="c", d="d", n="n") -> str:
    """The statistic with Spark's order of double operations; NULL on a zero denominator."""
    a, b, c, d, n = (f"({x})::DOUBLE" for x in (a, b, c, d, n))
    det = f"({a} * {d} - {b} * {c})"
    return (f"{n} * ({det} * {det}) / nullif((({a} + {b}) * ({c} + {d})) * "
            f"(({a} + {c}) * ({b} + {d})), 0)")


POSTING_COUNTS = (
    "a AS (SELECT category, term, count(*)::BIGINT AS a FROM postings GROUP BY ALL),\n"
    "nc AS (SELECT category, count(*)::BIGINT AS n_c FROM docs GROUP BY ALL)")


def cells(d_sign: int = -1, counts: str = POSTING_COUNTS) -> str:
    """CTEs ``base`` and ``cells(category, term, a, b, c, d, n)`` after ``counts``,
    which defines ``a(category, term, a)`` and ``nc(category, n_c)``."""
    sign = "-" if d_sign < 0 else "+"
    return (
        counts + ",\n"
        "base AS (SELECT a.category, a.term, a.a,\n"
        "  (sum(a.a) OVER (PARTITION BY a.term) - a.a)::BIGINT AS b,\n"
        "  (nc.n_c - a.a)::BIGINT AS c,\n"
        "  (SELECT sum(n_c) FROM nc)::BIGINT AS n\n"
        "  FROM a JOIN nc USING (category)),\n"
        f"cells AS (SELECT category, term, a, b, c, (n - a {sign} (b + c))::BIGINT AS d, n "
        "FROM base)")


SCORED = f"scored AS (SELECT category, term, {chi2_expression()} AS chi2 FROM cells)"


def ranked(source: str = "scored", score: str = "chi2", k: int = 75,
           name: str = "ranked", extra: str = "") -> str:
    """CTE of ``source`` rows with ``rank`` 1..k per category, null scores unranked."""
    cols = f"category, term, {score}{extra}"
    return (f"{name} AS (SELECT * FROM (SELECT {cols}, row_number() OVER (PARTITION BY category "
            f"ORDER BY {score} DESC, term ASC)::INTEGER AS rank FROM {source} "
            f"WHERE {score} IS NOT NULL) WHERE rank <= {k})")


def presence_top(docs_cte: str, list_name: str, as_written: bool = False) -> str:
    """A whole query: best 75 presence terms per category of ``docs_cte``."""
    postings = AS_WRITTEN_POSTINGS if as_written else PRESENCE_POSTINGS
    return (with_(stopwords(list_name), docs_cte, postings, cells(1 if as_written else -1),
                  SCORED, ranked())
            + "SELECT category, term, chi2, rank FROM ranked")


def expected() -> str:
    """CTE ``expected(category, term, observed, expected)`` from ``tokens``."""
    return (
        "freq AS (SELECT category, term, count(*)::BIGINT AS observed FROM tokens GROUP BY ALL),\n"
        "expected AS (SELECT category, term, observed, "
        "(sum(observed) OVER (PARTITION BY term))::DOUBLE "
        "* (sum(observed) OVER (PARTITION BY category))::DOUBLE "
        "/ (SELECT sum(observed) FROM freq)::DOUBLE AS expected FROM freq)")


OCCURRENCE_SCORED = ("occ AS (SELECT category, term, observed, expected, "
                     "(observed::DOUBLE - expected) * (observed::DOUBLE - expected) / expected "
                     "AS score FROM expected)")


def six_decimals(x: str) -> str:
    return f"CAST(CAST(round({x}, 6) AS DECIMAL(38,6)) AS VARCHAR)"


def report(selection: str = "ranked", score: str = "chi2") -> str:
    """Query text after the CTEs: the report lines of ``selection``."""
    return (
        f", lines AS (SELECT 0 AS section, category, category || ' ' || string_agg(term || ':' || "
        f"{six_decimals(score)}, ' ' ORDER BY rank) AS line FROM {selection} GROUP BY category\n"
        f"  UNION ALL SELECT 1, NULL, coalesce(string_agg(term, ' ' ORDER BY term), '') "
        f"FROM {selection} HAVING (SELECT count(*) FROM docs) > 0)\n"
        "SELECT row_number() OVER (ORDER BY section, category)::INTEGER AS line_no, line "
        "FROM lines")
