"""Comparing a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("reviews", "review_lines", "products", "stopword_lines", "partial_counts",
          "documents", "labels", "conversations", "part", "archive_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    return tuple((1, "") if v is None else
                 (0, f"{v:.6e}") if isinstance(v, float) else (0, repr(v)) for v in row)


def same_value(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Order-insensitive multiset comparison; doubles within ``rel``."""
    got = sorted((_plain(tuple(r)) for r in actual), key=_sort_key)
    want = sorted((_plain(tuple(r)) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert same_value(g, w, rel), f"row {i}: {g!r} != {w!r}"
