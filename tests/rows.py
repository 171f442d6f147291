"""Row comparison between Spark results and reference SQL results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 5) + 0.0
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def canonical(rows):
    """Rows as sorted tuples of normalised values (a multiset)."""
    normalised = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normalised, key=lambda r: tuple(str(x) for x in r))


def spark_rows(df, columns):
    return canonical(tuple(r[c] for c in columns) for r in df.collect())


def sql_rows(con, sql, columns):
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = result.fetchall()
    index = [names.index(c) for c in columns]
    return canonical(tuple(row[i] for i in index) for row in rows)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(actual, expected):
        assert got == want, f"row {got} differs from {want}"
