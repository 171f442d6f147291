"""Tiny stored tables written by tests, in the same layout as real table folders."""

from __future__ import annotations

import datetime as dt
import os

from reelrank.sources.tables import (CATALOG_UPLOAD_COLUMNS, MOVIE_TITLE_COLUMNS,
                                     RATING_LOG_COLUMNS, RECOMMENDATION_COLUMNS,
                                     REPORT_REQUEST_COLUMNS)

SCHEMAS = {
    "rating_log": RATING_LOG_COLUMNS,
    "catalog_uploads": CATALOG_UPLOAD_COLUMNS,
    "movie_titles": MOVIE_TITLE_COLUMNS,
    "recommendation_store": RECOMMENDATION_COLUMNS,
    "report_requests": REPORT_REQUEST_COLUMNS,
}

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def log_rows(lines: list[str], start: int = 0) -> list[tuple]:
    """Rating log rows for ``lines``, with seq from ``start`` in order."""
    return [(start + i, line, at(start + i), "test") for i, line in enumerate(lines)]


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each given table as <folder>/<name>.parquet; missing tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = ", ".join(f"{c} {t}" for c, t in columns.items())
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
