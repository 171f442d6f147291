"""Typed readers for the tables the jobs consume.

Every table is a Parquet file or folder named ``<table>.parquet`` inside a
tables folder.  Readers select and cast the columns a job uses, so the scan
reads only those columns and downstream code sees stable types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import is_file, join_path

# Column types of the stored tables, in the order the jobs use them.
RATING_LOG_COLUMNS = {"seq": "bigint", "value": "string",
                      "ingest_time": "timestamp", "producer": "string"}
CATALOG_UPLOAD_COLUMNS = {"upload_id": "bigint", "received_at": "timestamp",
                          "body": "string"}
MOVIE_TITLE_COLUMNS = {"movie_id": "int", "title": "string"}
RECOMMENDATION_COLUMNS = {"user_id": "int", "movie_id": "int", "rating": "int",
                          "score": "float", "rank": "int"}
REPORT_REQUEST_COLUMNS = {"request_id": "bigint", "requested_at": "timestamp",
                          "user_id": "int"}

TABLE_COLUMNS = {
    "rating_log": RATING_LOG_COLUMNS,
    "catalog_uploads": CATALOG_UPLOAD_COLUMNS,
    "movie_titles": MOVIE_TITLE_COLUMNS,
    "recommendation_store": RECOMMENDATION_COLUMNS,
    "report_requests": REPORT_REQUEST_COLUMNS,
}


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select ``columns`` from ``df`` with their canonical types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its canonical column types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return typed(df, TABLE_COLUMNS[name])


def rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_log")


def catalog_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_uploads")


def movie_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_titles")


def recommendation_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recommendation_store")


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_requests")


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options for streaming the table stored at ``path``.

    A file stream reads folders.  A table stored as a folder is streamed as
    is; a table stored as one file is streamed from its folder, filtered to
    that file name.
    """
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, {"pathGlobFilter": name}
    return path, {}
