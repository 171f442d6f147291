"""Distinct users and movies over any span of months, from one small summary per month.

Exact sets would have to be kept or counted anew for every span.  A month's
summary holds HyperLogLog sketches instead: a few kilobytes that can be merged
with those of other months, so that an id active in several months counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.activity import day_of
from reelrank.session import exists, join_path, list_dir

# 2**14 registers estimate within 2 % almost surely.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "month date, n_events bigint, users binary, movies binary"


def month_summaries(events: DataFrame) -> DataFrame:
    """One row per UTC month of arrival; every task sketches its own events first."""
    month = F.trunc(F.date_from_unix_date(day_of(F.col("ingest_time"))), "month")
    return events.withColumn("month", month).groupBy("month").agg(
        F.count("*").alias("n_events"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("movie_id", SKETCH_BITS).alias("movies"))


def _stored_months(spark: SparkSession, root: str) -> list[str]:
    return [name for name in list_dir(spark, root) if name.startswith("summary=") and exists(spark, join_path(root, name, "_SUCCESS"))]


def store_months(events: DataFrame, root: str) -> None:
    """Add the summaries of months that ``root`` doesn't have yet; stored ones stay as they are."""
    spark = events.sparkSession
    known = [name.removeprefix("summary=") for name in _stored_months(spark, root)]
    summaries = month_summaries(events).persist()
    try:
        for row in summaries.select(F.col("month").cast("string").alias("month")).orderBy("month").collect():
            if row.month not in known:
                summaries.where(F.col("month") == F.lit(row.month).cast("date")).coalesce(1).write.mode("overwrite").parquet(
                    join_path(root, f"summary={row.month}"))
    finally:
        summaries.unpersist()


def read_months(spark: SparkSession, root: str) -> DataFrame:
    paths = [join_path(root, name) for name in _stored_months(spark, root)]
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SUMMARY_SCHEMA)


def spans(summaries: DataFrame) -> DataFrame:
    """first_month, last_month, n_events and estimates n_users and n_movies for every span of months."""
    months = summaries.select("month")
    ends = months.select(F.col("month").alias("first_month")).join(months.select(F.col("month").alias("last_month")),
                                                                   F.col("first_month") <= F.col("last_month"))
    inside = ends.join(summaries, F.col("month").between(F.col("first_month"), F.col("last_month")))
    return inside.groupBy("first_month", "last_month").agg(
        F.sum("n_events").alias("n_events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("n_movies"))
