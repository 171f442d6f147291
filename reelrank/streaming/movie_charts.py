"""Weekly charts of the movies that most people rated, kept current from the rating stream.

A rating counts in the week in which it was given, however late it arrives, so
past charts are corrected.  Each micro-batch stores the (week, movie, user)
triples that no earlier batch had, and how many there are per week and movie.
Charts only add up these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.text import FIELD_SEPARATOR
from reelrank.operators import ratings as R
from reelrank.operators.activity import day_of
from reelrank.operators.joins import broadcast_if_small
from reelrank.plans.ratings import RATING_EVENTS_CTE
from reelrank.session import join_path, new_run_dir
from reelrank.sources import tables
from reelrank.streaming import batches as B
from reelrank.streaming.rating_stream import read_rating_stream

CHART_LENGTH = 20
VOTE_SCHEMA = "week date, movie_id int, user_id int"
COUNT_SCHEMA = "week date, movie_id int, n_users bigint"


def weekly_votes(log: DataFrame) -> DataFrame:
    """Distinct (week, movie_id, user_id) of the valid lines of ``log``.

    A line's fourth field is its time in unix seconds; where it is missing or
    no plain number of up to ten digits, the time of arrival counts.  Weeks
    start on Monday, UTC.
    """
    seconds = F.get(F.split("value", FIELD_SEPARATOR, 5), 3)
    rated_at = F.when(seconds.rlike(r"^[0-9]{1,10}\z"), F.timestamp_seconds(seconds.try_cast("bigint"))).otherwise(F.col("ingest_time"))
    week = F.trunc(F.date_from_unix_date(day_of(F.col("rated_at"))), "week")
    return R.valid_rating_rows(log.withColumn("rated_at", rated_at), keep=("rated_at",)).select(week.alias("week"), "movie_id", "user_id").distinct()


def start_charts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Count the ratings landing in ``source``; ``read_charts`` gives the charts at any time."""
    votes_dir, counts_dir = join_path(out_dir, "votes"), join_path(out_dir, "counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        votes = weekly_votes(batch).persist()
        try:
            low, high = votes.agg(F.min("week"), F.max("week")).first()
            earlier = B.read_batches(spark, votes_dir, VOTE_SCHEMA, before=batch_id).where(F.col("week").between(F.lit(low), F.lit(high)))
            B.write_batch(votes.join(earlier, ["week", "movie_id", "user_id"], "left_anti").sortWithinPartitions("week"), votes_dir, batch_id)
        finally:
            votes.unpersist()
        new = B.read_batches(spark, votes_dir, VOTE_SCHEMA, after=batch_id - 1, before=batch_id + 1)
        B.write_batch(new.groupBy("week", "movie_id").agg(F.count("*").alias("n_users")), counts_dir, batch_id)

    writer = (read_rating_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(count)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_charts(spark: SparkSession, out_dir: str, movies: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """week, rank, movie_id, title, n_users and previous_rank, the movie's rank in the week before if it had one."""
    counts = B.read_batches(spark, join_path(out_dir, "counts"), COUNT_SCHEMA).groupBy("week", "movie_id").agg(F.sum("n_users").alias("n_users"))
    best = Window.partitionBy("week").orderBy(F.desc("n_users"), "movie_id")
    charts = (counts.join(broadcast_if_small(movies), "movie_id").withColumn("rank", F.row_number().over(best))
                    .where(F.col("rank") <= length))
    before = charts.select(F.date_add("week", 7).alias("week"), "movie_id", F.col("rank").alias("previous_rank"))
    return charts.join(before, ["week", "movie_id"], "left").select("week", "rank", "movie_id", "title", "n_users", "previous_rank")


def weekly_movie_charts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The charts of all weeks after reading the rating log as a stream."""
    out_dir = out_dir or new_run_dir(spark, "weekly_movie_charts")
    B.run_until_done(start_charts(spark, tables.table_path(tables_dir, "rating_log"), out_dir, join_path(out_dir, "_checkpoint")))
    return read_charts(spark, out_dir, tables.movie_titles(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the charts.
WEEKLY_CHARTS_SQL = f"""WITH {RATING_EVENTS_CTE},
votes AS (
    SELECT DISTINCT e.user_id, e.movie_id, CAST(date_trunc('week', CASE
               WHEN regexp_full_match(string_split(l.value, '::')[4], '[0-9]{{1,10}}')
               THEN to_timestamp(CAST(string_split(l.value, '::')[4] AS BIGINT)) ELSE l.ingest_time END) AS DATE) AS week
    FROM events e JOIN rating_log l ON l.seq = e.seq
),
ranked AS (
    SELECT v.week, v.movie_id, t.title, count(*) AS n_users,
           CAST(row_number() OVER (PARTITION BY v.week ORDER BY count(*) DESC, v.movie_id) AS INTEGER) AS rank
    FROM votes v JOIN movie_titles t ON t.movie_id = v.movie_id GROUP BY v.week, v.movie_id, t.title
),
charts AS (SELECT * FROM ranked WHERE rank <= 20)
SELECT c.week, c.rank, c.movie_id, c.title, c.n_users, p.rank AS previous_rank
FROM charts c LEFT JOIN charts p ON p.movie_id = c.movie_id AND p.week = c.week - INTERVAL 7 DAY"""
