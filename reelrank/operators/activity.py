"""When users were active: sittings, and what they had rated at a given moment.

A single user can send a large share of all events.  Windows over one user's
events are therefore cut into days first; what crosses a day's end is put
together from one row per day, of which a user can't have many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
SESSION_GAP_MINUTES = 30


def day_of(moment: Column) -> Column:
    """Days since 1970-01-01 UTC."""
    return F.floor(F.unix_micros(moment) / F.lit(DAY_MICROS)).cast("int")


def ratings_at(requests: DataFrame, events: DataFrame) -> DataFrame:
    """For every request, how many movies its user had rated by then, and the last rating.

    ``requests`` has request_id, requested_at and user_id; ``events`` has seq,
    user_id, movie_id, rating and ingest_time.  Events at the very moment of
    the request count.  Returns request_id, user_id, n_rated, last_movie_id,
    last_rating and last_rated_at; the last three are null before the user's
    first event.
    """
    # A movie counts from its first event on.
    first = events.groupBy("user_id", "movie_id").agg(F.min(F.struct("ingest_time", "seq")).alias("first"))
    new = first.select("user_id", F.col("first.ingest_time").alias("at"), F.lit(1).alias("new"))
    last = F.struct("seq", "movie_id", "rating", "ingest_time")
    rated = events.select("user_id", F.col("ingest_time").alias("at"), last.alias("last"))
    asked = requests.select("user_id", F.col("requested_at").alias("at"), "request_id", F.lit(True).alias("asked"))
    marks = (rated.unionByName(new, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
                  .withColumn("day", day_of(F.col("at"))))

    days = marks.groupBy("user_id", "day").agg(F.sum("new").alias("new"), F.max("last").alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(F.col("user_id").alias("_user"), F.col("day").alias("_day"),
                         F.sum("new").over(earlier).alias("new_before"), F.max("last").over(earlier).alias("last_before"))
    # Range frames take in everything that happened at the same moment.
    so_far = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = marks.withColumns({"new_today": F.sum("new").over(so_far), "last_today": F.max("last").over(so_far)}).where("asked")
    joined = today.join(before, F.col("user_id").eqNullSafe(F.col("_user")) & F.col("day").eqNullSafe(F.col("_day")), "left")
    latest = F.greatest("last_today", "last_before")
    return joined.select("request_id", "user_id", (F.coalesce("new_today", F.lit(0)) + F.coalesce("new_before", F.lit(0))).alias("n_rated"),
                         latest["movie_id"].alias("last_movie_id"), latest["rating"].alias("last_rating"),
                         latest["ingest_time"].alias("last_rated_at"))


def rating_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Split every user's events into sessions, parted by more than ``gap_minutes`` without an event.

    Sessions are first formed within days, then those that go on past midnight
    are joined.  Returns user_id, session_start, session_end, n_events,
    n_movies (different ones) and mean_rating.
    """
    dated = events.select("user_id", "movie_id", "rating", F.col("ingest_time").alias("at"), day_of(F.col("ingest_time")).alias("day"))
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def begins(before: Column, at: Column) -> Column:
        return F.when(before.isNull() | (before + gap < at), at)

    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    starts = begins(F.lag("at").over(in_day), F.col("at"))
    parts = dated.withColumn("begins", starts).withColumn("part", F.max("begins").over(in_day))
    # One row for each movie of each part, so that movies can be counted once per session.
    # A part lies within its day; with the day as a key, rows stay where the window above has them.
    movies = parts.groupBy("user_id", "day", "part", "movie_id").agg(
        F.max("at").alias("last"), F.count("*").alias("n"), F.sum("rating").alias("total"))
    spans = movies.groupBy("user_id", "day", "part").agg(F.max("last").alias("last"))
    by_part = Window.partitionBy("user_id").orderBy("part")
    sessions = (spans.withColumn("begins", begins(F.lag("last").over(by_part), F.col("part")))
                     .select("user_id", "part", F.max("begins").over(by_part).alias("session_start")))
    per_movie = movies.join(sessions, ["user_id", "part"]).groupBy("user_id", "session_start", "movie_id").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    return per_movie.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("n_events"), F.count("*").alias("n_movies"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"))
