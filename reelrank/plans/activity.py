"""Jobs on users' activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import activity, audience, overlap
from reelrank.operators import ratings as R
from reelrank.operators.joins import broadcast_if_small
from reelrank.plans.evaluation import MIN_LIKED
from reelrank.plans.ratings import RATING_EVENTS_CTE
from reelrank.session import cut_lineage, join_path, new_run_dir
from reelrank.sources import tables


def _dated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(R.rating_events(tables.rating_log(spark, tables_dir), keep=("ingest_time",)))


def ratings_at_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user had rated when they asked for their report."""
    return activity.ratings_at(tables.report_requests(spark, tables_dir), _dated_events(spark, tables_dir))


def rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's ratings in sittings, parted by half an hour without a rating."""
    return activity.rating_sessions(_dated_events(spark, tables_dir))


def audience_by_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many users and movies were active in every span of months, from one stored summary a month."""
    root = join_path(out_dir or new_run_dir(spark, "audience_by_period"), "months")
    audience.store_months(R.rating_events(tables.rating_log(spark, tables_dir), keep=("ingest_time",)), root)
    return audience.spans(audience.read_months(spark, root))


def also_liked_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalogued movie, the ten others most often liked by the same users."""
    ratings = R.latest_ratings(R.valid_rating_rows(tables.rating_log(spark, tables_dir)))
    catalog = broadcast_if_small(tables.movie_titles(spark, tables_dir).select("movie_id"))
    return overlap.also_liked(ratings.where(ratings["rating"] >= MIN_LIKED).join(catalog, "movie_id", "left_semi"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

DATED_EVENTS_CTE = f"""{RATING_EVENTS_CTE},
dated AS (
    SELECT e.seq, e.user_id, e.movie_id, e.rating, any_value(l.ingest_time) AS seen
    FROM events e JOIN rating_log l ON l.seq = e.seq GROUP BY e.seq, e.user_id, e.movie_id, e.rating
)"""

RATINGS_AT_REQUEST_SQL = f"""WITH {DATED_EVENTS_CTE}
SELECT q.request_id, q.user_id, count(DISTINCT d.movie_id) AS n_rated, arg_max(d.movie_id, d.seq) AS last_movie_id,
       arg_max(d.rating, d.seq) AS last_rating, arg_max(d.seen, d.seq) AS last_rated_at
FROM report_requests q LEFT JOIN dated d ON d.user_id = q.user_id AND d.seen <= q.requested_at
GROUP BY q.request_id, q.user_id"""

RATING_SESSIONS_SQL = f"""WITH {DATED_EVENTS_CTE},
marked AS (
    SELECT *, CASE WHEN seen - lag(seen) OVER (PARTITION BY user_id ORDER BY seen, seq) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM dated
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY seen, seq) AS number FROM marked)
SELECT user_id, min(seen) AS session_start, max(seen) AS session_end, count(*) AS n_events,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, number"""

ALSO_LIKED_SQL = f"""WITH {RATING_EVENTS_CTE},
latest AS (SELECT user_id, movie_id, arg_max(rating, seq) AS rating FROM events GROUP BY user_id, movie_id),
likes AS (SELECT user_id, movie_id FROM latest WHERE rating >= 3 AND movie_id IN (SELECT movie_id FROM movie_titles)),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
shared AS (
    SELECT x.movie_id, y.movie_id AS also_movie_id, count(*) AS n_both
    FROM likes x JOIN likes y ON y.user_id = x.user_id AND y.movie_id <> x.movie_id GROUP BY x.movie_id, y.movie_id
),
measured AS (
    SELECT s.*, s.n_both / CAST(f.n + g.n - s.n_both AS DOUBLE) AS overlap
    FROM shared s JOIN fans f ON f.movie_id = s.movie_id JOIN fans g ON g.movie_id = s.also_movie_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY overlap DESC, also_movie_id) AS rank FROM measured)
SELECT movie_id, also_movie_id, n_both, overlap, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""
