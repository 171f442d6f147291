"""Who can be recommended what: candidate pairs and their counts.

A candidate is a catalogued movie the user has no event for.  Only *warm*
candidates (the movie occurs in some event, so a model has a factor for it)
can be scored.  The counting operators here never build the users x catalog
product; ``unrated_candidates`` does, because that product is its output.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import broadcast_if_small

# Candidate pairs formed in one task, and catalogued movies set against a user's rated ones at a time.
PAIRS_PER_TASK = 50_000_000
CATALOG_PART = 100_000


def catalog_ids(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id").distinct()


def event_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) pairs with at least one event."""
    return events.select("user_id", "movie_id").distinct()


def unrated_candidates(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Every (user with events, catalogued movie) pair the user has no event for.

    The result is the full users x catalog product minus rated pairs, so its
    size is that product.  Only rated pairs are shuffled: each user's are
    gathered, at most one a movie, and taken out of parts of the catalog where
    the product is formed.  The pairs stay partitioned by user.
    Recommendation jobs do not use this: they rank candidates block-wise
    (``reelrank.operators.topk``).
    """
    catalog = catalog_ids(movies)
    n_movies = catalog.count()
    n_pairs = n_movies * events.agg(F.count_distinct("user_id")).first()[0]
    # With fewer tasks than a shuffle has, Spark would deal the pairs anew to join them.
    n_tasks = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_pairs / PAIRS_PER_TASK))
    part = F.pmod(F.xxhash64("movie_id"), F.lit(max(1, math.ceil(n_movies / CATALOG_PART))))
    parts = catalog.groupBy(part.alias("part")).agg(F.collect_list("movie_id").alias("movies"))
    rated = (events.select("user_id", "movie_id").repartition(n_tasks, "user_id")
                   .groupBy("user_id").agg(F.collect_set("movie_id").alias("rated")))
    return rated.crossJoin(F.broadcast(parts.select("movies"))).select(
        "user_id", F.explode(F.array_except("movies", "rated")).alias("movie_id"))


def cold_catalog_movies(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog rows whose movie has no event (they can never be recommended)."""
    rated = events.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti")


def off_catalog_rated_movies(valid_rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalog, with event and user counts.

    ``valid_rows`` may hold exact copies of an event; counting distinct seq
    counts each event once.  The anti join runs first, so only off-catalog
    rows reach the aggregation shuffle.
    """
    off = valid_rows.join(broadcast_if_small(catalog_ids(movies)),
                          "movie_id", "left_anti")
    return off.groupBy("movie_id").agg(
        F.count_distinct("seq").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"))


def candidate_counts(events: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """Per user with events: n_rated, n_candidates, n_warm and list_length.

    Rated movies are warm by definition, so with C catalogued and W warm
    catalogued movies, a user who rated R of the catalogued ones has C - R
    candidates and W - R warm ones.  C and W are two scalars; everything else
    is one aggregation over distinct rated pairs.
    """
    catalog = catalog_ids(movies)
    totals = (catalog.join(events.select("movie_id").distinct().withColumn("warm", F.lit(True)),
                           "movie_id", "left")
                     .agg(F.count(F.lit(1)).alias("c"), F.count("warm").alias("w"))
                     .first())
    n_catalog, n_warm = int(totals["c"]), int(totals["w"])
    flagged = event_pairs(events).join(
        broadcast_if_small(catalog.withColumn("catalogued", F.lit(True))),
        "movie_id", "left")
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.count("catalogued").alias("n_rated_catalogued"))
    warm = (F.lit(n_warm) - F.col("n_rated_catalogued")).cast("bigint")
    return per_user.select(
        "user_id",
        F.col("n_rated").cast("bigint").alias("n_rated"),
        (F.lit(n_catalog) - F.col("n_rated_catalogued")).cast("bigint").alias("n_candidates"),
        warm.alias("n_warm"),
        F.least(F.lit(k).cast("bigint"), warm).cast("int").alias("list_length"))
