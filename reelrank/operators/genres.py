"""Recommend movies without any rating by the genres that users like.

Movies with the same genres get the same score from a user.  So users are
scored against the distinct sets of genres, and of each set only the movies
with the lowest ids can enter a list.  Scores are ranked where they are formed,
a few users at a time, as every user has one for nearly every set.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import broadcast_if_small
from reelrank.operators.topk import best_in_tile
from reelrank.session import cut_lineage

# Ratings above this value speak for a genre, those below against it.
NEUTRAL_RATING = 2.5
# Tastes in a group of users, and genres of sets that are looked up for some users at a time.
TASTES_PER_GROUP = 1_000_000
CELLS = 1 << 22
RANKED_SCHEMA = "user_id int, movie_id int, score double, rank int"


def genre_tastes(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """user_id, genre and taste: the sum of ``rating - 2.5`` over the genre's movies that the user rated."""
    genres = catalog.select("movie_id", F.explode("genres").alias("genre"))
    return (ratings.join(broadcast_if_small(genres), "movie_id")
                   .groupBy("user_id", "genre").agg(F.sum(F.col("rating") - NEUTRAL_RATING).alias("taste")))


def _ranker(k: int):
    """For ``applyInPandas``: the ``k`` best movies of a group of users.

    ``tastes`` has user_id, genre and taste; ``sets`` has genres and movies, the lowest ids with just these genres.
    """
    def rank(tastes: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user_id": [], "movie_id": [], "score": [], "rank": []})]
        if len(tastes) and len(sets):
            tastes = tastes.sort_values("user_id")
            users, user = np.unique(tastes["user_id"].to_numpy(), return_inverse=True)
            genre, names = pd.factorize(tastes["genre"])
            taste = tastes["taste"].to_numpy()
            sets = sets.iloc[np.argsort([movies[0] for movies in sets["movies"]])]
            n_genres, n_movies = (sets[name].map(len).to_numpy() for name in ("genres", "movies"))
            movies, first = np.concatenate(sets["movies"].to_list()), np.cumsum(n_movies) - n_movies
            # Genres that nobody here has a taste for are -1, the last column.
            wanted, starts = pd.Index(names).get_indexer(np.concatenate(sets["genres"].to_list())), np.cumsum(n_genres) - n_genres
            step = max(1, CELLS // max(len(names) + 1, len(wanted)))
            for start in range(0, len(users), step):
                own = slice(*np.searchsorted(user, [start, start + step]))
                table = np.zeros((2, min(step, len(users) - start), len(names) + 1))
                table[:, user[own] - start, genre[own]] = taste[own], np.ones(len(taste[own]))
                total, known = np.add.reduceat(table[0][:, wanted], starts, axis=1), np.add.reduceat(table[1][:, wanted], starts, axis=1)
                row, place, score = best_in_tile(np.where(known > 0, total / n_genres, -np.inf), k)
                row, place, score = (v[np.isfinite(score)] for v in (row, place, score))
                entry = np.repeat(np.arange(len(row)), n_movies[place])
                movie = movies[np.arange(len(entry)) - np.searchsorted(entry, entry) + first[place][entry]]
                order = np.lexsort((movie, -score[entry], row[entry]))
                row, movie, score = row[entry][order], movie[order], score[entry][order]
                position = np.arange(len(row)) - np.searchsorted(row, row) + 1
                listed = position <= k
                found.append(pd.DataFrame({"user_id": users[start + row[listed]], "movie_id": movie[listed],
                                           "score": score[listed], "rank": position[listed]}))
        return pd.concat(found[1:] or found)

    return rank


def recommend_unrated(ratings: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """Each user's ``k`` best movies that nobody has rated, as user_id, movie_id, title, score and rank.

    ``ratings`` has one row per user and movie; ``catalog`` has movie_id, title
    and genres.  The score is the user's mean taste over the movie's genres, 0
    for genres they never rated.  Movies share at least one genre with a movie
    the user rated.  Ties go to the lower movie_id.
    """
    unrated = catalog.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti").where(F.size("genres") > 0)
    place = F.row_number().over(Window.partitionBy("genres").orderBy("movie_id"))
    sets = (unrated.withColumn("genres", F.array_sort("genres")).withColumn("place", place).where(F.col("place") <= k)
                   .groupBy("genres").agg(F.array_sort(F.collect_list("movie_id")).alias("movies")))

    tastes = cut_lineage(genre_tastes(ratings, catalog))
    n_groups = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(tastes.count() / TASTES_PER_GROUP))
    by_group = F.pmod(F.xxhash64("user_id"), F.lit(n_groups)).cast("int")
    every_group = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    users = tastes.withColumn("group", by_group).repartitionById(n_groups, "group").groupBy("group")
    ranked = users.cogroup(cut_lineage(sets).withColumn("group", every_group).repartitionById(n_groups, "group").groupBy("group"))
    titles = broadcast_if_small(catalog.select("movie_id", "title"))
    return ranked.applyInPandas(_ranker(k), RANKED_SCHEMA).join(titles, "movie_id").select("user_id", "movie_id", "title", "score", "rank")
