"""New recommendations for recently active users, between two fits of the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import als as A
from reelrank.operators import ratings as R
from reelrank.operators.foldin import solve_users
from reelrank.plans.build import recommend_from_factors
from reelrank.plans.evaluation import FIRST_LATER, split_events
from reelrank.session import cut_lineage, join_path, new_run_dir
from reelrank.sources import snapshots, tables


def refresh_active_users(store: DataFrame, earlier: DataFrame, later: DataFrame, vectors: DataFrame, movies: DataFrame,
                         settings: A.AlsSettings = A.AlsSettings()) -> DataFrame:
    """``store`` with new rows for every user of the ``later`` events.

    Their vectors are solved from all their events and the given movie
    ``vectors``, which stay as they are.  Users none of whose movies has a
    vector get no recommendations; everyone else's rows are kept unchanged.
    """
    active = later.select("user_id").distinct()
    events = earlier.unionByName(later).join(active, "user_id", "left_semi")
    users = cut_lineage(solve_users(events, vectors, settings.reg_param))
    new = recommend_from_factors(A.FittedFactors(users, vectors, None), events, movies)
    return store.join(active, "user_id", "left_anti").unionByName(new.select(store.columns))


def refresh_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None, first_later: str = FIRST_LATER) -> DataFrame:
    """Refresh the stored recommendations of users who rated since the last fit.

    The movie vectors are fitted to the events before ``first_later`` and
    stored in ``out_dir/movie_vectors``.  The result is a new snapshot of
    ``out_dir/recommendations``.
    """
    out_dir = out_dir or new_run_dir(spark, "refresh_recommendations")
    earlier, later = split_events(tables.rating_log(spark, tables_dir), first_later)
    if earlier.head(1):
        fitted = A.fit_als(R.explicit_training_rows(earlier), A.AlsSettings()).movies
    else:
        fitted = spark.createDataFrame([], "movie_id int, features array<float>")
    vectors = spark.read.parquet(snapshots.write_snapshot(fitted, join_path(out_dir, "movie_vectors")))
    refreshed = refresh_active_users(tables.recommendation_store(spark, tables_dir), earlier, later, vectors,
                                     tables.movie_titles(spark, tables_dir))
    return spark.read.parquet(snapshots.write_snapshot(refreshed, join_path(out_dir, "recommendations")))
