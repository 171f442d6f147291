"""End-to-end behaviour on small tables built by the tests.

The base scenario: four catalogued movies (0-3) and four ratings from two
users (0::0::3, 0::1::4, 1::1::4, 1::2::4).  Movie 3 has no rating.
"""

from __future__ import annotations

import json
import os

import pytest
from reelrank.plans import catalog
from tests.tables import at, log_rows, write_tables

BASE_RATINGS = ["0::0::3", "0::1::4", "1::1::4", "1::2::4"]
BASE_MOVIES = [(i, f"Movie{i}") for i in range(4)]


def _folder(spark, tmp_path, lines=BASE_RATINGS, movies=BASE_MOVIES, **more):
    return write_tables(spark, str(tmp_path / "tables"), rating_log=log_rows(lines),
                        movie_titles=movies, **more)


def _recs(df):
    return sorted((r["user_id"], r["movie_id"], r["rating"], round(r["score"], 3), r["rank"])
                  for r in df.collect())


def _catalog_folder(spark, tmp_path, bodies):
    uploads = [(i, at(i), body) for i, body in enumerate(bodies)]
    return _folder(spark, tmp_path, catalog_uploads=uploads)


def test_later_upload_retitles(spark, tmp_path):
    folder = _catalog_folder(spark, tmp_path, ["1::A", "1::B"])
    titles = dict(tuple(r) for r in catalog.upload_catalog(spark, folder, str(tmp_path / "c")).collect())
    assert titles[1] == "B" and titles[0] == "Movie0"


def test_rejected_upload_changes_nothing_but_leaves_a_line_prefix(spark, tmp_path):
    folder = _catalog_folder(spark, tmp_path, ["8::Ok\n::Bad\n9::Late"])
    (status,) = catalog.validate_catalog(spark, folder).collect()
    assert (status["status"], status["n_lines"], status["n_bad"], status["first_bad_seq"]) == ("malformed", 3, 1, 2)
    whole = dict(tuple(r) for r in catalog.upload_catalog(spark, folder, str(tmp_path / "c")).collect())
    assert whole == dict(BASE_MOVIES)
    prefix = dict(tuple(r) for r in catalog.apply_catalog_line_prefixes(spark, folder).collect())
    assert prefix == {**dict(BASE_MOVIES), 8: "Ok"}


def test_uploads_apply_in_arrival_order_not_id_order(spark, tmp_path):
    uploads = [(1, at(5), "2::Late"), (2, at(1), "2::Early"), (3, at(5), "2::Tie")]
    folder = _folder(spark, tmp_path, catalog_uploads=uploads)
    titles = dict(tuple(r) for r in catalog.upload_catalog(spark, folder, str(tmp_path / "c")).collect())
    assert titles[2] == "Tie"


def test_merging_new_events_into_a_stored_ratings_table(spark):
    from reelrank.operators import ratings as R

    stored = spark.createDataFrame([(1, 1, 3), (1, 2, 4), (2, 1, 5)], "user_id int, movie_id int, rating int")
    updates = spark.createDataFrame([(10, 1, 1, 1), (12, 1, 1, 2), (11, 1, 1, 5), (13, 3, 3, 0)],
                                    "seq bigint, user_id int, movie_id int, rating int")
    merged = R.merge_ratings(stored, updates)
    expected = [(1, 1, 2), (1, 2, 4), (2, 1, 5), (3, 3, 0)]
    assert sorted(tuple(r) for r in merged.collect()) == expected
    again = R.merge_ratings(merged, updates)
    assert sorted(tuple(r) for r in again.collect()) == expected
