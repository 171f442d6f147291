"""Monthly audience summaries, live answers and weekly charts over several runs."""

from __future__ import annotations

import datetime as dt
import os

from reelrank.operators import audience, overlap
from reelrank.operators import ratings as R
from reelrank.plans import activity
from reelrank.sources import tables
from reelrank.sources.text_files import read_landed_uploads
from tests.conftest import data_dir
from tests.tables import at


def test_audience_estimates_are_near_the_exact_counts(spark):
    folder = data_dir("sf0.1")
    events = R.rating_events(tables.rating_log(spark, folder), keep=("ingest_time",)).selectExpr(
        "user_id", "movie_id", "CAST(date_trunc('month', ingest_time) AS DATE) AS month").toPandas()
    rows = activity.audience_by_period(spark, folder).collect()
    months = sorted(events["month"].unique())
    assert len(rows) == len(months) * (len(months) + 1) // 2
    for r in rows[::7]:
        inside = events[(events["month"] >= r.first_month) & (events["month"] <= r.last_month)]
        assert r.n_events == len(inside)
        assert abs(r.n_users / inside["user_id"].nunique() - 1) < 0.05 and abs(r.n_movies / inside["movie_id"].nunique() - 1) < 0.05


def test_a_new_month_leaves_stored_summaries_alone(spark, tmp_path):
    def events(*days):
        return spark.createDataFrame([(i, i, d) for i, d in enumerate(days)], "user_id int, movie_id int, ingest_time timestamp")

    january, february = dt.datetime(2025, 1, 31, 23, 59), dt.datetime(2025, 2, 1)
    audience.store_months(events(january), str(tmp_path))
    (first,) = os.listdir(tmp_path)
    written = {name: os.stat(tmp_path / first / name).st_mtime_ns for name in os.listdir(tmp_path / first)}
    audience.store_months(events(january, january, february), str(tmp_path))
    assert written == {name: os.stat(tmp_path / first / name).st_mtime_ns for name in os.listdir(tmp_path / first)}
    spans = sorted(tuple(r)[2:] for r in audience.spans(audience.read_months(spark, str(tmp_path))).collect())
    assert spans == [(1, 1, 1), (1, 1, 1), (2, 2, 2)]
    assert audience.read_months(spark, str(tmp_path / "none")).count() == 0


def _land(df, order, folder, parts):
    """Write ``df`` as ``parts`` files, cut along ``order``."""
    rows = df.orderBy(*order).collect()
    step = -(-len(rows) // parts)
    for i in range(parts):
        df.sparkSession.createDataFrame(rows[i * step:(i + 1) * step], df.schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_landed_uploads_keep_texts_as_they_are(spark, tmp_path):
    bodies = {1: "", 2: "7::Été\r\n\r8::B \n", 30: "\n", 4: "no line end"}  # made up for the test
    for upload_id, body in bodies.items():
        folder = tmp_path / f"received_at={1_700_000_000_123 + upload_id}"
        folder.mkdir()
        (folder / f"{upload_id}.txt").write_bytes(body.encode())
    (tmp_path / "notes.md").write_text("not an upload")
    rows = read_landed_uploads(spark, str(tmp_path)).collect()
    assert {r.upload_id: r.body for r in rows} == bodies
    assert {round(r.received_at.timestamp() * 1000) - 1_700_000_000_123 for r in rows} == set(bodies)


def test_users_with_many_likes_are_counted_in_parts(spark):
    likes = {(u, m) for u in range(9) for m in range(-20, 60, u + 1)}
    rows = overlap.shared_users(spark.createDataFrame(sorted(likes), "user_id int, movie_id int"), part_size=7).collect()
    fans = {m: {u for u, own in likes if own == m} for _, m in likes}
    assert {(r.a, r.b): r.n_both for r in rows} == {(a, b): len(fans[a] & fans[b]) for a in fans for b in fans if a < b and fans[a] & fans[b]}


def test_also_liked_movies_are_ranked_across_blocks(spark):
    likes = {(u, m) for u in range(1, 9) for m in range(-20, 60, u)}
    fans = {m: {u for u, own in likes if own == m} for _, m in likes}
    rows = overlap.also_liked(spark.createDataFrame(sorted(likes), "user_id int, movie_id int"), k=3, part_size=9).collect()
    expected = set()
    for a in fans:
        others = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if a != b and fans[a] & fans[b])
        expected |= {(a, b, len(fans[a] & fans[b]), -share, rank) for rank, (share, b) in enumerate(others[:3], 1)}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
