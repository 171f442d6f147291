"""Physical plan shapes: what the optimizer should keep doing for these jobs."""

from __future__ import annotations

import re

import pytest

from reelrank.operators import activity
from reelrank.operators import ratings as R
from reelrank.plans import catalog
from reelrank.sources import tables
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
    catalog.validate_catalog, catalog.apply_catalog_line_prefixes,
    
    
])
def test_no_python_in_relational_jobs(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_rating_parse_reads_only_the_columns_it_needs(spark):
    log = tables.rating_log(spark, data_dir("sf0.001"))
    text = plan_text(R.valid_rating_rows(log))
    assert "ReadSchema: struct<seq:bigint,value:string>" in text or "struct<seq:bigint,value:string>" in text
    assert "ingest_time" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_each_line_is_split_once(spark):
    log = tables.rating_log(spark, data_dir("sf0.001"))
    text = plan_text(R.valid_rating_rows(log))
    assert text.count("split(value") == 1


@pytest.mark.parametrize("job", [catalog.apply_catalog_line_prefixes, catalog.validate_catalog,
                                 catalog.current_catalog, catalog.parse_movies])
def test_each_upload_body_is_split_once(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert text.count("split(body") == 1


@pytest.mark.parametrize("operator", [R.flagged_ratings, R.quarantined_lines, R.producer_quality,
                                      R.rating_events, R.strict_ratings,
                                      lambda log: R.latest_ratings(R.valid_rating_rows(log)),
                                      lambda log: R.user_activity(R.valid_rating_rows(log))])
def test_each_rating_line_is_split_once_in_jobs(spark, operator):
    log = tables.rating_log(spark, data_dir("sf0.001"))
    assert plan_text(operator(log)).count("split(value") == 1


def test_sessions_shuffle_events_once_by_day(spark):
    events = spark.createDataFrame([(1, 2, 3, "2025-01-01")], "user_id int, movie_id int, rating int, at string").selectExpr(
        "user_id", "movie_id", "rating", "CAST(at AS TIMESTAMP) AS ingest_time")
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text(activity.rating_sessions(events)))
    assert not any("part" in key and "movie_id" in key for key in keys)
