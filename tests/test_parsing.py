"""Rating and catalog line parsing: the edge cases of the line formats."""

from __future__ import annotations

import pytest
from reelrank.operators import ratings as R
from tests.tables import at, log_rows

RATING_CASES = [
    ("1::2::5", (1, 2, 5)),
    ("1::2::5::978300760", (1, 2, 5)),
    ("1::2::5::junk", (1, 2, 5)),
    ("1::2::5::", (1, 2, 5)),
    ("1::2::5:::x", (1, 2, 5)),
    ("-1::+2::99", (-1, 2, 99)),
    ("000042::7::0", (42, 7, 0)),
    ("2147483647::-2147483648::1", (2147483647, -2147483648, 1)),
    ("1::2::3.5", None),
    ("1::2", None),
    ("1::2::", None),
    ("", None),
    ("1:: 2::5", None),
    (" 1::2::5", None),
    ("1::2::5 ", None),
    ("1::2::5\n", None),
    ("1;2;5", None),
    ("x::2::5", None),
    ("1::2::five", None),
    ("2147483648::2::5", None),
    ("1::::5", None),
    ("1::2:5", None),
    ("++1::2::5", None),
]


def test_rating_lines(spark):
    lines = [line for line, _ in RATING_CASES]
    log = spark.createDataFrame(log_rows(lines), "seq bigint, value string, ingest_time timestamp, producer string")
    parsed = {r["seq"]: r for r in R.parse_rating_lines(log).collect()}
    for seq, (line, expected) in enumerate(RATING_CASES):
        row = parsed[seq]
        if expected is None:
            assert not row["valid"], line
            assert row["user_id"] is None and row["movie_id"] is None and row["rating"] is None
            assert row["error"], line
        else:
            assert row["valid"], line
            assert (row["user_id"], row["movie_id"], row["rating"]) == expected, line
            assert row["error"] is None
    events = {r["seq"] for r in R.valid_rating_rows(log).collect()}
    assert events == {i for i, (_, e) in enumerate(RATING_CASES) if e is not None}


def test_latest_ratings_of_a_long_log_are_found_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "EVENTS_PER_TASK", 10)
    events = spark.createDataFrame([(seq, seq % 7, seq % 11, seq % 5) for seq in range(300)],
                                   "seq long, user_id int, movie_id int, rating int")
    dealt = R.latest_ratings(events, n_rows=300)
    assert dealt.rdd.getNumPartitions() == 30
    assert sorted(dealt.collect()) == sorted(R.latest_ratings(events).collect())


def test_repeated_seq_counts_once(spark):
    rows = log_rows(["1::2::5", "1::3::4"]) * 3 + [(9, "bad", at(9), "test")] * 2
    log = spark.createDataFrame(rows, "seq bigint, value string, ingest_time timestamp, producer string")
    assert R.flagged_ratings(log).count() == 3
    assert R.rating_events(log).count() == 2
    assert R.quarantined_lines(log).count() == 1
    replays = {r["seq"]: r for r in R.log_replays(log).collect()}
    assert replays[0]["n_rows"] == 3 and replays[0]["identical"] and replays[0]["value"] == "1::2::5"
    assert replays[9]["n_rows"] == 2


@pytest.mark.parametrize("max_broadcast", [R.MAX_BROADCAST_REPLAYS, 0])
def test_replays_that_disagree_are_flagged(spark, max_broadcast):
    rows = [(1, "1::2::5", at(1), "a"), (1, "1::2::4", at(1), "a"), (2, "1::2::5", at(2), "a"),
            (3, "x", at(3), "a"), (3, "x", at(3), "b"), (4, "y", at(4), "a"), (4, "y", at(4), "a")]
    log = spark.createDataFrame(rows, "seq bigint, value string, ingest_time timestamp, producer string")
    got = {r["seq"]: (r["n_rows"], r["identical"], r["value"])
           for r in R.log_replays(log, max_broadcast=max_broadcast).collect()}
    assert got == {1: (2, False, None), 3: (2, False, None), 4: (2, True, "y")}


def test_strict_parse_fails_on_a_bad_line(spark):
    good = spark.createDataFrame(log_rows(["1::2::5", "3::4::1::x"]),
                                 "seq bigint, value string, ingest_time timestamp, producer string")
    assert sorted(tuple(r) for r in R.strict_ratings(good).collect()) == [(0, 1, 2, 5), (1, 3, 4, 1)]
    bad = spark.createDataFrame(log_rows(["1::2::5", "1::2::3.5"]),
                                "seq bigint, value string, ingest_time timestamp, producer string")
    with pytest.raises(Exception, match="malformed rating line at seq 1"):
        R.strict_ratings(bad).collect()
    with pytest.raises(Exception, match="malformed rating line at seq 1"):
        R.parse_ratings(bad).collect()
    flagged = sorted((r["seq"], r["valid"]) for r in R.parse_ratings(bad, on_error="flag").collect())
    assert flagged == [(0, True), (1, False)]
    with pytest.raises(ValueError):
        R.parse_ratings(bad, on_error="skip")


CATALOG_CASES = [
    ("1::Alpha (1999)::Drama", (1, "Alpha (1999)")),
    ("3:: Gamma", (3, " Gamma")),
    ("4::A::B", (4, "A")),
    ("5:::x", (5, ":x")),
    ("-7::Neg", (-7, "Neg")),
    ("+8::Plus", (8, "Plus")),
    ("10::Télé 日本", (10, "Télé 日本")),
    ("::T", None),
    ("6::::Drama", None),
    ("7", None),
    ("7::", None),
    ("::", None),
    ("x7::T", None),
    ("8 ::T", None),
    ("7.0::T", None),
    ("2147483648::T", None),
]


def _uploads(spark, bodies):
    rows = [(i, at(i), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "upload_id bigint, received_at timestamp, body string")
