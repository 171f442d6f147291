"""Rating lines: parsing, quarantine, replays, training rows and the ratings table.

A rating line is ``userId::movieId::rating[::timestamp]``.  Only the first
three fields matter; anything after them is ignored, whatever it holds.  The
line is valid when it has three such fields and each is a well-formed 32-bit
int (see ``reelrank.functions.text``).  There is no range check: rating 99 or
a negative id is valid.

The log may repeat a row under the same ``seq`` (a replayed delivery).  Such
rows are copies, so an *event* is one valid line per distinct ``seq``.  A line
re-sent under a new ``seq`` is a new event.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import FIELD_SEPARATOR, int_token
from reelrank.session import cut_lineage

# Reasons given for a line that cannot be parsed.
ERROR_EMPTY = "empty line"
ERROR_FIELDS = "fewer than three fields"
ERROR_USER = "user id is not a 32-bit integer"
ERROR_MOVIE = "movie id is not a 32-bit integer"
ERROR_RATING = "rating is not a 32-bit integer"

# Centre subtracted from a rating to turn it into an implicit preference:
# 1..5 stars become -1.5..2.5, so 3 to 5 read as likes and 1 to 2 as dislikes.
IMPLICIT_CENTER = 2.5

# Events whose latest ratings are found in one task.
EVENTS_PER_TASK = 2_000_000


def _with_fields(log: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``log`` plus ``_fields``: the line split once, at most four pieces.

    The split sits in its own projection so that the three field checks read
    one array; the optimizer keeps an expensive expression that is used
    several times in its own projection instead of repeating it.  Capping the
    split at four pieces keeps a very long tail after the rating in one piece.
    """
    return log.select(*columns, F.split(F.col("value"), FIELD_SEPARATOR, 4).alias("_fields"))


def _typed_fields() -> tuple[Column, Column, Column, Column]:
    fields = F.col("_fields")
    user_id, movie_id, rating = (int_token(F.get(fields, i)) for i in range(3))
    valid = user_id.isNotNull() & movie_id.isNotNull() & rating.isNotNull()
    return user_id, movie_id, rating, valid


def parse_rating_lines(log: DataFrame) -> DataFrame:
    """Parse every row of ``log`` (seq, value, ...) and flag the bad ones.

    Adds ``user_id``, ``movie_id``, ``rating`` (ints, null when invalid),
    ``valid`` and ``error``.  Purely row-wise: no shuffle.
    """
    user_id, movie_id, rating, valid = _typed_fields()
    value = F.col("value")
    # Reasons are only worked out for invalid lines (CASE evaluates lazily).
    error = (F.when(valid, F.lit(None).cast("string"))
             .when(value == "", ERROR_EMPTY)
             .when(F.size("_fields") < 3, ERROR_FIELDS)
             .when(user_id.isNull(), ERROR_USER)
             .when(movie_id.isNull(), ERROR_MOVIE)
             .otherwise(ERROR_RATING))
    return _with_fields(log, log.columns).select(
        *log.columns,
        F.when(valid, user_id).alias("user_id"),
        F.when(valid, movie_id).alias("movie_id"),
        F.when(valid, rating).alias("rating"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        error.alias("error"))


def _keep_valid(log: DataFrame, on_invalid: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """(seq, user_id, movie_id, rating) and the log's columns ``keep`` of the valid lines, each line parsed once.

    The three fields are typed in a projection, then a generator keeps the
    valid rows: exploding a one-element array (empty for invalid lines).  A
    filter on validity would be pushed below the parse and repeat it for
    every kept row; the generator reads the typed columns as they are.  With
    ``on_invalid`` an invalid line evaluates that expression instead (used
    to fail the job).
    """
    user_id, movie_id, rating, _ = _typed_fields()
    typed = _with_fields(log, ["seq", "value", *keep]).select(
        "seq", "value", *keep, user_id.alias("user_id"), movie_id.alias("movie_id"), rating.alias("rating"))
    valid = (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
             & F.col("rating").isNotNull())
    event = F.array(F.struct("user_id", "movie_id", "rating"))
    kept = F.when(valid, event)
    if on_invalid is not None:
        kept = kept.otherwise(on_invalid)
    return (typed.select("seq", *keep, F.explode(kept).alias("_event"))
                 .select("seq", "_event.user_id", "_event.movie_id", "_event.rating", *keep))


def flagged_ratings(log: DataFrame) -> DataFrame:
    """One parsed row per distinct seq: seq, user_id, movie_id, rating, valid, error.

    The parse runs before the de-duplication so the shuffle on ``seq`` carries
    a few ints instead of the raw line.
    """
    parsed = parse_rating_lines(log).select(
        "seq", "user_id", "movie_id", "rating", "valid", "error")
    return parsed.dropDuplicates(["seq"])


def rating_events(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The events of ``log``: valid lines, one per distinct seq.

    Columns seq, user_id, movie_id, rating, and those named in ``keep``.
    """
    return _keep_valid(log, keep=keep).dropDuplicates(["seq"])


def valid_rating_rows(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid parsed rows *without* de-duplication by seq, with the columns named in ``keep``.

    Aggregations that are insensitive to exact copies (latest per pair,
    distinct sets, presence tests) use this to skip the shuffle on seq.
    """
    return _keep_valid(log, keep=keep)


def strict_ratings(log: DataFrame) -> DataFrame:
    """Parse in fail-fast mode: any invalid line fails the job with an error.

    Returns seq, user_id, movie_id, rating, one row per distinct seq.  The
    check is part of the plan, so a job that writes this result fails before
    its output commits and leaves nothing behind.
    """
    failure = F.raise_error(F.format_string(
        "malformed rating line at seq %d: %s", F.col("seq"), F.col("value")))
    return _keep_valid(log, on_invalid=failure).dropDuplicates(["seq"])


def parse_ratings(log: DataFrame, on_error: str = "fail") -> DataFrame:
    """Parse the rating log, one row per distinct seq.

    ``on_error="fail"`` (the job's default) fails on any malformed line and
    returns seq, user_id, movie_id, rating; ``on_error="flag"`` keeps every
    position and adds ``valid`` and ``error``.
    """
    if on_error == "fail":
        return strict_ratings(log)
    if on_error == "flag":
        return flagged_ratings(log)
    raise ValueError(f"on_error must be 'fail' or 'flag', not {on_error!r}")


def quarantined_lines(log: DataFrame) -> DataFrame:
    """Rows of ``log`` that are not valid, one per distinct seq, columns unchanged.

    As in ``_keep_valid``, a generator rather than a filter picks the rows, so
    each line is split once; only the few invalid rows reach the shuffle.
    """
    columns = log.columns
    parsed = parse_rating_lines(log)
    picked = F.when(~F.col("valid"), F.array(F.struct(*columns)))
    bad = parsed.select(F.explode(picked).alias("_bad")).select("_bad.*")
    return bad.dropDuplicates(["seq"])


def store_parsed(log: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``log`` once into a table at ``path``; return (valid rows, quarantined lines) read from it.

    Jobs that need both would otherwise scan and parse the whole log twice.
    Valid rows are seq, user_id, movie_id and rating, repeats included; of the
    raw line only malformed ones are stored.  Quarantined lines have the log's
    columns, one row per distinct seq.
    """
    line = F.when(~F.col("valid"), F.struct(*log.columns)).alias("line")
    parsed = parse_rating_lines(log).select("seq", "user_id", "movie_id", "rating", line, "valid")
    parsed.write.partitionBy("valid").parquet(path)
    stored = log.sparkSession.read.schema(parsed.schema).parquet(path)
    return (stored.where("valid").select("seq", "user_id", "movie_id", "rating"),
            stored.where("NOT valid").select("line.*").dropDuplicates(["seq"]))


# Repeated stream positions shipped to every task to pick their rows out of
# the log; past this many the whole log is aggregated by position instead.
MAX_BROADCAST_REPLAYS = 1_000_000


def _replay_summary(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("value").alias("v_min"), F.max("value").alias("v_max"),
        F.min("ingest_time").alias("t_min"), F.max("ingest_time").alias("t_max"),
        F.min("producer").alias("p_min"), F.max("producer").alias("p_max"),
        F.count("value").alias("v_n"), F.count("ingest_time").alias("t_n"),
        F.count("producer").alias("p_n"))

    def same(lo: str, hi: str, n: str) -> Column:
        # All null, or no nulls and min equal to max.
        return ((F.col(n) == 0)
                | ((F.col(n) == F.col("n_rows")) & (F.col(lo) == F.col(hi))))

    identical = same("v_min", "v_max", "v_n") & same("t_min", "t_max", "t_n") & same("p_min", "p_max", "p_n")
    return (agg.where(F.col("n_rows") > 1)
               .select("seq", "n_rows", identical.alias("identical"),
                       F.when(identical, F.col("v_min")).alias("value")))


def log_replays(log: DataFrame, max_broadcast: int = MAX_BROADCAST_REPLAYS) -> DataFrame:
    """Stream positions delivered more than once.

    One row per seq with more than one row: n_rows, identical (all copies
    agree in value, ingest_time and producer) and value when identical.

    Positions are counted first on the 8-byte key alone.  When the repeated
    ones are few enough to ship to every task, only their rows are picked
    out of the log and compared; otherwise every row is compared by a full
    aggregation on seq.  Either way the min/max pairs make the comparison
    exact.
    """
    repeated = (log.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).select("seq"))
    repeated = cut_lineage(repeated)
    if repeated.count() <= max_broadcast:
        rows = log.join(F.broadcast(repeated), "seq", "left_semi")
    else:
        rows = log
    return _replay_summary(rows)


def explicit_training_rows(events: DataFrame) -> DataFrame:
    """One training row per event, the rating as a double regression target."""
    return events.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"))


def implicit_training_rows(events: DataFrame, center: float = IMPLICIT_CENTER) -> DataFrame:
    """One training row per event, the rating shifted by ``center`` (no clamp)."""
    return events.select("user_id", "movie_id",
                         (F.col("rating").cast("double") - F.lit(center)).alias("rating"))


def latest_ratings(events: DataFrame, keep_seq: bool = False, n_rows: int | None = None) -> DataFrame:
    """The ratings table: one row per (user_id, movie_id), the rating of the highest seq.

    ``max_by`` aggregates partially on the map side, so a user with a huge
    share of events still sends at most one row per (partition, movie).
    Exact copies of an event agree, so the input need not be de-duplicated.

    A task that reads a large part of a log would hold most of its pairs.  With
    ``n_rows``, about the number of events, they are dealt out first, so that
    no task holds many more than ``EVENTS_PER_TASK``.
    """
    if n_rows is not None:
        usual = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        events = events.repartition(max(usual, math.ceil(n_rows / EVENTS_PER_TASK)), "user_id", "movie_id")
    cols = [F.max_by("rating", "seq").alias("rating")]
    if keep_seq:
        cols.append(F.max("seq").alias("seq"))
    return events.groupBy("user_id", "movie_id").agg(*cols)


def merge_ratings(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new events into a stored ratings table.

    ``current`` is (user_id, movie_id, rating), the stored table, which keeps
    no stream positions; ``updates`` are events (seq, user_id, movie_id,
    rating).  Stored rows rank below every update, and among updates the
    highest seq wins.  Applying the same updates again changes nothing.
    """
    stored = current.select("user_id", "movie_id", "rating",
                            F.lit(None).cast("bigint").alias("seq"))
    merged = stored.unionByName(updates.select("user_id", "movie_id", "rating", "seq"))
    # Nulls sort lowest, so any update beats the stored row of its pair.
    order = F.struct(F.col("seq").isNotNull().alias("is_update"), F.col("seq"))
    return merged.groupBy("user_id", "movie_id").agg(F.max_by("rating", order).alias("rating"))


def rated_sets(events: DataFrame) -> DataFrame:
    """Per user, the sorted distinct movie ids they have any event for.

    Pairs are de-duplicated by a shuffle on (user, movie) before the per-user
    collection, so a hot user's set is built from distinct pairs only; its
    size is bounded by the number of movies.
    """
    pairs = events.select("user_id", "movie_id").distinct()
    return pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("rated_ids"))


def dataset_counts(events: DataFrame, movies: DataFrame) -> DataFrame:
    """The four counts the build job logs, as one row.

    n_ratings counts events (distinct seq), n_users and n_rated_movies count
    distinct ids among them, n_movies counts catalog rows.
    """
    marked = events.select("seq", "user_id", "movie_id", F.lit(False).alias("is_catalog"))
    catalog = movies.select(F.lit(None).cast("bigint").alias("seq"),
                            F.lit(None).cast("int").alias("user_id"),
                            F.lit(None).cast("int").alias("movie_id"),
                            F.lit(True).alias("is_catalog"))
    # One aggregate over both inputs; count_distinct skips the catalog's nulls.
    return marked.unionByName(catalog).agg(
        F.count_distinct("seq").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_rated_movies"),
        F.count_if("is_catalog").alias("n_movies"))


def user_activity(events: DataFrame) -> DataFrame:
    """Per user with events: volume, spread and share of all events.

    n_events counts events (distinct seq), n_movies distinct movies,
    n_rerated movies with more than one event, first_seq / last_seq bound the
    user's stream positions, and share is the user's fraction of all events:
    the users a skew-aware plan must expect.  Aggregation is by (user, movie)
    first, so a dominant user is spread over its movies before the per-user
    step; the total is one scalar.
    """
    per_pair = events.groupBy("user_id", "movie_id").agg(
        F.count_distinct("seq").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_events"),
        F.count(F.lit(1)).alias("n_movies"),
        F.count_if(F.col("n") > 1).alias("n_rerated"),
        F.min("lo").alias("first_seq"),
        F.max("hi").alias("last_seq"))
    total = events.agg(F.count_distinct("seq")).first()[0]
    share = F.round(F.col("n_events") / F.lit(max(total, 1)), 6)
    return per_user.select(
        "user_id", F.col("n_events").cast("bigint").alias("n_events"), "n_movies", "n_rerated",
        "first_seq", "last_seq", share.alias("share"))


def producer_quality(log: DataFrame) -> DataFrame:
    """Per producer: how much it sent and how much of it was usable.

    n_rows counts rows as landed (copies included), n_positions distinct seq,
    n_valid and n_malformed split those positions by parse result, n_replayed
    counts positions delivered more than once, and first_seen / last_seen
    bound its arrival times.  The first aggregation is keyed by (producer,
    seq), which spreads even a dominant producer over all reducers; the
    second, keyed by producer alone, receives one small row per position.
    """
    parsed = parse_rating_lines(log).select("producer", "seq", "valid", "ingest_time")
    per_position = parsed.groupBy("producer", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("valid").cast("int")).alias("valid"),
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"))
    return per_position.groupBy("producer").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
        F.sum("valid").alias("n_valid"),
        F.count_if(F.col("valid") == 0).alias("n_malformed"),
        F.count_if(F.col("copies") > 1).alias("n_replayed"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
