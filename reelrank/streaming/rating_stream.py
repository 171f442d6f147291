"""Streaming jobs on the rating stream: ingest, parse with quarantine, upsert.

The source is a folder of Parquet files with the rating log's columns (seq,
value, ingest_time, producer), read by Structured Streaming in file order.
Progress lives in a checkpoint folder, so a stopped job resumes where it
left off; output batches are written idempotently (see ``batches``).  No
watermark or event-time cut is applied: a line whose embedded timestamp is
far older than its arrival is handled like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators import ratings as R
from reelrank.session import join_path, new_run_dir
from reelrank.sources import snapshots
from reelrank.sources.tables import RATING_LOG_COLUMNS, stream_source, table_path
from reelrank.streaming import batches as B

LOG_SCHEMA = ", ".join(f"{c} {t}" for c, t in RATING_LOG_COLUMNS.items())
EVENT_SCHEMA = "seq bigint, user_id int, movie_id int, rating int"
QUARANTINE_SCHEMA = f"{LOG_SCHEMA}, error string"
RATINGS_SCHEMA = "user_id int, movie_id int, rating int, seq bigint"
# Micro-batches between two rewrites of the ratings table.
FOLD_EVERY = 20


def read_rating_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating stream as a streaming DataFrame of the log's columns."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, options = stream_source(spark, source)
    return reader.options(**options).parquet(folder)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- ingest

def start_ingest(spark: SparkSession, source: str, log_dir: str, checkpoint: str, *,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append every raw line of the stream to the log at ``log_dir``.

    Nothing is validated or trimmed; a row repeating an earlier seq is logged
    once, a line re-sent under a new seq is logged under both.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seq"])
        rows = B.drop_seen(rows, [B.read_batches(spark, log_dir, LOG_SCHEMA, before=batch_id)], "seq")
        B.write_batch(rows, log_dir, batch_id)

    stream = read_rating_stream(spark, source, max_files_per_trigger)
    return _start(stream, append, checkpoint, available_now)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return B.read_batches(spark, log_dir, LOG_SCHEMA).select(list(RATING_LOG_COLUMNS))


def ingest_rating_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the rating log as a stream into a durable log folder and return the log."""
    out_dir = out_dir or new_run_dir(spark, "ingest_rating_stream")
    log_dir = join_path(out_dir, "rating_log")
    query = start_ingest(spark, table_path(tables_dir, "rating_log"), log_dir,
                         join_path(out_dir, "_checkpoint"))
    B.run_until_done(query)
    return read_log(spark, log_dir)


# ---------------------------------------------------------------- parse

def start_parse(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Parse the stream into ``out_dir/events`` and ``out_dir/quarantine``.

    Valid lines become events (seq, user_id, movie_id, rating); malformed
    lines go, untouched and with the reason, to the quarantine.  A malformed
    line never stops the stream.
    """
    events_dir = join_path(out_dir, "events")
    quarantine_dir = join_path(out_dir, "quarantine")

    def parse(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_rating_lines(batch.dropDuplicates(["seq"]))
        seen = [B.read_batches(spark, events_dir, EVENT_SCHEMA, before=batch_id),
                B.read_batches(spark, quarantine_dir, QUARANTINE_SCHEMA, before=batch_id)]
        parsed = B.drop_seen(parsed, seen, "seq").persist()
        try:
            B.write_batch(parsed.where("valid").select("seq", "user_id", "movie_id", "rating"),
                          events_dir, batch_id)
            B.write_batch(parsed.where(~F.col("valid")).select(*RATING_LOG_COLUMNS, "error"),
                          quarantine_dir, batch_id)
        finally:
            parsed.unpersist()

    stream = read_rating_stream(spark, source, max_files_per_trigger)
    return _start(stream, parse, checkpoint, available_now)


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events and quarantined lines together, in the flagged-parse columns."""
    events = B.read_batches(spark, join_path(out_dir, "events"), EVENT_SCHEMA)
    bad = B.read_batches(spark, join_path(out_dir, "quarantine"), QUARANTINE_SCHEMA)
    good = events.select("seq", "user_id", "movie_id", "rating",
                         F.lit(True).alias("valid"), F.lit(None).cast("string").alias("error"))
    none = F.lit(None).cast("int")
    flagged = bad.select("seq", none.alias("user_id"), none.alias("movie_id"),
                         none.alias("rating"), F.lit(False).alias("valid"), "error")
    return good.unionByName(flagged)


def parse_ratings_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the rating log as a stream; return events and quarantined lines, flagged."""
    out_dir = out_dir or new_run_dir(spark, "parse_ratings_stream")
    query = start_parse(spark, table_path(tables_dir, "rating_log"), out_dir,
                        join_path(out_dir, "_checkpoint"))
    B.run_until_done(query)
    return read_parsed(spark, out_dir)


# ---------------------------------------------------------------- upsert

def start_upsert(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                 max_files_per_trigger: int | None = None, fold_every: int = FOLD_EVERY,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the ratings table under ``out_dir`` current: latest rating per pair by seq.

    Each micro-batch writes the latest rating of its own pairs to
    ``out_dir/rating_changes`` and its malformed lines to
    ``out_dir/quarantine``.  Every ``fold_every`` batches the changes are
    folded into a new snapshot of ``out_dir/ratings``.  A pair's rating only
    moves to that of a higher seq, so replayed lines change nothing.
    """
    changes_dir, quarantine_dir = join_path(out_dir, "rating_changes"), join_path(out_dir, "quarantine")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        bad = R.quarantined_lines(batch)
        bad = B.drop_seen(bad, [B.read_batches(spark, quarantine_dir, LOG_SCHEMA, before=batch_id)], "seq")
        B.write_batch(bad, quarantine_dir, batch_id)
        B.write_batch(R.latest_ratings(R.valid_rating_rows(batch), keep_seq=True), changes_dir, batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_ratings(spark, out_dir)

    stream = read_rating_stream(spark, source, max_files_per_trigger)
    return _start(stream, upsert, checkpoint, available_now)


def _current_with_seq(spark: SparkSession, out_dir: str, version: int | None) -> DataFrame:
    """Latest (rating, seq) per pair: snapshot ``version`` plus the changes after it."""
    changes_dir = join_path(out_dir, "rating_changes")
    if version is None:
        return R.latest_ratings(B.read_batches(spark, changes_dir, RATINGS_SCHEMA), keep_seq=True)
    base = spark.read.schema(RATINGS_SCHEMA).parquet(
        snapshots.snapshot_path(join_path(out_dir, "ratings"), version))
    newer = B.read_batches(spark, changes_dir, RATINGS_SCHEMA, after=version)
    return R.latest_ratings(base.unionByName(newer), keep_seq=True)


def read_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current ratings table (user_id, movie_id, rating)."""
    version = snapshots.latest_version(spark, join_path(out_dir, "ratings"))
    return _current_with_seq(spark, out_dir, version).select("user_id", "movie_id", "rating")


def fold_ratings(spark: SparkSession, out_dir: str) -> None:
    """Fold all committed change batches into a new snapshot of the ratings table.

    The snapshot is numbered by the newest batch it includes, so readers add
    only later ones.  Batches commit in order: one that is still being
    written, or will be retried, has a higher number.
    """
    committed = B.committed_batches(spark, join_path(out_dir, "rating_changes"))
    root = join_path(out_dir, "ratings")
    version = snapshots.latest_version(spark, root)
    if committed and committed[-1] != version:
        snapshots.write_snapshot(_current_with_seq(spark, out_dir, version), root, version=committed[-1])


def ratings_streaming_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the rating log into the ratings table as a stream; return the table."""
    out_dir = out_dir or new_run_dir(spark, "ratings_streaming_upsert")
    B.run_until_done(start_upsert(spark, table_path(tables_dir, "rating_log"), out_dir,
                                  join_path(out_dir, "_checkpoint")))
    fold_ratings(spark, out_dir)
    return read_ratings(spark, out_dir)
