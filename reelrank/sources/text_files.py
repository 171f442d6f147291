"""Raw text inputs: rating lines and catalog uploads as the loaders send them.

Ratings arrive as text files of ``userId::movieId::rating[::timestamp]``
lines; a catalog upload is one whole text file of ``movieId::title[::genres]``
lines.  Text has no line numbers, so the rating ingest gives each line a
stream position (``seq``) from the micro-batch id and the line's place in its
file.  Files enter micro-batches in arrival (modification time) order; within
a batch, positions follow file path, then line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.streaming import batches as B

# Lines of one micro-batch are numbered below batch_id * 2**40, so a batch may
# hold up to 2**40 lines and positions keep increasing from batch to batch.
BATCH_SHIFT = 40
# File splits of one batch whose offsets are shipped to every task; past this
# many the offsets are joined by a shuffle instead.
MAX_BROADCAST_SPLITS = 100_000


def read_catalog_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Catalog uploads from text files: one file is one upload.

    upload_id is a hash of the file path and received_at the file's
    modification time; the body is the file decoded as UTF-8, with invalid
    bytes replaced by U+FFFD.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("upload_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"))


def read_landed_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Catalog uploads from text files ``<path>/received_at=<milliseconds>/<upload_id>.txt``.

    One row per file: upload_id, received_at (milliseconds since 1970-01-01
    UTC) and body, the whole text as it is.  The file's name says when it
    arrived, since copying a file changes its modification time.  Spark reads
    no empty files, so these are found by name and get an empty body.  Files
    with other names are left out.
    """
    file = r"received_at=([0-9]+)/([0-9]+)\.txt$"

    def named(name: Column) -> list[Column]:
        return [F.regexp_extract(name, file, 2).try_cast("bigint").alias("upload_id"),
                F.timestamp_millis(F.regexp_extract(name, file, 1).try_cast("bigint")).alias("received_at")]

    texts = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    names = spark.createDataFrame([(name,) for name in texts.inputFiles()], "name string")
    bodies = texts.select(*named(F.col("_metadata.file_path")), F.col("value").alias("body"))
    files = names.select(*named(F.col("name"))).where("upload_id IS NOT NULL AND received_at IS NOT NULL")
    return files.join(bodies, ["upload_id", "received_at"], "left").select("upload_id", "received_at", F.coalesce("body", F.lit("")).alias("body"))


def read_rating_text_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                            line_separator: str | None = None) -> DataFrame:
    """Rating lines from text files landing in ``source``, with their file split.

    Lines end at LF, CRLF or CR, or only at ``line_separator`` if it is given.
    """
    reader = spark.readStream.format("text")
    if line_separator:
        reader = reader.option("lineSep", line_separator)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source)
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("ingest_time"))


def number_lines(batch: DataFrame, batch_id: int, producer: str) -> DataFrame:
    """Give every line of one micro-batch its stream position.

    Lines of one file split get consecutive row ids right after the scan;
    the splits, ordered by file path and start offset, give each split its
    first position.  Only the small table of splits (one row per split) is
    ordered as a whole.  Columns: seq, value, ingest_time, producer.
    """
    marked = batch.withColumn("row_id", F.monotonically_increasing_id())
    splits = marked.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n_lines"))
    before = Window.orderBy("file_path", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "block_start", "first_row",
        F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("offset"))
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = marked.join(offsets, ["file_path", "block_start"])
    seq = (F.lit(batch_id).cast("bigint") * F.lit(1 << BATCH_SHIFT)
           + F.col("offset") + (F.col("row_id") - F.col("first_row")))
    return numbered.select(seq.alias("seq"), "value", "ingest_time",
                           F.lit(producer).alias("producer"))


def start_text_ingest(spark: SparkSession, source: str, log_dir: str, checkpoint: str, *,
                      producer: str = "text-files", max_files_per_trigger: int | None = None,
                      available_now: bool = True, line_separator: str | None = None,
                      keep_empty: bool = True) -> StreamingQuery:
    """Append the lines of text files landing in ``source`` to the rating log.

    Lines are kept as read (line terminators removed), empty ones only with
    ``keep_empty``; nothing is parsed or validated.  A retried batch reads the same files
    with the same splits, so it gets the same positions and overwrites its
    own output.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            B.write_batch(number_lines(kept, batch_id, producer), log_dir, batch_id)
        finally:
            kept.unpersist()

    stream = read_rating_text_stream(spark, source, max_files_per_trigger, line_separator)
    if not keep_empty:
        stream = stream.where("value != ''")
    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
