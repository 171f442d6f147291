"""Drop lines that many documents repeat, with an index of line hashes in levelled runs.

The index is a set of sorted runs.  A run has one row per line key: its hash,
the number of documents that hold it and the largest doc_id among them.  Each
batch of documents adds one run at level 0; when a level has ``fanout`` runs,
they are merged into one run of the next level, so a key is rewritten only
about log(batches) times.  Batches come in descending order of doc_id.  A key
whose keeper and count are settled by earlier runs can't change any more, so a
new batch is first anti-joined with those keys and adds the others only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import slices
from reelrank.operators.components import stored
from reelrank.session import new_run_dir

MIN_CHARS = 20
MIN_DOCUMENTS = 3
N_BATCHES = 4
FANOUT = 2
# Two 16-character keys give two independent 64-bit hashes of a line.
HASH_KEYS = ("line key, part a", "line key, part b")


def _keys(doc: bytes) -> tuple[list[bytes], list[bytes]]:
    """(lines, key of each line): stripped and lower-cased, empty if under MIN_CHARS characters."""
    lines = doc.split(b"\n")
    keys = [line.strip().lower() for line in lines]
    return lines, [k if len(k) >= 4 * MIN_CHARS or len(k) >= MIN_CHARS and len(k.decode("utf-8", "replace")) >= MIN_CHARS
                   else b"" for k in keys]


def _hash(keys: list[bytes], part: int) -> np.ndarray:
    if not keys:
        return np.empty(0, np.int64)
    return pd.util.hash_array(np.array(keys, dtype=object), hash_key=HASH_KEYS[part], categorize=False).view(np.int64)


def line_hashes(docs: DataFrame) -> DataFrame:
    """doc_id, a, b: the hashes of every distinct line key of every document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in slices(batch.column("text")):
                own = [[k for k in set(_keys(doc)[1]) if k] for doc in texts]
                keys = [k for found in own for k in found]
                rows = first + np.repeat(np.arange(len(own)), [len(found) for found in own])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), pa.array(_hash(keys, 0)), pa.array(_hash(keys, 1))], ["doc_id", "a", "b"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
                .mapInArrow(read, "doc_id long, a long, b long"))


class LineRuns:
    """The levelled runs of one index, stored as Parquet under ``folder``."""

    def __init__(self, spark, folder: str, fanout: int = FANOUT, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.folder, self.fanout, self.min_documents = spark, folder, fanout, min_documents
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written:05d}-level-{level}"
        self.written += 1
        rows.sortWithinPartitions("a", "b").write.parquet(path)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            merging, self.levels[level] = self.levels[level], []
            self._write(self._merged(merging), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.parquet(*paths).groupBy("a", "b")
                    .agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper")))

    def runs(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch (doc_id, a, b) whose doc_ids are below those of all batches before."""
        own = lines.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        if self.runs():
            settled = self.spark.read.parquet(*self.runs()).where(F.col("n") >= self.min_documents)
            own = own.join(settled, ["a", "b"], "left_anti")
        self._write(own, 0)

    def repeated(self) -> DataFrame:
        """a, b and keeper of the lines found in at least ``min_documents`` documents."""
        return self._merged(self.runs()).where(F.col("n") >= self.min_documents).select("a", "b", "keeper")


def drop_repeated_lines(docs: DataFrame, *, n_batches: int = N_BATCHES, fanout: int = FANOUT,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus n_lines and n_dropped.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    Keys of at least 20 characters found in at least ``min_documents``
    documents stay only in the largest doc_id that holds them, with all their
    lines there.  A null or empty text counts as one empty line and comes out
    empty.  Rows that share a doc_id are one document.  Rows without a doc_id
    keep all lines and count for none.  Input columns named n_lines or
    n_dropped are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    folder = new_run_dir(spark, "line-runs")
    cuts = docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile(
        "id", [i / n_batches for i in range(1, n_batches)], 0.01)
    batch = sum([F.when(F.col("doc_id") < cut, 1).otherwise(0) for cut in cuts], F.lit(0))
    line_hashes(docs).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id long, a long, b long, batch int").parquet(f"{folder}/lines")

    index = LineRuns(spark, f"{folder}/index", fanout, min_documents)
    for number in range(len(cuts) + 1):
        index.add(lines.where(F.col("batch") == number).drop("batch"))
    # Stored, the repeated lines have a known size, and a line held by very many documents can be split in the join.
    repeated = stored(index.repeated(), f"{folder}/repeated")
    dropped = (lines.join(repeated, ["a", "b"]).where("doc_id < keeper")
                    .groupBy("doc_id").agg(F.collect_set("a").alias("_dropped"))
                    .withColumnRenamed("doc_id", "_doc_id"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drops, texts, counts, names = batch.column("_dropped"), [], [], batch.schema.names
            for first, part in slices(batch.column("text")):
                for doc, gone in zip(part, drops.slice(first, len(part)).to_pylist()):
                    lines, keys = _keys(doc)
                    kept = lines
                    if gone:
                        gone = set(gone)
                        kept = [line for line, key, a in zip(lines, keys, _hash(keys, 0).tolist())
                                if not key or a not in gone]
                    texts.append(b"\n".join(kept))
                    counts.append((len(lines), len(lines) - len(kept)))
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if name == "text" else column
                       for name, column in zip(names, batch.columns) if name != "_dropped"]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
                [*(name for name in names if name != "_dropped"), "n_lines", "n_dropped"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        "n_lines long, n_dropped long"])
    joined = docs.join(dropped, F.col("doc_id").cast("long") == F.col("_doc_id"), "left").drop("_doc_id")
    return joined.mapInArrow(rebuild, schema)
