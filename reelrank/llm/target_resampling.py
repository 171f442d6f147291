"""Draw the documents that look most like a target distribution.

Two multinomials over hashed word n-grams are counted, one over the corpus and
one over the texts whose distribution is wanted.  A document's weight is the
sum of the log-ratios of its n-grams.  Adding Gumbel noise to the weights and
taking the highest scores draws documents without replacement, with chances in
proportion to the exponential of their weights.

Texts are handled many at a time.  They are joined with a separator that no
word can hold, one pass of a regular expression finds all words, and their
positions tell which document each belongs to.  n-grams that reach into the
next document are left out before counting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import ALPHANUMERIC_WORDS, slices
from reelrank.operators.components import stored
from reelrank.session import new_run_dir

N_BUCKETS = 10_000
MIN_WORDS = 20
SEED = 2024
SEPARATOR = b"\0"
ADDED = ["n_features", "weight", "score", "rank"]


def ngram_buckets(docs: list[bytes], max_words: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, bucket) of every run of 1 to ``max_words`` words, and the number of words of each document."""
    starts, words = [], []
    for found in ALPHANUMERIC_WORDS.finditer(SEPARATOR.join(docs).lower()):
        starts.append(found.start())
        words.append(found[0])
    lengths = np.array([len(doc) + len(SEPARATOR) for doc in docs], np.int64)
    doc = np.searchsorted(np.cumsum(lengths), np.array(starts, np.int64), side="right")
    hashes = list(map(crc32, words))
    owners, buckets = [doc], [np.array(hashes, np.int64) % n_buckets]
    for more in range(1, max_words):
        # A run's checksum goes on from that of the run without its last word.
        hashes = [crc32(word, crc32(b" ", before)) for word, before in zip(words[more:], hashes)]
        inside = doc[more:] == doc[:len(hashes)]
        owners.append(doc[more:][inside])
        buckets.append(np.array(hashes, np.int64)[inside] % n_buckets)
    return np.concatenate(owners), np.concatenate(buckets), np.bincount(doc, minlength=len(docs))


def bucket_counts(texts: DataFrame, max_words: int = 1, n_buckets: int = N_BUCKETS) -> list[int]:
    """How many n-grams of column ``text`` fall into each bucket; tasks add up their own rows first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, docs in slices(batch.column("text")):
                total += np.bincount(ngram_buckets(docs, max_words, n_buckets)[1], minlength=n_buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = [0] * n_buckets
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the log-ratio of target to corpus for each bucket, rounded down; one is added to each count."""
    n, of_corpus, of_target = len(corpus), float(sum(corpus)), float(sum(target))
    return np.array([math.floor(1000 * math.log((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n))))
                     for s, t in zip(corpus, target)], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel draw that depends on the id and the seed only, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(share)))


def with_rank(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with their ``rank`` by score, ties to the smaller doc_id, without bringing them to one task.

    Every task holds a range of scores.  A row's rank is its place in its
    task, after all rows of the tasks before.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered = stored(ordered, folder)  # ranges are drawn from a sample, so they must not be drawn twice
    task = F.shiftright("_at", 33)
    before, total = [], 0
    for row in ordered.groupBy(task.alias("task")).count().orderBy("task").collect():
        before.append((row.task, total))
        total += row["count"]
    offsets = rows.sparkSession.createDataFrame(before, "_task long, _before long")
    return (ordered.join(F.broadcast(offsets), task == F.col("_task"))
                   .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
                   .drop("_at", "_task", "_before"))


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 10, max_words: int = 1, min_words: int = MIN_WORDS,
             n_buckets: int = N_BUCKETS, seed: int = SEED) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text and more) and draw ``percent`` % of the long enough ones.

    ``target`` has the wanted texts in its column ``text``.  The result has all
    rows and columns but the text, and n_features (n-grams of the text),
    weight, score (weight plus noise) and rank, from 1 for the highest score;
    rows that aren't drawn have no rank.

    Documents of fewer than ``min_words`` words are never drawn.  A null or
    empty text has no features and weight 0; long texts are read whole.  Rows
    without a doc_id have no score and aren't drawn.  Rows that share a doc_id
    are drawn one by one with the same noise.  Input columns named like the
    added ones are replaced.
    """
    folder = new_run_dir(docs.sparkSession, "target-resampling")
    docs = docs.drop(*ADDED)
    kept = [f for f in docs.schema if f.name != "text"]
    gains = bucket_gains(bucket_counts(docs, max_words, n_buckets), bucket_counts(target, max_words, n_buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                doc, buckets, n_words = ngram_buckets(texts, max_words, n_buckets)
                weights = np.zeros(len(texts), np.int64)
                np.add.at(weights, doc, gains[buckets])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).slice(first, len(texts)) for f in kept),
                     pa.array(np.bincount(doc, minlength=len(texts))), pa.array(weights), pa.array(n_words)],
                    [*(f.name for f in kept), "n_features", "weight", "_n_words"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_features long, weight long, _n_words long"])
    scored = docs.select(*(f.name for f in kept), "text").mapInArrow(weigh, schema)
    scored = stored(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), f"{folder}/scored")
    may_be_drawn = F.coalesce((F.col("_n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    n_drawn = percent * scored.where(may_be_drawn).count() // 100
    drawn = with_rank(scored.where(may_be_drawn), f"{folder}/ordered").withColumn(
        "rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    others = scored.where(~may_be_drawn).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select(*(f.name for f in kept), *ADDED)
