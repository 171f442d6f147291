"""Repeat documents so that every source gets its target share of the text.

A source's repetition rate is its target share divided by its share of the
corpus.  How often a document occurs is a Poisson draw with that mean: a hash
of the document and a seed gives a number between 0 and 1, and inverting the
distribution there gives the count.  The draw depends on nothing else, so a
re-run task repeats it, and adding documents changes no other document's draw.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

# Without target weights, a source's weight is its text length to this power:
# large sources are toned down, small ones repeated.
TEMPER = 0.7
# Characters of text that one task of the final shuffle gets at most, on average.
TASK_LENGTH = 128 << 20


def poisson_inverse(u: np.ndarray, rate: float) -> np.ndarray:
    """Smallest count whose cumulative Poisson probability is at least ``u``."""
    if not rate > 0:
        return np.zeros(len(u), np.int64)
    spread = 12 * math.sqrt(rate) + 40  # beyond it lies less than a 64-bit float resolves
    low, high = max(0, math.floor(rate - spread)), math.ceil(rate + spread)
    counts = np.arange(low, high + 1)
    steps = np.log(rate) - np.log(np.maximum(counts[1:], 1))
    log_p = np.concatenate([[0.0], np.cumsum(steps)]) + low * math.log(rate) - rate - math.lgamma(low + 1)
    return low + np.minimum(np.searchsorted(np.cumsum(np.exp(log_p)), u), len(counts) - 1)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0) -> DataFrame:
    """Mean repetition rate of every source, and its text length (columns source, rate and length).

    ``weights`` has one row per source with its target weight; sources missing
    there, or with a null or negative weight, get weight 0.  ``size`` is the
    length of the mix relative to the corpus.
    """
    lengths = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("length"))
    lengths = cut_lineage(lengths)
    if weights is None:
        weighed = lengths.withColumn("weight", F.pow("length", F.lit(TEMPER)))
    else:
        target = weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").alias("weight"))
        weighed = (lengths.join(target, F.col("source").eqNullSafe(F.col("_source")), "left")
                          .select("source", "length", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")))
    total = weighed.agg(F.sum("length").alias("length"), F.sum(F.when(F.col("length") > 0, F.col("weight"))).alias("weight")).first()
    share = F.col("weight") / F.lit(float(total.weight or 1.0))
    rate = F.lit(size) * share * F.lit(float(total.length or 0)) / F.col("length")
    return weighed.select("source", F.when(F.col("length") > 0, rate).otherwise(F.lit(0.0)).cast("double").alias("rate"), "length")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, *, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Every document as often as drawn, in a random order over the whole output.

    Added columns (they replace input columns of the same name): ``rate``, the
    source's mean repetition rate, and ``copy``, counting a document's copies
    from 0.  A null source is a source of its own.  A source without any text
    has rate 0.  Rows that are equal in doc_id and text get equal counts.
    """
    @F.pandas_udf("long")
    def count(u: pd.Series, rate: pd.Series) -> pd.Series:
        counts = np.zeros(len(u), np.int64)
        for value in rate.unique():
            rows = (rate == value).to_numpy()
            counts[rows] = poisson_inverse(u.to_numpy()[rows], value)
        return pd.Series(counts)

    docs = docs.drop("rate", "copy")
    rates = source_rates(docs, weights, size)
    n_tasks = math.ceil((rates.agg(F.sum(F.col("rate") * F.col("length"))).first()[0] or 0) / TASK_LENGTH)
    rates = rates.select(F.col("source").alias("_source"), "rate")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    u = (F.shiftrightunsigned("_draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    copies = (docs.withColumn("_draw", draw)
                  .join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                  .withColumn("_count", count(u, F.col("rate")))
                  .where("_count > 0")
                  .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_count") - 1))))
    place = F.xxhash64(F.lit(seed + 1), "_draw", "copy")
    placed = copies.withColumn("_place", place).drop("_draw", "_count")
    # The session's number of partitions is kept unless the text is too long for it.
    usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(n_tasks, "_place") if n_tasks > usual else placed.repartition("_place")
    return placed.sortWithinPartitions("_place").drop("_place")
