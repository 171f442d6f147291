"""Exact nearest neighbours by inner product, pruned with segment statistics.

A vector is cut into segments, and each segment keeps its mean and its
deviation (the length of what is left after taking off the mean).  By the
Cauchy-Schwarz inequality, the inner product of two segments of n components is at
most ``n * mean * mean' + deviation * deviation'``, so the sum over segments
bounds the score from above.  For vectors of given length a bound on the inner
product from above is a bound on the distance from below.  The bound is taken
with one segment first, then with more and shorter ones for those that are
left, and only the last survivors are scored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16, 32)
# Vectors in one block of candidates or queries.
CANDIDATE_BLOCK, QUERY_BLOCK = 1 << 16, 1 << 14
MIN_CANDIDATES = 256

RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vectors: pd.Series, scale: float) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Rows that hold a usable vector, grouped by length: {length: row numbers}, and floor(scale * x)."""
    values = np.empty(len(vectors), dtype=object)
    by_length: dict[int, list[int]] = {}
    for row, vector in enumerate(vectors):
        found = None if vector is None else np.asarray(vector, dtype=np.float64)
        if found is not None and len(found) and np.isfinite(found).all():
            values[row] = np.floor(scale * found)
            by_length.setdefault(len(found), []).append(row)
    return values, {length: np.array(rows) for length, rows in by_length.items()}


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """For each row, the scaled mean and the deviation of every segment.

    The inner product of two such rows bounds that of their vectors.
    """
    width = math.ceil(vectors.shape[1] / segments)
    padded = np.pad(vectors, ((0, 0), (0, width * segments - vectors.shape[1])))
    parts = padded.reshape(len(vectors), segments, width)
    means = parts.mean(axis=2)
    deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))
    return np.hstack([means * math.sqrt(width), deviations])


def search_block(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors of one block, ties to the smaller id."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS if s <= vectors.shape[1]]
    found = []
    for row, query_id in enumerate(query_ids):
        alive = np.flatnonzero(vec_ids != query_id)
        least = -np.inf
        for own, other in levels:
            bounds = other[alive] @ own[row]
            if len(alive) > k:
                # The scores of the most promising candidates tell what the others must reach.
                best = alive[np.argpartition(-bounds, k - 1)[:k]]
                least = max(least, (vectors[best] @ queries[row]).min())
            alive = alive[bounds * (1 + np.sign(bounds) * 1e-9) + 0.5 >= least]
        scores = vectors[alive] @ queries[row]
        order = np.lexsort((vec_ids[alive], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": vec_ids[alive][order], "score": scores[order].astype(np.int64)}))
    return pd.concat(found, ignore_index=True)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, *, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both inputs have vec_id and embedding; components become
    ``floor(scale * x)``.  Returns query_id, rank (from 1), vec_id and score.
    A query never finds its own vec_id.  Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do rows without a vec_id.
    Vectors of different lengths aren't compared.  Of rows that share a vec_id,
    the one with the greatest embedding counts.  Scores are exact as long as
    they stay below 2**53.
    """
    def unique(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
            "vec_id IS NOT NULL AND embedding IS NOT NULL")

    vectors, queries = unique(vectors), unique(queries)
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_vectors, n_queries = vectors.count(), queries.count()
    vector_blocks = max(1, math.ceil(n_vectors / CANDIDATE_BLOCK), min(spread, n_vectors // MIN_CANDIDATES))
    query_blocks = max(1, math.ceil(n_queries / QUERY_BLOCK))

    def blocks(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))}).groupBy("vb", "qb")

    def one_each(df: pd.DataFrame) -> pd.DataFrame:
        if not df["vec_id"].duplicated().any():
            return df
        order = df["embedding"].map(tuple).sort_values(kind="stable").index
        return df.loc[order].drop_duplicates("vec_id", keep="last")

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        candidates, asked = one_each(candidates), one_each(asked)
        values, rows = quantize(candidates["embedding"], scale)
        own_values, own_rows = quantize(asked["embedding"], scale)
        found = [search_block(asked["vec_id"].to_numpy()[own_rows[n]], np.stack(own_values[own_rows[n]]),
                              candidates["vec_id"].to_numpy()[rows[n]], np.stack(values[rows[n]]), k)
                 for n in own_rows if n in rows]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    near = (blocks(vectors, "vb", vector_blocks, "qb", query_blocks)
            .cogroup(blocks(queries, "qb", query_blocks, "vb", vector_blocks)).applyInPandas(search, RESULT_SCHEMA))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
