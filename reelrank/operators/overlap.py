"""Movies liked by the same users.

Nearly all pairs of movies share some user once users like very many movies,
so pairs are counted where they are ranked and never stored.  Movies are dealt
into blocks, and every two blocks form a tile with a count for each pair of
their movies.  A tile gets what users like in its two blocks and hands on only
the best of each movie.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import broadcast_if_small
from reelrank.operators.topk import best_in_tile
from reelrank.session import cut_lineage

# Movies in a block; a tile's counts take four bytes for each pair.
PART_SIZE = 8192
# Pairs of a tile handled at a time.
CELLS = 1 << 22

# Counts, then ids and fans of the movies of both sides, and whether the sides are the same block.
Tile = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]


def _blocks(likes: DataFrame, part_size: int) -> tuple[DataFrame, int]:
    """Every liked movie with its fans, its block and its place there by id, and the number of blocks.

    Movies with about as many fans share a block.  Most likes are for few
    movies, so most users have likes in few blocks.
    """
    # The hash parts movies with equal fans.
    fans = cut_lineage(likes.groupBy("movie_id").agg(F.count("*").cast("int").alias("fans"))
                            .withColumn("key", F.pmod(F.xxhash64("movie_id"), F.lit(1 << 20)) / (1 << 20) - F.col("fans")))
    n_blocks = max(1, math.ceil(fans.count() / part_size))
    bounds = fans.approxQuantile("key", [i / n_blocks for i in range(1, n_blocks)], 0.01 / n_blocks) if n_blocks > 1 else []
    block = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda bound: bound < F.col("key")))
    place = F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    return cut_lineage(fans.select("movie_id", "fans", block.alias("block")).withColumn("place", place)), n_blocks


def _from_tiles(likes: DataFrame, part_size: int, found: Callable[[Tile], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``found`` yields for the counts of every tile."""
    movies, n_blocks = _blocks(likes, part_size)
    parts = cut_lineage(likes.join(broadcast_if_small(movies.select("movie_id", "block", "place")), "movie_id")
                             .groupBy("user_id", "block").agg(F.collect_list("place").alias("places")))
    x, y = (parts.select("user_id", F.col("block").alias(f"block_{side}"), F.col("places").alias(side)) for side in ("x", "y"))
    tile = F.col("block_x") * n_blocks + F.col("block_y")
    none = F.lit(None).cast("array<int>")
    users = x.join(y, "user_id").where("block_x <= block_y").select(tile.alias("tile"), "x", "y", none.alias("ids"), none.alias("fans"))
    listed = F.array_sort(F.collect_list(F.struct("place", "movie_id", "fans")))
    blocks = movies.groupBy("block").agg(listed.alias("m")).select("block", F.col("m.movie_id").alias("ids"), F.col("m.fans").alias("fans"))
    # Every tile gets the movies of its rows with an empty x, then those of its columns with an empty y.
    other, empty = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other"), F.array().cast("array<int>")
    pairs = blocks.select("block", "ids", "fans", other)
    rows = pairs.where("block <= other").select((F.col("block") * n_blocks + F.col("other")).alias("tile"), empty.alias("x"), none.alias("y"), "ids", "fans")
    columns = pairs.where("other <= block").select((F.col("other") * n_blocks + F.col("block")).alias("tile"), none.alias("x"), empty.alias("y"), "ids", "fans")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sides, number = None, {}, None
        for batch in batches:
            tiles, xs, ys, ids, fans = (batch.column(name) for name in ("tile", "x", "y", "ids", "fans"))
            for row in range(batch.num_rows):
                number = tiles[row].as_py()
                if ids[row].is_valid:
                    sides["x" if xs[row].is_valid else "y"] = ids[row].values.to_numpy(), fans[row].values.to_numpy()
                    continue
                own, others = xs[row].values.to_numpy(), ys[row].values.to_numpy()
                if counts is None:
                    counts = np.zeros((part_size, part_size), np.int32)
                size = max(int(own.max()), int(others.max())) + 1
                if size > len(counts):  # blocks are only about as large as asked for
                    counts = np.pad(counts, (0, size + size // 50 - len(counts)))
                step = max(1, CELLS // len(others))
                for start in range(0, len(own), step):
                    counts[own[start:start + step, None], others] += 1
        if counts is not None:
            (ids_x, fans_x), (ids_y, fans_y) = sides["x"], sides["y"]
            same = number // n_blocks == number % n_blocks
            if same:
                np.fill_diagonal(counts, 0)
            yield from found((counts[:len(ids_x), :len(ids_y)], ids_x, fans_x, ids_y, fans_y, same))

    dealt = users.unionByName(rows).unionByName(columns).repartitionById(n_blocks * n_blocks, F.col("tile").cast("int"))
    return dealt.mapInArrow(count, schema)


def shared_users(likes: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """a, b and n_both for every two movies a < b with a user in common.

    ``likes`` has distinct (user_id, movie_id).
    """
    def pairs(tile: Tile) -> Iterator[pa.RecordBatch]:
        counts, ids_x, _, ids_y, _, same = tile
        step = max(1, CELLS // len(ids_y))
        for start in range(0, len(ids_x), step):
            some = counts[start:start + step]
            row, column = np.nonzero(some)
            a, b, n = ids_x[start + row], ids_y[column], some[row, column].astype(np.int64)
            kept = a < b if same else np.ones(len(a), bool)
            yield pa.RecordBatch.from_arrays([pa.array(v[kept]) for v in (np.minimum(a, b), np.maximum(a, b), n)], ["a", "b", "n_both"])

    return _from_tiles(likes, part_size, pairs, "a int, b int, n_both long")


def also_liked(likes: DataFrame, k: int = 10, part_size: int = PART_SIZE) -> DataFrame:
    """For every movie the ``k`` others with the greatest share of common users; ties go to the lower id.

    The share is the number of users who like both, divided by those who like
    at least one.  Returns movie_id, also_movie_id, n_both, overlap and rank.
    """
    def best(tile: Tile) -> Iterator[pa.RecordBatch]:
        counts, ids_x, fans_x, ids_y, fans_y, same = tile
        for both, own, fans, others, other_fans in ((counts, ids_x, fans_x, ids_y, fans_y), (counts.T, ids_y, fans_y, ids_x, fans_x))[:1 if same else 2]:
            step = max(1, CELLS // len(others))
            for start in range(0, len(own), step):
                some = both[start:start + step]
                overlap = np.where(some > 0, some / (fans[start:start + step, None].astype(float) + other_fans - some), -np.inf)
                row, column, share = best_in_tile(overlap, k)
                row, column, share = (v[np.isfinite(share)] for v in (row, column, share))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (own[start + row], others[column], some[row, column].astype(np.int64), share)],
                                                 ["movie_id", "also_movie_id", "n_both", "overlap"])

    likes = cut_lineage(likes.select("user_id", "movie_id").distinct())
    found = _from_tiles(likes, part_size, best, "movie_id int, also_movie_id int, n_both long, overlap double")
    order = Window.partitionBy("movie_id").orderBy(F.desc("overlap"), "also_movie_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
