"""Group documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

Put the shingles of every set into one global order.  Two sets that are this
similar then share a shingle among the first quarter of each (the prefix), in
any order.  Orders put rare shingles first, by counts over the whole corpus,
so unrelated documents with a common passage hardly ever meet.

* Documents with equal sets are one node from the start.
* Under the first order, every prefix shingle gathers the nodes that hold it.
  One node of the gathering, the pivot, is paired with all others, which takes
  as many pairs as there are nodes, however large the group.
* A pair must be close enough in size and share enough of both prefixes under
  every order.  Only the texts of pairs that pass all of these filters are
  brought together and verified.
* Pairs that pass join their nodes' components.  Gatherings that lie in one
  component are done; the others lose their pivots, which have met everyone,
  and go on with more of them, drawn by hash.  At the end, every two nodes of a gathering
  were compared or are connected, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import mix, slices, split_slice, window_hashes
from reelrank.operators.components import connected_components, stored
from reelrank.session import new_run_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
ORDERS = 3
SKETCH = 1 << 16
# How many times more pivots a gathering gets in each turn; in the end all of its nodes are pivots.
MORE_PIVOTS = 64
# Node ids are sent to every task up to this number (8 MB); beyond it, texts are shuffled.
MAX_SENT_IDS = 500_000
# Sets of these sizes share so many shingles if they are similar, and the first of them comes early enough in both.
OVERLAP = f"ceil({MIN_PERCENT} * (size + pivot.size) / {100 + MIN_PERCENT}.0D)"
MAY_BE_SIMILAR = (f"100 * least(size, pivot.size) >= {MIN_PERCENT} * greatest(size, pivot.size) "
                  f"AND place <= size - {OVERLAP} AND pivot.place <= pivot.size - {OVERLAP}")
SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_sets(docs: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    _, hashes, ends = split_slice([doc.lower() for doc in docs])
    return [np.unique(window_hashes(hashes[start:end], min(SHINGLE_WORDS, end - start))) if end > start
            else np.empty(0, np.uint64) for start, end in zip(ends, ends[1:])]


def _slots(shingles: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash that breaks ties, slot in the sketch) of shingles under one order."""
    own = mix(shingles + SALTS[order])
    return own, (own >> np.uint64(48)).astype(np.int64)


def prefix(shingles: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """The rarest shingles of a set, one of which every similar set shares."""
    size = len(shingles) - -(-MIN_PERCENT * len(shingles) // 100) + 1
    own, slots = _slots(shingles, order)
    return shingles[np.lexsort((own, counts[order][slots]))[:size]]


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """A count sketch for each order: how many sets hold the shingles of each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ORDERS * SKETCH, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets(texts)])
                for order in range(ORDERS):
                    total[order * SKETCH:(order + 1) * SKETCH] += np.bincount(_slots(shingles, order)[1], minlength=SKETCH)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(ORDERS * SKETCH, np.int64)
    counts[rows["slot"]] = rows["n"]
    return counts.reshape(ORDERS, SKETCH)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def describe_sets(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, a 128-bit signature of the set (a, b) and its prefix under the first order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                sets = shingle_sets(texts)
                signatures = [[int(_signed(np.array([mix(s + SALTS[i]).sum(dtype=np.uint64)]))[0]) for s in sets] for i in (0, 1)]
                prefixes = [_signed(prefix(s, counts, 0)) for s in sets]
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(s, pa.int64()) for s in signatures),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *prefixes])))],
                    ["doc_id", "n_shingles", "a", "b", "prefix"])

    return docs.mapInArrow(read, "doc_id long, n_shingles long, a long, b long, prefix array<long>")


def _shared_enough(x: np.ndarray, y: np.ndarray, n_x: int, n_y: int) -> bool:
    """Whether two prefixes share as many shingles as those of similar sets must.

    All that two sets share is in both prefixes or behind one of them.
    """
    overlap = -(-MIN_PERCENT * (n_x + n_y) // (100 + MIN_PERCENT))
    behind = -(-MIN_PERCENT * max(n_x, n_y) // 100) - 1
    return len(np.intersect1d(x, y, assume_unique=True)) >= max(1, overlap - behind)


def other_prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """doc_id, n_shingles and the prefixes under all orders but the first."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                sets = shingle_sets(texts)
                prefixes = [[_signed(prefix(s, counts, order)) for order in range(1, ORDERS)] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(prefixes, pa.list_(pa.list_(pa.int64())))], ["doc_id", "n_shingles", "prefixes"])

    return docs.mapInArrow(read, "doc_id long, n_shingles long, prefixes array<array<long>>")


def candidate_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that share enough of each of their ``prefixes``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([[own.values.to_numpy() for own in row] for row in batch.column(n)] for n in ("x", "y"))
            sizes = zip(*(batch.column(n).to_pylist() for n in ("n_x", "n_y")))
            kept = pa.array([i for i, (own, other, size) in enumerate(zip(x, y, sizes))
                             if all(_shared_enough(*both, *size) for both in zip(own, other))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(c).take(kept) for c in ("a", "b")], ["a", "b"])

    x = sets.select(F.col("doc_id").alias("a"), F.col("prefixes").alias("x"), F.col("n_shingles").alias("n_x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("prefixes").alias("y"), F.col("n_shingles").alias("n_y"))
    kept = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", "n_x", "n_y").mapInArrow(check, "a long, b long")
    return kept.distinct()  # rows that share a doc_id repeat their pairs


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough."""
    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= MIN_PERCENT * (len(x) + len(y) - both)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, others = [], batch.column("other")
            for first, own in slices(batch.column("text")):
                sets = zip(shingle_sets(own), (s for _, part in slices(others.slice(first, len(own))) for s in shingle_sets(part)))
                kept += [first + i for i, (x, y) in enumerate(sets) if similar(x, y)]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(kept, pa.int64())) for c in ("a", "b")], ["a", "b"])

    own = texts.select(F.col("doc_id").alias("a"), "text")
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(own, "a").join(other, "b").select("a", "b", "text", "other").mapInArrow(verify, "a long, b long")


def _among(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose doc_id is in ``ids``; few ids are sent to the rows, not the rows to them."""
    ids = ids.distinct()
    return df.join(F.broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids, "doc_id", "left_semi")


def _ends(pairs: DataFrame) -> DataFrame:
    """doc_id of both sides; a pivot's many pairs are reduced to one row first."""
    return pairs.select(F.col("a").alias("doc_id")).distinct().unionByName(pairs.select(F.col("b").alias("doc_id")).distinct())


def _with_component(gathered: DataFrame, components: DataFrame) -> DataFrame:
    return gathered.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    A text's set has its distinct runs of five words, A-Z lower-cased; a
    shorter text is one run.  component_id is the smallest doc_id that links
    reach.  Null and empty texts have an empty set and are alone.  Rows
    without a doc_id take no part and have no component.  Rows that share a
    doc_id are one node; any of their sets can link them.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = shingle_counts(docs)
    sets = stored(describe_sets(docs, counts), f"{folder}/sets")
    named = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = stored(named.groupBy("a", "b").agg(F.min("doc_id").alias("node")), f"{folder}/nodes")
    # One text of each distinct set stands for all documents that have it.
    own = _among(named, nodes.select(F.col("node").alias("doc_id"))).select(
        F.posexplode("prefix").alias("place", "shingle"), F.col("doc_id").alias("node"), F.col("n_shingles").cast("int").alias("size"))
    shared = own.groupBy("shingle").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot != last")
    # What is joined with hot shingles is stored first; Spark then splits them.
    gathered = stored(own.join(stored(shared.select("shingle"), f"{folder}/shared"), "shingle"), f"{folder}/gathered-0")

    links = named.join(nodes, ["a", "b"]).where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    links = stored(links.distinct(), f"{folder}/links-0")
    components = None
    n_pivots, turn = 1, 0
    while gathered.head(1):
        turn += 1
        if components is None:
            labelled = gathered.withColumn("component", F.col("node"))
        else:
            labelled = _with_component(gathered, components)
        pivot = F.struct("node", "size", "place", "component")
        pivots = (labelled.groupBy("shingle").agg(F.min(pivot).alias("pivot")) if turn == 1 else
                  labelled.where(F.expr(f"pmod(xxhash64(node, shingle), {1 << 30}) * n < {n_pivots << 30}")).select("shingle", pivot.alias("pivot")))
        pivots = stored(pivots, f"{folder}/pivots-{turn}")
        apart = labelled.join(pivots, "shingle").where("component != pivot.component").where(MAY_BE_SIMILAR)
        pairs = stored(apart.select(F.greatest("node", "pivot.node").alias("a"), F.least("node", "pivot.node").alias("b")).distinct(), f"{folder}/pairs-{turn}")
        first = _among(named, _ends(pairs)).withColumn("prefixes", F.array("prefix"))
        pairs = stored(candidate_pairs(pairs, first), f"{folder}/close-{turn}")
        others = stored(other_prefixes(_among(docs, _ends(pairs)), counts), f"{folder}/prefixes-{turn}")
        pairs = stored(candidate_pairs(pairs, others), f"{folder}/candidates-{turn}")
        found = stored(similar_pairs(pairs, _among(docs, _ends(pairs))), f"{folder}/links-{turn}")
        if components is None or found.head(1):
            links = links.unionByName(found)
            components = connected_components(links)
        # Pivots have met all others; gatherings within one component are done.
        met = pivots.select("shingle", F.col("pivot.node").alias("node"))
        rest = _with_component(gathered.join(met, ["shingle", "node"], "left_anti"), components)
        rest = stored(rest, f"{folder}/rest-{turn}")
        open_ = (rest.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
                     .where("x != y").select("shingle", "n"))
        gathered = stored(rest.drop("n").join(stored(open_, f"{folder}/open-{turn}"), "shingle").select("shingle", "node", "size", "place", "n"), f"{folder}/gathered-{turn}")
        n_pivots *= MORE_PIVOTS
    if components is None:
        components = connected_components(links)
    return (sets.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_representatives(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id.

    Rows without a doc_id stay.  Rows that share a doc_id stay or go together.
    """
    grouped = group_near_duplicates(docs)
    gone = grouped.where("doc_id != component_id").select("doc_id").distinct()
    small = gone.count() <= MAX_SENT_IDS
    return docs.join(F.broadcast(gone) if small else gone, "doc_id", "left_anti")
