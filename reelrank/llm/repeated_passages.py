"""Remove passages that occur more than once, byte for byte, anywhere in a corpus.

A document loses every byte that lies in a string of 400 bytes which starts at
another place too.  Comparing all documents with all would never end, so equal
strings are first brought together:

1. Of the 300-byte grams inside every string of 400 bytes, the one with the
   smallest hash is its anchor.  Equal strings have equal anchors, and one
   anchor serves about 50 strings.  Anchors found once are done.
2. An anchor's surroundings are the 100 bytes on either side.  Where those are
   equal too, everything in them is repeated, and no bytes need be looked at.
3. Anchors with several different surroundings are indexed.  A task writes the
   surroundings one after another, with one symbol in place of the gram that
   they share, and builds their run-length compressed Burrows-Wheeler
   transform.  It computes how far a suffix matches its neighbour in sorted
   order at the ends of runs only: inside a run, the match of the next suffix
   in the text is one symbol shorter.  Streaming over the text thus gives all
   matching statistics, and those of full length mark repeated strings.
4. An anchor with very many surroundings (a passage that a large share of all
   documents quotes) would make one task too large.  Its strings are counted
   by hash over all tasks instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import mix, slices
from reelrank.operators.components import stored
from reelrank.operators.joins import ROW_BYTES
from reelrank.session import new_run_dir

LENGTH = 400
GRAM = 300
MARGIN = LENGTH - GRAM
SLICE_BYTES = 1 << 20
# Surroundings in one index, and of one anchor before its strings are counted instead.
INDEX_SIZE, MAX_OF_ANCHOR = 8192, 400
# Lists about documents are sent to the texts up to this size; beyond it, texts are shuffled.
MAX_SENT_BYTES = 100 << 20

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


class RollingHash:
    """Hashes of any stretch of a buffer, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            steps = np.full(len(data) + 1, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        self.back = powers(pow(BASE, -1, 1 << 64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(BASE)[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(np.uint64))


def around_hash(hashes: RollingHash, low: np.ndarray, at: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``low`` to ``high`` around the anchors at ``at``, and of the anchors' places in them."""
    return mix(hashes.of(low, high) + (at - low).astype(np.uint64))


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = best(values[:-step], values[step:]), done + step
    return values


def find_anchors(docs: list[bytes]) -> tuple[np.ndarray, ...]:
    """(document, anchor hash, hash of the surroundings, position, bytes before, bytes from there on).

    Surroundings that a document has twice are repeated for certain.  They are
    given once, and what they cover is added in rows whose anchor hash is 0.
    """
    data = np.frombuffer(b"".join(docs), np.uint8)
    stops = np.cumsum([len(doc) for doc in docs])
    starts = stops - [len(doc) for doc in docs]
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = RollingHash(data)
    first = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(first, first + GRAM)
    least = _sliding(grams, MARGIN + 1, np.minimum)  # by start of the 400-byte string
    inside = np.zeros(len(data) + 1, np.int32)
    long = stops - starts >= LENGTH
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, stops[long] - LENGTH + 1, -1)
    least[np.cumsum(inside)[:len(least)] == 0] = 0  # strings must not cross documents
    edge = np.zeros(MARGIN, np.uint64)
    at = np.flatnonzero((_sliding(np.concatenate([edge, least, edge]), MARGIN + 1, np.maximum) == grams) & (grams > 0))
    doc = np.searchsorted(stops, at, side="right")
    low, high = np.maximum(at - MARGIN, starts[doc]), np.minimum(at + LENGTH, stops[doc])
    around = around_hash(hashes, low, at, high)
    _, once, kind, times = np.unique(mix(grams[at] + doc.astype(np.uint64)) ^ around, return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[kind] > 1)
    low_, high_, doc_ = low[again], np.maximum.accumulate(high[again]), doc[again]
    heads = np.flatnonzero(np.concatenate([[True], (low_[1:] > high_[:-1]) | (doc_[1:] != doc_[:-1])])[:len(again)])
    tails = np.concatenate([heads[1:], [len(again)]])[:len(heads)] - 1
    nothing = np.zeros(len(heads), np.uint64)
    return (np.concatenate([doc[once], doc_[heads]]), np.concatenate([grams[at][once], nothing]), np.concatenate([around[once], nothing]),
            np.concatenate([at[once] - starts[doc[once]], low_[heads] - starts[doc_[heads]]]),
            np.concatenate([(at - low)[once], np.zeros(len(heads), np.int64)]), np.concatenate([(high - at)[once], high_[tails] - low_[heads]]))


def anchor_rows(docs: DataFrame) -> DataFrame:
    """gram, around, doc, at, before, after of every anchor of ``docs`` (doc, text)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text"), SLICE_BYTES):
                doc, gram, around, at, before, after = find_anchors(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc").take(pa.array(first + doc)),
                     *(pa.array(c.astype(np.int32)) for c in (at, before, after))],
                    ["gram", "around", "doc", "at", "before", "after"])

    return docs.mapInArrow(read, "gram long, around long, doc long, at int, before int, after int")


def suffix_ranks(text: np.ndarray, length: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 4, 8, 16, ... symbols (below 2**15), until ``length`` is reached."""
    padded = np.concatenate([text, np.zeros(4, np.int64)])
    keys = sum(padded[i:len(text) + i] << (48 - 16 * i) for i in range(4))
    ranks, width = [], 4
    while True:
        order = np.argsort(keys)
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        ranks.append(rank)
        if width >= length:
            return ranks
        keys = rank * (len(text) + 1)
        keys[:-width] += rank[width:] + 1
        width *= 2


def matching_statistics(text: np.ndarray, length: int) -> np.ndarray:
    """For every suffix, the longest prefix that starts elsewhere too.

    Suffixes must differ within ``length`` symbols.  The transform lists the
    symbol before each suffix in sorted order; only where a run of equal
    symbols starts is a match measured.
    """
    ranks = suffix_ranks(text, length)
    sorted_at = np.empty(len(text), np.int64)
    sorted_at[ranks[-1]] = np.arange(len(text))
    transform = text[sorted_at - 1]
    heads = np.flatnonzero(np.concatenate([[True], transform[1:] != transform[:-1]]))[1:]
    p, q = sorted_at[heads], sorted_at[heads - 1]
    measured = np.zeros(len(heads), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(p, q) + measured < len(text)
        x, y = np.where(inside, p + measured, 0), np.where(inside, q + measured, 0)
        measured += np.where(inside & (ranks[level][x] == ranks[level][y]), 4 << level, 0)
    for _ in range(3):
        inside = np.maximum(p, q) + measured < len(text)
        x, y = np.where(inside, p + measured, 0), np.where(inside, q + measured, 0)
        measured += inside & (text[x] == text[y])
    # Within runs, position + match stays what it was at the last measured position.
    places = np.arange(len(text))
    last = np.full(len(text), -1)
    last[p] = p
    last[sorted_at[0]] = sorted_at[0]
    last = np.maximum.accumulate(last)
    reach = np.zeros(len(text), np.int64)
    reach[p] = p + measured
    match = np.where(last >= 0, np.maximum(reach[np.maximum(last, 0)] - places, 0), 0)
    by_rank = np.concatenate([match[sorted_at], [0]])
    by_rank[0] = 0
    longest = np.empty(len(text), np.int64)
    longest[sorted_at] = np.maximum(by_rank[:-1], by_rank[1:])
    return longest


def repeated_starts(grams: np.ndarray, lefts: list[bytes], rights: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each surrounding, how far before its anchor the first and last repeated string start; -1 if none."""
    _, group = np.unique(grams, return_inverse=True)
    n = len(lefts)
    before = np.array([len(x) for x in lefts])
    sizes = before + [len(x) for x in rights] + 2
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(left + b"\0" + right + b"\0" for left, right in zip(lefts, rights)), np.uint8).astype(np.int64) + 1
    anchors = ends - sizes + before
    text[anchors] = 300 + group  # stands for the gram
    text[ends - 1] = 300 + n + np.arange(n)  # no match reaches over an end
    full = np.flatnonzero(matching_statistics(text, 2 * MARGIN + 2) > MARGIN)
    own = np.searchsorted(ends, full, side="right")
    distance = anchors[own] - full
    far, near = np.full(n, -1), np.full(n, LENGTH)
    np.maximum.at(far, own, distance)
    np.minimum.at(near, own, distance)
    return far, near


def _index(rows: DataFrame, n_tasks: int) -> DataFrame:
    """gram, around, far, near of those surroundings that have repeated strings."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        held = pa.Table.from_batches(batches).sort_by("gram").combine_chunks()
        grams = held.column("gram").to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(np.diff(grams)) + 1])
        cut = [0]
        for start, stop in zip(starts, [*starts[1:], len(grams)]):  # whole groups, few enough for 15-bit symbols
            if stop - cut[-1] > INDEX_SIZE:
                cut.append(int(start))
        for start, stop in zip(cut, [*cut[1:], len(grams)]):
            part = held.slice(start, stop - start)
            far, near = repeated_starts(part.column("gram").to_numpy(), part.column("left").to_pylist(), part.column("right").to_pylist())
            found = pa.array(np.flatnonzero(far >= 0))
            yield from pa.table({"gram": part.column("gram").take(found), "around": part.column("around").take(found),
                                 "far": pa.array(far.astype(np.int32)).take(found), "near": pa.array(near.astype(np.int32)).take(found)}).to_batches()

    return rows.repartition(n_tasks, "gram").mapInArrow(search, "gram long, around long, far int, near int")


def _count(rows: DataFrame) -> DataFrame:
    """The same result as ``_index``, by counting every string's hash over all tasks."""
    before = F.explode(F.sequence(F.greatest(F.lit(0), F.lit(MARGIN) - F.length("right")), F.length("left")))
    strings = rows.withColumn("before", before).select(
        "gram", "around", "before",
        F.xxhash64("before", F.expr("substring(left, length(left) - before + 1, before)"), F.expr(f"substring(right, 1, {MARGIN} - before)")).alias("string"))
    twice = strings.groupBy("gram", "string").agg(F.min("around").alias("x"), F.max("around").alias("y")).where("x != y").select("gram", "string")
    return (strings.join(twice, ["gram", "string"]).groupBy("gram", "around")
                   .agg(F.max("before").alias("far"), F.min("before").alias("near")))


def _beside(docs: DataFrame, rows: DataFrame, name: str, how: str) -> DataFrame:
    """``docs`` with the list ``name`` that ``rows`` has for the same doc."""
    size = rows.agg(F.sum(F.lit(ROW_BYTES) + 8 * F.size(name))).first()[0] or 0
    return docs.join(F.broadcast(rows) if size <= MAX_SENT_BYTES else rows, "doc", how)


def surroundings(text: bytes, at: np.ndarray) -> list[tuple[int, int, bytes, bytes]]:
    """gram, around and the bytes on either side of the anchors at ``at``."""
    hashes = RollingHash(np.frombuffer(text, np.uint8))
    low, high = np.maximum(at - MARGIN, 0), np.minimum(at + LENGTH, len(text))
    grams, around = hashes.of(at, at + GRAM).view(np.int64).tolist(), around_hash(hashes, low, at, high).view(np.int64).tolist()
    return [(gram, own, text[start:place], text[place + GRAM:stop])
            for gram, own, start, place, stop in zip(grams, around, low.tolist(), at.tolist(), high.tolist())]


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Spans (start << 32 | stop, ascending) with those that touch or overlap made one."""
    starts, stops = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    heads = np.flatnonzero(np.concatenate([[True], starts[1:] > stops[:-1]]))
    return starts[heads] << 32 | stops[np.concatenate([heads[1:], [len(spans)]]) - 1]


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [joined_spans(own.values.to_numpy()) for own in batch.column("spans")]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(spans, pa.list_(pa.int64()))], ["doc", "spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes of repeated 400-byte strings.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the
    remaining bytes, which may end within a character.  Strings are judged on
    the input, never reach over two documents, and count as repeated within a
    document too.  Null texts are empty.  Equal rows repeat each other, so
    both lose everything from 400 bytes on.
    """
    folder = new_run_dir(docs.sparkSession, "repeated-passages")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    found = stored(anchor_rows(docs.select("doc", "text")), f"{folder}/anchors")
    anchors, known = found.where("gram != 0"), found.where("gram = 0")
    # Stored before the join, so that a very common anchor can be split there.
    several = (anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("around").alias("x"), F.max("around").alias("y"))
                      .where("n > 1").select("gram", (F.col("x") != F.col("y")).alias("mixed")))
    repeated = stored(anchors.join(stored(several, f"{folder}/several"), "gram"), f"{folder}/repeated")

    # One row for each different surrounding; where it occurs twice, all of it is repeated.
    kinds = stored(repeated.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.max("mixed").alias("mixed"), F.min(F.struct("doc", "at", "before", "after")).alias("sample")), f"{folder}/kinds")
    whole = kinds.where("n > 1").select("gram", "around", F.col("sample.before").alias("low"), F.col("sample.after").alias("high"))

    # Of each anchor only its place is sent to the text, where the rest can be read.
    samples = stored(kinds.where("mixed").groupBy(F.col("sample.doc").alias("doc")).agg(F.collect_list("sample.at").alias("samples")), f"{folder}/samples")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, texts in slices(batch.column("text")):
                for text, found in zip(texts, batch.column("samples").slice(first, len(texts))):
                    rows += surroundings(text, found.values.to_numpy().astype(np.int64))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                             ["gram", "around", "left", "right"])

    around = stored(_beside(docs.select("doc", "text"), samples, "samples", "inner")
                    .mapInArrow(read, "gram long, around long, left binary, right binary"), f"{folder}/surroundings")
    large = stored(around.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > MAX_OF_ANCHOR).select("gram"), f"{folder}/large")
    n_tasks = max(1, math.ceil(around.count() / INDEX_SIZE))
    partly = _index(around.join(large, "gram", "left_anti"), n_tasks).unionByName(_count(around.join(large, "gram", "left_semi")))
    partly = (partly.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"], "left_anti")
                    .select("gram", "around", F.col("far").alias("low"), (F.lit(LENGTH) - F.col("near")).alias("high")))

    def span(start, stop):
        return F.shiftleft(start.cast("long"), 32).bitwiseOR(stop.cast("long")).alias("span")

    spans = repeated.join(stored(whole.unionByName(partly), f"{folder}/marked"), ["gram", "around"]).select(
        "doc", span(F.col("at") - F.col("low"), F.col("at") + F.col("high")))
    spans = spans.unionByName(known.select("doc", span(F.col("at"), F.col("at") + F.col("after"))))
    spans = stored(spans.groupBy("doc").agg(F.array_sort(F.collect_set("span")).alias("spans"))
                        .mapInArrow(_join_spans, "doc long, spans array<long>"), f"{folder}/spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, texts in slices(batch.column("text")):
                for text, spans in zip(texts, batch.column("spans").slice(first, len(texts)).to_pylist()):
                    kept, done = [], 0
                    for span in spans or ():
                        kept.append(text[done:span >> 32])
                        done = span & 0xFFFFFFFF
                    kept = b"".join([*kept, text[done:]])
                    rows.append((len(text), len(text) - len(kept), len(spans or ()), kept))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _beside(docs, spans, "spans", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
