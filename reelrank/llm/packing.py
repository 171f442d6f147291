"""Pack token ids of whole documents into training sequences of a fixed length.

Each task packs its documents as they come.  It keeps a fixed number of open
sequences.  A bitset has one bit for every amount of free space that an open
sequence has, so the best fit (the smallest space that is large enough) is
found with two bit operations.  A piece that fits nowhere opens a sequence; if
too many are open, the fullest closes first, since it is the least likely to
take anything more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import slices
from reelrank.llm.tokens import shared_encoder, tokenizer_json

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 256
# Characters of text that one task packs; what stays open at its end is wasted.
TASK_CHARS = 32 << 20


class BestFit:
    """Bounded-space online best fit."""

    def __init__(self, length: int = SEQUENCE_LENGTH, max_open: int = OPEN_SEQUENCES):
        self.length, self.max_open = length, max_open
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.spaces = 0  # bit s: some open sequence has s free places
        self.n_open = self.n_sequences = 0

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of 1 to ``length`` tokens."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.length, self.n_sequences
            self.n_sequences += 1
        left = space - size
        if left:
            if self.n_open == self.max_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.n_open += 1
        return number, self.length - space


def cut(n_tokens: int, length: int) -> list[tuple[int, int]]:
    """(start, size) of a document's pieces: full ones, after a shorter first one if need be."""
    first = n_tokens % length or min(length, n_tokens)
    return [(0, first), *((start, length) for start in range(first, n_tokens, length))]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, *, length: int = SEQUENCE_LENGTH,
                   max_open: int = OPEN_SEQUENCES, task_chars: int = TASK_CHARS) -> DataFrame:
    """One row per piece of every document: its ids and its place in a sequence.

    Columns: doc_id, piece (from 0), start (the document's ids before it),
    length, sequence_id, offset, and ids (little-endian unsigned 32-bit).  A
    document's text is followed by ``end_id``; a null or empty text is that id
    alone.  Documents of more than ``length`` ids are cut, others never.  Rows
    that share a doc_id are packed one by one.  Sequence ids are unique but
    not consecutive.
    """
    tokenizer = tokenizer_json(tokenizer_path)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chars = docs.agg(F.sum(F.length("text")).alias("n")).first().n or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = shared_encoder(tokenizer), BestFit(length, max_open)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                rows, ids = [], []
                for doc_id, own in zip(doc_ids, encoder.encode(texts, end_id)):
                    for piece, (start, size) in enumerate(cut(len(own) // 4, length)):
                        number, offset = bins.place(size)
                        rows.append((doc_id, piece, start, size, base + number, offset))
                        ids.append(own[4 * start:4 * (start + size)])
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(zip(*rows), types)), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    return docs.repartition(max(1, math.ceil(chars / task_chars))).mapInArrow(
        pack, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary")
