"""Align the tokens of two tokenizers and count which ids go together.

Both tokenizers say which stretch of the text a token covers.  Where a token
of one and a token of the other end at the same byte, the text is cut; the
tokens between two cuts form a group, and all its pairs are linked.  Spans are
too coarse inside characters that take several tokens, such as emoji spelled
out in bytes.  There the bytes that the tokens stand for tell where each ends.

Neither tokenizer merges anything over a space behind a visible character, so
texts are cut there and every different piece is aligned once for many texts.

Link counts over the corpus don't fit into one machine.  Documents are kept in
blocks: a block counts its pairs, the counts are added up over all blocks, and
each block gets back those of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import slices
from reelrank.llm.tokens import SPACE, byte_level_characters, tokenizer_json
from reelrank.operators.components import stored
from reelrank.session import new_run_dir

# Bytes of text whose tokens are counted together.
BLOCK_BYTES = 8 << 20
PIECES_JOINED = 1000
# Linked pairs of documents that are listed before they are counted.
PAIRS_HELD = 500_000
OTHER_SPACE = SPACE.replace(r"\r ", r"\r")
# A space after a visible character starts a new piece, unless only white space follows.
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{OTHER_SPACE}][{SPACE}]*[^{SPACE}]*)*(?:[{SPACE}]+\\Z)?|[{SPACE}]+")

BLOCK_SCHEMA = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
                "groups_sha256 array<string>, n_pairs array<long>, pair array<int>, times array<long>, "
                "a array<int>, b array<int>, n array<long>")
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


class TokenAligner:
    """Finds the byte-level tokens (a) and sentence pieces (b) that cover the same bytes."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        byte_of, entries = byte_level_characters(), self.a.get_vocab()
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = bytes(map(byte_of.__getitem__, entry)) if all(c in byte_of for c in entry) else entry.encode()
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]
        self.length_a, self.length_b = (np.array([len(token) for token in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        digits = [b"%d" % i for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.digits = np.array(digits, f"S{len(digits[-1]) + 1}").view(np.uint8).reshape(len(digits), -1)

    def encode(self, text: str) -> tuple[np.ndarray, ...] | None:
        """ids and byte ends of the tokens of a and of b; None if they don't spell the text, which must start with a space."""
        data = text.encode()
        a = self.a.encode(text, add_special_tokens=False)
        b = self.b.encode(text[1:], return_type="proto").pieces  # it puts the space back
        ids_a, ids_b = a.ids, [token.id for token in b]
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) != data or b"".join(map(self.bytes_b.__getitem__, ids_b)) != data:
            return None
        ids_a, ids_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a = np.array([end for _, end in a.offsets], np.int64)
        if len(data) != len(text):  # the spans of a count characters
            characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            ends_a = np.cumsum(1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF))[ends_a - 1]
        ends_b = np.array([token.end + 1 for token in b], np.int64)
        return ids_a, _refined(ends_a, self.length_a[ids_a]), ids_b, _refined(ends_b, self.length_b[ids_b])


def _refined(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where tokens end.  Spans that don't move on lie in one character; there the lengths of the tokens' bytes decide."""
    return ends if (np.diff(ends) > 0).all() else np.cumsum(lengths)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _first(sizes: np.ndarray) -> np.ndarray:
    """Where each of several stretches starts that lie one after another."""
    return np.cumsum(sizes) - sizes


@dataclass
class AlignedPieces:
    """Pieces of text with their groups."""

    spelled: list[bytes]  # the ids of all groups: a1,a2|b1;a3|b2,b3;
    sizes: np.ndarray  # for every piece: tokens of a, tokens of b, groups, links
    n_pairs: np.ndarray  # for every piece, how many of the pairs below are its own
    pairs: np.ndarray  # a << 32 | b
    times: np.ndarray  # how often the pair is linked in a group


def align_pieces(pieces: list[str], aligner: TokenAligner) -> AlignedPieces | None:
    """Align pieces that lie one after another; None if some tokenizer doesn't spell them."""
    encoded = aligner.encode("".join(pieces))
    if encoded is None:
        return None
    ids_a, ends_a, ids_b, ends_b = encoded
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    n_a, n_b = np.bincount(group_a), np.bincount(group_b)
    piece = np.searchsorted(np.cumsum([len(piece.encode()) for piece in pieces]), cuts)  # of every group

    # Ids that a group repeats are counted first, so its links are multiplied and not listed.
    kinds_a, times_a = np.unique(group_a << 32 | ids_a, return_counts=True)
    kinds_b, times_b = np.unique(group_b << 32 | ids_b, return_counts=True)
    own_b = np.bincount(kinds_b >> 32)
    partners = own_b[kinds_a >> 32]
    partner = _ranges(_first(own_b)[kinds_a >> 32], partners)
    pairs = np.repeat(kinds_a, partners) << 32 | kinds_b[partner] & 0xFFFFFFFF

    # A group is spelled as the ids of a, then those of b.
    at_a, at_b = np.arange(len(ids_a)) + _first(n_b)[group_a], np.arange(len(ids_b)) + np.cumsum(n_a)[group_b]
    text = np.empty((len(ids_a) + len(ids_b), aligner.digits.shape[1]), np.uint8)
    text[at_a], text[at_b] = aligner.digits[ids_a], aligner.digits[ids_b]
    text[:, -1] = ord(",")
    text[np.cumsum(n_a + n_b) - 1, -1] = ord(";")
    text[np.cumsum(n_a + n_b) - n_b - 1, -1] = ord("|")
    last = np.cumsum(np.bincount(piece, n_a + n_b)).astype(np.int64) - 1  # token of every piece
    stops = np.cumsum(np.count_nonzero(text, axis=1))[last].tolist()
    spelled = text[text != 0].tobytes()
    sizes = np.stack([np.bincount(piece, n) for n in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)], axis=1).astype(np.int64)
    return AlignedPieces([spelled[start:stop] for start, stop in zip([0, *stops], stops)], sizes,
                         np.bincount(piece[kinds_a >> 32], partners).astype(np.int64), pairs,
                         np.repeat(times_a, partners) * times_b[partner])


def align_distinct(pieces: list[str], aligner: TokenAligner) -> tuple[AlignedPieces, np.ndarray]:
    """All ``pieces``, aligned many at a time, and the number of each in the result; -1 if it isn't spelled."""
    runs, run = [], []
    for number, piece in enumerate(pieces):
        run.append(number)
        if len(run) == PIECES_JOINED or piece[-1].isspace():  # white space at the end would join the next piece
            runs.append(run)
            run = []
    runs.append(run)
    done, numbers = [], []
    while runs:
        run = runs.pop()
        found = align_pieces([pieces[number] for number in run], aligner) if run else None
        if found:
            done.append(found)
            numbers += run
        elif len(run) > 1:
            runs += [run[:len(run) // 2], run[len(run) // 2:]]
    place = np.full(len(pieces), -1)
    place[numbers] = np.arange(len(numbers))
    none = np.empty(0, np.int64)
    return AlignedPieces([text for part in done for text in part.spelled], np.concatenate([np.empty((0, 4), np.int64), *(part.sizes for part in done)]),
                         *(np.concatenate([none, *(getattr(part, name) for part in done)]) for name in ("n_pairs", "pairs", "times"))), place


def align_block(texts: list[str], aligner: TokenAligner) -> dict[str, list]:
    """The columns of BLOCK_SCHEMA for some texts, without block and doc_id."""
    numbers: dict[str, int] = {}
    found = [np.array([numbers.setdefault(piece, len(numbers)) for piece in PIECES.findall(" " + text)] if text else [], np.int64)
             for text in texts]
    aligned, place = align_distinct(list(numbers), aligner)
    ids, hashes = [], []
    for own in found:
        own = place[own]
        if len(own) and own.min() >= 0:
            hashes.append(hashlib.sha256(b"".join([aligned.spelled[i] for i in own])[:-1]).hexdigest())
            ids.append(own)
        else:
            hashes.append("")
            ids.append(own[:0])
    doc, piece = np.repeat(np.arange(len(texts)), [len(own) for own in ids]), np.concatenate([place[:0], *ids])
    totals = np.zeros((len(texts), 4), np.int64)
    np.add.at(totals, doc, aligned.sizes[piece])

    # The block's pairs, and for every document which of them it has and how often.
    pairs, pair = np.unique(aligned.pairs, return_inverse=True)
    first, ends = _first(aligned.n_pairs), np.cumsum([0, *map(len, ids)])
    held = np.cumsum(np.bincount(doc, aligned.n_pairs[piece], len(texts))) // PAIRS_HELD
    starts = np.flatnonzero(np.diff(held, prepend=-1))
    counted = []
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        some = slice(ends[start], ends[stop])
        sizes = aligned.n_pairs[piece[some]]
        at = _ranges(first[piece[some]], sizes)
        own, slot = np.unique(np.repeat(doc[some], sizes) * max(1, len(pairs)) + pair[at], return_inverse=True)
        counted.append((*np.divmod(own, max(1, len(pairs))), np.bincount(slot, aligned.times[at], len(own)).astype(np.int64)))
    owner, own_pair, times = map(np.concatenate, zip(*counted))
    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), totals.T)) | {
        "groups_sha256": hashes, "n_pairs": np.bincount(owner, minlength=len(texts)), "pair": own_pair,
        "times": times,
        "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": np.bincount(own_pair, minlength=len(pairs))}


def _row(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    """One row whose arrays are the given columns."""
    return pa.RecordBatch.from_arrays(
        [pa.array([columns[f.name]], f.type) if not pa.types.is_list(f.type) else
         pa.ListArray.from_arrays(pa.array([0, len(columns[f.name])], pa.int32()), pa.array(columns[f.name], f.type.value_type))
         for f in schema], schema=schema)


def _block_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [field.split() for field in BLOCK_SCHEMA.split(", ")]
    return pa.schema([(name, pa.list_(kinds[kind[6:-1]]) if kind.startswith("array") else kinds[kind]) for name, kind in fields])


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align the tokens of every row of ``docs`` (doc_id, text) and weigh its links by their counts in the corpus.

    ``byte_level_path`` is the file of a byte-level BPE tokenizer (a),
    ``pieces_path`` a SentencePiece model (b).  A text is encoded with a space
    in front, and special tokens spelled out in it are text.  Columns:

    * n_a, n_b, n_groups, n_links: tokens, groups and linked token pairs;
    * count_sum: the sum, over all links, of the number of documents in which the two ids are linked;
    * n_best: links whose number is the highest that their id in a has with any id in b;
    * groups_sha256: a hash of ``a1,a2|b1;a3|b2,b3`` with the ids of all groups.

    Null and empty texts, and those that b doesn't spell byte for byte, have no
    tokens: all numbers are 0 and the hash is empty.  Long texts are aligned
    whole.  Rows that share a doc_id, or have none, count as documents of
    their own.
    """
    folder = new_run_dir(docs.sparkSession, "token-alignment")
    byte_level = tokenizer_json(byte_level_path)
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    schema = _block_schema()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = TokenAligner(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in slices(batch.column("text"), block_bytes):
                columns = align_block([text.decode("utf-8", "replace") for text in texts], aligner)
                ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                yield _row(columns | {"block": block, "doc_id": ids}, schema)
                block += 1

    blocks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, BLOCK_SCHEMA), f"{folder}/blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "pair")).select("block", "place", "pair.*")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")), f"{folder}/counts")
    best = counts.groupBy("a").agg(F.max("total").alias("highest"))
    judged = stored(counts.join(best, "a").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best")), f"{folder}/judged")
    answers = (pairs.join(judged, ["a", "b"]).groupBy("block")
                    .agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("answers")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                column = {name: batch.column(name)[row].values for name in batch.schema.names if name not in ("block", "answers")}
                answers = batch.column("answers")[row].values
                total, is_best = (np.zeros(0, np.int64), np.zeros(0, bool)) if answers is None else (
                    answers.field(name).to_numpy(zero_copy_only=False) for name in ("total", "best"))
                pair, times = column["pair"].to_numpy(), column["times"].to_numpy()
                doc = np.repeat(np.arange(len(column["doc_id"])), column["n_pairs"].to_numpy())
                sums = np.zeros((len(column["doc_id"]), 2), np.int64)
                np.add.at(sums, doc, np.stack([times * is_best[pair], times * total[pair]], axis=1))
                column |= {"n_best": pa.array(sums[:, 0]), "count_sum": pa.array(sums[:, 1])}
                names = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([column[name] for name in names], names)

    return blocks.drop("a", "b", "n").join(answers, "block", "left").mapInArrow(weigh, RESULT_SCHEMA)
