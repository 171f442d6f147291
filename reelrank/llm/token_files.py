"""Token ids on disk, each document compressed on its own with a shared dictionary.

A token folder holds two Parquet tables:

* ``dictionary``: one row with a Zstandard dictionary, trained on the id arrays
  of sample documents, and its SHA-256.
* ``blocks``: runs of documents in ascending doc_id order.  A row has the
  dictionary's hash, the shard and the place in it, the documents' ids and
  token counts, and their compressed frames one after another with the offset
  of each, so that one document can be read without decompressing others.

Short documents compress badly alone; the dictionary supplies what they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.text import lowest_hashes, slices
from reelrank.llm.tokens import shared_encoder, tokenizer_json

DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on the documents with the lowest id hashes.
SAMPLE_DOCUMENTS = 1000
SAMPLE_IDS = 2000  # at most so many ids of each
BLOCK_BYTES = 4 << 20

BLOCK_SCHEMA = ("dictionary string, shard int, block int, start long, doc_ids array<long>, "
                "n_tokens array<long>, offsets array<long>, frames binary")


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """(doc_ids, ids) of some rows at a time."""
    encoder = shared_encoder(tokenizer)
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            yield batch.column("doc_id").slice(first, len(texts)), encoder.encode(texts, end_id)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit, binary) of every row."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in _encode(batches, tokenizer, end_id):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A Zstandard dictionary for id arrays; empty if there is too little text to learn from."""
    chosen = (docs.select("doc_id", "text").where("text != ''")
                  .select("doc_id", F.substring("text", 1, 8 * SAMPLE_IDS).alias("text")))
    chosen = lowest_hashes(chosen, SAMPLE_DOCUMENTS)
    samples = [bytes(row.ids[:4 * SAMPLE_IDS]) for row in encode_documents(chosen, tokenizer, end_id).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, n_shards: int | None = None) -> None:
    """Encode all ``docs`` (doc_id, text) and write them as a token folder.

    A null or empty text has only the end id.  Documents without a doc_id come
    first; rows that share a doc_id are all written, next to each other.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_json(tokenizer_path)
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dictionary = train_dictionary(docs, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    # Cutting the id range beforehand spares a second encoding to sample it.
    cuts = sorted(set(docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile(
        "id", [i / n_shards for i in range(1, n_shards)], 0.1 / n_shards)))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, **_compression(dictionary))
        for doc_ids, ids in _encode(batches, tokenizer, end_id):
            keys = pa.compute.fill_null(doc_ids, np.iinfo(np.int64).min).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(np.searchsorted(cuts, keys, side="right").astype("int32")),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([compressor.compress(x) for x in ids], pa.binary())],
                ["doc_id", "shard", "n", "frame"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, start, number, shard = [], 0, 0, 0, 0

        def row() -> pa.RecordBatch:
            ids, counts, frames = ([r[i] for r in held] for i in range(3))
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            return pa.RecordBatch.from_pylist([{
                "dictionary": digest, "shard": shard, "block": number, "start": start, "doc_ids": ids,
                "n_tokens": counts, "offsets": offsets, "frames": b"".join(frames)}], schema=_block_schema())

        for batch in batches:
            for doc_id, own_shard, n, frame in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (size + len(frame) > BLOCK_BYTES or own_shard != shard):
                    yield row()
                    start, number = (start + sum(r[1] for r in held), number + 1) if own_shard == shard else (0, 0)
                    held, size = [], 0
                shard = own_shard
                held.append((doc_id, n, frame))
                size += len(frame)
        if held:
            yield row()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compress, "doc_id long, shard int, n long, frame binary")
     .repartition(n_shards, "shard").sortWithinPartitions("shard", "doc_id", "frame")
     .mapInArrow(block, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))


def _block_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("dictionary", pa.string()), ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                      ("doc_ids", longs), ("n_tokens", longs), ("offsets", longs), ("frames", pa.binary())])


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids of the documents in a token folder.

    ``start`` counts the ids of all documents before, over all shards.  With
    ``doc_ids``, only those documents are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, digest = bytes(stored.dictionary), stored.hash
    wanted = None if doc_ids is None else set(doc_ids)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    counted = blocks.select("shard", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("n"))
    totals = {row.shard: row.n for row in counted.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    first, before = {}, 0
    for shard in sorted(totals):
        first[shard], before = before, before + totals[shard]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(**_compression(dictionary))
        for batch in batches:
            for index in range(batch.num_rows):
                row = batch.slice(index, 1).to_pylist()[0]
                if row["dictionary"] != digest:
                    raise ValueError(f"block {row['block']} of shard {row['shard']} was written with another dictionary")
                starts = first[row["shard"]] + row["start"] + np.cumsum([0, *row["n_tokens"]])[:-1]
                frames, offsets = row["frames"], [*row["offsets"], len(row["frames"])]
                chosen = [i for i, doc_id in enumerate(row["doc_ids"]) if wanted is None or doc_id in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][i] for i in chosen], pa.int64()), pa.array(starts[chosen], pa.int64()),
                     pa.array([row["n_tokens"][i] for i in chosen], pa.int64()),
                     pa.array([decompressor.decompress(frames[offsets[i]:offsets[i + 1]]) for i in chosen], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
