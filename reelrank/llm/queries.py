"""The corpus operators applied to whole stored tables, summarized one row per item.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels`` as ``<name>.parquet``.  Texts are
reported by hash and tokens by checksum; the operators themselves return them
in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (licence_scan, line_dedup, near_duplicates, packing, quality_model, quality_rules, repeated_passages, source_mix,
                          target_resampling, token_alignment, token_files, top_k_search, url_filter)
from reelrank.session import new_run_dir
from reelrank.sources.tables import table_path

# Host, path prefix and verdict of the URL rules in force.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# A document counts as good from this probability on.
MIN_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id of the documents labelled as good."""
    return _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.apply_quality_rules(docs, trusted_documents(spark, tables_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality model's score of every document; a fifth of the ids is held out of the fit."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train_quality_model(docs, labels, metadata=("n_chars",))
    scored = quality_model.score_quality(docs, model, metadata=("n_chars",))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated to tempered source weights, in random order."""
    return source_mix.mix_sources(_table(spark, tables_dir, "documents"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a hash of the remaining text of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def write_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report what they hold when read back."""
    path = new_run_dir(spark, "token-files")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_k_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a hash of what is left."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of each document correspond."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_alignment.align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def draw_benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return target_resampling.resample(docs, _table(spark, tables_dir, "benchmark").select("text"))


def scan_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licence_scan.scan_licences(_table(spark, tables_dir, "documents").select("doc_id", "text"))
