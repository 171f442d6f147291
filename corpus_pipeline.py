"""Prepare the documents table for training, stage by stage.

Every stage reads the whole table that the stage before has written: quality
rules drop junk, repeated lines go, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the rest is
packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import line_dedup, near_duplicates, packing, quality_rules, source_mix
from reelrank.llm.queries import tokenizer_path, trusted_documents
from reelrank.session import new_run_dir
from reelrank.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.apply_quality_rules(docs, trusted_documents(spark, sf_dir))
    return judged.where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; those left without text go."""
    deduplicated = line_dedup.drop_repeated_lines(docs)
    return deduplicated.where(F.expr(r"n_dropped = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    return near_duplicates.keep_representatives(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to the target weight of their source, in random order."""
    return source_mix.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their ids and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each result is stored before the next stage."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
