"""The corpus operators on whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import quality_rules
from reelrank.llm.queries import trusted_documents


def test_quality_rules_spare_good_documents_that_were_not_given(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    given = F.xxhash64("doc_id") % 2 == 0
    judged = quality_rules.apply_quality_rules(docs.select("doc_id", "text"), labels.where("quality = 1").where(given))
    rows = judged.where("NOT base_failed").join(labels, "doc_id").where(~given | (F.col("quality") == 0)).select("quality", "kept").collect()
    good, junk = ([r.kept for r in rows if r.quality == quality] for quality in (1, 0))
    assert len(good) > 100 and sum(good) > 0.95 * len(good)
    assert len(junk) > 10 and sum(junk) < 0.2 * len(junk)


def test_the_pipeline_counts_every_trusted_document(spark, tmp_path):
    # Texts made up for the test: no two share a word, so a document that isn't counted gets a score of its own.
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(40)], "doc_id long, text string")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(str(tmp_path / "labels.parquet"))
    trusted = trusted_documents(spark, str(tmp_path))
    assert {r.score for r in quality_rules.apply_quality_rules(docs, trusted).collect()} == {0.0}
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == 40
