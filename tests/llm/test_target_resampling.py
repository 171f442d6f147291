"""Resampling toward a target distribution against a plain version.

All texts are invented for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from reelrank.llm import target_resampling as T


def features(text, max_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("max_words", [1, 3])
def test_resampling_matches_a_plain_version(spark, max_words):
    rng = random.Random(max_words)
    words = ["Alpha", "beta", "ÉTÉ", "x1", "naïve", "don't", "日本", "a\x00b", "end."]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 19, 20, 40, 200]))), "old") for i in range(120)]
    rows += [(500, None, "old"), (501, "", "old"), (502, "beta " * 50_000, "old"), (503, "!!! \n", None)]
    targets = ["beta beta Alpha", None, "", "x1 beta"]
    result = T.resample(spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4),
                        spark.createDataFrame([(t,) for t in targets], "text string"), max_words=max_words, percent=25)
    assert result.columns == ["doc_id", "n_features", "weight", "score", "rank"]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % T.N_BUCKETS

    corpus, target = (collections.Counter(bucket(f) for t in texts for f in features(t, max_words)[1]) for texts in ([r[1] for r in rows], targets))
    s_all, t_all = corpus.total(), target.total()
    expected, drawable = {}, []
    for doc_id, text, _ in rows:
        own_words, own = features(text, max_words)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (s_all + T.N_BUCKETS) / ((corpus[b] + 1) * (t_all + T.N_BUCKETS)))) for b in map(bucket, own))
        h = int(hashlib.sha256(f"{T.SEED}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected[doc_id] = [len(own), weight, score, None]
        if len(own_words) >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[:len(drawable) * 25 // 100], start=1):
        expected[doc_id][3] = rank
    assert {r.doc_id: list(r)[1:] for r in result.collect()} == expected


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text)] * 10 + [(None, text)] * 3, "doc_id long, text string")
    rows = T.resample(docs, docs.select("text"), percent=50).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3, 4, 5] and len(rows) == 13
    assert all(r.score is None and r.rank is None for r in rows if r.doc_id is None)
    assert T.resample(docs.where("false"), docs.select("text")).count() == 0
    assert T.resample(docs, docs.select("text").where("false")).count() == 13
