"""The pruned search against scoring every vector."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.llm import top_k_search as S


@pytest.mark.parametrize("size", [1, 5, 24])
def test_top_k_matches_scoring_all(spark, monkeypatch, size):
    monkeypatch.setattr(S, "MIN_CANDIDATES", 40)
    rng = np.random.default_rng(size)
    vectors = [(i, rng.normal(size=size).round(1).tolist()) for i in range(300)]  # rounding makes ties
    odd = [(900, None), (901, []), (902, [None] * size), (903, [float("nan")] * size), (950, [float("inf")] * size), (None, [1.0] * size)]
    df = spark.createDataFrame(vectors + odd + vectors[:20], "vec_id long, embedding array<double>")
    found = sorted(map(tuple, S.top_k(df, df.where("vec_id % 50 = 0"), 5).collect()))
    values = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(values[q] @ v), i) for i, v in values.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]
    assert found == expected


def test_bounds_are_never_below_the_scores():
    rng = np.random.default_rng(0)
    a, b = np.floor(rng.normal(size=(40, 30)) * 100), np.floor(rng.normal(size=(50, 30)) * 100)
    for segments in S.SEGMENTS:
        bounds = S.segment_statistics(a, segments) @ S.segment_statistics(b, segments).T
        assert (bounds + 1e-6 >= a @ b.T).all()
