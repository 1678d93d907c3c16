"""Recall of the neighbour graph against brute force, and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from diskfleet.llm import neighbours


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 24))
    vectors = (centres[rng.integers(0, 6, 3000)] + rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5001, [0.0] * 24, "x"), (5020, [float("nan")] + [1.0] * 23, "x"), (5040, [None] + [1.0] * 23, "x"), (5060, [1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found: dict = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, got in found.items():
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        got = sorted(got)
        assert [r for r, *_ in got] == list(range(1, 11)) and len({v for _, v, _ in got}) == 10
        assert np.allclose([s for *_, s in got], scores[[v for _, v, _ in got]], rtol=1e-12)
        hits += len(set(order) & {v for _, v, _ in got})
    assert hits >= 0.9 * 10 * len(found)


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(df, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert neighbours.nearest_neighbours(df.limit(1), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_recall_with_unequal_lengths(spark):
    """Each part of the table holds one vector far longer than its others."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 4000)] + 0.5 * rng.normal(size=(4000, 24))
    vectors *= rng.uniform(0.8, 1.25, size=(4000, 1))
    for part in range(8):
        vectors[part * 500] *= 10.0 ** (part % 4)
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "vec_id long, embedding array<float>")
    found: dict = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 7, k=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    exact, hits = vectors.astype(np.float64), 0
    for query, got in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(got & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 200
    assert hits >= 0.9 * 10 * len(found), hits


def test_finds_the_nearest_whatever_the_graph_misses(spark, monkeypatch):
    """Vectors without clusters, no rounds of the graph, several blocks."""
    monkeypatch.setattr(neighbours, "CHECKED_BLOCK", 300)
    vectors = np.random.default_rng(4).normal(size=(4000, 64)).astype(np.float32)
    vectors[::7] *= 3
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found: dict = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, rounds=0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(np.float64)
    for query in range(0, 4000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        assert found[query] == np.argsort(-scores)[:20].tolist()
