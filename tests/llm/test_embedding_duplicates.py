"""Links between vectors against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from diskfleet.llm import embedding_duplicates


def plain(vectors: np.ndarray, similarity: float) -> tuple[list[int], list[int]]:
    """Links and smallest connected index of each vector, comparing all pairs."""
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= similarity
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    while True:
        new = np.minimum(root, np.where(linked, root[None], len(root)).min(axis=1))
        if np.array_equal(new, root):
            return linked.sum(axis=1).tolist(), root.tolist()
        root = new


def clustered(rng: np.random.Generator, n: int, width: int = 24) -> np.ndarray:
    """Loose groups, chains just below and above the threshold, a tight group
    of different vectors, copies, and copies of another length."""
    vectors = rng.normal(size=(n, width))
    vectors[: n // 4] = rng.normal(size=(20, width))[rng.integers(0, 20, n // 4)] + rng.uniform(0, 0.5, size=(n // 4, 1)) * vectors[: n // 4]
    vectors[n // 4 : n // 2] = vectors[0] + 0.03 * vectors[n // 4 : n // 2]
    vectors[n // 2 : n // 2 + 50] = vectors[1]
    vectors[n // 2 + 50 : n // 2 + 60] = 3 * vectors[2]
    return vectors[rng.permutation(n)].astype(np.float32)


@pytest.mark.parametrize("block", [40, 2048])
def test_finds_exactly_the_links(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    vectors = clustered(np.random.default_rng(block), 1200)
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, root string").repartition(4)
    found = sorted(tuple(r) for r in embedding_duplicates.linked_vectors(df).collect())
    links, roots = plain(vectors, 0.95)
    assert max(links) > 250
    assert found == [(i, links[i], roots[i]) for i in range(len(vectors))]


def test_tree_drops_and_links_whole_nodes():
    rng = np.random.default_rng(2)
    centres = np.eye(8)[:4]
    units = np.concatenate([c + 0.01 * rng.normal(size=(60, 8)) for c in centres])
    units /= np.linalg.norm(units, axis=1)[:, None]
    tree = embedding_duplicates.CoverTree(units, 0.01)
    reach = np.zeros(tree.levels[-1])
    cells = (units @ tree.nodes.T).argmax(axis=1)
    np.maximum.at(reach, cells, np.sqrt(np.maximum(0, 2 - 2 * (units * tree.nodes[cells]).sum(axis=1))))
    some, every = tree.near_pairs(reach, 0.3)
    near = tree.nodes @ tree.nodes.T > 0.5
    assert np.array_equal(some, near) and np.array_equal(every, near)
    for i, (n, smaller) in enumerate(zip(tree.levels, tree.levels[1:])):
        assert n <= smaller and tree.apart[n:smaller, :n].min(axis=1, initial=9).max(initial=0) <= 2.0 ** (1 - i)


def test_pairs_are_compared_without_a_shuffle(spark):
    rows = [(0, 0, b"", b"", b"", [0, 1]), (1, 0, b"", b"", b"", [1])]
    parts = spark.createDataFrame(rows, "block long, part long, ids binary, copies binary, vectors binary, near array<long>")
    plan = embedding_duplicates._compared(parts, np.float32, 0.95)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_odd_vectors(spark):
    rows = [(7, [1.0, 0.0]), (3, [2.0, 0.0]), (None, [1.0, 0.0]), (5, None), (6, [0.0, 0.0]), (8, [float("nan"), 1.0]),
            (9, [None, 1.0]), (10, [1.0]), (11, [0.0, 1.0]), (11, [0.0, 1.0]), (12, [-1.0, 0.0]), (13, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(((r.vec_id or 0), r.n_links, r.component_id) for r in embedding_duplicates.linked_vectors(df).collect())
    assert got == [(0, 2, 3), (3, 2, 3), (5, 0, 5), (6, 0, 6), (7, 2, 3), (8, 0, 8), (9, 0, 9), (10, 0, 10), (11, 1, 11), (11, 1, 11), (12, 0, 12), (13, 0, 13)]
    assert embedding_duplicates.linked_vectors(df.where(F.col("vec_id") == 7)).collect() == [(7, 0, 7)]
    assert embedding_duplicates.linked_vectors(df.limit(0)).count() == 0
