"""Vector codes against plain loops over all parts and entries."""

from __future__ import annotations

import numpy as np
import pytest

from diskfleet.llm import vector_codes


def plain(vectors: np.ndarray, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing everything with everything."""
    parts = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = np.stack([((parts[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(4)], axis=1)
        codes = distance.argmin(axis=2)
        if step < rounds:
            for p in range(4):
                for e in range(books.shape[1]):
                    mine = parts[codes[:, p] == e, p]
                    if len(mine):
                        books[p, e] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    return codes, distance.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("kind", ["spread", "grouped", "coarse"])
def test_matches_plain_rounds(spark, kind):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2500, 16))
    if kind == "grouped":  # nodes join an entry whole
        vectors = 8 * rng.normal(size=(30, 16))[rng.integers(0, 30, 2500)] + 0.01 * vectors
        vectors[500:1500] = vectors[3]
    if kind == "coarse":  # many equal distances
        vectors = np.round(vectors) / 1024
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, code int").repartition(3)
    found, books = vector_codes.compress_vectors(df)
    codes, errors, expected = plain(vectors, 256, 4)
    assert np.array_equal(books, expected)
    got = sorted(tuple(r) for r in found.collect())
    assert got == [(i, "".join(f"{c:02x}" for c in codes[i]), int(errors[i])) for i in range(len(vectors))]


def test_whole_nodes_are_assigned():
    points = np.repeat(np.array([[0, 0], [5000, 5000]]), 500, axis=0)
    starts, stops, entry = vector_codes.assign(vector_codes.BoxTree(points, 16), np.array([[1, 1], [4990, 5000], [1, 1], [9000, 0]]))
    assert (stops - starts).sum() == 1000 and (stops - starts).max() > 16 and set(entry) == {0, 1}


def test_large_components_stay_exact():
    rng = np.random.default_rng(6)
    points, entries = (rng.integers(-vector_codes.LARGEST, vector_codes.LARGEST, size=(n, 5)) for n in (300, 40))
    tree = vector_codes.BoxTree(points, 16)
    starts, stops, entry = vector_codes.assign(tree, entries)
    nearest = ((tree.points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert np.array_equal(np.repeat(entry, stops - starts), nearest)


def test_odd_vectors(spark):
    ones = [1.0] * 6
    rows = [(1, ones, None), (2, None, "a"), (3, [], "a"), (4, [None, *ones[1:]], "a"), (5, [float("nan"), *ones[1:]], "a"),
            (6, [float("inf"), *ones[1:]], "a"), (7, [1.0], "a"), (None, [-0.0001, *ones[1:]], "a"), (1, ones, None), (8, [1e30, *ones[1:]], "b")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    found, books = vector_codes.compress_vectors(df, carried=("label",))
    assert books.shape == (4, 4, 2) and books[0, 0].tolist() == [-1, 1024]
    # Four vectors have entries of their own; equal ones share the first.
    assert sorted((r.vec_id or 0, r.label or "", r.code, r.error) for r in found.collect()) == [
        (0, "a", "00000000", 0), (1, "", "01000000", 0), (1, "", "01000000", 0), (8, "b", "03000000", 0)
    ]
    nothing, books = vector_codes.compress_vectors(df.limit(0))
    assert nothing.count() == 0 and books.shape[1] == 0
