"""Short codes for vectors: each part of a vector is named by the nearest entry
of that part's codebook. Codebooks are learned by Lloyd's rounds.

Both the parts and the entries stand in trees of boxes. Going down both trees
together, bounds on the distance between two boxes rule out pairs of nodes.
A node that is left with one entry joins it whole, by its cached sum; parts in
leaves that stay uncertain are compared one by one. Components are integers,
so assignments, sums and errors are exact and the same on every run.

A task holds one batch of vectors and its trees. Only sums per entry leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from diskfleet.llm.common import stored

PARTS = 4
#: Entries of a codebook: as many as a byte can name.
ENTRIES = 256
ROUNDS = 4
#: A component x counts as the integer floor(SCALE * x), at most LARGEST in size.
SCALE = 1024
LARGEST = 1 << 25
#: Vectors that share a tree, and parts in its leaves.
BLOCK = 4096
LEAF = 16


class BoxTree:
    """Points in the order of a balanced tree. Level l has 2**l nodes of equal
    size, each with the box around its points; children halve their parent
    along its longest side."""

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.order = np.arange(n)
        self.bounds, self.low, self.high = [], [], []
        level = 0
        while True:
            bounds = (np.arange((1 << level) + 1) * n) >> level
            inside = points[self.order]
            low, high = (f.reduceat(inside, bounds[:-1]) for f in (np.minimum, np.maximum))
            self.bounds.append(bounds)
            self.low.append(low)
            self.high.append(high)
            if n >> (level + 1) < leaf:
                break
            node = np.repeat(np.arange(1 << level), np.diff(bounds))
            longest = (high - low).argmax(axis=1)
            self.order = self.order[np.lexsort((inside[np.arange(n), longest[node]], node))]
            level += 1
        self.points = points[self.order]
        self.sums = np.zeros((n + 1, points.shape[1]), dtype=np.int64)
        np.cumsum(self.points, axis=0, out=self.sums[1:])


def _exact(points: np.ndarray, entries: np.ndarray) -> type:
    """A type that holds all distances between these integers exactly."""
    most = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    return np.float64 if 4 * most * most * points.shape[1] < 1 << 53 else np.int64


def assign(tree: BoxTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts``, ``stops`` and ``entry``: runs of the tree's points and the
    nearest entry of each; ties go to the lower index."""
    kind = _exact(tree.points, entries)
    # Repeating the last entry makes every leaf hold one.
    filled = np.minimum(np.arange(1 << (len(entries) - 1).bit_length()), len(entries) - 1)
    names = BoxTree(entries[filled], 1)
    names.order = filled[names.order]
    last, last_names = len(tree.bounds) - 1, len(names.bounds) - 1
    settled: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    node, other = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    level = level_names = 0
    while len(node):
        low, high = tree.low[level][node].astype(kind), tree.high[level][node].astype(kind)
        low_names, high_names = names.low[level_names][other].astype(kind), names.high[level_names][other].astype(kind)
        below, above = high_names - low, high - low_names
        nearest = np.maximum(0, np.maximum(-below, -above))
        farthest = np.maximum(np.abs(below), np.abs(above))
        nearest, farthest = (nearest * nearest).sum(axis=1), (farthest * farthest).sum(axis=1)
        # Some entry is no farther than this from any point of the node.
        first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        count = np.diff(np.append(first, len(node)))
        keep = nearest <= np.repeat(np.minimum.reduceat(farthest, first), count)
        node, other = node[keep], other[keep]
        first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        count = np.diff(np.append(first, len(node)))
        if level_names == last_names:
            one = count == 1
            whole, bounds = node[first[one]], tree.bounds[level]
            settled.append((bounds[whole], bounds[whole + 1], names.order[other[first[one]]]))
            open_ = np.repeat(~one, count)
            node, other = node[open_], other[open_]
            if level == last:
                break
        # Every node is paired with both children of what it may be near to.
        if level_names < last_names:
            node, other, level_names = np.repeat(node, 2), np.repeat(2 * other, 2) + np.tile([0, 1], len(other)), level_names + 1
        if level < last:
            node, other, level = np.concatenate((2 * node, 2 * node + 1)), np.tile(other, 2), level + 1
            order = np.argsort(node, kind="stable")
            node, other = node[order], other[order]
    if len(node):  # uncertain leaves
        leaves, candidates = np.unique(node), np.sort(names.order[np.unique(other)])
        bounds = tree.bounds[last]
        size = bounds[leaves + 1] - bounds[leaves]
        rows = np.repeat(bounds[leaves] - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
        near = entries[candidates].astype(kind)
        distance = (near * near).sum(axis=1) - 2 * (tree.points[rows].astype(kind) @ near.T)
        settled.append((rows, rows + 1, candidates[distance.argmin(axis=1)]))
    starts, stops, entry = (np.concatenate(x) for x in zip(*settled))
    order = np.argsort(starts)
    return starts[order], stops[order], entry[order]


def _parts(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of a binary column of integers: first row, (row, part, component)."""
    for first in range(0, len(column), BLOCK):
        rows = column.slice(first, BLOCK).to_pylist()
        yield first, np.frombuffer(b"".join(rows), dtype=np.int32).reshape(len(rows), PARTS, width).astype(np.int64)


def learn_round(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One of Lloyd's rounds: every entry moves to the mean, rounded down, of
    the parts that are nearest to it. Entries without parts stay."""
    n, width = codebooks.shape[1:]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((PARTS * n, width), dtype=np.int64), np.zeros(PARTS * n, dtype=np.int64)
        for batch in batches:
            for _, block in _parts(batch.column(0), width):
                for part in range(PARTS):
                    tree = BoxTree(block[:, part], LEAF)
                    starts, stops, entry = assign(tree, codebooks[part])
                    np.add.at(total, part * n + entry, tree.sums[stops] - tree.sums[starts])
                    np.add.at(count, part * n + entry, stops - starts)
        used = np.flatnonzero(count)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * width, pa.int32()), pa.array(total[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), lists], ["entry", "n", "total"])

    found = rows.select("_parts").mapInArrow(sums, "entry long, n long, total array<long>")
    added = [F.sum(F.col("total")[i]) for i in range(width)]
    moved = codebooks.copy()
    for row in found.groupBy("entry").agg(F.sum("n"), *added).collect():  # at most PARTS * ENTRIES rows
        moved[row[0] // n, row[0] % n] = [total // row[1] for total in row[2:]]
    return moved


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replaces ``_parts`` by ``code``, two hex digits for each part, and
    ``error``, the squared distance between the vector and its entries."""
    width = codebooks.shape[2]
    at = rows.columns.index("_parts")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.zeros((len(batch), PARTS), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for first, block in _parts(batch.column(at), width):
                for part in range(PARTS):
                    tree = BoxTree(block[:, part], LEAF)
                    starts, stops, entry = assign(tree, codebooks[part])
                    entry = np.repeat(entry, stops - starts)
                    gap = tree.points - codebooks[part][entry]
                    code[first + tree.order, part] = entry
                    error[first + tree.order] += (gap * gap).sum(axis=1)
            text = pa.array([c.tobytes().hex() for c in code], pa.string())
            others = [column for i, column in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, text, pa.array(error)], names)

    fields = [f for f in rows.schema.fields if f.name != "_parts"]
    fields += [StructField("code", StringType()), StructField("error", LongType())]
    names = [f.name for f in fields]
    return rows.mapInArrow(codes, StructType(fields))


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", carried: tuple[str, ...] = (), rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Key, ``carried`` columns, ``code`` and ``error`` of every vector, and the
    codebooks: entries by part, index and component.

    Vectors that are null, empty or hold null or non-finite components are
    left out, as are those of another length than most. A length that PARTS
    does not divide is filled up with zeros; components too large for an exact
    result count as LARGEST. Codebooks start as the parts of the vectors with
    the smallest keys (null first; equal keys by their components). With fewer
    vectors than ENTRIES, codebooks have as many entries as there are vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite, F.lit(False)))
    common = kept.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else PARTS
    kept = kept.where(F.size(vector) == size).select(key, *carried, F.col(vector).cast("array<double>").alias("_parts"))
    width = -(-size // PARTS)

    def integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.zeros((len(batch), PARTS * width), dtype=np.int32)
            values = batch.column(len(carried) + 1).flatten().to_numpy().reshape(len(batch), size)
            matrix[:, :size] = np.clip(np.floor(np.clip(values, -LARGEST, LARGEST) * SCALE), -LARGEST, LARGEST)
            packed = pa.array([row.tobytes() for row in matrix], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], names)

    schema = StructType([*kept.schema.fields[:-1], StructField("_parts", BinaryType())])
    names = schema.names
    rows = stored(kept.mapInArrow(integers, schema), "integers")
    first = rows.orderBy(F.col(key).asc_nulls_first(), "_parts").select("_parts").limit(ENTRIES).collect()
    start = np.frombuffer(b"".join(r[0] for r in first), dtype=np.int32).astype(np.int64)
    codebooks = start.reshape(len(first), PARTS, width).transpose(1, 0, 2).copy()
    if first:
        for _ in range(rounds):
            codebooks = learn_round(rows, codebooks)
    return encode(rows, codebooks), codebooks
