"""Near duplicates among vectors: all pairs above a cosine, found exactly by a
dual traversal of a cover tree.

The tree stands over a bounded sample of the vectors. Its levels are nested and
halve the distance that parts their nodes. Each vector belongs to the nearest
node of the lowest level, and every node knows how far its vectors reach
(covering radius). Going down the tree with pairs of nodes, a pair is dropped if
its vectors are all too far apart, and linked whole if they are all near enough.
Neighbouring nodes then form blocks, and Spark compares the vectors of the
block pairs that are left. Blocks are stored once, one row for each part of a
block, and tasks read the rows they pair. So disk and shuffle grow with the
vectors, not with the pairs.

Equal vectors are compared once, and counted. A task sees two parts at a time
and returns each vector's number of links and one vector it is connected with,
never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from diskfleet.llm.common import stored
from diskfleet.llm.graph import connected_components
from diskfleet.llm.neighbours import usable

SIMILARITY = 0.95
#: Vectors the tree is built from: a bounded sample, sent to all tasks.
MAX_NODES = 2048
#: Vectors of a block.
BLOCK = 2048
#: Files the parts are stored in, at least; tasks pair them file by file.
MIN_FILES = 8
#: Pairs of parts that pass to Python at a time.
PAIR_ROWS = 4
#: Cosines in single precision are at most this far off.
ROUNDING = 1e-3
#: Distances this close to a bound are not trusted to either side of it.
SLACK = 1e-6


class CoverTree:
    """Nested levels of nodes over unit vectors. The first ``levels[i]`` of
    ``nodes`` are level i; nodes of a level are more than its distance apart
    and those of the next are within it of one of them."""

    def __init__(self, sample: np.ndarray, smallest: float):
        apart = np.sqrt(np.maximum(0, 2 - 2 * sample @ sample.T))
        order, self.levels, distance = [0], [1], 1.0
        nearest = apart[0].copy()
        while distance > smallest:
            while nearest.max() > distance:
                order.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, apart[order[-1]])
            self.levels.append(len(order))
            distance /= 2
        self.nodes, self.apart = sample[order], apart[np.ix_(order, order)]
        self.parents = [self.apart[:n, :m].argmin(axis=1) for m, n in zip(self.levels, self.levels[1:])]
        for parent, m in zip(self.parents, self.levels):
            parent[:m] = np.arange(m)  # a node is its own first child

    def in_order(self) -> np.ndarray:
        """The lowest nodes, those of one branch next to each other."""
        branch = [np.arange(self.levels[-1])]
        for parent in reversed(self.parents):
            branch.append(parent[branch[-1]])
        return np.lexsort(branch)

    def near_pairs(self, reach: np.ndarray, within: float) -> tuple[np.ndarray, np.ndarray]:
        """Two tables over pairs of the lowest nodes: whether some of their
        vectors may be ``within`` that distance, and whether all are for
        certain. ``reach``: each node's covering radius, -inf without vectors."""
        radii = [reach]
        for parent, m in zip(reversed(self.parents), reversed(self.levels[:-1])):
            radius = np.full(m, -np.inf)
            np.maximum.at(radius, parent, self.apart[np.arange(len(parent)), parent] + radii[-1])
            radii.append(radius)
        some, every = np.ones((1, 1), dtype=bool), np.zeros((1, 1), dtype=bool)
        for level, (n, radius) in enumerate(zip(self.levels, reversed(radii))):
            if level:
                parent = self.parents[level - 1]
                some, every = some[np.ix_(parent, parent)], every[np.ix_(parent, parent)]
            both = radius[:, None] + radius[None]
            some &= every | (self.apart[:n, :n] - both <= within + SLACK)
            every |= some & (self.apart[:n, :n] + both <= within - SLACK)
        return some, every


def _units(column: pa.Array, kind: type) -> np.ndarray:
    """Directions of the vectors in a binary column, in double precision."""
    matrix = np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def _connected(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns with ids ``left`` and ``right``: the smallest id
    each is connected with."""
    most = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right[None], most).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], most).min(axis=0))
        if np.array_equal(new_left, left) and np.array_equal(new_right, right):
            return left, right
        left, right = new_left, new_right


def _packed(rows: pa.Table) -> pa.Table:
    """One row for a part of a block: its ids, copies and vectors as bytes."""
    columns = [rows["block"][:1], rows["part"][:1]]
    columns += [pa.array([rows[c].to_numpy().astype(np.int64).tobytes()]) for c in ("id", "copies")]
    return pa.table([*columns, pa.array([b"".join(rows["vector"].to_pylist())])], names=["block", "part", "ids", "copies", "vectors"])


def _compare(pair: dict, kind: type, similarity: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, links and roots of the vectors linked between two parts, or within one."""
    sides = []
    for side in "ab":
        ids, copies = (np.frombuffer(pair[f"{c}_{side}"], dtype=np.int64) for c in ("ids", "copies"))
        matrix = np.frombuffer(pair[f"vectors_{side}"], dtype=kind).reshape(len(ids), -1).astype(np.float64)
        sides.append((ids, copies, matrix / np.linalg.norm(matrix, axis=1)[:, None]))
    within = (pair["a"], pair["part_a"]) == (pair["b"], pair["part_b"])
    # Single precision finds the few rows and columns that double precision decides.
    rough = sides[0][2].astype(np.float32) @ sides[1][2].astype(np.float32).T >= similarity - ROUNDING
    if within:
        np.fill_diagonal(rough, False)
    if not rough.any():
        return []
    one, other = ([c[rough.any(axis=axis)] for c in side] for axis, side in zip((1, 0), sides))
    linked = (one[2] @ other[2].T >= similarity) & (one[0][:, None] != other[0][None])
    a, b = linked.any(axis=1), linked.any(axis=0)
    if not a.any():
        return []
    one, other, linked = [c[a] for c in one], [c[b] for c in other], linked[np.ix_(a, b)]
    roots = _connected(linked, one[0], other[0])
    found = [(one[0], linked @ other[1], roots[0])]
    return found if within else [*found, (other[0], one[1] @ linked, roots[1])]


def _compared(parts: DataFrame, kind: type, similarity: float) -> DataFrame:
    """``id``, ``links`` and ``root`` of the links found between ``parts``: rows
    of :func:`_packed` with ``near``, the blocks to compare each with."""
    one, other = (
        parts.select(F.col("block").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("part", "ids", "copies", "vectors", "near")]) for x in "ab"
    )
    wanted = F.array_contains("near_a", F.col("b")) & ((F.col("a") < F.col("b")) | (F.col("part_a") <= F.col("part_b")))
    pairs = one.join(other.drop("near_b").hint("shuffle_replicate_nl"), wanted).drop("near_a")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for columns in _compare(batch.slice(row, 1).to_pylist()[0], kind, similarity):
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["id", "links", "root"])

    return pairs.mapInArrow(compare, "id long, links long, root long")


def _blocks(tree: CoverTree, cells: pd.DataFrame, within: float) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Blocks of neighbouring nodes (``cell``, ``block``, ``parts``), the block
    pairs to compare (``a``, ``b``), and the blocks that are linked whole
    (``block``, ``more``: vectors they are linked with, ``root``)."""
    m = tree.levels[-1]
    reach, count = np.full(m, -np.inf), np.zeros(m, dtype=np.int64)
    reach[cells["cell"]], count[cells["cell"]] = cells["reach"], cells["n"]
    order = [c for c in tree.in_order() if count[c]]
    block, size = [], 0
    for cell in order:  # a node that is too large is a block of its own
        start = not block or size + count[cell] > BLOCK
        block.append(block[-1] + start if block else 0)
        size = count[cell] + (0 if start else size)
    first = np.flatnonzero(np.diff(block, prepend=-1))
    parts = -(-np.add.reduceat(count[order], first) // BLOCK)
    some, every = (table[np.ix_(order, order)] for table in tree.near_pairs(reach, within))
    some = np.logical_or.reduceat(np.logical_or.reduceat(some, first, axis=0), first, axis=1)
    every = np.logical_and.reduceat(np.logical_and.reduceat(every, first, axis=0), first, axis=1)
    a, b = np.nonzero(np.triu(some & ~every))
    by_cell = cells.set_index("cell").loc[order]
    copies = np.add.reduceat(by_cell["copies"].to_numpy(), first)
    least = np.minimum.reduceat(by_cell["least"].to_numpy(), first)
    whole = np.flatnonzero(every.any(axis=1))
    root = _connected(every, least, least)[0]
    return (
        pd.DataFrame({"cell": order, "block": block, "parts": parts[block]}).astype("int64"),
        pd.DataFrame({"a": a, "b": b}).astype("int64"),
        pd.DataFrame({"block": whole, "more": every[whole] @ copies, "itself": every[whole, whole], "root": root[whole]}),
    )


def _links(nodes: DataFrame, kind: type, similarity: float) -> DataFrame:
    """``id``, ``links`` and ``root`` of all links between different vectors
    (``id``, ``copies``, ``vector``); several rows for each vector."""
    spark = nodes.sparkSession
    size = min(MAX_NODES, 2 * int(nodes.count() ** 0.5) + 1)
    sample = nodes.select("vector", F.xxhash64("id").alias("h")).orderBy("h").limit(size).collect()
    within = (2 - 2 * similarity) ** 0.5
    tree = CoverTree(_units(pa.array([r[0] for r in sample]), kind), within / 4)
    centres = tree.nodes

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cosine = _units(batch.column(2), kind) @ centres.T
                cell = cosine.argmax(axis=1)
                reach = np.sqrt(np.maximum(0, 2 - 2 * cosine[np.arange(len(cell)), cell]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(reach)], ["id", "copies", "vector", "cell", "reach"])

    placed = stored(nodes.mapInArrow(nearest, "id long, copies long, vector binary, cell long, reach double"), "cells")
    cells = placed.groupBy("cell").agg(  # at most MAX_NODES rows
        F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies"), F.max("reach").alias("reach"), F.min("id").alias("least")
    )
    blocks, pairs, whole = _blocks(tree, cells.toPandas(), within)

    of_cell = F.broadcast(spark.createDataFrame(blocks))  # at most MAX_NODES rows
    members = placed.join(of_cell, "cell").select("block", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "copies", "vector")
    near = [(int(a), b.tolist()) for a, b in pairs.groupby("a")["b"]]  # at most MAX_NODES rows
    near = F.broadcast(spark.createDataFrame(near, "block long, near array<long>"))
    count = int(blocks[["block", "parts"]].drop_duplicates()["parts"].sum())
    dealt = members.repartition(min(count, max(MIN_FILES, count // 16)), "block", "part").groupBy("block", "part")
    packed = dealt.applyInArrow(_packed, "block long, part long, ids binary, copies binary, vectors binary")
    compared = _compared(stored(packed.join(near, "block", "left"), "parts"), kind, similarity)

    together = F.broadcast(spark.createDataFrame(whole, "block long, more long, itself boolean, root long"))  # at most MAX_NODES rows
    more = F.col("more") - F.when(F.col("itself"), F.col("copies")).otherwise(0)
    return compared.unionByName(members.join(together, "block").select("id", more.alias("links"), "root"))


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """Key, ``n_links`` and ``component_id`` of every row: how many other rows
    have a vector with at least this cosine (above 0) to its own, and the
    smallest key it is connected with, directly or through others.

    Cosines are in double precision. Vectors that are null, zero or hold null
    or non-finite components are linked with nothing, nor are those of another
    length than most. Rows with equal vectors are linked, whether or not their
    keys are equal or null.
    """
    fits = usable(vectors, vector)
    common = vectors.where(fits).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    fits = fits & (F.size(vector) == (common["n"] if common else 0))
    kept = vectors.select(F.col(key).alias("_key"), F.when(fits, F.col(vector)).alias("vector"))
    kind = np.float32 if kept.schema["vector"].dataType.elementType.simpleString() == "float" else np.float64

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if v is None else np.array(v, dtype=kind).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["_key", "vector"])

    schema = StructType([kept.schema["_key"], StructField("vector", BinaryType())])
    rows = stored(kept.mapInArrow(packed, schema).withColumn("_row", F.monotonically_increasing_id()), "vectors")
    nodes = rows.where("vector is not null").groupBy("vector").agg(
        F.min("_row").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("_key").alias("_least")
    )
    nodes = stored(nodes, "different_vectors")
    alone = rows.where("vector is null").select(F.col("_key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("_key").alias("component_id"))
    if nodes.isEmpty():
        return alone
    links = stored(_links(nodes.select("id", "copies", "vector"), kind, similarity), "links", PAIR_ROWS)
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    # Digests stand for the vectors from here on: an eighth of their bytes or less.
    digest = F.unhex(F.sha2("vector", 256)).alias("digest")
    named = nodes.select("id", "copies", "_least", digest)
    grouped = named.join(counts, "id", "left").join(joined, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
    least = grouped.groupBy("root").agg(F.min("_least").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    found = stored(grouped.join(least, "root").select("digest", n_links.alias("n_links"), "component_id"), "components")
    keyed = rows.where("vector is not null").select(F.col("_key").alias(key), digest)
    return keyed.join(found, "digest").select(key, "n_links", "component_id").unionByName(alone)
