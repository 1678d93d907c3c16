"""Nearest neighbours by inner product: a neighbour graph, then an exact check.

NN-descent: a neighbour of a neighbour is likely a neighbour. Every round joins
each vector's neighbours with each other and keeps the best found. Queries walk
the graph greedily, from their own neighbours to those of the best so far.
Equal vectors are one node of the graph, and blocks that start it are split by
hash, so no task ever holds an unbounded group.

How much a graph finds depends on how the vectors lie; without clusters it
misses many. So what it finds only sets the score that others must reach, and a
check of all nodes against it adds those that were missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.llm.common import stored
from diskfleet.operators.sizing import broadcast_if_small

#: Neighbours of a node, and rounds of neighbours of neighbours.
DEGREE = 32
ROUNDS = 4
#: Pivots whose cells start the graph: a bounded sample of the vectors.
MAX_PIVOTS = 1024
BLOCK = 512
STARTS = 2
#: Candidates a query keeps while it walks the graph, and its steps.
BEAM = 64
STEPS = 2
MAX_BROADCAST_ROWS = 200_000
#: Vectors of a block of the exact check, and block pairs that pass to Python at a time.
CHECKED_BLOCK = 2048
PAIR_ROWS = 4
#: Cosines in single precision are at most this far off.
ROUNDING = 1e-3


def _matrix(column: pa.Array, kind=np.float32) -> np.ndarray:
    """Rows of a binary column as vectors."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def usable(vectors: DataFrame, vector: str) -> Column:
    """True for vectors without null, infinite or NaN components that are not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _within_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """For rows of (ids, directions, lengths, worst scores): each member's best
    others in the row, where they beat what it has. A member's own length does
    not change their order, so scores leave it out."""
    for batch in batches:
        ids, vectors, lengths, worst = (batch.column(i) for i in range(4))
        bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        all_ids, all_worst = ids.flatten().to_numpy(), worst.flatten().to_numpy(zero_copy_only=False)
        all_lengths = lengths.flatten().to_numpy(zero_copy_only=False)
        matrix = _matrix(vectors.flatten(), np.float16).astype(np.float32) if len(all_ids) else None
        nodes, others, found = [], [], []
        for a, b in zip(bounds, bounds[1:]):
            if b - a < 2:
                continue
            scores = matrix[a:b] @ matrix[a:b].T * all_lengths[a:b]
            scores[all_ids[a:b, None] == all_ids[None, a:b]] = -np.inf
            k = min(most, b - a - 1)
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < b - a else np.argsort(-scores, axis=1)[:, :k]
            value = np.take_along_axis(scores, top, axis=1)
            better = value > all_worst[a:b, None]
            row, col = np.nonzero(better)
            nodes.append(all_ids[a:b][row])
            others.append(all_ids[a:b][top[row, col]])
            found.append(value[row, col])
        if nodes:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(nodes)), pa.array(np.concatenate(others)), pa.array(np.concatenate(found).astype(np.float32))],
                ["node", "other", "score"],
            )


_EDGES = "node long, other long, score float"


def _top(edges: DataFrame, by: str, order: list[Column], most: int) -> DataFrame:
    ranked = edges.withColumn("_n", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
    return ranked.where(F.col("_n") <= most).drop("_n")


def _joined_locally(members: DataFrame, nodes: DataFrame, group: str, most: int) -> DataFrame:
    """Compares all ``node``s that share a ``group`` with each other."""
    small = broadcast_if_small(nodes.select(F.col("id").alias("node"), "short", "length"), MAX_BROADCAST_ROWS)
    rows = members.join(small, "node").groupBy(group).agg(F.collect_list(F.struct("node", "short", "length", "worst")).alias("m"))
    return rows.select("m.node", "m.short", "m.length", "m.worst").mapInArrow(lambda b: _within_groups(b, most), _EDGES)


def build_graph(nodes: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """Edges (``node``, ``other``, ``score``) to about the ``degree`` nearest
    nodes of every node. ``nodes`` has ``id``, ``vector``, and its
    direction and length as ``short`` and ``length``."""
    count = nodes.count()
    pivots = min(MAX_PIVOTS, max(1, 2 * count // BLOCK))
    edges = None
    for start in range(STARTS):
        sample = nodes.select("vector", F.xxhash64(F.lit(start), "id").alias("h")).orderBy("h").limit(pivots).collect()
        centres = np.array([np.frombuffer(r["vector"], dtype=np.float32) for r in sample] or [[0.0]]).T

        @F.pandas_udf("int")
        def cell(vectors):
            matrix = np.frombuffer(b"".join(vectors), dtype=np.float32).reshape(len(vectors), -1)
            return vectors.__class__((matrix @ centres).argmax(axis=1).astype(np.int32))

        celled = nodes.select(F.col("id").alias("node"), cell("vector").alias("cell"))
        sizes = celled.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_parts"))  # at most MAX_PIVOTS rows
        part = F.pmod(F.xxhash64("node", F.lit(start)), F.col("_parts"))
        blocks = celled.join(F.broadcast(sizes), "cell").select(
            "node", F.struct("cell", part.alias("part")).alias("block"), F.lit(float("-inf")).cast("float").alias("worst")
        )
        found = _joined_locally(blocks, nodes, "block", degree)
        edges = found if edges is None else edges.unionByName(found)
    nearest = [F.col("score").desc(), F.col("other")]
    edges = stored(_top(edges.dropDuplicates(["node", "other"]), "node", nearest, degree), "graph")
    for step in range(rounds):
        worst = edges.groupBy("node").agg(F.min("score").alias("worst"))
        # Backward edges of very popular nodes are thinned out by a hash.
        back = edges.select(F.col("other").alias("group"), "node", F.xxhash64("node", "other", F.lit(step)).alias("h"))
        back = _top(back, "group", [F.col("h")], degree).drop("h")
        around = edges.select(F.col("node").alias("group"), F.col("other").alias("node")).unionByName(back).distinct()
        found = _joined_locally(around.join(worst, "node"), nodes, "group", degree // 2)
        better = edges.unionByName(found).dropDuplicates(["node", "other"])
        edges = stored(_top(better, "node", nearest, degree), "graph")
    return edges


def _scored(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds the inner product of ``query`` and ``other``, in double precision."""
    one = nodes.select(F.col("id").alias("query"), F.col("vector").alias("_q"))
    other = broadcast_if_small(nodes.select(F.col("id").alias("other"), F.col("vector").alias("_o")), MAX_BROADCAST_ROWS)

    @F.pandas_udf("double")
    def product(a, b):
        left, right = (np.frombuffer(b"".join(x), dtype=np.float32).reshape(len(x), -1).astype(np.float64) for x in (a, b))
        return a.__class__(np.einsum("ij,ij->i", left, right))

    joined = pairs.join(other, "other").join(broadcast_if_small(one, MAX_BROADCAST_ROWS), "query")
    return joined.withColumn("score", product("_q", "_o")).drop("_q", "_o")


def search_graph(queries: DataFrame, nodes: DataFrame, graph: DataFrame, beam: int = BEAM, steps: int = STEPS) -> DataFrame:
    """``query``, ``other`` and ``score`` of the best nodes found for each node in ``queries``."""
    links = graph.select(F.col("node").alias("_from"), F.col("other").alias("_to"))
    own = queries.select(F.col("node").alias("query"), F.col("node").alias("other"))
    first = own.unionByName(graph.join(queries, "node").select(F.col("node").alias("query"), "other"))
    nearest = [F.col("score").desc(), F.col("other")]
    seen = stored(_scored(first, nodes).withColumn("open", F.col("query") != F.col("other")), "walk")
    for _ in range(steps):
        ahead = seen.where("open").join(links, F.col("other") == F.col("_from")).select("query", F.col("_to").alias("other")).distinct()
        new = _scored(ahead.join(seen, ["query", "other"], "left_anti"), nodes).withColumn("open", F.lit(True))
        both = seen.withColumn("open", F.lit(False)).unionByName(new)
        seen = stored(_top(both, "query", nearest, beam), "walk")
    return seen.drop("open")


def _blocks(rows: DataFrame, count: int) -> DataFrame:
    """``id``, ``floor`` and ``vector`` of ``count`` rows in blocks, each one row of bytes."""
    parts = max(1, -(-count // CHECKED_BLOCK))

    def packed(block: pa.Table) -> pa.Table:
        columns = [block["id"].to_numpy().tobytes(), block["floor"].to_numpy().tobytes(), b"".join(block["vector"].to_pylist())]
        return pa.table([pa.array([c]) for c in columns], names=["ids", "floors", "vectors"])

    rows = rows.select("id", "floor", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    dealt = rows.repartition(min(parts, max(8, parts // 16)), "part").groupBy("part")
    return stored(dealt.applyInArrow(packed, "ids binary, floors binary, vectors binary"), "blocks")


def _reaching(pair: dict, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Queries, nodes and scores of a block pair where the score reaches the
    query's floor: at most the ``most`` best of each query."""
    sides = []
    for side in ("q", "o"):
        ids, floors = (np.frombuffer(pair[f"{c}_{side}"], dtype=t) for c, t in (("ids", np.int64), ("floors", np.float64)))
        matrix = _matrix(pa.array([pair[f"vectors_{side}"]])).reshape(len(ids), -1).astype(np.float64)
        sides.append((ids, floors, matrix, np.linalg.norm(matrix, axis=1)))
    (queries, floors, left, left_length), (nodes, _, right, right_length) = sides
    # Single precision finds the few rows and columns that double precision decides.
    longest = right_length.max()
    rough = (left / left_length[:, None]).astype(np.float32) @ (right / right_length[:, None]).astype(np.float32).T
    near = (rough + np.float32(ROUNDING)) * (right_length / longest).astype(np.float32) >= (floors / left_length / longest).astype(np.float32)[:, None]
    a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    if not len(a):
        return None
    scores = left[a] @ right[b].T
    row, col = np.nonzero(scores >= (floors[a] - 1e-12 * left_length[a] * longest)[:, None])
    order = np.lexsort((nodes[b[col]], -scores[row, col], row))
    row, col = row[order], col[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    one, other = a[row[kept]], b[col[kept]]
    return queries[one], nodes[other], np.einsum("ij,ij->i", left[one], right[other])


def missed_by_graph(floors: DataFrame, nodes: DataFrame, most: int) -> DataFrame:
    """``query``, ``other`` and ``score`` of all nodes that reach the ``floor``
    of a ``query``, found or not; at least the ``most`` best of each.

    Compares all queries with all nodes. Blocks are stored once and paired
    without a shuffle, so only the work grows with the pairs."""
    asked = floors.join(nodes.select(F.col("id").alias("query"), "vector"), "query").select(F.col("query").alias("id"), "floor", "vector")
    one = _blocks(asked, floors.count())
    other = _blocks(nodes.select("id", F.lit(0.0).alias("floor"), "vector"), nodes.count())
    one, other = (df.select(*[F.col(c).alias(f"{c}_{x}") for c in df.columns]) for df, x in ((one, "q"), (other, "o")))

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found = _reaching(batch.slice(row, 1).to_pylist()[0], most)
                if found is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query", "other", "score"])

    pairs = one.crossJoin(other.hint("shuffle_replicate_nl"))
    return stored(pairs.mapInArrow(reaching, "query long, other long, score double"), "reaching", PAIR_ROWS)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", rounds: int = ROUNDS
) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``queries`` selects.

    Nearness is the inner product, in double precision; ties go to the smaller
    key. Returns ``query_id``, ``rank`` (from 1), key and ``score``. Vectors
    that are null, zero or hold null or non-finite components take no part,
    nor do those with fewer or more components than most. Keys are unique
    integers.
    """
    sized = vectors.where(usable(vectors, vector)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    common = sized.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sized = sized.where(F.size("v") == (common["n"] if common else 0))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = batch.column(1).flatten().to_numpy().astype(np.float32).reshape(len(batch), -1)
                # Half precision holds directions well, whatever the lengths.
                length = np.linalg.norm(matrix.astype(np.float64), axis=1)
                unit = (matrix / np.maximum(length, np.finfo(np.float64).tiny)[:, None]).astype(np.float16)
                columns = [pa.array([row.tobytes() for row in m]) for m in (matrix, unit)]
                columns.append(pa.array(length.astype(np.float32)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["id", "asks", "vector", "short", "length"])

    rows = stored(sized.mapInArrow(packed, "id long, asks boolean, vector binary, short binary, length float"), "vectors")
    firsts = [F.first(c).alias(c) for c in ("short", "length")]
    nodes = stored(rows.groupBy("vector").agg(F.min("id").alias("id"), *firsts), "nodes")
    graph = build_graph(nodes, rounds=rounds)
    named = nodes.select(F.col("vector").alias("_v"), F.col("id").alias("node"))
    member = rows.join(named, F.col("vector") == F.col("_v")).select("id", "asks", "node")
    found = search_graph(member.where("asks").select("node").distinct(), nodes, graph)
    # Of equal vectors only the k + 1 smallest keys can be among the nearest.
    copies = _top(member.select("node", "id"), "node", [F.col("id")], k + 1)
    copies = copies.select(F.col("node").alias("other"), F.col("id").alias(key))

    def best(found: DataFrame) -> DataFrame:
        return _top(found.join(copies, "other"), "query", [F.col("score").desc(), F.col(key)], k + 1)

    full = F.when(F.count(F.lit(1)) == k + 1, F.min("score"))
    floors = stored(best(found).groupBy("query").agg(F.coalesce(full, F.lit(float("-inf"))).alias("floor")), "floors")
    both = found.unionByName(missed_by_graph(floors, nodes, k + 1)).groupBy("query", "other").agg(F.max("score").alias("score"))
    nearest = best(both)
    asked = member.where("asks").select(F.col("id").alias("query_id"), F.col("node").alias("query"))
    answers = asked.join(nearest, "query").where(F.col("query_id") != F.col(key))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(key)))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
