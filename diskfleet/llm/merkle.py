"""Merkle manifest of a dataset: one digest for all rows, and for every row a
short proof that it belongs to them.

The rows of each group, in order, are the leaves of a tree. A level is built by
a pivot: conditional aggregates put each parent's children into columns of
their own. All columns together give the parent's digest, the columns without
a node's own are its siblings. The group's last nodes are the leaves of one
more tree, whose last node stands for the dataset.

Only digests move between levels, texts are read once. A level has a third of
the rows of the one below, and no task needs a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.llm.common import stored

#: Children of a node.
FANOUT = 3


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: of each value's length in bytes and text, ``-`` for
    null, so that no two different rows read alike."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _placed(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """Adds each row's place in its group (``_place``, from 0), the group's
    ``_size`` and a number for it (``_tree``) that ascends with the groups.

    Rows are sorted in ranges, so a group may span many tasks; only the number
    of rows of each group in each range is added up.
    """
    order = (F.col(group).asc_nulls_first(), *order)
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    numbered = stored(numbered.withColumn("_range", F.shiftright("_at", 33)), "in_order")
    runs = numbered.groupBy(F.col("_range").alias("_r"), F.col(group).alias("_g")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_g")
    before = whole.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_r", "_g", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("_size"), F.min("_first").over(whole).alias("_tree"),
    )
    joined = numbered.join(stored(runs, "runs"), (F.col("_range") == F.col("_r")) & F.col(group).eqNullSafe(F.col("_g")))
    return joined.withColumn("_place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_r", "_g", "_shift")


def _parents(level: DataFrame, fanout: int) -> DataFrame:
    """The next level of all trees that have more than one node left."""
    slot = F.col("_place") % fanout
    children = [F.max(F.when(slot == i, F.col("_digest"))).alias(f"_child{i}") for i in range(fanout)]
    parents = level.where("_size > 1").groupBy("_tree", F.expr(f"_place div {fanout}").alias("_place")).agg(
        *children, F.expr(f"(max(_size) + {fanout - 1}) div {fanout}").alias("_size")
    )
    return parents.withColumn("_digest", F.sha2(F.concat_ws("", *[f"_child{i}" for i in range(fanout)]), 256))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves``, from these upwards."""
    levels = [stored(leaves, "leaves")]
    left = levels[0].agg(F.max("_size")).first()[0] or 0
    while left > 1:
        levels.append(stored(_parents(levels[-1], fanout), "level"))
        left = -(-left // fanout)
    return levels


def _last_nodes(levels: list[DataFrame]) -> DataFrame:
    """``_tree`` and ``_digest`` of the node that remains of every tree."""
    last = [level.where("_size = 1").select("_tree", "_digest") for level in levels]
    for more in last[1:]:
        last[0] = last[0].unionByName(more)
    return last[0]


def _with_paths(levels: list[DataFrame], ends: DataFrame, fanout: int) -> DataFrame:
    """Adds ``_path`` to the lowest level: the siblings before and after each
    node on the way up. ``ends`` has the path of every tree's last node, and
    columns that all its leaves get."""
    carried = [c for c in ends.columns if c not in ("_tree", "_path")]
    above = None
    for level in reversed(levels):
        found = level.where("_size = 1").join(ends, "_tree")
        if above is not None:
            children = [f"_child{i}" for i in range(fanout)]
            over = above.select("_tree", F.col("_place").alias("_over"), *[F.col(c).alias(f"_of{c}") for c in children], "_path", *carried)
            under = level.where("_size > 1").withColumn("_over", F.expr(f"_place div {fanout}")).join(over, ["_tree", "_over"])
            siblings = F.lit(None)
            for i in range(fanout):
                sides = [F.concat_ws("", *[f"_of{c}" for c in side]) for side in (children[:i], children[i + 1 :])]
                both = F.struct(sides[0].alias("before"), sides[1].alias("after"))
                siblings = F.when(F.col("_place") % fanout == i, both).otherwise(siblings)
            under = under.withColumn("_path", F.concat(F.array(siblings), "_path"))
            found = found.unionByName(under.select(*found.columns))
        above = found
    return above


def row_proofs(rows: DataFrame, key: str, group: str, digest: str, fanout: int = FANOUT) -> DataFrame:
    """All rows and columns of ``rows``, with ``subroot``, the digest of the
    row's group, ``root``, that of the dataset, and ``path``, an array of the
    digests that stand ``before`` and ``after`` the row's branch on each level
    from the bottom to the root. Columns of these names are replaced.

    Rows stand in order of their group (null first) and, within it, of their
    key (null first); equal keys are ordered by ``digest``. Equal rows keep
    places of their own, in any order, as their digests are the same. An
    empty table gives an empty one.
    """
    added = ("subroot", "root", "path")
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in added]).alias("_row")
    # Stored, as sorting reads its input twice.
    bare = stored(rows.select(row, F.col(group).alias("_group"), F.col(key).alias("_key"), F.col(digest).alias("_digest")), "digests")
    leaves = _placed(bare, "_group", F.col("_key").asc_nulls_first(), F.col("_digest")).drop("_group", "_key")
    levels = _levels(leaves, fanout)

    groups = _last_nodes(levels).select(F.lit(0).alias("_all"), F.col("_tree").alias("_of"), F.col("_digest"))
    tops = _levels(_placed(groups, "_all", F.col("_of")).drop("_all"), fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = _last_nodes(tops).select("_tree", F.col("_digest").alias("root"), nothing.alias("_path"))
    ends = _with_paths(tops, root, fanout).select(F.col("_of").alias("_tree"), F.col("_digest").alias("subroot"), "root", "_path")
    proved = _with_paths(levels, stored(ends, "groups"), fanout)
    return proved.select("_row.*", "subroot", "root", F.col("_path").alias("path"))


def folded(digest: str | Column, path: str | Column) -> Column:
    """The root that follows from a row's digest and its path. It equals the
    dataset's root only if the row is unchanged."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def path_digest(path: str | Column) -> Column:
    """One digest for all siblings on a path, from the bottom up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)
