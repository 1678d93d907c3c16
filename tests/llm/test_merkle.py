"""The manifest against a plain tree built in memory."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from diskfleet.llm import merkle
from samples import documents, frame

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return sha(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS])


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node and each leaf's siblings, by plain loops."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for at in runs:
            run = nodes[at : at + fanout]
            for i in range(len(run)):
                for which in under[at + i]:
                    paths[which].append(("".join(run[:i]), "".join(run[i + 1 :])))
        under = [sum(under[at : at + fanout], []) for at in runs]
        nodes = [sha(*nodes[at : at + fanout]) for at in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_matches_a_plain_tree(spark, fanout):
    rows = documents(150)
    rows += [(-5, "lone", "en", "one row", 4), (None, "no id", None, "hot", 5), rows[40], rows[40]]
    df = frame(spark, rows).repartition(5).withColumn("root", F.lit("clash")).withColumn("leaf", merkle.row_digest(*FIELDS))
    found = merkle.row_proofs(df, "doc_id", "source", "leaf", fanout)
    assert set(found.columns) == {*df.columns, "subroot", "path"}
    found = found.withColumn("again", merkle.folded("leaf", "path")).withColumn("proof", merkle.path_digest("path")).collect()

    named = [dict(zip(("doc_id", "text", "lang", "source", "n_chars"), r)) for r in rows]
    order = sorted(named, key=lambda r: (r["source"] is not None, (r["source"] or "").encode(), r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    groups = [[leaf(r) for r in g] for _, g in groupby(order, key=lambda r: r["source"])]
    trees = [tree(g, fanout) for g in groups]
    root, tops = tree([t[0] for t in trees], fanout)
    expected = [
        (node, subroot, root, sha(*[b + a for b, a in path + top]))
        for group, (subroot, paths), top in zip(groups, trees, tops)
        for node, path in zip(group, paths)
    ]
    assert sorted((r["leaf"], r.subroot, r["root"], r.proof) for r in found) == sorted(expected)
    assert all(r.again == r["root"] for r in found)


def test_changed_rows_do_not_fit(spark):
    df = frame(spark).withColumn("leaf", merkle.row_digest(*FIELDS))
    changed = merkle.row_digest("doc_id", "source", "lang", "n_chars", F.concat("text", F.lit(" ")))
    found = merkle.row_proofs(df.withColumn("changed", changed), "doc_id", "source", "leaf")
    counts = found.groupBy(F.isnull("text").alias("same"), (merkle.folded("changed", "path") == F.col("root")).alias("fits")).count()
    assert {(r.same, r.fits) for r in counts.collect()} == {(True, True), (False, False)}


def test_small_tables(spark):
    df = frame(spark, [(1, "one", "en", "a", 3)]).withColumn("leaf", merkle.row_digest(*FIELDS))
    only = merkle.row_proofs(df, "doc_id", "source", "leaf").first()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert merkle.row_proofs(df.limit(0), "doc_id", "source", "leaf").count() == 0


def test_values_of_different_columns_do_not_read_alike(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None), (None, None)], "x string, y string")
    assert rows.select(merkle.row_digest("x", "y").alias("d")).distinct().count() == 6
