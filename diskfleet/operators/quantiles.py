"""Quantile summaries.

Exact quantiles follow the discrete definition: quantile p of n values is
the smallest observed value v with at least p * n values at or below v.

:func:`exact_quantiles` computes them without ever sending one group's data
to one task. Values are first counted per (group, value), a shuffle that
spreads by value and combines on the map side. Each group's distinct values
are then cut into buckets at approximate splitters; prefix counts are taken
over buckets (a window of at most ``buckets`` rows per group) and within
buckets (a window over about distinct-values / buckets rows). The quantile
is the value whose running count first reaches ceil(p * n), computed in
exact decimal arithmetic.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.sources.sinks import shared_root

# Distinct values per bucket that one window task is meant to hold.
VALUES_PER_BUCKET = 200_000
MAX_BUCKETS = 4096
# Per-group side tables (splitters, totals, offsets) are broadcast up to
# this many rows.
MAX_BROADCAST_GROUPS = 200_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with nulls matching nulls; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """(group..., ``_v``, ``_c``): how often each value occurs per group,
    null values included, checkpointed into the session's checkpoint folder.

    The table is small next to the input (distinct values per group), and
    everything downstream reads it without recomputing the input.
    """
    shared_root(df.sparkSession)
    return (
        df.groupBy(*group_cols, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .checkpoint()
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    probs: list[float],
    names: list[str],
    values_per_bucket: int = VALUES_PER_BUCKET,
    with_stats: bool = False,
) -> DataFrame:
    """Exact discrete quantiles of ``value`` per group, with one column per
    name in ``names``. Without ``with_stats`` there is one row per group
    that has a non-null value; with it, one row per group, plus ``min``,
    ``max`` and ``count`` (non-null values), the quantiles being null for
    a group without non-null values.

    Null group keys form groups of their own. The input is read once, into
    the checkpointed :func:`value_counts` table.
    """
    g = list(group_cols) or ["_one"]
    source = df if group_cols else df.withColumn("_one", F.lit(1))
    result = quantiles_from_counts(
        value_counts(source, g, value), g, probs, names, values_per_bucket, with_stats
    )
    return result if group_cols else result.drop("_one")


def quantiles_from_counts(
    every: DataFrame,
    g: list[str],
    probs: list[float],
    names: list[str],
    values_per_bucket: int = VALUES_PER_BUCKET,
    with_stats: bool = False,
) -> DataFrame:
    """:func:`exact_quantiles` over a :func:`value_counts` table."""
    counts = every.where(F.col("_v").isNotNull())
    totals = every.groupBy(*g).agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c"))), F.lit(0)).alias("_n"),
        F.count("_v").alias("_d"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    sizes = totals.agg(F.max("_d").alias("d"), F.count(F.lit(1)).alias("groups")).first()
    max_distinct, groups = sizes["d"] or 0, sizes["groups"]
    buckets = min(MAX_BUCKETS, max(1, math.ceil(max_distinct / values_per_bucket)))

    def small(side: DataFrame, rows: int) -> DataFrame:
        # Side tables have one row per group (or per group and bucket).
        return F.broadcast(side) if rows <= MAX_BROADCAST_GROUPS else side

    if buckets == 1:
        # Every group has at most values_per_bucket distinct values, so one
        # window task per group holds a bounded number of rows.
        within = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        running = counts.withColumn("_cum", F.sum("_c").over(within))
    else:
        cuts = [i / buckets for i in range(1, buckets)]
        splitters = counts.groupBy(*g).agg(F.percentile_approx("_v", cuts, 10000).alias("_s"))
        placed = null_safe_join(counts, small(splitters, groups), g).withColumn(
            "_b", F.size(F.filter("_s", lambda s: s < F.col("_v")))
        ).drop("_s")
        per_bucket = placed.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
        before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_bucket.withColumn(
            "_off", F.coalesce(F.sum("_bc").over(before), F.lit(0))
        ).drop("_bc")
        located = null_safe_join(placed, small(offsets, groups * buckets), g + ["_b"])
        within = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        running = located.withColumn("_cum", F.col("_off") + F.sum("_c").over(within))
    sized = null_safe_join(running, small(totals.select(*g, "_n"), groups), g)

    hits = []
    aggs = []
    for p, name in zip(probs, names):
        # ceil(p * n) in exact decimal arithmetic, at least 1.
        target = F.greatest(
            F.ceil(F.lit(Decimal(str(p))) * F.col("_n").cast("decimal(38,0)")), F.lit(1)
        )
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        hits.append(hit)
        aggs.append(F.max(F.when(hit, F.col("_v"))).alias(name))
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    result = sized.where(any_hit).groupBy(*g).agg(*aggs)
    if with_stats:
        result = null_safe_join(
            totals.select(
                *g,
                F.col("_min").alias("min"),
                F.col("_max").alias("max"),
                F.col("_n").cast("bigint").alias("count"),
            ),
            small(result, groups),
            g,
            "left",
        )
    return result
