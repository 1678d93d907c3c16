"""Running sums over ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.sources.sinks import shared_root


def running_sums(df: DataFrame, group: str, order: Column, values: list[str]) -> DataFrame:
    """Replaces each of ``values`` by its sum over the row and all rows of its
    group that come before it in ``order``. Groups are not null, and no two
    rows of a group tie.

    Rows are sorted in ranges. Sums are taken within each range and the totals
    of the ranges before are added, so no task gathers a whole group.
    """
    shared_root(df.sparkSession)
    # Checkpointed, so that every later read finds rows in the same range.
    ranged = df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    totals = totals.select(group, "_range", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    summed = ranged.withColumns({v: F.sum(v).over(within) for v in values}).join(totals, [group, "_range"])
    return summed.withColumns({v: F.col(v) + F.col(f"_before_{v}") for v in values}).select(*df.columns)
