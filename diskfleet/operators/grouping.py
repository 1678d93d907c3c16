"""Grouping building blocks: top-k, distinct disk-days, calendar filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskfleet.functions import annualized_failure_rate


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Sort followed by limit plans as ``TakeOrderedAndProject``: every
    partition keeps only its own k best rows, so just k rows per partition
    reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def failed(col: str = "failure") -> Column:
    """True on rows flagged failed (failure = 1); false for 0 and null."""
    return F.coalesce(F.col(col) == 1, F.lit(False))


def disk_days(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Distinct (serial_number, day) units per group, with a failed flag.

    One row per (group, serial_number, day): ``failed`` is true when any of
    its rows has failure = 1, so repeated rows never count twice. The
    aggregate combines on the map side before the shuffle on its full key,
    which spreads well even when one group holds most rows.
    """
    return df.groupBy(*group_cols, "serial_number", "day").agg(
        F.bool_or(failed()).alias("failed")
    )


def failure_rates(units: DataFrame, group_cols: list[str]) -> DataFrame:
    """drive_days, failures and afr per group from :func:`disk_days` units."""
    return (
        units.groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias("drive_days"),
            F.count_if("failed").alias("failures"),
        )
        .withColumn("afr", annualized_failure_rate("failures", "drive_days"))
    )


def calendar(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Every calendar day from the earliest to the latest ``day_col`` value.

    The day list is generated from one aggregated row, so its size is the
    length of the span, independent of the number of input rows.
    """
    bounds = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias(day_col)
    )


def fill_calendar(per_day: DataFrame, day_col: str, value_cols: list[str]) -> DataFrame:
    """Every day from the first to the last day of ``per_day``, with its
    values, and zeros for days that have no row.

    ``per_day`` holds at most one row per day, so it is packed into one map
    (its size is the length of the span) and the days are generated from
    it: one pass, no join back to the daily table.
    """
    entry = F.struct(F.col(day_col).alias("k"), F.struct(*value_cols).alias("v"))
    packed = per_day.agg(
        F.min(day_col).alias("_lo"),
        F.max(day_col).alias("_hi"),
        F.map_from_entries(F.collect_list(entry)).alias("_m"),
    )
    days = packed.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias(day_col), "_m"
    )
    found = F.try_element_at(F.col("_m"), F.col(day_col))
    return days.select(
        day_col,
        *[F.coalesce(found.getField(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols],
    )
