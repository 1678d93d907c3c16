"""Latest row per key.

The latest row is found with an aggregate, ``max`` over a struct whose
fields are the ordering columns followed by the payload, instead of a
``row_number`` window. Struct comparison is field by field with null below
every value, which is exactly "each ordering column descending, nulls last".
An aggregate combines partially on the map side, so a disk with a huge
number of rows never lands whole in one task, and only one row per key and
map partition crosses the shuffle.

Hardly any rows share a disk and day, so there is nothing to combine by that key:
Spark would sort all rows of every input split only to pass them on. Such
rows are shuffled first and sorted once, in partitions of even size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISK_DAY = ("serial_number", "day")


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    payload: list[str] | None = None,
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first row in ``order``, every column
    descending with nulls last. Returns the keys and ``payload`` columns
    (all other columns by default). Ties on every ordering column are broken
    by the payload itself, so the result is deterministic. ``extra_aggs``
    are computed in the same aggregate (for example the first day).
    """
    extra_aggs = extra_aggs or []
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    fields = []
    names = set()
    for i, c in enumerate(order):
        if isinstance(c, str):
            fields.append(F.col(c).alias(c))
            names.add(c)
        else:
            fields.append(c.alias(f"_o{i}"))
    fields += [F.col(c).alias(c) for c in payload if c not in names]
    if set(DISK_DAY) <= set(keys):
        df = df.repartition(*DISK_DAY)
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_latest"), *extra_aggs)
    extra_names = [c for c in picked.columns if c not in keys and c != "_latest"]
    return picked.select(
        *keys, *[F.col("_latest").getField(c).alias(c) for c in payload], *extra_names
    )


def latest_arrival(
    df: DataFrame, keys: list[str], arrival: str, payload: list[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row with the latest ``arrival`` timestamp."""
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    if arrival not in payload:
        payload = payload + [arrival]
    return latest_per_key(df, keys, [arrival], payload)


def latest_disk_days(df: DataFrame, payload: list[str], arrival: str = "received_at", also_by: list[str] | None = None) -> DataFrame:
    """One row per disk and day (and ``also_by``): the version received last.
    Of versions received at once it is the greatest by the table's columns in
    their order, nulls lowest. ``df`` has a typed ``day`` that is not null."""
    keys = ["serial_number", "day", *(also_by or [])]
    columns = [c for c in df.columns if c not in (*keys, arrival)]
    return latest_per_key(df, keys, [arrival, *columns], payload)
