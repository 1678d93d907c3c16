"""Join-side sizing: broadcast a side only behind a checked bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large side. Above the bound the side is returned unchanged and the join
    shuffles; adaptive execution may still broadcast it once it is measured.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
