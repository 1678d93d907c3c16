"""Generic DataFrame operators, parameterised by column names."""

from diskfleet.operators.grouping import (
    calendar,
    disk_days,
    failed,
    failure_rates,
    fill_calendar,
    top_k,
)
from diskfleet.operators.latest import latest_arrival, latest_disk_days, latest_per_key
from diskfleet.operators.ordered import running_sums
from diskfleet.operators.quantiles import (
    exact_quantiles,
    null_safe_join,
    quantiles_from_counts,
    value_counts,
)
from diskfleet.operators.sizing import broadcast_if_small

__all__ = [
    "broadcast_if_small",
    "calendar",
    "disk_days",
    "exact_quantiles",
    "failed",
    "failure_rates",
    "fill_calendar",
    "latest_arrival",
    "latest_disk_days",
    "latest_per_key",
    "null_safe_join",
    "quantiles_from_counts",
    "running_sums",
    "top_k",
    "value_counts",
]
