"""Column expressions shared by every job.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never raise under ANSI mode: malformed text
turns into null instead of failing the task.
"""

from diskfleet.functions.parsing import (
    DAY_TEXT_FORMAT,
    TIMESTAMP_TEXT_FORMAT,
    canonical_model,
    day_start,
    decimal_number,
    format_day,
    integral_number,
    parse_day,
    strip_carriage_return,
)
from diskfleet.functions.rates import (
    DAYS_PER_YEAR,
    annualized_failure_rate,
    poisson_quantile,
    poisson_upper_tail,
)

__all__ = [
    "DAY_TEXT_FORMAT",
    "DAYS_PER_YEAR",
    "TIMESTAMP_TEXT_FORMAT",
    "annualized_failure_rate",
    "canonical_model",
    "day_start",
    "decimal_number",
    "format_day",
    "integral_number",
    "parse_day",
    "poisson_quantile",
    "poisson_upper_tail",
    "strip_carriage_return",
]
