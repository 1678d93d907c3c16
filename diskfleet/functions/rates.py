"""Failure-rate arithmetic."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Annualized failure rate: failures per drive-day, scaled to a 365-day year and
# expressed in percent.
DAYS_PER_YEAR = 365


def annualized_failure_rate(failures: Column | str, drive_days: Column | str) -> Column:
    """``failures / drive_days * 365 * 100``; null when there is no exposure."""
    f = F.col(failures) if isinstance(failures, str) else failures
    n = F.col(drive_days) if isinstance(drive_days, str) else drive_days
    return F.when(n > 0, f.cast("double") / n * DAYS_PER_YEAR * 100)


def _poisson_tail_udf():
    """Builds the UDF inside a function so that it is shipped to Python
    workers by value, with no import of this package on the executors."""

    def tail(k: pd.Series, mean: pd.Series) -> pd.Series:
        import math

        import itertools

        import pandas

        def lower_regularized_gamma(a: float, x: float) -> float:
            # P(a, x): series below a + 1, Lentz's continued fraction above
            # (Press et al., Numerical Recipes, section 6.2).
            if x <= 0:
                return 0.0
            log_prefix = a * math.log(x) - x - math.lgamma(a)
            if x < a + 1:
                term = 1.0 / a
                total = term
                ap = a
                while True:
                    ap += 1
                    term *= x / ap
                    total += term
                    if abs(term) < abs(total) * 1e-15:
                        break
                return min(1.0, total * math.exp(log_prefix))
            tiny = 1e-300
            b = x + 1 - a
            c = 1 / tiny
            d = 1 / b
            h = d
            for i in itertools.count(1):
                an = -i * (i - a)
                b += 2
                d = an * d + b
                d = tiny if abs(d) < tiny else d
                c = b + an / c
                c = tiny if abs(c) < tiny else c
                d = 1 / d
                delta = d * c
                h *= delta
                if abs(delta - 1) < 1e-15:
                    break
            return max(0.0, 1.0 - math.exp(log_prefix) * h)

        def at_least(n, m):
            if n is None or m is None or math.isnan(n) or math.isnan(m):
                return None
            if n <= 0:
                return 1.0
            if m <= 0:
                return 0.0
            # P(X >= n) for X ~ Poisson(m) equals P(n, m).
            return lower_regularized_gamma(float(n), float(m))

        return pandas.Series([at_least(a, b) for a, b in zip(k, mean)], dtype="float64")

    return pandas_udf(tail, DoubleType())


_poisson_upper_tail_udf = _poisson_tail_udf()


def poisson_upper_tail(k: Column | str, mean: Column | str) -> Column:
    """Probability that a Poisson variable with the given mean is at least k.

    Spark has no incomplete gamma function, so this runs as an Arrow-batched
    pandas UDF; it is meant for small per-group tables (one row per vault).
    """
    kc = F.col(k) if isinstance(k, str) else k
    mc = F.col(mean) if isinstance(mean, str) else mean
    return _poisson_upper_tail_udf(kc.cast("double"), mc.cast("double"))


#: How far from the mean, in standard deviations, a Poisson quantile is looked
#: for; the probability beyond is below 1e-20.
_REACH = 10


def poisson_quantile(mean: Column | str, share: float) -> Column:
    """Smallest whole number that a Poisson variable with this mean does not
    exceed with probability ``share`` at least. Null for a null mean.

    Probabilities are added up from far below the mean; the first comes from
    Stirling's series, each other from the one before.
    """
    m = (F.col(mean) if isinstance(mean, str) else mean).cast("double")
    reach = _REACH * F.sqrt(m) + 20
    start = F.greatest(F.floor(m - reach), F.lit(0))
    a = start.cast("double")
    stirling = a * F.log(a) - a + F.log(2 * math.pi * a) / 2 + 1 / (12 * a) - 1 / (360 * a**3) + 1 / (1260 * a**5)
    first = F.exp(F.when(start == 0, -m).otherwise(a * F.log(m) - m - stirling))
    state = F.struct(F.lit(0.0).alias("sum"), first.alias("next"), start.alias("k"))

    def step(s: Column, k: Column) -> Column:
        more = s["sum"] + s["next"] < share
        return F.struct(
            F.when(more, s["sum"] + s["next"]).otherwise(s["sum"]).alias("sum"),
            F.when(more, s["next"] * m / (k + 1)).otherwise(s["next"]).alias("next"),
            F.when(more, k + 1).otherwise(s["k"]).alias("k"),
        )

    found = F.aggregate(F.sequence(start, F.ceil(m + reach)), state, step, lambda s: s["k"])
    return F.when(m > 0, found).when(m == 0, F.lit(0)).cast("bigint")
