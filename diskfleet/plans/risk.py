"""What goes before failures and what goes with them: odds by temperature, age
and reallocated sectors, alert thresholds, failures that cluster in a vault,
and days on which a model's failure rate changed.

A disk-day is represented by the version received last. A disk fails on its
latest day if that version says so; earlier flags are false alarms.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.operators import broadcast_if_small, failed, latest_disk_days, running_sums
from diskfleet.plans.rates import HOURS_PER_YEAR, MAX_VALID_HOURS
from diskfleet.sources.schema import SMART_COLUMNS
from diskfleet.sources.sinks import shared_root
from diskfleet.sources.tables import with_day

HORIZON_DAYS = 30
#: Most failed disks that are sent to all tasks.
MAX_BROADCAST_DISKS = 1_000_000


def _dated(df: DataFrame) -> DataFrame:
    return with_day(df).where(F.col("day").isNotNull())


def final_failures(dated: DataFrame) -> DataFrame:
    """Disks whose latest day has failure = 1: ``serial_number``, ``failed_on``, ``vault_id``."""
    # A disk's last row is the latest version of its last day.
    days = latest_disk_days(dated, ["failure", "vault_id"])
    last = days.groupBy("serial_number").agg(F.max(F.struct("day", "failure", "vault_id")).alias("_last")).select("serial_number", "_last.*")
    return last.where(failed()).select("serial_number", F.col("day").alias("failed_on"), "vault_id")


# -- odds of failure -----------------------------------------------------------

TERMS = ["intercept", "temperature", "age_years", "reallocated"]
MAX_STEPS = 50


def logistic_fit(rows: DataFrame, outcome: str, factors: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors of a logistic regression of ``outcome``
    (0 or 1) on ``factors``, intercept first, by maximum likelihood.

    Newton's method: each step adds up the likelihood and its derivatives over
    all rows in one aggregate. Factors are centred and scaled for the steps.
    Where no finite maximum exists (one outcome only, a constant factor, or
    factors that tell the outcomes apart), all results are NaN.
    """
    none = np.full(len(factors) + 1, np.nan)
    moments = rows.agg(
        F.count(F.lit(1)), F.sum(outcome), *[F.avg(f) for f in factors], *[F.stddev_pop(f) for f in factors]
    ).first()
    n, positives, k = moments[0], moments[1] or 0, len(factors)
    if not 0 < positives < n or min(moments[2 + k :]) <= 0:
        return none, none
    mean, scale = np.array(moments[2 : 2 + k]), np.array(moments[2 + k :])
    x = [F.lit(1.0), *[(F.col(f) - float(m)) / float(s) for f, m, s in zip(factors, mean, scale)]]
    pairs = [(i, j) for i in range(k + 1) for j in range(i + 1)]

    def totals(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        odds = sum(float(b) * v for b, v in zip(at, x))
        given = rows.select(F.col(outcome).alias("y"), odds.alias("odds"), *[v.alias(f"x{i}") for i, v in enumerate(x)])
        given = given.withColumn("p", 1 / (1 + F.exp(-F.col("odds"))))
        # log(1 + e^odds), without overflow
        loss = F.greatest("odds", F.lit(0.0)) + F.log1p(F.exp(-F.abs("odds"))) - F.col("y") * F.col("odds")
        found = given.agg(
            F.sum(-loss),
            *[F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")) for i in range(k + 1)],
            *[F.sum(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs],
        ).first()
        curvature = np.zeros((k + 1, k + 1))
        for (i, j), value in zip(pairs, found[k + 2 :]):
            curvature[i, j] = curvature[j, i] = value
        return found[0], np.array(found[1 : k + 2]), curvature

    at = np.zeros(k + 1)
    at[0] = np.log(positives / (n - positives))
    likelihood, slope, curvature = totals(at)
    for _ in range(MAX_STEPS):
        if np.linalg.cond(curvature) > 1e12:
            return none, none
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < 1e-9:
            break
        new = totals(at + step)
        while new[0] < likelihood - 1e-9 * abs(likelihood):
            step = step / 2
            new = totals(at + step)
        at, (likelihood, slope, curvature) = at + step, new
    else:
        return none, none
    # Back to the factors as they were measured.
    back = np.diag(np.concatenate(([1.0], 1 / scale)))
    back[0, 1:] = -mean / scale
    return back @ at, np.sqrt(np.diag(back @ np.linalg.inv(curvature) @ back.T))


def failure_factors(df: DataFrame) -> DataFrame:
    """Log-odds of failure on a disk-day by temperature, age in years and
    whether sectors were reallocated, with standard errors and odds ratios.
    Disk-days that lack a reading are left out. Null where the data do not
    determine the coefficients."""
    hours = F.col("s9_power_on_hours")
    columns = ["failure", "s194_temperature_celsius", "s5_reallocated_sectors", "s9_power_on_hours"]
    shared_root(df.sparkSession)
    rows = latest_disk_days(_dated(df), columns).where(
        F.col("failure").isin(0, 1) & hours.between(0, MAX_VALID_HOURS)
        & F.col("s194_temperature_celsius").isNotNull() & F.col("s5_reallocated_sectors").isNotNull()
    ).select(
        F.col("failure").cast("double").alias("failure"), F.col("s194_temperature_celsius").alias("temperature"),
        (hours / HOURS_PER_YEAR).alias("age_years"), (F.col("s5_reallocated_sectors") > 0).cast("double").alias("reallocated"),
    ).checkpoint()  # read once in every step
    coefficients, errors = logistic_fit(rows, "failure", TERMS[1:])
    found = [(t, *(None if np.isnan(v) else float(v) for v in (c, e, np.exp(c)))) for t, c, e in zip(TERMS, coefficients, errors)]
    return df.sparkSession.createDataFrame(found, "term string, coefficient double, std_error double, odds_ratio double")


# -- alert thresholds -------------------------------------------------------------


def smart_alert_thresholds(df: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """For every sensor and reading: how many disk-days an alert at this
    threshold would mark, and how many of them come before a failure.

    Only disk-days whose next ``horizon_days`` the table covers are judged.
    Readings are counted first, then added up from the highest down.
    """
    dated = _dated(df)
    last_day = dated.agg(F.max("day")).first()[0]
    failures = final_failures(dated).select("serial_number", "failed_on")
    judged = latest_disk_days(dated.where(F.col("day") <= F.date_sub(F.lit(last_day), horizon_days)), SMART_COLUMNS)
    ahead = F.datediff("failed_on", "day")
    judged = judged.join(broadcast_if_small(failures, MAX_BROADCAST_DISKS), "serial_number", "left")
    judged = judged.select(*SMART_COLUMNS, F.coalesce(ahead.between(1, horizon_days), F.lit(False)).cast("long").alias("hits"))
    readings = judged.unpivot(["hits"], SMART_COLUMNS, "sensor", "threshold")
    shared_root(df.sparkSession)
    counts = readings.groupBy("sensor", "threshold").agg(F.count(F.lit(1)).alias("alerts"), F.sum("hits").alias("hits")).checkpoint()
    # Every judged disk-day has one row per sensor, readings or not.
    positives = counts.where(F.col("sensor") == SMART_COLUMNS[0]).agg(F.sum("hits")).first()[0] or 0
    found = running_sums(counts.where(F.col("threshold").isNotNull()), "sensor", F.col("threshold").desc(), ["alerts", "hits"])
    return found.select(
        "sensor", "threshold", "alerts", "hits", (F.col("hits") / F.col("alerts")).alias("precision"),
        F.try_divide(F.col("hits"), F.lit(positives)).alias("recall"),
    )


# -- failures that cluster --------------------------------------------------------


def failure_clustering(df: DataFrame, max_lag: int = 14) -> DataFrame:
    """Pairs of failures in one vault by the days between them, against the
    number expected if failures were spread over the vault's disk-days.

    Counts per vault and day are small next to the table; only they are paired."""
    dated = _dated(df)
    days = latest_disk_days(dated, ["vault_id"]).groupBy("vault_id", "day").agg(F.count(F.lit(1)).alias("disks"), F.lit(0).cast("long").alias("failures"))
    failures = final_failures(dated).groupBy("vault_id", F.col("failed_on").alias("day")).agg(
        F.lit(0).cast("long").alias("disks"), F.count(F.lit(1)).alias("failures")
    )
    both = days.unionByName(failures).where(F.col("vault_id").isNotNull()).groupBy("vault_id", "day").agg(F.sum("disks").alias("disks"), F.sum("failures").alias("failures"))
    vault = Window.partitionBy("vault_id")
    expected = F.col("disks") * F.sum("failures").over(vault) / F.sum("disks").over(vault)
    shared_root(df.sparkSession)
    both = both.select("vault_id", "day", "failures", expected.alias("expected")).where("expected > 0").checkpoint()
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")
    later = both.select("vault_id", F.col("day").alias("_later"), F.col("failures").alias("_failures"), F.col("expected").alias("_expected"))
    pairs = both.select("*", lags).withColumn("_later", F.date_add("day", F.col("lag_days"))).join(later, ["vault_id", "_later"])
    same = F.col("lag_days") == 0
    found = pairs.groupBy("lag_days").agg(
        F.sum(F.when(same, F.expr("failures * (failures - 1) div 2")).otherwise(F.col("failures") * F.col("_failures"))).alias("observed"),
        F.sum(F.col("expected") * F.col("_expected") / F.when(same, 2).otherwise(1)).alias("_sum"),
    )
    every = df.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    filled = every.join(F.broadcast(found), "lag_days", "left").select(
        "lag_days", F.coalesce("observed", F.lit(0)).alias("observed_pairs"), F.coalesce("_sum", F.lit(0.0)).alias("expected_pairs")
    )
    return filled.withColumn("ratio", F.try_divide("observed_pairs", "expected_pairs"))


# -- changes of a model's rate ------------------------------------------------------


def failure_rate_changes(df: DataFrame, min_days: int = 14) -> DataFrame:
    """For each model the day that best splits its history into two failure
    rates, by the gain in log-likelihood over a single rate. Both sides hold at
    least ``min_days`` days. Models are counted per day before days are split."""
    model = F.upper(F.trim("model"))
    days = latest_disk_days(_dated(df), ["model", "failure"]).where(F.col("model").isNotNull()).groupBy(model.alias("model"), "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(failed()).alias("f")
    )
    whole = Window.partitionBy("model")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select(
        "model", "day", F.sum("n").over(whole).alias("n"), F.sum("f").over(whole).alias("f"), F.count("day").over(whole).alias("days"),
        F.sum("n").over(before).alias("n1"), F.sum("f").over(before).alias("f1"), F.count("day").over(before).alias("days1"),
    ).where(f"f > 0 and days1 >= {min_days} and days - days1 >= {min_days}")

    def part(failures, rows):
        return F.when(failures > 0, failures * F.log(failures / rows)).otherwise(0.0)

    n, f, n1, f1 = (F.col(c) for c in ("n", "f", "n1", "f1"))
    split = split.withColumn("gain", part(f1, n1) + part(f - f1, n - n1) - part(f, n))
    best = split.withColumn("_best", F.max("gain").over(whole)).where("gain >= _best - 1e-9")
    first = F.min(F.struct("day", (f1 / n1).alias("rate_before"), ((f - f1) / (n - n1)).alias("rate_after"), "gain")).alias("_first")
    return best.groupBy("model").agg(first).select("model", F.col("_first.day").alias("changed_on"), "_first.rate_before", "_first.rate_after", "_first.gain")
