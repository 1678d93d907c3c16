"""Failure rates: annualized failure rate (AFR) by model, maker, vault,
capacity, age and quarter; roll-ups; shrinkage; outliers; survival.

The unit of exposure is the distinct disk-day, a (serial_number, day) pair;
a disk-day counts as a failure when any of its rows has failure = 1.
Repeated rows therefore never count twice. Every rate is computed in two
aggregates: first per (group, serial_number, day), which shuffles on a key
that spreads even when one group holds most rows, then per group, over
already reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.functions import annualized_failure_rate, poisson_upper_tail
from diskfleet.operators import broadcast_if_small, disk_days, failed, failure_rates, latest_per_key, top_k
from diskfleet.plans.reports import LATEST_ORDER
from diskfleet.sources.tables import with_day

# Lookup tables (model catalog, vault register) are broadcast up to this
# many rows; above it they are joined with a shuffle.
MAX_BROADCAST_LOOKUP = 1_000_000

# Plausible power-on hours: readings below 0 or above this are ignored.
MAX_VALID_HOURS = 1_000_000.0

HOURS_PER_YEAR = 8760


def _dated(df: DataFrame, *not_null: str) -> DataFrame:
    d = with_day(df).where(F.col("day").isNotNull())
    for c in not_null:
        d = d.where(F.col(c).isNotNull())
    return d


def afr_by_model(df: DataFrame) -> DataFrame:
    """AFR per model as stored, over rows with a day and a model."""
    return failure_rates(disk_days(_dated(df, "model"), ["model"]), ["model"])


def afr_by_capacity(df: DataFrame) -> DataFrame:
    """AFR per reported capacity; -1 (unknown) is its own group."""
    return failure_rates(disk_days(_dated(df), ["capacity_bytes"]), ["capacity_bytes"])


def afr_by_age_band(df: DataFrame) -> DataFrame:
    """AFR per whole year of plausible power-on hours."""
    hours = F.col("s9_power_on_hours")
    rows = _dated(df).where((hours >= 0) & (hours <= MAX_VALID_HOURS)).withColumn(
        "age_years", F.floor(hours / HOURS_PER_YEAR).cast("int")
    )
    return failure_rates(disk_days(rows, ["age_years"]), ["age_years"])


def quarterly_afr_by_model(df: DataFrame) -> DataFrame:
    """AFR per model and calendar quarter (``yyyy-Qn``)."""
    rows = _dated(df, "model").withColumn(
        "quarter", F.format_string("%d-Q%d", F.year("day"), F.quarter("day"))
    )
    return failure_rates(disk_days(rows, ["model", "quarter"]), ["model", "quarter"]).select(
        "model", "quarter", "drive_days", "failures", "afr"
    )


def afr_by_manufacturer(df: DataFrame, models: DataFrame) -> DataFrame:
    """AFR per manufacturer; rows whose model is null or not in the catalog
    count as 'unknown'. The catalog is joined to per-model disk-days, which
    are far fewer than rows, and disk-days are de-duplicated again per
    manufacturer."""
    units = disk_days(_dated(df), ["model"])
    catalog = broadcast_if_small(models.select("model", "manufacturer"), MAX_BROADCAST_LOOKUP)
    tagged = units.join(catalog, "model", "left").withColumn(
        "manufacturer", F.coalesce(F.col("manufacturer"), F.lit("unknown"))
    )
    per_maker = tagged.groupBy("manufacturer", "serial_number", "day").agg(
        F.bool_or("failed").alias("failed")
    )
    return failure_rates(per_maker, ["manufacturer"])


def afr_by_vault(df: DataFrame, vaults: DataFrame) -> DataFrame:
    """AFR per vault with its datacenter and region (null if unregistered)."""
    rates = failure_rates(disk_days(_dated(df, "vault_id"), ["vault_id"]), ["vault_id"])
    register = broadcast_if_small(
        vaults.select("vault_id", "datacenter", "region"), MAX_BROADCAST_LOOKUP
    )
    return rates.join(register, "vault_id", "left").select(
        F.col("vault_id").cast("bigint").alias("vault_id"),
        "datacenter",
        "region",
        "drive_days",
        "failures",
        "afr",
    )


def failure_rollup_by_region(df: DataFrame, vaults: DataFrame) -> DataFrame:
    """Disk-days and failures at vault, datacenter, region and fleet level.

    A disk-day seen in two vaults counts once in each vault but once in their
    datacenter, region and the total. Rows are grouped once, by disk-day,
    with the few places it was seen in; the levels are then counted.
    """
    register = broadcast_if_small(
        vaults.select("vault_id", "datacenter", "region"), MAX_BROADCAST_LOOKUP
    )
    place = F.struct(
        F.coalesce("region", F.lit("unregistered")).alias("r"),
        F.coalesce("datacenter", F.lit("unregistered")).alias("d"),
        F.col("vault_id").cast("bigint").alias("v"),
    )
    disk_days_placed = (
        _dated(df, "vault_id")
        .join(register, "vault_id", "left")
        .groupBy("serial_number", "day")
        .agg(F.collect_set(place).alias("seen"), F.collect_set(F.when(failed(), place)).alias("failed"))
    )

    def levels(places: str):
        no_text, no_id = F.lit(None).cast("string"), F.lit(None).cast("bigint")

        def of(p):
            rows = [
                ("vault", p["r"], p["d"], p["v"]),
                ("datacenter", p["r"], p["d"], no_id),
                ("region", p["r"], no_text, no_id),
                ("total", no_text, no_text, no_id),
            ]
            names = ["level", "region", "datacenter", "vault_id"]
            return F.array(*[F.struct(F.lit(r[0]).alias(names[0]), *[c.alias(n) for c, n in zip(r[1:], names[1:])]) for r in rows])

        return F.array_distinct(F.flatten(F.transform(places, of)))

    each = disk_days_placed.select(levels("failed").alias("_failed"), F.explode(levels("seen")).alias("_level"))
    counted = each.select("_level.*", F.array_contains("_failed", F.col("_level")).alias("_hit"))
    return counted.groupBy("level", "region", "datacenter", "vault_id").agg(
        F.count(F.lit(1)).alias("drive_days"), F.count_if("_hit").alias("failures")
    )


def cumulative_failures_by_model(df: DataFrame) -> DataFrame:
    """Failed disks per (model, day) and their running total per model.

    The running sum is a window over one model's days, so a task holds at
    most the number of days in the span for a model.
    """
    per_day = (
        disk_days(_dated(df, "model"), ["model"])
        .groupBy("model", "day")
        .agg(F.count_if("failed").alias("failures"))
    )
    w = Window.partitionBy("model").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_failures", F.sum("failures").over(w).cast("bigint"))


def _with_fleet_stats(per_group: DataFrame, stats: DataFrame) -> DataFrame:
    """Attaches a one-row statistics table to every group row.

    The statistics are a single aggregated row, a proven bound, so it is
    broadcast and joined on a constant key.
    """
    return per_group.withColumn("_one", F.lit(1)).join(
        F.broadcast(stats.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def empirical_bayes_model_afr(df: DataFrame) -> DataFrame:
    """Per-model rates shrunk toward the fleet rate with a beta prior.

    The prior mean m is the pooled fleet rate; its strength k comes from the
    method of moments, k = m(1 - m)/v - 1, with v the unweighted population
    variance of the per-model rates (k = 0 when not positive).
    """
    per_model = failure_rates(disk_days(_dated(df, "model"), ["model"]), ["model"]).withColumn(
        "rate", F.col("failures") / F.col("drive_days")
    )
    stats = per_model.agg(
        (F.sum("failures") / F.sum("drive_days")).alias("m"),
        F.var_pop("rate").alias("v"),
    )
    k_raw = F.col("m") * (1 - F.col("m")) / F.col("v") - 1
    k = F.when((F.col("v") > 0) & (k_raw > 0), k_raw).otherwise(F.lit(0.0))
    scale = 100.0 * 365
    return (
        _with_fleet_stats(per_model, stats)
        .withColumn("k", k)
        .select(
            "model",
            "drive_days",
            "failures",
            (F.col("rate") * scale).alias("raw_afr"),
            ((F.col("failures") + F.col("m") * F.col("k")) / (F.col("drive_days") + F.col("k"))
             * scale).alias("shrunk_afr"),
        )
    )


def vault_failure_outliers(df: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Vaults whose failures exceed a Poisson expectation at the fleet rate
    with a one-sided p-value below ``threshold``."""
    per_vault = failure_rates(disk_days(_dated(df, "vault_id"), ["vault_id"]), ["vault_id"])
    stats = per_vault.agg((F.sum("failures") / F.sum("drive_days")).alias("r"))
    scored = (
        _with_fleet_stats(per_vault, stats)
        .withColumn("expected", F.col("drive_days") * F.col("r"))
        .where(F.col("failures") > F.col("expected"))
        .withColumn("p_value", poisson_upper_tail("failures", "expected"))
    )
    return scored.where(F.col("p_value") < threshold).select(
        F.col("vault_id").cast("bigint").alias("vault_id"),
        "drive_days",
        "failures",
        "expected",
        "p_value",
    )


def top_models_by_afr(df: DataFrame, min_drive_days: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` models with the highest AFR among those with enough disk-days, ranked."""
    rates = afr_by_model(df).where(F.col("drive_days") >= min_drive_days)
    order = [F.col("afr").desc(), F.col("drive_days").desc(), F.col("model").asc()]
    best = top_k(rates, order, k)
    # Ranks are numbered over the k kept rows only.
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    ).select("rank", "model", "drive_days", "failures", "afr")


def cohort_failure_rates(df: DataFrame) -> DataFrame:
    """Rates of disks grouped by the month they were first observed."""
    per_disk = (
        disk_days(_dated(df), [])
        .groupBy("serial_number")
        .agg(
            F.min("day").alias("first_day"),
            F.bool_or("failed").alias("failed"),
            F.count(F.lit(1)).alias("drive_days"),
        )
    )
    return (
        per_disk.groupBy(F.date_format("first_day", "yyyy-MM").alias("cohort"))
        .agg(
            F.count(F.lit(1)).alias("disks"),
            F.count_if("failed").alias("failed_disks"),
            F.sum("drive_days").cast("bigint").alias("drive_days"),
        )
        .withColumn("afr", annualized_failure_rate("failed_disks", "drive_days"))
    )


def kaplan_meier_by_model(df: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per model over days in service.

    A disk's time is last day - first day + 1 and its event is the failed
    flag of its latest row. Per model, disks are first counted per time, so
    the windows that follow run over distinct times (at most the number of
    days in the span) rather than over disks.
    """
    dated = _dated(df)
    latest = latest_per_key(
        dated,
        ["serial_number"],
        LATEST_ORDER,
        payload=["day", "model", "failure"],
        extra_aggs=[F.min("day").alias("first_day")],
    )
    disks = latest.where(F.col("model").isNotNull()).select(
        "model",
        (F.datediff("day", "first_day") + 1).alias("t"),
        F.coalesce(F.col("failure") == 1, F.lit(False)).alias("event"),
    )
    per_time = disks.groupBy("model", "t").agg(
        F.count(F.lit(1)).alias("disks"), F.count_if("event").alias("events")
    )
    at_risk_w = Window.partitionBy("model").orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_risk = per_time.withColumn("at_risk", F.sum("disks").over(at_risk_w).cast("bigint"))
    events = with_risk.where(F.col("events") > 0).withColumn(
        "factor", 1 - F.col("events") / F.col("at_risk")
    )
    surv_w = Window.partitionBy("model").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    factors = F.collect_list("factor").over(surv_w)
    return events.select(
        "model",
        F.col("t").cast("int").alias("t"),
        "at_risk",
        "events",
        F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x).alias("survival"),
    )


def rolling_vault_failures_7d(df: DataFrame, days: int = 7) -> DataFrame:
    """Failed disks per (vault, day) and over the trailing ``days`` calendar
    days. The range window runs over one vault's days, at most the length
    of the span, after failed disks were counted per vault-day."""
    per_day = (
        disk_days(_dated(df, "vault_id"), ["vault_id"])
        .groupBy(F.col("vault_id").cast("bigint").alias("vault_id"), "day")
        .agg(F.count_if("failed").alias("failures"))
    )
    w = (
        Window.partitionBy("vault_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return per_day.withColumn("failures_7d", F.sum("failures").over(w).cast("bigint"))
