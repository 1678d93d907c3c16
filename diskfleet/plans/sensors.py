"""SMART sensor analyses: pre-failure profiles, sector jumps, temperature,
imputation, anomaly scores and power-on hour distributions.

Most analyses work on disk-days: one representative row per
(serial_number, day), the one received last. Per-disk windows therefore run
over at most one row per day of the span.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.operators import broadcast_if_small, failed, latest_per_key
from diskfleet.operators.quantiles import exact_quantiles, null_safe_join, quantiles_from_counts, value_counts
from diskfleet.plans.rates import MAX_VALID_HOURS
from diskfleet.sources.schema import SMART_COLUMNS
from diskfleet.sources.sinks import shared_root
from diskfleet.sources.tables import with_day

# Bands of days before a failure, with their inclusive bounds.
PRE_FAILURE_BANDS = [("0-7", 0, 7), ("8-14", 8, 14), ("15-30", 15, 30)]

# A rise of reallocated sectors this large over this many days is a jump.
SECTOR_JUMP = 10
SECTOR_JUMP_DAYS = 7

# A disk-day this many standard deviations above its vault's mean is hot.
HOT_SIGMAS = 3.0

# Statistics (per model, per vault and day) are broadcast up to this many rows.
MAX_BROADCAST_STATS = 500_000

# Power-on hours a disk accrues per day of service.
HOURS_PER_DAY = 24


def disk_day_representatives(
    df: DataFrame,
    payload: list[str],
    extra_aggs: list[Column] | None = None,
    arrival: str = "received_at",
) -> DataFrame:
    """The latest-received row of each dated (serial_number, day)."""
    dated = with_day(df).where(F.col("day").isNotNull())
    return latest_per_key(
        dated, ["serial_number", "day"], [arrival], payload=payload, extra_aggs=extra_aggs
    )


def smart_pre_failure_profile(df: DataFrame) -> DataFrame:
    """Mean sensor readings of failed disks by days before failure, against
    disks that never reported a failure."""
    reps = disk_day_representatives(
        df,
        ["s5_reallocated_sectors", "s187_reported_uncorrect", "s197_pending_sectors"],
        extra_aggs=[F.bool_or(failed()).alias("failed")],
    )
    w = Window.partitionBy("serial_number")
    last = F.max(F.struct("day", "failed")).over(w)
    per_disk = reps.withColumn("last", last).withColumn("ever_failed", F.bool_or("failed").over(w))
    to_failure = F.datediff(F.col("last.day"), F.col("day"))
    band = F.when(~F.col("ever_failed"), F.lit("healthy"))
    for name, lo, hi in PRE_FAILURE_BANDS:
        band = band.when(F.col("last.failed") & to_failure.between(lo, hi), F.lit(name))
    s5 = F.col("s5_reallocated_sectors")
    return (
        per_disk.withColumn("band", band)
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("disk_days"),
            F.avg(s5).alias("mean_s5"),
            F.avg("s187_reported_uncorrect").alias("mean_s187"),
            F.avg("s197_pending_sectors").alias("mean_s197"),
            F.try_divide(F.count_if(s5 > 0), F.count(s5)).alias("share_s5_positive"),
        )
    )


def reallocated_sector_jumps(df: DataFrame) -> DataFrame:
    """Disk-days whose reallocated sectors rose by at least ten over the
    disk-day exactly seven days earlier.

    The earlier reading comes from a range window over the disk's own days
    (frame: exactly seven days back), one shuffle by disk instead of a
    self-join of all disk-days.
    """
    reps = disk_day_representatives(df, ["vault_id", "s5_reallocated_sectors"]).where(
        F.col("s5_reallocated_sectors").isNotNull()
    )
    week_back = (
        Window.partitionBy("serial_number")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-SECTOR_JUMP_DAYS, -SECTOR_JUMP_DAYS)
    )
    return (
        reps.withColumn("base_s5", F.max("s5_reallocated_sectors").over(week_back))
        .withColumn("delta_7d", F.col("s5_reallocated_sectors") - F.col("base_s5"))
        .where(F.col("delta_7d") >= SECTOR_JUMP)
        .select(
            "serial_number",
            "day",
            F.col("vault_id").cast("bigint").alias("vault_id"),
            F.col("s5_reallocated_sectors").alias("s5"),
            "delta_7d",
        )
    )


def _vault_temperatures(df: DataFrame) -> DataFrame:
    located = with_day(df).where(F.col("vault_id").isNotNull())
    return disk_day_representatives(located, ["vault_id", "s194_temperature_celsius"]).where(
        F.col("s194_temperature_celsius").isNotNull()
    )


def temperature_daily_by_vault(df: DataFrame) -> DataFrame:
    """Disks, mean and max temperature per vault and day."""
    t = F.col("s194_temperature_celsius")
    return _vault_temperatures(df).groupBy(
        F.col("vault_id").cast("bigint").alias("vault_id"), "day"
    ).agg(F.count(F.lit(1)).alias("disks"), F.avg(t).alias("mean_temp"), F.max(t).alias("max_temp"))


def temperature_anomalies(df: DataFrame, sigmas: float = HOT_SIGMAS) -> DataFrame:
    """Disk-days hotter than their vault's mean that day by ``sigmas``
    population standard deviations.

    The disk-days are stored once; their vault-day statistics, far fewer rows,
    are broadcast to them, so no crowded vault is gathered in one task.
    """
    shared_root(df.sparkSession)
    reps = _vault_temperatures(df).checkpoint()
    t = F.col("s194_temperature_celsius")
    # Population variance from sums, (n * sum(t^2) - sum(t)^2) / n^2: the
    # sums combine map-side, and for whole-degree readings every term is
    # an exact integer, so the result does not depend on summation order.
    sums = reps.groupBy("vault_id", "day").agg(
        F.count(t).alias("n"), F.sum(t).alias("s1"), F.sum(t * t).alias("s2")
    )
    variance = (F.col("n") * F.col("s2") - F.col("s1") * F.col("s1")) / (F.col("n") * F.col("n"))
    stats = sums.select(
        "vault_id",
        "day",
        (F.col("s1") / F.col("n")).alias("vault_mean"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("vault_std"),
    )
    return (
        reps.join(broadcast_if_small(stats, MAX_BROADCAST_STATS), ["vault_id", "day"])
        .where((F.col("vault_std") > 0) & (t > F.col("vault_mean") + sigmas * F.col("vault_std")))
        .select(
            "serial_number",
            "day",
            F.col("vault_id").cast("bigint").alias("vault_id"),
            t.alias("temperature"),
            "vault_mean",
            "vault_std",
        )
    )


def impute_power_on_hours(df: DataFrame) -> DataFrame:
    """Fills disk-days without plausible hours from the same disk's nearest
    valid days: linear interpolation between two, extrapolation at 24 hours
    per day from one, null when the disk has none."""
    reps = disk_day_representatives(df, ["s9_power_on_hours"])
    h = F.col("s9_power_on_hours")
    valid = h.isNotNull() & (h >= 0) & (h <= MAX_VALID_HOURS)
    point = F.when(valid, F.struct(F.col("day").alias("d"), h.alias("h")))
    w = Window.partitionBy("serial_number").orderBy("day")
    prev = F.last(point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.first(point, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    marked = reps.withColumn("valid", valid).withColumn("prev", prev).withColumn("next", nxt)
    gap_prev = F.datediff("day", F.col("prev.d"))
    gap_next = F.datediff("day", F.col("next.d"))
    span = F.datediff(F.col("next.d"), F.col("prev.d"))
    interpolated = F.col("prev.h") + (F.col("next.h") - F.col("prev.h")) * gap_prev / span
    has_prev = F.col("prev").isNotNull()
    has_next = F.col("next").isNotNull()
    hours = (
        F.when(has_prev & has_next, interpolated)
        .when(has_prev, F.col("prev.h") + HOURS_PER_DAY * gap_prev)
        .when(has_next, F.col("next.h") + HOURS_PER_DAY * gap_next)
    )
    method = (
        F.when(has_prev & has_next, F.lit("interpolated"))
        .when(has_prev | has_next, F.lit("extrapolated"))
        .otherwise(F.lit("none"))
    )
    return marked.where(~F.col("valid")).select(
        "serial_number", "day", hours.cast("double").alias("hours"), method.alias("method")
    )


def smart_anomaly_scores(df: DataFrame) -> DataFrame:
    """Per disk-day, how unusual its SMART readings are for its model.

    Each reading is turned into a z-score against the model's mean and
    population standard deviation over all its disk-days; the score is the
    largest absolute z-score and ``top_attribute`` names the reading that
    gave it. The disk-days are stored once; the statistics, one row per
    model, are broadcast to them, so no model is gathered in one task.
    """
    shared_root(df.sparkSession)
    reps = disk_day_representatives(df, ["model", "vault_id", *SMART_COLUMNS]).where(
        F.col("model").isNotNull()
    ).checkpoint()
    stats = reps.groupBy("model").agg(
        *[F.avg(c).alias(f"{c}__mean") for c in SMART_COLUMNS],
        *[F.stddev_pop(c).alias(f"{c}__std") for c in SMART_COLUMNS],
    )
    joined = reps.join(broadcast_if_small(stats, MAX_BROADCAST_STATS), "model")
    zs = []
    for c in SMART_COLUMNS:
        std = F.col(f"{c}__std")
        z = F.when(std > 0, F.abs(F.col(c) - F.col(f"{c}__mean")) / std)
        zs.append(F.struct(F.coalesce(z, F.lit(0.0)).alias("z"), F.lit(c).alias("attribute")))
    top = F.greatest(*zs)
    return joined.select(
        "serial_number",
        "day",
        "model",
        F.col("vault_id").cast("bigint").alias("vault_id"),
        top.getField("z").alias("anomaly_score"),
        F.when(top.getField("z") > 0, top.getField("attribute")).alias("top_attribute"),
    )


def hours_at_failure_by_model(df: DataFrame) -> DataFrame:
    """Per model, exact min, median and max of power-on hours at each
    disk's first failure (earliest failed day, then smaller hours)."""
    flagged = with_day(df).where(failed() & F.col("day").isNotNull())
    h = F.col("s9_power_on_hours")
    first = flagged.groupBy("serial_number").agg(
        F.min(F.struct("day", h.isNull().alias("no_hours"), h.alias("hours"), "model")).alias("f")
    ).select(F.col("f.model").alias("model"), F.col("f.hours").alias("hours"))
    counts = value_counts(first, ["model"], "hours")
    disks = counts.groupBy("model").agg(F.sum("_c").alias("failed_disks"))
    stats = quantiles_from_counts(counts, ["model"], [0.5], ["median"], with_stats=True)
    return null_safe_join(disks, stats, ["model"], "left").select(
        "model", "failed_disks", "min", "median", "max"
    )


def approx_power_on_quantiles_by_model(df: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentiles of plausible hours per model.

    Computed exactly with :func:`exact_quantiles`, which is within any rank
    tolerance and, unlike one sketch per model, never funnels a large
    model's partial buffers from every input split into a single task:
    values are counted per (model, hours) first, a key that spreads.
    """
    h = F.col("s9_power_on_hours")
    rows = df.where(F.col("model").isNotNull() & (h >= 0) & (h <= MAX_VALID_HOURS))
    found = exact_quantiles(
        rows, ["model"], "s9_power_on_hours", [0.1, 0.5, 0.9], ["p10", "p50", "p90"], with_stats=True
    )
    return found.select("model", F.col("count").alias("n"), "p10", "p50", "p90")


def approx_distinct_disks_by_model_day(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct disks per (model, day); its
    registers are fixed-size, so the estimate merges cheaply across tasks."""
    dated = with_day(df).where(F.col("day").isNotNull() & F.col("model").isNotNull())
    return dated.groupBy("model", "day").agg(
        F.approx_count_distinct("serial_number", rsd).alias("disks_approx")
    )


def stratified_sample_by_model(
    df: DataFrame,
    fraction: float = 0.01,
    seed: int = 42,
    fractions: dict[str | None, float] | None = None,
) -> DataFrame:
    """Keeps each row independently with its model's probability.

    Every model's stratum is sampled at ``fraction`` unless ``fractions``
    gives it its own rate (a literal map, sized by the caller). Each row's
    draw is a hash of the seed and the row's place in its file, so the same
    seed and input files give the same rows however they are partitioned.
    Rows that do not come straight from files are drawn by their content.
    """
    rate = F.lit(float(fraction))
    if fractions:
        named = {k: v for k, v in fractions.items() if k is not None}
        if named:
            table = F.create_map(*[x for k, v in named.items() for x in (F.lit(k), F.lit(float(v)))])
            rate = F.coalesce(F.try_element_at(table, F.col("model")), rate)
        if None in fractions:
            rate = F.when(F.col("model").isNull(), F.lit(float(fractions[None]))).otherwise(rate)
    # Folders of a partitioned table may hold files of the same name.
    place = [F.substring_index("_metadata.file_path", "/", -4), F.col("_metadata.row_index")]
    try:
        df.select(*place).schema  # fails unless the rows come straight from files
    except AnalysisException:
        place = [F.col(f"`{c}`") for c in df.columns]
    draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return df.where(draw < rate)
