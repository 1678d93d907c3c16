"""Disk lifecycle: fleet size over time, lifetimes, gaps, churn, identity
problems, false alarms and replacements.

Per-disk windows run over a disk's distinct days, never over its raw rows:
the rows are first reduced to one per (serial_number, day), so a window
partition holds at most the number of days in the span, however many rows
a disk sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.operators import broadcast_if_small, disk_days, failed, fill_calendar, latest_arrival
from diskfleet.plans.rates import MAX_BROADCAST_LOOKUP, MAX_VALID_HOURS
from diskfleet.sources.sinks import shared_root
from diskfleet.sources.tables import with_day

# Days within which a new disk of the same model in the same vault counts
# as the replacement of a failed one.
REPLACEMENT_WINDOW_DAYS = 7


def _dated(df: DataFrame) -> DataFrame:
    return with_day(df).where(F.col("day").isNotNull())


def fleet_daily_counts(df: DataFrame) -> DataFrame:
    """Rows, disks and failed disks per day, every day of the span present."""
    per_disk_day = _dated(df).groupBy("day", "serial_number").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(failed()).alias("failed")
    )
    per_day = per_disk_day.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("disks"),
        F.count_if("failed").alias("failed_disks"),
    )
    return fill_calendar(per_day, "day", ["rows", "disks", "failed_disks"])


def disk_lifetimes(df: DataFrame) -> DataFrame:
    """Per disk: first and last day, observed and failure days, first
    failure day and the highest plausible power-on hours."""
    hours = F.col("s9_power_on_hours")
    per_day = with_day(df).groupBy("serial_number", "day").agg(
        F.bool_or(failed()).alias("failed"),
        F.max(F.when(hours <= MAX_VALID_HOURS, hours)).alias("max_hours"),
    )
    dated = F.col("day").isNotNull()
    failed_day = F.when(dated & F.col("failed"), F.col("day"))
    return per_day.groupBy("serial_number").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("observed_days"),
        F.count(failed_day).alias("failure_days"),
        F.min(failed_day).alias("first_failure_day"),
        F.max("max_hours").alias("max_hours"),
    )


def _distinct_days(df: DataFrame) -> DataFrame:
    return _dated(df).select("serial_number", "day").distinct()


def disk_reporting_gaps(df: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive reported days of a disk."""
    w = Window.partitionBy("serial_number").orderBy("day")
    days = _distinct_days(df).withColumn("prev_day", F.lag("day").over(w))
    return days.where(F.datediff("day", "prev_day") > 1).select(
        "serial_number",
        F.date_add("prev_day", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "prev_day") - 1).cast("int").alias("missing_days"),
    )


def hours_regressions(df: DataFrame) -> DataFrame:
    """Disk-days whose power-on hours fell below the previous reported day's.

    A disk-day's hours are the largest non-null reading of its rows.
    """
    per_day = (
        _dated(df)
        .groupBy("serial_number", "day")
        .agg(F.max("s9_power_on_hours").alias("hours"))
        .where(F.col("hours").isNotNull())
    )
    w = Window.partitionBy("serial_number").orderBy("day")
    return (
        per_day.withColumn("prev_day", F.lag("day").over(w))
        .withColumn("prev_hours", F.lag("hours").over(w))
        .where(F.col("hours") < F.col("prev_hours"))
        .select("serial_number", "day", "prev_day", "hours", "prev_hours")
    )


def serial_identity_conflicts(df: DataFrame) -> DataFrame:
    """Disks reported under two or more vaults or model strings.

    One aggregate per disk collects the distinct vaults and models; the sets
    are combined on the map side, so a disk with a huge number of rows sends
    only its few distinct values across the shuffle.
    """
    per_disk = df.groupBy("serial_number").agg(
        F.array_sort(F.collect_set(F.col("vault_id").cast("bigint"))).alias("vault_ids"),
        F.array_sort(F.collect_set("model")).alias("models"),
    )
    return per_disk.where((F.size("vault_ids") >= 2) | (F.size("models") >= 2))


def false_alarm_failures(df: DataFrame) -> DataFrame:
    """Failed disk-days after which the disk kept reporting."""
    units = disk_days(_dated(df), [])
    w_all = Window.partitionBy("serial_number")
    w_desc = Window.partitionBy("serial_number").orderBy(F.col("day").desc())
    ranked = units.withColumn("last_day", F.max("day").over(w_all)).withColumn(
        "later_days", (F.row_number().over(w_desc) - 1).cast("bigint")
    )
    return ranked.where(F.col("failed") & (F.col("day") < F.col("last_day"))).select(
        "serial_number", F.col("day").alias("failure_day"), "last_day", "later_days"
    )


def replacement_matches(df: DataFrame) -> DataFrame:
    """For each final failure, the first day within a week on which a new
    disk of the same model appeared in the same vault.

    New disks are reduced to distinct (vault, model, first day) rows, and
    each failure is expanded to its seven candidate days, so the match is an
    equi-join on (vault, model, day): no pairs of disks are ever formed.
    """
    known = F.col("vault_id").isNotNull() & F.col("model").isNotNull()
    flagged = known & failed()
    # One row per disk-day first; the per-disk window below then holds at
    # most one row per day of the span.
    per_day = _dated(df).groupBy("serial_number", "day").agg(
        F.min(F.when(flagged, F.col("vault_id"))).alias("fail_vault"),
        F.min(F.when(flagged, F.col("model"))).alias("fail_model"),
        F.collect_set(F.when(known, F.struct("vault_id", "model"))).alias("placements"),
    )
    w = Window.partitionBy("serial_number")
    spans = per_day.withColumn("first_day", F.min("day").over(w)).withColumn(
        "last_day", F.max("day").over(w)
    )
    # Only each disk's first day and a failed last day matter: at most two
    # rows per disk, checkpointed once so the branches below do not rescan.
    shared_root(df.sparkSession)
    spans = spans.where(
        (F.col("day") == F.col("first_day"))
        | ((F.col("day") == F.col("last_day")) & F.col("fail_vault").isNotNull())
    ).checkpoint()
    final_failures = spans.where(
        (F.col("day") == F.col("last_day")) & F.col("fail_vault").isNotNull()
    ).select(
        "serial_number",
        F.col("day").alias("failure_day"),
        F.col("fail_vault").alias("vault_id"),
        F.col("fail_model").alias("model"),
    )
    arrivals = (
        spans.where(F.col("day") == F.col("first_day"))
        .select(F.col("day").alias("candidate_day"), F.explode("placements").alias("p"))
        .select(F.col("p.vault_id").alias("vault_id"), F.col("p.model").alias("model"), "candidate_day")
        .distinct()
    )
    offsets = F.sequence(F.lit(1), F.lit(REPLACEMENT_WINDOW_DAYS))
    probes = final_failures.select(
        "serial_number",
        "failure_day",
        "vault_id",
        "model",
        F.explode(F.transform(offsets, lambda k: F.date_add("failure_day", k))).alias(
            "candidate_day"
        ),
    )
    found = (
        probes.join(arrivals, ["vault_id", "model", "candidate_day"])
        .groupBy("serial_number")
        .agg(F.min("candidate_day").alias("replaced_on"))
    )
    return final_failures.join(found, "serial_number", "left").select(
        "serial_number",
        "failure_day",
        F.col("vault_id").cast("bigint").alias("vault_id"),
        "model",
        "replaced_on",
    )


def fleet_churn_daily(df: DataFrame) -> DataFrame:
    """Disks first seen and last seen per day, the latter split by failure.

    Each disk yields two event rows (its first day, its last day), counted
    per day in one aggregate; days without events are filled with zeros.
    """
    units = disk_days(_dated(df), [])
    per_disk = units.groupBy("serial_number").agg(
        F.min("day").alias("first_day"),
        # One number for the last day and its flag: maxima of numbers need no sort.
        F.max(2 * F.unix_date("day") + F.col("failed").cast("int")).alias("_last"),
    ).select(
        "first_day",
        F.struct(
            F.date_from_unix_date(F.floor(F.col("_last") / 2).cast("int")).alias("day"),
            (F.pmod("_last", F.lit(2)) == 1).alias("failed"),
        ).alias("last"),
    )
    one, zero = F.lit(1), F.lit(0)
    events = per_disk.select(
        F.explode(
            F.array(
                F.struct(F.col("first_day").alias("day"), one.alias("a"), zero.alias("r"), zero.alias("f")),
                F.struct(
                    F.col("last.day").alias("day"),
                    zero.alias("a"),
                    one.alias("r"),
                    F.col("last.failed").cast("int").alias("f"),
                ),
            )
        ).alias("e")
    )
    per_day = events.groupBy(F.col("e.day").alias("day")).agg(
        F.sum("e.a").alias("added"), F.sum("e.r").alias("removed"), F.sum("e.f").alias("removed_failed")
    )
    return fill_calendar(per_day, "day", ["added", "removed", "removed_failed"])


def fleet_capacity_daily(df: DataFrame, models: DataFrame) -> DataFrame:
    """Installed disks and raw bytes per (day, media type)."""
    latest = latest_arrival(
        _dated(df), ["serial_number", "day"], "received_at", payload=["model", "capacity_bytes"]
    )
    catalog = broadcast_if_small(models.select("model", "media"), MAX_BROADCAST_LOOKUP)
    tagged = latest.join(catalog, "model", "left").select(
        "day",
        F.coalesce("media", F.lit("unknown")).alias("media"),
        F.when(F.col("capacity_bytes") == -1, F.lit(0)).otherwise(F.col("capacity_bytes")).alias("bytes"),
    )
    return tagged.groupBy("day", "media").agg(
        F.count(F.lit(1)).alias("disks"), F.sum("bytes").cast("bigint").alias("total_bytes")
    )


def capacity_mismatch(df: DataFrame, models: DataFrame) -> DataFrame:
    """(model, reported capacity) pairs that disagree with the catalog.

    Rows are counted per pair before the catalog join, so the join sees one
    row per pair instead of one per telemetry row.
    """
    pairs = df.groupBy("model", "capacity_bytes").agg(F.count(F.lit(1)).alias("rows"))
    catalog = broadcast_if_small(
        models.select("model", F.col("capacity_bytes").alias("catalog_bytes")), MAX_BROADCAST_LOOKUP
    )
    return (
        pairs.join(catalog, "model")
        .where(~F.col("capacity_bytes").eqNullSafe(F.col("catalog_bytes")))
        .select("model", "capacity_bytes", "catalog_bytes", "rows")
    )


def model_daily_counts(df: DataFrame) -> DataFrame:
    """Per model (as stored) and day: distinct disks reporting and distinct
    disks with a failed row, the daily series behind a model's failure rate."""
    units = disk_days(_dated(df).where(F.col("model").isNotNull()), ["model"])
    return units.groupBy("model", "day").agg(
        F.count(F.lit(1)).alias("disks"), F.count_if("failed").alias("failed_disks")
    )
