"""How reports looked in the past: counts as they were known on earlier dates,
before late and corrected rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.operators import broadcast_if_small, failed, latest_disk_days
from diskfleet.sources.tables import with_day

#: Most disk-days with failures that are sent to all tasks to select their rows.
MAX_BROADCAST_DISK_DAYS = 500_000


def vault_failure_revisions(df: DataFrame) -> DataFrame:
    """Failed disks per vault and day, with a row for each arrival date on which
    the number changed.

    On any date a disk-day is known by its latest row received so far. Each
    such version adds a failure to its vault from its arrival date on, and takes
    back the one that the version before had added; running sums of these
    events give the counts. Only disk-days that were ever reported failed can
    cause events, so all others are left out before anything is sorted.
    """
    dated = with_day(df).where(F.col("day").isNotNull())
    suspects = dated.where((F.col("failure") == 1) & F.col("vault_id").isNotNull()).select("serial_number", "day").distinct()
    rows = dated.join(broadcast_if_small(suspects, MAX_BROADCAST_DISK_DAYS), ["serial_number", "day"], "left_semi")
    rows = rows.withColumn("known_on", F.to_date("received_at"))
    versions = latest_disk_days(rows, ["vault_id", "failure"], also_by=["known_on"])
    counted = F.when(failed(), F.col("vault_id").cast("bigint"))
    earlier = Window.partitionBy("serial_number", "day").orderBy("known_on")
    versions = versions.withColumn("_vault", counted).withColumn("_before", F.lag("_vault").over(earlier))
    events = versions.select(
        "day", "known_on",
        F.explode(F.array(
            F.struct(F.col("_vault").alias("vault_id"), F.lit(1).alias("change")),
            F.struct(F.col("_before").alias("vault_id"), F.lit(-1).alias("change")),
        )).alias("_event"),
    ).select("day", "known_on", "_event.*").where(F.col("vault_id").isNotNull())
    changes = events.groupBy("vault_id", "day", "known_on").agg(F.sum("change").alias("change")).where("change != 0")
    so_far = Window.partitionBy("vault_id", "day").orderBy("known_on")
    return changes.select("vault_id", "day", "known_on", F.sum("change").over(so_far).alias("failed_disks"))


def failures_known_on(revisions: DataFrame, date) -> DataFrame:
    """The failed disks per vault and day as they were known on ``date``."""
    known = revisions.where(F.col("known_on") <= F.lit(date))
    latest = known.groupBy("vault_id", "day").agg(F.max_by("failed_disks", "known_on").alias("failed_disks"))
    return latest.where("failed_disks > 0")
