"""Work that failures cause: spare disks to stock and warranty claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskfleet.functions import poisson_quantile
from diskfleet.operators import broadcast_if_small, failed, latest_disk_days
from diskfleet.plans.rates import HOURS_PER_YEAR, MAX_BROADCAST_LOOKUP, MAX_VALID_HOURS
from diskfleet.sources.tables import with_day

UNREGISTERED = "UNREGISTERED"


def spare_stock_plan(df: DataFrame, vaults: DataFrame, days: int = 30, risk: float = 0.05, active_days: int = 7) -> DataFrame:
    """Spare disks to stock per datacenter and model, so that failures within
    ``days`` exceed them with a probability of ``risk`` at most.

    A model's daily rate comes from its disk-days in the whole fleet. A disk is
    in service if it reported within ``active_days`` of the table's latest day
    and did not fail then.
    """
    dated = with_day(df).where(F.col("day").isNotNull())
    last_day = dated.agg(F.max("day")).first()[0]
    rows = latest_disk_days(dated, ["model", "failure", "vault_id"]).withColumn("model", F.upper(F.trim("model")))
    rates = rows.where(F.col("model").isNotNull()).groupBy("model").agg(F.avg(failed().cast("double")).alias("rate"))
    # A disk's latest day is among the last days of the table if it is in service.
    recent = rows.where(F.col("day") >= F.date_sub(F.lit(last_day), active_days))
    latest = recent.groupBy("serial_number").agg(F.max(F.struct("day", "failure", "vault_id", "model")).alias("_last")).select("_last.*")
    places = vaults.select("vault_id", F.upper(F.trim("datacenter")).alias("datacenter"))
    serving = latest.where(~failed() & F.col("model").isNotNull()).join(broadcast_if_small(places, MAX_BROADCAST_LOOKUP), "vault_id", "left")
    disks = serving.groupBy(F.coalesce("datacenter", F.lit(UNREGISTERED)).alias("datacenter"), "model").agg(F.count(F.lit(1)).alias("disks"))
    planned = disks.join(rates, "model").withColumn("expected_failures", F.col("disks") * F.col("rate") * days)
    return planned.select("datacenter", "model", "disks", "expected_failures", poisson_quantile("expected_failures", 1 - risk).alias("spares"))


def warranty_claims(df: DataFrame, models: DataFrame) -> DataFrame:
    """Failed disks whose power-on time is below their model's warranty.

    Model names match the catalog without regard to case and outer white space.
    """
    dated = with_day(df).where(F.col("day").isNotNull())
    hours = F.col("s9_power_on_hours")
    known = F.when(F.col("model").isNotNull(), F.struct("day", "model"))
    disks = latest_disk_days(dated, ["model", "failure", "s9_power_on_hours"]).groupBy("serial_number").agg(
        F.max(F.struct("day", "failure")).alias("_last"), F.max(known).alias("_model"),
        F.max(F.when(hours.between(0, MAX_VALID_HOURS), hours)).alias("hours"),
    ).where(F.col("_last.failure") == 1)

    def name(column: str):
        return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))

    catalog = models.select("manufacturer", "model", (F.col("warranty_years") * HOURS_PER_YEAR).alias("_limit"), name("model").alias("_name"))
    named = disks.withColumn("_name", name("_model.model")).join(broadcast_if_small(catalog, MAX_BROADCAST_LOOKUP), "_name")
    return named.where("hours < _limit").select(
        "serial_number", F.col("_last.day").alias("failure_day"), "manufacturer", "model", "hours", (F.col("_limit") - F.col("hours")).alias("hours_left")
    )
