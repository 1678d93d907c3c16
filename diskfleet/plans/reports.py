"""The four failure reports and the chart datasets derived from them.

* ``vault_daily_failures``: vault-days with two to four failed rows.
* ``top_models``: the ten models with the most failed rows.
* ``top_vaults``: the ten vaults with the most failed rows, with the sorted
  list of models that failed there.
* ``power_on_summary``: five-number summary of power-on hours at each disk's
  latest row, for the failed and the healthy cohort.

Every function takes the drive-day table (raw ``date`` text or typed ``day``)
and returns a lazy DataFrame; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskfleet.functions import format_day
from diskfleet.operators import latest_per_key, top_k
from diskfleet.operators.quantiles import exact_quantiles, quantiles_from_counts, value_counts
from diskfleet.sources.tables import with_day

# A disk's latest row: latest day first, then the failed flag, hours, vault
# and model, each descending with nulls last.
LATEST_ORDER = ["day", "failure", "s9_power_on_hours", "vault_id", "model"]


def failed_rows(df: DataFrame) -> DataFrame:
    """Rows flagged failed; the predicate reaches the Parquet scan."""
    return df.where(F.col("failure") == 1)


def vault_day_counts(df: DataFrame) -> DataFrame:
    """Failed rows per (day, vault_id); null day and null vault are groups."""
    return (
        failed_rows(with_day(df))
        .groupBy("day", "vault_id")
        .agg(F.count(F.lit(1)).alias("failures_count"))
    )


def vault_daily_failures(
    df: DataFrame, lo: int = 2, hi: int = 4, ascending: bool = False
) -> DataFrame:
    """Vault-days whose failed-row count lies in ``[lo, hi]``.

    Ordered by count (descending by default), then day and vault ascending
    with nulls last; the day is formatted as ``dd-MM-yyyy`` after sorting.
    """
    counts = vault_day_counts(df).where(F.col("failures_count").between(lo, hi))
    count_order = F.col("failures_count").asc() if ascending else F.col("failures_count").desc()
    return counts.orderBy(
        count_order, F.col("day").asc_nulls_last(), F.col("vault_id").asc_nulls_last()
    ).select(
        format_day("day").alias("date_of_failure"),
        F.col("vault_id").cast("bigint").alias("vault_id"),
        "failures_count",
    )


def model_failure_counts(df: DataFrame) -> DataFrame:
    """Failed rows per model as stored (null is one group)."""
    return failed_rows(df).groupBy("model").agg(F.count(F.lit(1)).alias("failures_count"))


def top_models(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` models with the most failed rows, model text as stored."""
    return top_k(
        model_failure_counts(df),
        [F.col("failures_count").desc(), F.col("model").asc_nulls_last()],
        k,
    )


def vault_failures_with_models(df: DataFrame) -> DataFrame:
    """Per vault: failed-row count and the sorted distinct failed models.

    One aggregate computes both, so the table is scanned once and no join
    back to the failed rows is needed. The set holds distinct model names,
    so its size is bounded by the model catalog, not by the row count.
    """
    return (
        failed_rows(df)
        .where(F.col("vault_id").isNotNull())
        .groupBy("vault_id")
        .agg(
            F.count(F.lit(1)).alias("failures_count"),
            F.array_sort(F.collect_set("model")).alias("models"),
        )
    )


def failed_models_per_vault(df: DataFrame) -> DataFrame:
    """Every vault with failed rows, its count and sorted model set."""
    return vault_failures_with_models(df).select(
        F.col("vault_id").cast("bigint").alias("vault_id"), "failures_count", "models"
    )


def top_vaults(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vaults with the most failed rows and their failed models."""
    ranked = top_k(
        vault_failures_with_models(df),
        [F.col("failures_count").desc(), F.col("vault_id").asc()],
        k,
    )
    return ranked.select(
        F.col("vault_id").cast("bigint").alias("vault_id"),
        "failures_count",
        F.concat_ws(";", "models").alias("list_of_models"),
    )


def latest_disk_rows(df: DataFrame) -> DataFrame:
    """Each disk's latest row (day, failure, hours, vault, model)."""
    return latest_per_key(with_day(df), ["serial_number"], LATEST_ORDER, payload=LATEST_ORDER)


def latest_disk_state(df: DataFrame) -> DataFrame:
    """Each disk's latest row with typed columns."""
    return latest_disk_rows(df).select(
        "serial_number",
        "day",
        "model",
        F.col("failure").cast("int").alias("failure"),
        F.col("vault_id").cast("bigint").alias("vault_id"),
        F.col("s9_power_on_hours").cast("double").alias("s9_power_on_hours"),
    )


def _cohorts(df: DataFrame) -> DataFrame:
    return latest_disk_rows(df).where(F.col("failure").isin(0, 1))


QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["percentile_25", "percentile_50", "percentile_75"]


def power_on_summary(df: DataFrame) -> DataFrame:
    """Five-number summary of hours per final-state cohort, failed first.

    Values are counted per (cohort, hours) before any cohort is gathered, so
    the healthy cohort, nearly all disks, is spread over many tasks. The
    quartiles are exact, see :func:`exact_quantiles`.
    """
    hours = _cohorts(df).select(F.col("failure").cast("int").alias("failure"), "s9_power_on_hours")
    summary = exact_quantiles(
        hours, ["failure"], "s9_power_on_hours", QUARTILES, QUARTILE_NAMES, with_stats=True
    )
    return summary.select("failure", "min", *QUARTILE_NAMES, "max", "count").orderBy(
        F.col("failure").desc()
    )


def power_on_box_stats(df: DataFrame) -> DataFrame:
    """Box-plot statistics per cohort: quartiles, Tukey whiskers, outliers.

    Everything comes from one checkpointed table of (cohort, hours, count):
    exact quartiles first, then their fences (one row per cohort, a proven
    bound) broadcast back to the counted values for whiskers and outliers.
    The per-disk rows are computed once.
    """
    hours = _cohorts(df).select(
        F.col("failure").cast("int").alias("failure"), F.col("s9_power_on_hours").alias("h")
    ).where(F.col("h").isNotNull())
    counts = value_counts(hours, ["failure"], "h")
    quartiles = quantiles_from_counts(counts, ["failure"], QUARTILES, QUARTILE_NAMES)
    iqr = F.col("percentile_75") - F.col("percentile_25")
    fences = quartiles.withColumn("lo_fence", F.col("percentile_25") - 1.5 * iqr).withColumn(
        "hi_fence", F.col("percentile_75") + 1.5 * iqr
    )
    v = F.col("_v")
    inside_lo = v >= F.col("lo_fence")
    inside_hi = v <= F.col("hi_fence")
    return (
        counts.join(F.broadcast(fences), "failure")
        .groupBy("failure", *QUARTILE_NAMES)
        .agg(
            F.min(F.when(inside_lo, v)).alias("whisker_low"),
            F.max(F.when(inside_hi, v)).alias("whisker_high"),
            F.coalesce(F.sum(F.when(~inside_lo | ~inside_hi, F.col("_c"))), F.lit(0))
            .cast("bigint")
            .alias("outliers"),
        )
        .select(
            "failure",
            "whisker_low",
            "percentile_25",
            "percentile_50",
            "percentile_75",
            "whisker_high",
            "outliers",
        )
        .orderBy(F.col("failure").desc())
    )


def daily_failure_series(vault_day_report: DataFrame) -> DataFrame:
    """Per day, the sum of the counts kept by the vault-day report.

    Takes the report as published (``dd-MM-yyyy`` text) and parses the day
    back, so the chart is drawn from what readers see. Days without kept
    vault-days are absent.
    """
    day = F.try_to_date(F.col("date_of_failure"), "dd-MM-yyyy")
    return (
        vault_day_report.select(day.alias("date_of_failure"), "failures_count")
        .where(F.col("date_of_failure").isNotNull())
        .groupBy("date_of_failure")
        .agg(F.sum("failures_count").cast("bigint").alias("failures_count"))
        .orderBy("date_of_failure")
    )


def vault_model_failure_counts(df: DataFrame) -> DataFrame:
    """True failed-row counts per (vault_id, model) pair that occurs."""
    return (
        failed_rows(df)
        .where(F.col("vault_id").isNotNull() & F.col("model").isNotNull())
        .groupBy(F.col("vault_id").cast("bigint").alias("vault_id"), "model")
        .agg(F.count(F.lit(1)).alias("failures_count"))
    )


def vault_model_matrix(top_vaults_report: DataFrame) -> DataFrame:
    """Chart matrix from the top-vaults report: one row per vault, one
    column per model named in any list, 1 when that model failed in the
    vault and 0 otherwise (presence, not counts). Columns are named as the
    models are stored; Spark ignores case in names, so of models that differ
    only in case the later ones get a number: ``m1 (2)``.

    The pivot values are the distinct models of at most ``k`` lists, a
    bounded set, and are passed explicitly so the schema is stable.
    """
    long = top_vaults_report.select(
        "vault_id", F.explode(F.split("list_of_models", ";")).alias("model")
    ).where(F.col("model") != "")
    models = sorted(r["model"] for r in long.select("model").distinct().collect())
    flags = [F.bool_or(F.col("model") == m).alias(f"_{i}") for i, m in enumerate(models)]
    # Vaults whose list is empty still get a row of zeros.
    vaults = top_vaults_report.select("vault_id", F.lit(None).cast("string").alias("model")).unionByName(long)
    named = [F.coalesce(F.col(f"_{i}").cast("bigint"), F.lit(0)).alias(name) for i, name in enumerate(_column_names(models))]
    present = vaults.groupBy("vault_id").agg(F.count(F.lit(1)), *flags)
    return present.select("vault_id", *named).orderBy("vault_id")


def vault_model_count_matrix(df: DataFrame, k: int = 10) -> DataFrame:
    """The chart matrix with true counts: one row for each of the ``k`` vaults
    with the most failed rows, one column per model that failed in any of them
    with the model's failed rows there. Columns are named as in
    :func:`vault_model_matrix`.

    Only the counts of ``k`` vaults are turned, so the columns are bounded by
    the model catalog.
    """
    vaults = [r["vault_id"] for r in top_vaults(df, k).select("vault_id").collect()]
    counts = vault_model_failure_counts(df.where(F.col("vault_id").isin(vaults)))
    models = sorted(r["model"] for r in counts.select("model").distinct().collect())
    listed = df.sparkSession.createDataFrame([(v,) for v in vaults], "vault_id bigint")
    sums = [F.sum(F.when(F.col("model") == m, F.col("failures_count"))) for m in models]
    wide = listed.join(counts, "vault_id", "left").groupBy("vault_id").agg(
        F.count(F.lit(1)), *[F.coalesce(s, F.lit(0)).alias(name) for s, name in zip(sums, _column_names(models))]
    )
    return wide.drop(wide.columns[1]).orderBy("vault_id")


def _column_names(models: list[str]) -> list[str]:
    """Models as column names. Spark ignores case in names, so of those that
    differ only in case the later ones get a number."""
    seen: dict[str, int] = {}
    names = []
    for m in models:
        seen[m.lower()] = seen.get(m.lower(), 0) + 1
        names.append(m if seen[m.lower()] == 1 else f"{m} ({seen[m.lower()]})")
    return names


def vault_failure_bursts(df: DataFrame, threshold: int = 5) -> DataFrame:
    """Vault-days with at least ``threshold`` distinct failed disks, the
    bursts that the two-to-four report leaves out, with their failed models.

    Failed rows are first reduced to distinct (day, vault, serial, model)
    tuples, so repeated rows never count twice and the model sets are
    built from distinct values.
    """
    rows = (
        failed_rows(with_day(df))
        .where(F.col("day").isNotNull() & F.col("vault_id").isNotNull())
        .select("day", "vault_id", "serial_number", "model")
        .distinct()
    )
    return (
        rows.groupBy("day", F.col("vault_id").cast("bigint").alias("vault_id"))
        .agg(
            F.count_distinct("serial_number").alias("failed_disks"),
            F.array_sort(F.collect_set("model")).alias("models"),
        )
        .where(F.col("failed_disks") >= threshold)
    )


def power_on_summary_by_model(df: DataFrame) -> DataFrame:
    """Exact five-number summary of power-on hours per model (as stored) and
    final-state cohort, from each disk's latest row: how worn disks of each
    model are when they fail, against those still healthy."""
    hours = _cohorts(df).select(
        "model", F.col("failure").cast("int").alias("failure"), "s9_power_on_hours"
    )
    summary = exact_quantiles(
        hours, ["model", "failure"], "s9_power_on_hours", QUARTILES, QUARTILE_NAMES,
        with_stats=True,
    )
    return summary.select("model", "failure", "min", *QUARTILE_NAMES, "max", "count")
