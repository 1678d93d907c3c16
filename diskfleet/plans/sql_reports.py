"""SQL versions of the reports, over named views.

The raw table is registered as a view, a second view types it in SQL, and
each report is one parameterised statement over that typed view. Catalyst
inlines the views, so the SQL plans equal the DataFrame ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_VIEW = "drive_days_raw"
TYPED_VIEW = "drive_days_typed"
WRAPPED_RAW_VIEW = "drive_days_wrapped_raw"
WRAPPED_VIEW = "drive_days_wrapped_typed"

# Typed view over the raw drive-day table: adds the `day` of the `date` text
# (a bare day, or a day with a six-digit-fraction time of day; else null).
TYPED_VIEW_SQL = f"""
CREATE OR REPLACE TEMPORARY VIEW {TYPED_VIEW} AS
SELECT CASE WHEN length(date) = 10 THEN try_to_date(date, 'yyyy-MM-dd')
            WHEN length(date) = 26
                 AND date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{{6}}$'
            THEN try_to_date(substring(date, 1, 10), 'yyyy-MM-dd') END AS day,
       *
FROM {RAW_VIEW}
"""

VAULT_DAILY_FAILURES_SQL = f"""
SELECT date_format(day, 'dd-MM-yyyy') AS date_of_failure,
       CAST(vault_id AS BIGINT) AS vault_id,
       failures_count
FROM (
  SELECT day, vault_id, count(*) AS failures_count
  FROM {TYPED_VIEW}
  WHERE failure = 1
  GROUP BY day, vault_id
  HAVING count(*) BETWEEN :lo AND :hi
)
ORDER BY failures_count ASC, day ASC NULLS LAST, vault_id ASC NULLS LAST
"""

TOP_MODELS_SQL = f"""
SELECT model, count(*) AS failures_count
FROM {TYPED_VIEW}
WHERE failure = 1
GROUP BY model
ORDER BY failures_count DESC, model ASC NULLS LAST
LIMIT :k
"""

TOP_VAULTS_SQL = f"""
WITH per_vault AS (
  SELECT vault_id,
         count(*) AS failures_count,
         array_sort(collect_set(model)) AS models
  FROM {TYPED_VIEW}
  WHERE failure = 1 AND vault_id IS NOT NULL
  GROUP BY vault_id
),
ranked AS (
  SELECT * FROM per_vault
  ORDER BY failures_count DESC, vault_id ASC
  LIMIT :k
)
SELECT CAST(vault_id AS BIGINT) AS vault_id,
       failures_count,
       concat_ws(';', models) AS list_of_models
FROM ranked
ORDER BY failures_count DESC, vault_id ASC
"""

# Typed view over the wrapped landing feed: each union struct yields member0
# when set, else member1 converted from trimmed text.
WRAPPED_VIEW_SQL = f"""
CREATE OR REPLACE TEMPORARY VIEW {WRAPPED_VIEW} AS
SELECT CASE WHEN length(date) = 10 THEN try_to_date(date, 'yyyy-MM-dd')
            WHEN length(date) = 26
                 AND date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{{6}}$'
            THEN try_to_date(substring(date, 1, 10), 'yyyy-MM-dd') END AS day,
       coalesce(CAST(serial_number.member0 AS STRING), serial_number.member1) AS serial_number,
       model,
       capacity_bytes,
       coalesce(failure.member0,
                CASE WHEN trim(failure.member1) RLIKE '^[+-]?[0-9]+(\\\\.0*)?$'
                     THEN try_cast(regexp_extract(trim(failure.member1), '^([+-]?[0-9]+)', 1) AS INT)
                END) AS failure,
       coalesce(vault_id.member0,
                CASE WHEN trim(vault_id.member1) RLIKE '^[+-]?[0-9]+(\\\\.0*)?$'
                     THEN try_cast(regexp_extract(trim(vault_id.member1), '^([+-]?[0-9]+)', 1) AS BIGINT)
                END) AS vault_id,
       coalesce(s9_power_on_hours.member0,
                CASE WHEN trim(s9_power_on_hours.member1) RLIKE '^[+-]?([0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)$'
                     THEN try_cast(trim(s9_power_on_hours.member1) AS DOUBLE)
                END) AS s9_power_on_hours,
       s5_reallocated_sectors, s187_reported_uncorrect,
       s194_temperature_celsius, s197_pending_sectors, landed_at
FROM {WRAPPED_RAW_VIEW}
"""


def register_drive_days(spark: SparkSession, drive_days: DataFrame) -> str:
    """Registers the raw table and its typed SQL view; returns the view name."""
    drive_days.createOrReplaceTempView(RAW_VIEW)
    spark.sql(TYPED_VIEW_SQL)
    return TYPED_VIEW


def register_wrapped(spark: SparkSession, wrapped: DataFrame) -> str:
    """Registers the wrapped feed and its unwrapping SQL view; returns the
    view name."""
    wrapped.createOrReplaceTempView(WRAPPED_RAW_VIEW)
    spark.sql(WRAPPED_VIEW_SQL)
    return WRAPPED_VIEW


def sql_vault_daily_failures(
    spark: SparkSession, drive_days: DataFrame, lo: int = 2, hi: int = 4
) -> DataFrame:
    """Vault-days with ``lo`` to ``hi`` failed rows, count ascending."""
    register_drive_days(spark, drive_days)
    return spark.sql(VAULT_DAILY_FAILURES_SQL, args={"lo": lo, "hi": hi})


def sql_top_models(spark: SparkSession, drive_days: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` models with the most failed rows."""
    register_drive_days(spark, drive_days)
    return spark.sql(TOP_MODELS_SQL, args={"k": k})


def sql_top_vaults(spark: SparkSession, drive_days: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vaults with the most failed rows and their failed models."""
    register_drive_days(spark, drive_days)
    return spark.sql(TOP_VAULTS_SQL, args={"k": k})


def sql_normalised_view(spark: SparkSession, wrapped: DataFrame) -> DataFrame:
    """The wrapped feed unwrapped by the SQL view, one row per input row."""
    return spark.table(register_wrapped(spark, wrapped))


#: Statement and parameters of each report over the unwrapped landing feed.
LANDED_REPORTS = {
    "sql_vault_daily_failures": (VAULT_DAILY_FAILURES_SQL, {"lo": 2, "hi": 4}),
    "sql_top_models": (TOP_MODELS_SQL, {"k": 10}),
    "sql_top_vaults": (TOP_VAULTS_SQL, {"k": 10}),
}


def run_landed_report(spark: SparkSession, name: str) -> DataFrame:
    """A report over the view that :func:`register_wrapped` has registered."""
    statement, parameters = LANDED_REPORTS[name]
    return spark.sql(statement.replace(TYPED_VIEW, WRAPPED_VIEW), args=parameters)
