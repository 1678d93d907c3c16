"""Readers for the telemetry tables and the report loader by file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions import integral_number, parse_day
from diskfleet.sources.schema import DATA_COLUMN_NAMES, DATA_COLUMN_TYPES
from diskfleet.sources.sinks import UNUSED_NULL_MARKER, with_line_breaks
from diskfleet.sources.wrapped import unwrap_unions

SUPPORTED_FORMATS = ("csv", "parquet")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table under a folder or URI."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table; later selects and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def drive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drive-day table under ``tables_dir``."""
    return read_table(spark, tables_dir, "drive_days")


def with_day(df: DataFrame) -> DataFrame:
    """Adds the typed ``day`` parsed from ``date`` unless the table has one."""
    if "day" in df.columns:
        return df
    return df.withColumn("day", parse_day("date"))


def _typed_text(name: str, type_name: str):
    c = F.col(name)
    if type_name in ("int", "bigint"):
        return integral_number(c, type_name)
    if type_name == "double":
        # Spark writes large doubles with an exponent (2.3E9); read them as
        # written. Malformed text still gives null.
        return F.trim(c).try_cast("double")
    if type_name == "timestamp_ntz":
        return F.trim(c).try_cast("timestamp_ntz")
    if type_name == "date":
        return parse_day(F.trim(c))
    return with_line_breaks(c)


def _require(columns: list[str], present: list[str], where: str) -> None:
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{where} lacks required column(s): {', '.join(missing)}")


def load_drive_days(
    spark: SparkSession,
    path: str,
    fmt: str,
    required: list[str] | None = None,
) -> DataFrame:
    """Loads drive-day rows from CSV or Parquet into one typed table.

    ``fmt`` is ``csv`` or ``parquet`` in any case; anything else raises.
    CSV columns are bound by header name, never by position, and extra
    columns are dropped; ``%0A`` and ``%0D`` in text are line breaks. Parquet union-shaped columns are unwrapped. A
    missing required column raises an error that names it.
    """
    kind = (fmt or "").strip().lower()
    if kind not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    if kind == "csv":
        raw = (
            spark.read.option("header", True)
            .option("nullValue", UNUSED_NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    else:
        raw = spark.read.parquet(path)
    return normalise(raw, required=required, text_typed=(kind == "csv"))


def normalise(
    raw: DataFrame, required: list[str] | None = None, text_typed: bool = False
) -> DataFrame:
    """Projects a raw drive-day table onto the canonical columns and types.

    Accepts either the ``date`` text or an already typed ``day`` column. The
    arrival column (``received_at`` or ``landed_at``) passes through if present.
    """
    names = raw.columns
    day_col = "day" if "day" in names else "date"
    needed = required if required is not None else ["date", "serial_number", "failure"]
    # A typed `day` stands in for the `date` text.
    _require([day_col if c in ("date", "day") else c for c in needed], names, "input")
    raw = unwrap_unions(raw)
    out = []
    for name in DATA_COLUMN_NAMES:
        if name == "date":
            continue
        if name not in names:
            out.append(F.lit(None).cast(DATA_COLUMN_TYPES[name]).alias(name))
        elif text_typed:
            out.append(_typed_text(name, DATA_COLUMN_TYPES[name]).alias(name))
        else:
            out.append(F.col(name).cast(DATA_COLUMN_TYPES[name]).alias(name))
    if day_col == "day":
        day = _typed_text("day", "date") if text_typed else F.col("day").cast("date")
    else:
        day = parse_day(F.col("date"))
    arrivals = []
    for arrival in ("received_at", "landed_at"):
        if arrival in names:
            c = _typed_text(arrival, "timestamp_ntz") if text_typed else F.col(arrival)
            arrivals.append(c.alias(arrival))
    return raw.select(day.alias("day"), *out, *arrivals)
