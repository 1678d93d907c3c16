"""Column names and types of the drive-day table and its landing feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eleven data columns every feed carries, with their canonical types.
DATA_COLUMNS: list[tuple[str, str]] = [
    ("date", "string"),
    ("serial_number", "string"),
    ("model", "string"),
    ("capacity_bytes", "bigint"),
    ("failure", "int"),
    ("vault_id", "bigint"),
    ("s9_power_on_hours", "double"),
    ("s5_reallocated_sectors", "double"),
    ("s187_reported_uncorrect", "double"),
    ("s194_temperature_celsius", "double"),
    ("s197_pending_sectors", "double"),
]

DATA_COLUMN_NAMES = [name for name, _ in DATA_COLUMNS]
DATA_COLUMN_TYPES = dict(DATA_COLUMNS)

SMART_COLUMNS = [
    "s5_reallocated_sectors",
    "s187_reported_uncorrect",
    "s194_temperature_celsius",
    "s197_pending_sectors",
]

# Canonical typed table: `date` text replaced by a typed `day`.
CANONICAL_COLUMNS = ["day"] + DATA_COLUMN_NAMES[1:]

_SPARK_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def struct_type(columns: list[tuple[str, str]]) -> StructType:
    """A nullable ``StructType`` from (name, type name) pairs."""
    return StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in columns])


def canonical_schema(arrival_column: str = "received_at") -> StructType:
    """The typed drive-day schema with the given arrival column."""
    cols = [("day", "date")] + DATA_COLUMNS[1:] + [(arrival_column, "timestamp_ntz")]
    return struct_type(cols)


# Serving-table schemas of the four published reports, and their keys.
REPORT_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "vault_daily_failures": [
        ("date_of_failure", "string"),
        ("vault_id", "bigint"),
        ("failures_count", "bigint"),
    ],
    "top_models": [("model", "string"), ("failures_count", "bigint")],
    "top_vaults": [
        ("vault_id", "bigint"),
        ("failures_count", "bigint"),
        ("list_of_models", "string"),
    ],
    "power_on_summary": [
        ("failure", "int"),
        ("min", "double"),
        ("percentile_25", "double"),
        ("percentile_50", "double"),
        ("percentile_75", "double"),
        ("max", "double"),
        ("count", "bigint"),
    ],
}
