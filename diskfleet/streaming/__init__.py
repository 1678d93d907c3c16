"""Structured Streaming jobs over drive-day rows and the landing feeds."""

from diskfleet.streaming.jobs import (
    csv_landing_quarantine,
    land_feed,
    landing_table,
    stream_csv_landing,
    stream_dedup_drive_days,
    stream_failure_alerts,
    stream_fleet_daily_counts,
    stream_landing_upsert,
    stream_vault_daily_failures,
    written_once,
)
from diskfleet.streaming.sources import file_stream

__all__ = [
    "csv_landing_quarantine",
    "file_stream",
    "land_feed",
    "landing_table",
    "stream_csv_landing",
    "stream_dedup_drive_days",
    "stream_failure_alerts",
    "stream_fleet_daily_counts",
    "stream_landing_upsert",
    "stream_vault_daily_failures",
    "written_once",
]
