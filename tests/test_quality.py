"""Quality jobs: the quarantine split keeps every row exactly once, and
de-duplication applied to its own output changes nothing."""

from __future__ import annotations

from diskfleet.plans import quality
from diskfleet.sources.tables import drive_days


def test_quarantine_split_is_complete(spark, odd):
    rows = drive_days(spark, odd)
    clean, quarantined = quality.split_invalid_rows(rows)
    assert clean.count() + quarantined.count() == rows.count()
    assert quarantined.where("size(reasons) = 0").count() == 0


def test_dedup_is_idempotent(spark, odd):
    once = quality.dedup_drive_days(drive_days(spark, odd))
    twice = quality.dedup_drive_days(once)
    assert once.count() == once.select("serial_number", "day").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
