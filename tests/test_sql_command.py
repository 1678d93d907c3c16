"""The SQL report command: named reports only, unknown names before any write."""

from __future__ import annotations

import os

import pytest

from diskfleet import sql_command


def test_named_reports_are_written_again_the_same(spark, sf001, scratch):
    arguments = [f"{sf001}/drive_days_wrapped.parquet", f"{scratch}/out", "sql_top_models"]
    first = sorted(map(str, sql_command.main(arguments, spark).collect()))
    assert os.listdir(f"{scratch}/out") == ["sql_top_models"]
    assert sorted(map(str, sql_command.main(arguments, spark).collect())) == first and len(first) == 10


def test_unknown_report_writes_nothing(spark, sf001, scratch):
    with pytest.raises(SystemExit) as stopped:
        sql_command.main([f"{sf001}/drive_days_wrapped.parquet", f"{scratch}/out", "sql_top_models", "other"], spark)
    assert stopped.value.code and not os.path.exists(f"{scratch}/out")
