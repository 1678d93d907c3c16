"""Properties of the reports on generated tables: results do not depend on
partitioning, vault-day counts never exceed the vault's failed rows, exact
quantiles never decrease, and a header-only CSV gives empty reports."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from diskfleet.operators import exact_quantiles
from diskfleet.plans import pipeline, reports

SCHEMA = (
    "date string, serial_number string, model string, failure int, vault_id bigint, "
    "s9_power_on_hours double"
)

row = st.tuples(
    st.sampled_from(["2024-01-01", "2024-01-02", "2024-01-02T10:00:00.000000", "bad", None]),
    st.sampled_from(["A", "B", "C", "D", "E"]),
    st.sampled_from(["M1", "M2", "m1 ", None]),
    st.sampled_from([0, 1, 1, None]),
    st.sampled_from([1, 2, None]),
    st.one_of(st.none(), st.floats(min_value=0, max_value=1000, allow_nan=False)),
)
tables = st.lists(row, min_size=1, max_size=40)
quick = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@quick
@given(tables)
def test_reports_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    spread = df.repartition(5)
    for build in (reports.vault_daily_failures, reports.top_vaults, reports.failed_models_per_vault):
        a = sorted(map(tuple, build(df).collect()), key=repr)
        b = sorted(map(tuple, build(spread).collect()), key=repr)
        assert a == b


@quick
@given(tables)
def test_vault_day_counts_bounded_by_failed_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    per_vault = {r["vault_id"]: r["failures_count"] for r in reports.failed_models_per_vault(df).collect()}
    q1 = reports.vault_daily_failures(df).where(F.col("vault_id").isNotNull())
    for r in q1.groupBy("vault_id").agg(F.sum("failures_count").alias("s")).collect():
        assert r["s"] <= per_vault[r["vault_id"]]
    for r in reports.top_vaults(df).collect():
        models = [m for m in r["list_of_models"].split(";") if m]
        assert len(models) == len(set(models)) <= r["failures_count"]


@quick
@given(tables)
def test_exact_quartiles_never_decrease(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    for r in reports.power_on_summary(df).collect():
        if r["count"]:
            assert r["min"] <= r["percentile_25"] <= r["percentile_50"] <= r["percentile_75"] <= r["max"]
    q = exact_quantiles(df, ["model"], "s9_power_on_hours", [0.1, 0.5, 0.9], ["a", "b", "c"], 2)
    for r in q.collect():
        assert r["a"] <= r["b"] <= r["c"]


def test_header_only_csv_gives_empty_reports(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w") as fh:
        fh.write("date,serial_number,model,failure,vault_id,s9_power_on_hours\n")
    out = {r["report"]: r["row_count"] for r in
           pipeline.run_reports(spark, path, "csv", os.path.join(scratch, "out")).collect()}
    assert out == {name: 0 for name in pipeline.REPORT_NAMES}
