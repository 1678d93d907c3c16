"""Queries without a fixed answer, checked against brute-force results:
approximate counts and quantiles within their error bounds, the stratified
sample within its binomial bounds, the Poisson outliers against a direct
sum, anomaly scores as z-scores."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from diskfleet.plans import rates, sensors
from diskfleet.sources.tables import drive_days, with_day


def test_approx_distinct_disks_within_bounds(spark, sf001):
    rows = drive_days(spark, sf001)
    approx = sensors.approx_distinct_disks_by_model_day(rows)
    exact = (
        with_day(rows)
        .where(F.col("day").isNotNull() & F.col("model").isNotNull())
        .groupBy("model", "day")
        .agg(F.count_distinct("serial_number").alias("c"))
    )
    joined = exact.join(approx, ["model", "day"], "full_outer").collect()
    assert all(r["c"] is not None and r["disks_approx"] is not None for r in joined)
    within5 = sum(abs(r["disks_approx"] - r["c"]) <= 0.05 * r["c"] for r in joined)
    assert within5 >= 0.95 * len(joined)
    assert all(
        abs(r["disks_approx"] - r["c"]) <= max(0.15 * r["c"], 2) for r in joined
    )


def test_approx_quantiles_rank_error(spark, sf001):
    rows = drive_days(spark, sf001)
    approx = {r["model"]: r for r in sensors.approx_power_on_quantiles_by_model(rows).collect()}
    h = F.col("s9_power_on_hours")
    values = (
        rows.where(F.col("model").isNotNull() & (h >= 0) & (h <= 1_000_000))
        .groupBy("model")
        .agg(F.sort_array(F.collect_list(h)).alias("v"))
        .collect()
    )
    for r in values:
        v = r["v"]
        n = len(v)
        got = approx[r["model"]]
        assert got["n"] == n
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = max(1, math.ceil(p * n))
            value = got[name]
            assert value in v
            lo = v.index(value) + 1
            hi = n - v[::-1].index(value)
            assert lo - math.ceil(n / 100) <= exact_rank <= hi + math.ceil(n / 100)


def test_stratified_sample_bounds_and_reproducible(spark, sf001):
    rows = drive_days(spark, sf001)
    sample = sensors.stratified_sample_by_model(rows, fraction=0.01, seed=5)
    again = sensors.stratified_sample_by_model(rows, fraction=0.01, seed=5)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert sample.exceptAll(rows).count() == 0
    n = {r["model"]: r["count"] for r in rows.groupBy("model").count().collect()}
    k = {r["model"]: r["count"] for r in sample.groupBy("model").count().collect()}
    for model, total in n.items():
        mean = total * 0.01
        slack = 4 * math.sqrt(total * 0.01 * 0.99) + 1
        assert abs(k.get(model, 0) - mean) <= slack


def _tail(k: int, mean: float) -> float:
    """P(X >= k), summing the terms from k upward (no cancellation)."""
    term = math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1))
    total = 0.0
    for i in range(k, k + 500):
        total += term
        term *= mean / (i + 1)
    return total


def test_vault_outliers_match_direct_poisson_sum(spark):
    # Made-up vault history: vault 1 fails far above the fleet rate.
    data = []
    for vault, disks, failing in ((1, 40, 12), (2, 400, 4), (3, 400, 3)):
        for d in range(disks):
            for day in (1, 2):
                fail = 1 if (day == 2 and d < failing) else 0
                data.append((f"2024-01-0{day}", f"{vault}-{d}", fail, vault))
    df = spark.createDataFrame(data, "date string, serial_number string, failure int, vault_id bigint")
    out = {r["vault_id"]: r for r in rates.vault_failure_outliers(df).collect()}
    assert set(out) == {1}
    r = out[1]
    fleet = 19 / 1680
    assert math.isclose(r["expected"], 80 * fleet)
    assert math.isclose(r["p_value"], _tail(12, 80 * fleet), rel_tol=1e-9)


def test_anomaly_scores_are_largest_z(spark, sf001):
    scores = sensors.smart_anomaly_scores(drive_days(spark, sf001))
    assert scores.where(F.col("anomaly_score") < 0).count() == 0
    assert scores.count() == scores.select("serial_number", "day").distinct().count()


def test_stratified_sample_per_model_fractions(spark, sf001):
    rows = drive_days(spark, sf001)
    sample = sensors.stratified_sample_by_model(
        rows, fraction=0.0, seed=3, fractions={"HV12000JX81": 0.5, None: 1.0}
    )
    models = {r["model"] for r in sample.select("model").distinct().collect()}
    assert models <= {"HV12000JX81", None}
    n = rows.where(F.col("model") == "HV12000JX81").count()
    k = sample.where(F.col("model") == "HV12000JX81").count()
    assert abs(k - n * 0.5) <= 4 * math.sqrt(n * 0.25) + 1
    assert sample.where(F.col("model").isNull()).count() == rows.where(F.col("model").isNull()).count()


def test_anomaly_scores_match_brute_force(spark):
    import pandas as pd

    # Made-up SMART readings: two models, one reading far off its model.
    base = [
        ("2024-01-01", "A", "M1", 0.0, 0.0, 30.0, 0.0),
        ("2024-01-01", "B", "M1", 1.0, 0.0, 31.0, 0.0),
        ("2024-01-01", "C", "M1", 0.0, 0.0, 29.0, 0.0),
        ("2024-01-01", "D", "M1", 40.0, 2.0, 30.0, 5.0),
        ("2024-01-01", "E", "M2", 0.0, None, 40.0, None),
        ("2024-01-01", "F", "M2", 0.0, None, 44.0, None),
    ]
    rows = [(d, s, m, 1, 0, 1, 100.0, s5, s187, s194, s197, dt.datetime(2024, 1, 2))
            for d, s, m, s5, s187, s194, s197 in base]
    schema = ("date string, serial_number string, model string, capacity_bytes bigint, failure int, "
              "vault_id bigint, s9_power_on_hours double, s5_reallocated_sectors double, "
              "s187_reported_uncorrect double, s194_temperature_celsius double, "
              "s197_pending_sectors double, received_at timestamp_ntz")
    got = {r["serial_number"]: (r["anomaly_score"], r["top_attribute"]) for r in
           sensors.smart_anomaly_scores(spark.createDataFrame(rows, schema)).collect()}
    cols = ["s5_reallocated_sectors", "s187_reported_uncorrect", "s194_temperature_celsius", "s197_pending_sectors"]
    frame = pd.DataFrame(base, columns=["date", "serial", "model", *cols])
    for serial, row in frame.set_index("serial").iterrows():
        peers = frame[frame["model"] == row["model"]]
        best, attr = 0.0, None
        for c in cols:
            std = peers[c].std(ddof=0)
            if pd.notna(row[c]) and pd.notna(std) and std > 0:
                z = abs(row[c] - peers[c].mean()) / std
                if z > best:
                    best, attr = z, c
        assert math.isclose(got[serial][0], best, rel_tol=1e-12, abs_tol=1e-12)
        assert got[serial][1] == attr
