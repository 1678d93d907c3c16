"""Failure odds, thresholds, spare counts and revisions against direct sums."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from diskfleet.functions import poisson_quantile
from diskfleet.operators import running_sums
from diskfleet.plans import revisions, risk
from test_landing import DRIVE_SCHEMA, T


def test_logistic_fit_equals_a_direct_fit(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(40, 5, 3000), rng.uniform(0, 6, 3000), rng.integers(0, 2, 3000)])
    y = (rng.uniform(size=3000) < 1 / (1 + np.exp(9 - 0.15 * x[:, 0] - 0.2 * x[:, 1] - 1.5 * x[:, 2]))).astype(float)
    rows = spark.createDataFrame([(float(a), *map(float, b)) for a, b in zip(y, x)], "y double, a double, b double, c double")
    found, errors = risk.logistic_fit(rows, "y", ["a", "b", "c"])
    design, at = np.column_stack([np.ones(3000), x]), np.zeros(4)
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ at))
        curvature = design.T @ (design * (p * (1 - p))[:, None])
        at = at + np.linalg.solve(curvature, design.T @ (y - p))
    assert np.allclose(found, at, rtol=1e-7)
    assert np.allclose(errors, np.sqrt(np.diag(np.linalg.inv(curvature))), rtol=1e-7)


@pytest.mark.parametrize("rows", [[(1.0, 1.0), (1.0, 2.0)], [(0.0, 3.0), (1.0, 3.0)], [(0.0, 1.0), (0.0, 2.0), (1.0, 3.0), (1.0, 4.0)]])
def test_no_fit_without_a_maximum(spark, rows):
    """One outcome only, a constant factor, and a factor that parts the outcomes."""
    found, errors = risk.logistic_fit(spark.createDataFrame(rows, "y double, a double"), "y", ["a"])
    assert np.isnan(found).all() and np.isnan(errors).all()


def test_poisson_quantile_equals_a_direct_sum(spark):
    def direct(mean: float, share: float = 0.95) -> int:
        total, k = math.exp(-mean), 0
        while total < share:
            k += 1
            total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        return k

    means = [0.0, 1e-9, 0.05, 0.06, 1.0, 7.3, 99.5, 401.0, 700.0]
    got = spark.createDataFrame([(m,) for m in means], "m double").select("m", poisson_quantile("m", 0.95).alias("k")).collect()
    assert {r.m: r.k for r in got} == {m: direct(m) if m else 0 for m in means}
    # Far from zero the quantile is near that of the normal distribution.
    large = spark.createDataFrame([(1e6,), (None,)], "m double").select(poisson_quantile("m", 0.95).alias("k")).collect()
    assert abs(large[0].k - (1e6 + 1.6449 * 1e3)) < 3 and large[1].k is None


def test_running_sums_over_ranges(spark):
    rng = np.random.default_rng(7)
    values = {("a" if i % 10 else "b", i): int(rng.integers(0, 9)) for i in range(2000)}
    df = spark.createDataFrame([(g, i, v, 1) for (g, i), v in values.items()], "g string, i int, v long, n long").repartition(5)
    got = {(r.g, r.i): (r.v, r.n) for r in running_sums(df, "g", F.desc("i"), ["v", "n"]).collect()}
    sums: dict = {}
    for g, i in sorted(values, key=lambda k: -k[1]):
        total, n = sums.get(g, (0, 0))
        sums[g] = (total + values[g, i], n + 1)
        assert got[g, i] == sums[g]


def version(failure: int, vault: int | None, received: dt.datetime, serial: str = "A"):
    return ("2024-01-01", serial, "M", 1, failure, vault, 1.0, 0.0, 0.0, 30.0, 0.0, received)


def test_revisions_follow_corrections(spark):
    rows = [
        version(1, 7, T(2024, 1, 2, 1)), version(1, 7, T(2024, 1, 2, 1)),  # received twice
        version(0, 7, T(2024, 1, 3, 1)), version(1, 7, T(2024, 1, 3, 2)),  # withdrawn and repeated on one date
        version(1, 8, T(2024, 1, 5, 1)),  # moved to another vault
        version(0, 8, T(2024, 1, 6, 1)),  # withdrawn
        version(1, 8, T(2024, 1, 4, 1), "B"), version(1, None, T(2024, 1, 4, 1), "C"), version(0, 8, T(2024, 1, 4, 1), "D"),
    ]
    found = revisions.vault_failure_revisions(spark.createDataFrame(rows, DRIVE_SCHEMA))
    day = dt.date(2024, 1, 1)
    on = lambda n: dt.date(2024, 1, n)
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, day, on(2), 1), (7, day, on(5), 0), (8, day, on(4), 1), (8, day, on(5), 2), (8, day, on(6), 1)
    ]
    known = {n: sorted((r.vault_id, r.failed_disks) for r in revisions.failures_known_on(found, on(n)).collect()) for n in (1, 3, 5, 9)}
    assert known == {1: [], 3: [(7, 1)], 5: [(8, 2)], 9: [(8, 1)]}


def test_false_alarms_are_no_failures(spark):
    rows = [("2024-01-01", "A", "M", 1, 1, 7, 1.0, 0.0, 0.0, 30.0, 0.0, T(2024, 1, 2)), ("2024-01-02", "A", "M", 1, 0, 7, 1.0, 0.0, 0.0, 30.0, 0.0, T(2024, 1, 3)),
            ("2024-02-20", "B", "M", 1, 1, 7, 1.0, 5.0, 0.0, 30.0, 0.0, T(2024, 2, 21)), ("2024-01-21", "B", "M", 1, 0, 7, 1.0, 5.0, 0.0, 30.0, 0.0, T(2024, 1, 22))]
    found = risk.smart_alert_thresholds(spark.createDataFrame(rows, DRIVE_SCHEMA))
    got = {(r.sensor, r.threshold): (r.alerts, r.hits, r.recall) for r in found.where("sensor = 's5_reallocated_sectors'").collect()}
    assert got == {("s5_reallocated_sectors", 0.0): (3, 1, 1.0), ("s5_reallocated_sectors", 5.0): (1, 1, 1.0)}
    assert risk.smart_alert_thresholds(spark.createDataFrame([], DRIVE_SCHEMA)).count() == 0
