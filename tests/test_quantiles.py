"""Exact distributed quantiles equal a brute-force computation of the
discrete definition, with and without splitting groups into buckets."""

from __future__ import annotations

import math
import random

import pytest

from diskfleet.operators import exact_quantiles

PROBS = [0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
NAMES = ["p10", "p25", "p50", "p75", "p90", "p100"]


def brute(values, p):
    v = sorted(values)
    return v[max(1, math.ceil(round(p * len(v), 9))) - 1]


@pytest.mark.parametrize("per_bucket", [1_000_000, 7, 1])
def test_exact_quantiles_match_definition(spark, per_bucket):
    rng = random.Random(3)
    rows = []
    for g in ("a", "b", None):
        for _ in range(rng.randint(1, 120)):
            rows.append((g, float(rng.choice([rng.randint(0, 50), rng.randint(0, 5)]))))
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS, NAMES, per_bucket).collect()}
    assert set(got) == {"a", "b", None}
    for g in ("a", "b", None):
        values = [v for k, v in rows if k == g and v is not None]
        for p, name in zip(PROBS, NAMES):
            assert got[g][name] == brute(values, p), (g, p)


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 8)], "v double")
    row = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"], 2).collect()
    assert [tuple(r) for r in row] == [(2.0, 4.0, 6.0)]


def test_exact_quantiles_with_stats_keeps_all_null_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), (None, 2.0)], "g string, v double")
    got = {r["g"]: tuple(r)[1:] for r in
           exact_quantiles(df, ["g"], "v", [0.5], ["med"], with_stats=True).collect()}
    assert got == {"a": (1.0, 3.0, 2, 1.0), "b": (None, None, 0, None), None: (2.0, 2.0, 1, 2.0)}
