"""Approximate queries checked against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tripyard.functions.labels import distance_band
from tripyard.operators import approx
from tripyard.operators.trends import duration_seconds
from tripyard.sources.tables import read_trips


@pytest.fixture(scope="module")
def trips(spark, mid_dir):
    return read_trips(spark, mid_dir)


def exact_quantile(values: list[float], q: float) -> float:
    ordered = sorted(values)
    need = math.ceil(q * len(ordered) - 1e-12)
    return ordered[max(need, 1) - 1]


def within(estimate: float, values: list[float], q: float) -> bool:
    lo = exact_quantile(values, max(q - 0.01, 0.0))
    hi = exact_quantile(values, min(q + 0.01, 1.0))
    return lo <= estimate <= hi


def test_fare_quantiles_within_one_percent_rank(trips):
    out = approx.approx_fare_quantiles_by_band(trips).collect()
    values = (
        trips.select(distance_band(F.col("trip_distance")).alias("b"), "total_amount")
        .where(F.col("b").isNotNull() & F.col("total_amount").isNotNull())
        .toPandas()
    )
    for r in out:
        v = values.loc[values.b == r.distance_category, "total_amount"].tolist()
        assert r.trip_count == len(v)
        if v:
            assert within(r.median_total_amount, v, 0.5) and within(r.p90_total_amount, v, 0.9)


def test_duration_quantiles_within_one_percent_rank(trips):
    out = approx.approx_duration_quantiles_by_hour(trips).collect()
    d = duration_seconds(trips).toPandas()
    assert len(out) == d.pick_hour.nunique()
    for r in out:
        v = d.loc[d.pick_hour == r.pick_hour, "duration_seconds"].tolist()
        assert r.timed_trips == len(v)
        assert within(r.median_duration_seconds, v, 0.5) and within(r.p95_duration_seconds, v, 0.95)


def test_pandas_reduction_step():
    counts = pd.Series([10, 7, 3, 1], index=list("abcd"))
    kept, cut = approx._reduce(counts, 2)
    assert cut == 3 and kept.to_dict() == {"a": 7, "b": 4}
