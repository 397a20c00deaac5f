"""Calendar, duration and position reports against their reference statements."""

from __future__ import annotations

import datetime as dt

import pytest
from tests.test_reports import frame, trip
from tripyard.operators import trends

ORDERED = [
    "daily_trip_volume",
    "weekday_hour_heatmap",
    "monthly_vendor_summary",
    "trip_duration_by_hour",
    "missing_position_by_month",
    "fare_component_mismatch",
    "top_pickup_points",
    "top_od_pairs",
]


def test_duration_ignores_daylight_saving_gap(spark):
    rows = [
        trip(
            trip_id="gap",
            pickup_datetime=dt.datetime(2031, 3, 9, 1, 59, 59, 250000),
            dropoff_datetime=dt.datetime(2031, 3, 9, 2, 30, 0, 483000),
        ),
        trip(
            trip_id="back",
            pickup_datetime=dt.datetime(2031, 3, 9, 1, 10),
            dropoff_datetime=dt.datetime(2031, 3, 9, 1, 0),
        ),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = trends.trip_duration_by_hour(frame(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out[0].timed_trips == 2
    assert out[0].negative_durations == 1
    assert out[0].max_duration_seconds == pytest.approx(1801.233)


def test_fare_component_mismatch_checks_only_complete_trips(spark):
    ts = dt.datetime(2031, 3, 1, 8, 0)
    parts = dict(fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=0.3)
    rows = [
        trip(trip_id="exact", pickup_datetime=ts, total_amount=13.3, **parts),
        trip(trip_id="within-tolerance", pickup_datetime=ts, total_amount=13.304, **parts),
        trip(trip_id="off", pickup_datetime=ts, total_amount=15.3, **parts),
        # A refund: every part negative, the total matching them.
        trip(trip_id="refund", pickup_datetime=ts, total_amount=-13.3, **{k: -v for k, v in parts.items()}),
        # Odd rows: a missing tip and a NaN toll cannot be checked; no pickup time is left out.
        trip(trip_id="no-tip", pickup_datetime=ts, total_amount=99.0, **{**parts, "tip_amount": None}),
        trip(trip_id="nan-toll", pickup_datetime=ts, total_amount=99.0, **{**parts, "tolls_amount": float("nan")}),
        trip(trip_id="no-time", pickup_datetime=None, total_amount=99.0, **parts),
    ]
    from tripyard.sources.tables import clean_silver

    out = trends.fare_component_mismatch(clean_silver(frame(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.trips, r.checked_trips, r.mismatched_trips) == (6, 4, 1)
    assert r.mismatch_share == 0.25
    assert r.total_gap == pytest.approx(2.0)


def test_fare_component_mismatch_counts_values_of_any_size(spark):
    ts = dt.datetime(2031, 3, 1, 8, 0)
    parts = dict.fromkeys(["extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"], 0.0)
    amounts = [(1e30, 1e30), (3e30, 1e30), (9e25, 0.0), (9e25, 0.0), (5.0, 4.0)]
    rows = [trip(trip_id=str(i), pickup_datetime=ts, total_amount=t, fare_amount=f, **parts) for i, (t, f) in enumerate(amounts)]
    found = trends.fare_component_mismatch(frame(spark, rows)).first()
    assert (found.checked_trips, found.mismatched_trips) == (5, 4) and found.total_gap == pytest.approx(2.00018e30)
