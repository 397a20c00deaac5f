"""Dashboard reports against their reference statements, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from tripyard.operators import reports
from tripyard.schema import SILVER_SCHEMA

ORDERED = [
    "hourly_trips",
    "hourly_tips",
    "hourly_demand_and_tips",
    "revenue_by_payment",
    "revenue_share_by_payment",
    "tip_rate_by_payment",
    "revenue_by_rate_code",
    "passenger_count_distribution",
    "distance_band_stats",
]


def trip(**kw):
    base = {c.name: None for c in SILVER_SCHEMA.fields}
    base.update(
        trip_id=kw.pop("trip_id", "t"),
        vendor_id=1,
        passenger_count=1,
        rate_code_id=1,
        payment_type=1,
        store_and_fwd_flag="N",
    )
    base.update(kw)
    return Row(**base)


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c.name] for c in SILVER_SCHEMA.fields) for r in rows], SILVER_SCHEMA)


def test_distance_bands_are_right_closed_and_always_five(spark):
    ts = dt.datetime(2031, 3, 1, 8, 0)
    rows = [
        trip(trip_id=str(i), trip_distance=d, total_amount=10.0, pickup_datetime=ts)
        for i, d in enumerate([-1.0, 0.0, None, 10.0, 10.01, 1.0, float("nan")])
    ]
    out = reports.distance_band_stats(frame(spark, rows)).collect()
    assert [r.distance_category for r in out] == ["0-1 mile", "1-2 miles", "2-5 miles", "5-10 miles", "10+ miles"]
    assert [r.trip_count for r in out] == [1, 0, 0, 1, 1]
    assert out[1].avg_total_amount is None and out[1].std_total_amount is None
    assert out[0].std_total_amount is None


def test_all_null_tips_sum_to_zero_and_mean_is_null(spark):
    ts = dt.datetime(2031, 3, 1, 8, 0)
    rows = [trip(trip_id=str(i), pickup_datetime=ts, tip_amount=None) for i in range(3)]
    rows.append(trip(trip_id="late", pickup_datetime=None, tip_amount=5.0))
    out = reports.hourly_tips(frame(spark, rows)).collect()
    assert out == [Row(pick_hour=8, tip_total=0.0, avg_tip_amount=None)]


def test_unlabelled_payment_is_left_out_of_revenue_but_counted_in_totals(spark):
    ts = dt.datetime(2031, 3, 1, 8, 0)
    rows = [
        trip(trip_id="a", payment_type=1, total_amount=10.0, pickup_datetime=ts),
        trip(trip_id="b", payment_type=7, total_amount=5.0, pickup_datetime=ts),
    ]
    df = frame(spark, rows)
    assert reports.revenue_by_payment(df).collect() == [Row(payment_type_desc="Credit card", total_amount=10.0)]
    stats = reports.summary_stats(df).collect()[0]
    assert stats.total_trips == 2 and stats.total_revenue == 15.0


def test_distinct_distance_mean_counts_zero_and_negative_zero_once(spark):
    rows = [
        trip(trip_id="a", trip_distance=0.0),
        trip(trip_id="b", trip_distance=-0.0),
        trip(trip_id="c", trip_distance=3.0),
        trip(trip_id="d", trip_distance=3.0),
    ]
    stats = reports.summary_stats(frame(spark, rows)).collect()[0]
    assert stats.avg_distance == 1.5
    assert stats.avg_trip_distance == 1.5


def test_summary_formats_round_half_even_on_binary_value(spark):
    stats = spark.createDataFrame(
        [(1234, 1234.5, 2.675), (5, -1234.5, 0.125), (0, 0.0, None)],
        "total_trips long, total_revenue double, avg_distance double",
    )
    out = reports.summary_formatted(stats).collect()
    assert out[0] == Row(total_trips="1,234", total_revenue="$1,234.50", avg_distance="2.67 miles")
    assert out[1] == Row(total_trips="5", total_revenue="$-1,234.50", avg_distance="0.12 miles")
    assert out[2].avg_distance is None


def test_revenue_share_is_null_when_labelled_revenue_is_zero(spark):
    rows = [
        trip(trip_id="a", payment_type=1, total_amount=5.0),
        trip(trip_id="b", payment_type=2, total_amount=-5.0),
    ]
    out = reports.revenue_share_by_payment(frame(spark, rows)).collect()
    assert [r.share for r in out] == [None, None]
