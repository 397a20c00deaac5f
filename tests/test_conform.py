"""Typing of delivered rows: reference statements, laws and hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripyard.functions import parsing
from tripyard.operators import conform, dedup
from tripyard.plans import jobs
from tripyard.schema import DELIVERED_SCHEMA, SOURCE_COLUMNS
from tripyard.session import prepare_session

NAMES = [
    "conform_trip_records",
    "rejected_trip_rows",
    "reject_reason_summary",
    "delivery_lateness_by_file",
    "clock_fault_trips",
    "batch_dedup_trips",
    "keyed_last_write_wins",
    "raw_quality_profile",
    "repeated_line_counts",
]


GOOD = {
    "VendorID": "1",
    "tpep_pickup_datetime": "2031-03-07 08:00:00",
    "tpep_dropoff_datetime": "2031-03-07 08:10:00",
    "passenger_count": "1",
    "trip_distance": "1.0",
    "pickup_longitude": "-73.98",
    "pickup_latitude": "40.75",
    "RatecodeID": "1",
    "store_and_fwd_flag": "N",
    "dropoff_longitude": "-73.97",
    "dropoff_latitude": "40.76",
    "payment_type": "1",
    "fare_amount": "7.0",
    "extra": "0.0",
    "mta_tax": "0.5",
    "tip_amount": "2.0",
    "tolls_amount": "0.0",
    "improvement_surcharge": "0.3",
    "total_amount": "9.8",
}
LANDED = dt.datetime(2031, 4, 1, tzinfo=dt.timezone.utc)


def delivered(spark, *changes, source_file="feed/a.csv"):
    rows = []
    for change in changes:
        values = dict(GOOD, **change)
        rows.append((source_file, LANDED, *[values[c] for c in SOURCE_COLUMNS]))
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


@pytest.mark.parametrize(
    "change, column, expected",
    [
        ({"passenger_count": "1.0"}, "passenger_count", 1),
        ({"passenger_count": " 01 "}, "passenger_count", 1),
        ({"passenger_count": "1.5e1"}, "passenger_count", 15),
        ({"tip_amount": "NA"}, "tip_amount", None),
        ({"tip_amount": "nan"}, "tip_amount", None),
        ({"tip_amount": ""}, "tip_amount", None),
        ({"tip_amount": ".5"}, "tip_amount", 0.5),
        ({"tip_amount": "-1e-1"}, "tip_amount", -0.1),
        ({"store_and_fwd_flag": " n "}, "store_and_fwd_flag", "n"),
        ({"store_and_fwd_flag": "None"}, "store_and_fwd_flag", None),
        ({"tpep_pickup_datetime": "2031-03-07T08:00:00.123456"}, "pickup_datetime", dt.datetime(2031, 3, 7, 8, 0, 0, 123456)),
        ({"tpep_pickup_datetime": None}, "pickup_datetime", None),
        ({"tpep_pickup_datetime": "2031-03-09 02:30:00"}, "pickup_datetime", dt.datetime(2031, 3, 9, 2, 30)),
    ],
)
def test_value_is_typed(spark, change, column, expected):
    out = conform.conform_trip_records(delivered(spark, change)).collect()
    assert len(out) == 1
    assert out[0][column] == expected


@pytest.mark.parametrize(
    "change, errors",
    [
        ({"passenger_count": "1.5"}, ["passenger_count"]),
        ({"passenger_count": "two"}, ["passenger_count"]),
        ({"passenger_count": ""}, ["passenger_count"]),
        ({"VendorID": "99999999999"}, ["vendor_id"]),
        ({"fare_amount": "$"}, ["fare_amount"]),
        ({"fare_amount": "1,2"}, ["fare_amount"]),
        ({"tpep_pickup_datetime": "pending"}, ["pickup_datetime"]),
        ({"tpep_pickup_datetime": "2031-02-30 25:61:00"}, ["pickup_datetime"]),
        ({"tpep_pickup_datetime": "03/07/2031 08:00:00 AM"}, ["pickup_datetime"]),
        ({"tpep_pickup_datetime": "2031-03-07 08:00:00.1234567"}, ["pickup_datetime"]),
        ({"payment_type": "x", "RatecodeID": None, "extra": "?"}, ["extra", "payment_type", "rate_code_id"]),
    ],
)
def test_row_is_rejected_with_sorted_reasons(spark, change, errors):
    rows = delivered(spark, change, {})
    assert conform.conform_trip_records(rows).count() == 1
    out = conform.rejected_trip_rows(rows).collect()
    assert len(out) == 1 and out[0].errors == errors
    raw_name = {"VendorID": "vendor_id", "tpep_pickup_datetime": "pickup_datetime", "RatecodeID": "rate_code_id"}
    for k, v in change.items():
        assert out[0][raw_name.get(k, k)] == v


def test_conformed_and_rejected_partition_the_input(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/trip_records.parquet")
    good = conform.conform_trip_records(rows).count()
    bad = conform.rejected_trip_rows(rows).count()
    assert good + bad == rows.count()
    assert bad > 0


def test_batch_dedup_merges_spellings_and_signed_zero(spark):
    rows = delivered(spark, {}, {"trip_distance": "1"}, {"extra": "-0.0"}, {"store_and_fwd_flag": "n"})
    out = dedup.batch_dedup_trips(conform.conform_trip_records(rows)).collect()
    assert sorted(r.copies for r in out) == [1, 3]
    assert all(str(r.extra) == "0.0" for r in out)


def test_last_write_wins_prefers_latest_arrival(spark):
    early = delivered(spark, {"fare_amount": "100"}, source_file="feed/z.csv")
    late = delivered(spark, {"fare_amount": "5"}, source_file="feed/a.csv").withColumn(
        "landed_at", F.lit(dt.datetime(2031, 5, 1, tzinfo=dt.timezone.utc))
    )
    out = dedup.keyed_last_write_wins(early.unionByName(late)).collect()
    assert len(out) == 1 and out[0].fare_amount == 5.0 and out[0].source_file == "feed/a.csv"
    out = dedup.keyed_last_write_wins(early.unionByName(late).unionByName(early)).collect()
    assert out[0].fare_amount == 5.0


def test_profile_columns_add_up(spark, mid_dir):
    out = jobs.raw_quality_profile(spark, mid_dir).collect()
    assert len(out) == 19
    for r in out:
        assert r.null_values + r.marker_values + r.bad_values + r.clean_values == r.rows


def test_clock_faults_count_future_and_year_old_pickups(spark):
    # Arrival is 2031-04-01 UTC.
    rows = delivered(
        spark,
        {},
        {"tpep_pickup_datetime": "2031-04-01 23:59:59"},
        {"tpep_pickup_datetime": "2031-04-02 00:00:00"},
        {"tpep_pickup_datetime": "2030-04-01 00:00:00"},
        {"tpep_pickup_datetime": "2030-03-31 23:59:59"},
        # Odd rows: a missing pickup time and a row rejected for its vendor.
        {"tpep_pickup_datetime": None},
        {"VendorID": "two", "tpep_pickup_datetime": "2040-01-01 00:00:00"},
    )
    out = conform.clock_fault_trips(rows).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.timed_rows, r.future_pickups, r.stale_pickups) == (5, 1, 1)
    assert r.fault_share == pytest.approx(0.4)


def test_tidy_text_types_as_any_other_spelling(spark):
    # Made-up texts around the border between plain numbers and other text.
    texts = ["5", "-0", "05", "5.", " 5", "1e3", "0x1p3", "0X1P3", "1d", "5 5", "9999999", "1e999", "2031-01-01", "+-5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parsing.parse_int(parsing.cleaned(F.col("t"))), parsing.parse_double(parsing.cleaned(F.col("t")))
    )
    found = {r[0]: (r[1], r[2]) for r in rows.collect()}
    inf = float("inf")
    assert found == {t: (None, None) for t in texts} | {
        "5": (5, 5.0), "-0": (0, 0.0), "05": (5, 5.0), "5.": (5, 5.0), " 5": (5, 5.0), "1e3": (1000, 1000.0),
        "9999999": (9999999, 9999999.0), "1e999": (None, inf),
    }


def test_typing_runs_in_methods_short_enough_to_compile(spark):
    conform.conform_trip_records(prepare_session(spark).createDataFrame([], DELIVERED_SCHEMA)).collect()
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
