"""Repairs, key look-ups and the dashboard against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.golden import batch_1, batch_2
from tripyard.operators.conform import conform_trip_records
from tripyard.operators.dedup import distinct_trips, silver_dedup_repair
from tripyard.operators.star import build_star
from tripyard.plans import load_jobs
from tripyard.plans.load import rebuild_silver_from_bronze
from tripyard.plans.warehouse import Warehouse
from tripyard.schema import DIMENSIONS, STORED_COLUMNS
from tripyard.sources.tables import with_stored_names


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """A table folder with the six trips of the first batch, one without a pickup position, and their text rows."""
    root = str(tmp_path_factory.mktemp("tables"))
    silver = distinct_trips(conform_trip_records(batch_1(spark)))
    lost = F.when(F.col("trip_distance") != 17.5, F.col("pickup_longitude"))
    silver.withColumn("pickup_longitude", lost).write.parquet(f"{root}/silver_trips.parquet")
    history(spark).where("trip_id < '07'").write.parquet(f"{root}/bronze_history.parquet")
    return root


def history(spark):
    """Text rows of both batches, numbered in the order in which they are written there."""
    rows = with_stored_names(batch_1(spark).coalesce(1).unionByName(batch_2(spark).coalesce(1))).collect()
    numbered = [(f"{i:02}", *[row[c] for c in STORED_COLUMNS]) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered, ", ".join(f"{c} string" for c in ["trip_id", *STORED_COLUMNS]))


def test_silver_is_rebuilt_from_text(spark, scratch):
    bad = history(spark).limit(1).withColumns({"trip_id": F.lit("99"), "passenger_count": F.lit("two")})
    wh = Warehouse(spark, scratch)
    silver = rebuild_silver_from_bronze(wh, history(spark).unionByName(bad))
    assert sorted(r.total_amount for r in silver.collect()) == [-15.8, 3.3, 7.8, 9.8, 11.3, 20.3, 68.34]
    assert [r.errors for r in wh.read("rejects").collect()] == [["passenger_count"]]


def test_repair_keeps_the_smallest_id_of_equal_trips(spark, tables):
    one = spark.read.parquet(f"{tables}/silver_trips.parquet").where("trip_distance = 17.5")
    named = lambda name, lon: one.withColumns({"trip_id": F.lit(name), "pickup_longitude": F.lit(lon).cast("double")})
    trips = named("c", None).unionByName(named("b", "NaN")).unionByName(named("a", "1")).unionByName(named("d", "1"))
    found = silver_dedup_repair(trips).collect()
    assert {(r.trip_id, r.pickup_longitude) for r in found} == {("b", None), ("a", 1.0)} and len(found) == 2


def test_assigned_keys_follow_the_natural_values(spark, tables):
    keys = {r.trip_id: r for r in load_jobs.dimension_key_lookup(spark, tables).collect()}
    trips = spark.read.parquet(f"{tables}/silver_trips.parquet").collect()
    assert len(keys) == len(trips) == 6
    for key, natural in DIMENSIONS.values():
        pairs = {(keys[t.trip_id][key], tuple(t[c] for c in natural)) for t in trips}
        # One key for each value and one value for each key, missing values included.
        assert None not in {k for k, _ in pairs}
        assert len(pairs) == len({k for k, _ in pairs}) == len({value for _, value in pairs})


def test_calendar_parts_of_a_trip_over_midnight(spark, tables):
    dim = build_star(spark.read.parquet(f"{tables}/silver_trips.parquet"))["datetime_dim"]
    row = dim.where(F.col("pickup_datetime") == F.lit(dt.datetime(2016, 3, 13, 23, 50)).cast("timestamp_ntz")).first()
    parts = ["hour", "day", "month", "year", "weekday"]
    assert [row[f"pick_{p}"] for p in parts] == [23, 13, 3, 2016, 6]
    assert [row[f"drop_{p}"] for p in parts] == [0, 14, 3, 2016, 0]


def test_dashboard_figures(spark, tables):
    rows = load_jobs.dashboard_report_set(spark, tables).collect()
    value = {(r.report, r.item, r.measure): r.value for r in rows}
    assert len(value) == len(rows)
    hour = lambda item: [value["hourly_demand_and_tips", item, m] for m in ("trip_count", "avg_trip_distance", "tip_total", "avg_tip_amount")]
    assert hour("8") == [2, 1.5, 2, 1] and hour("9") == [2, 2.5, 0, 0] and hour("23") == [1, 17.5, 10, 10]
    share = value["revenue_share_by_payment", "Credit card", "share"]
    # The trip with an unknown payment code has no label and no part in the shares.
    assert value["revenue_share_by_payment", "Credit card", "total_amount"] == pytest.approx(78.14) and share == pytest.approx(78.14 / 76.94)
    head = lambda measure: value["summary_stats", None, measure]
    assert head("total_trips") == 6 and head("total_revenue") == pytest.approx(84.74)
    assert head("avg_distance") == pytest.approx(25.5 / 5) and head("avg_trip_distance") == pytest.approx(26.5 / 6)
    bands = [r.value for r in rows if (r.report, r.measure) == ("distance_band_stats", "trip_count")]
    # The trip without any distance is in no band.
    assert sum(bands) == 5
