"""Trips under way, file lineage, restatement, the rollup, and values at the edge of their types."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.golden import batch_1, batch_2
from tripyard.functions.parsing import parse_int
from tripyard.operators import matching, occupancy, pooling, reports, trends
from tripyard.operators.conform import conform_trip_records
from tripyard.operators.dedup import batch_dedup_trips, distinct_trips

DAY = dt.datetime(2031, 5, 1)


def at(seconds: float) -> dt.datetime:
    return DAY + dt.timedelta(seconds=seconds)


def test_peak_trips_match_a_count_at_every_moment(spark):
    chance = random.Random(5)
    trips = [(at(s := chance.randrange(0, 20000)), at(s + chance.choice([30, 600, 3600, 9000]))) for _ in range(300)]
    trips += [(at(7200), at(7200.5)), (at(7200.5), at(7300)), (at(-200000), at(5000))] * 3
    odd = [(None, at(5)), (at(5), None), (at(50), at(50)), (at(60), at(50))]
    found = occupancy.peak_trips_under_way(spark.createDataFrame(trips + odd, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    wanted = []
    for start, pickups in Counter(hour(a) for a, _ in trips).items():
        moments = sorted({start} | {t for trip in trips for t in trip if hour(t) == start})
        peak, first = max(((sum(a <= t < b for a, b in trips), -i) for i, t in enumerate(moments)))
        wanted.append((start, pickups, peak, moments[-first]))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


RIDES = (
    "trip_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count int"
)


def rides(chance: random.Random, n: int, step: float) -> tuple[list[tuple], list[tuple]]:
    """Made-up trips between points of a small grid, also across the date line and near a pole, and odd ones."""
    out = []
    for i in range(n):
        lon, lat = chance.choice([(-73.98, 40.75), (-73.98, 40.75), (-0.001, 0.0), (179.999, 10.0), (20.0, 89.999)])
        place = lambda: (((lon + chance.randrange(4) * step + 180) % 360) - 180, min(lat + chance.randrange(4) * step, 90.0))
        start = chance.randrange(0, 200000, 50)
        out.append((str(i), at(start), at(start + chance.choice([50, 700, 40000])), *place(), *place(), chance.choice([1, 1, 2, 4])))
    odd = [(None, at(9), 1.0, 1.0, 1.0, 1.0), (at(9), at(9), 1.0, 1.0, 1.0, 1.0), (at(0), at(9), 0.0, -0.0, 1.0, 1.0)]
    odd += [(at(0), at(9), 1.0, 1.0, 181.0, 1.0), (at(0), at(9), None, 1.0, 1.0, 1.0), (at(0), at(9), 1.0, 1.0, 1.0, -90.5)]
    return out, [(f"odd{i}", *o, 1) for i, o in enumerate(odd)]


def test_cabs_placed_serve_every_pickup(spark):
    trips, odd = rides(random.Random(3), 400, 0.02)
    events = {}
    for _, start, end, a, b, c, d, _ in trips:
        for t, lon, lat, change in ((start, a, b, -1), (end, c, d, 1)):
            events.setdefault((math.floor(20 * lon), math.floor(20 * lat), t.date()), []).append((t, -change))
    wanted = []
    for place, changes in events.items():
        level = lowest = 0
        for _, change in sorted(changes):
            level -= change
            lowest = min(lowest, level)
        taken = sum(change > 0 for _, change in changes)
        wanted.append((*place, taken, len(changes) - taken, -lowest, level - lowest))
    found = occupancy.cab_placement_by_area(spark.createDataFrame(trips + odd, RIDES)).collect()
    assert sorted(map(tuple, found)) == sorted(wanted) and len({r.cabs_needed for r in found}) > 2


def kilometres(a: tuple, b: tuple) -> float:
    point = lambda lon, lat: (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    return 2 * 6371 * math.asin(min(1, math.dist(point(*map(math.radians, a)), point(*map(math.radians, b))) / 2))


def test_shared_trips_match_a_look_at_all_pairs(spark):
    trips, odd = rides(random.Random(4), 700, 0.003)

    def share(a: tuple, b: tuple) -> bool:
        way = lambda a, b: kilometres(a[3:5], b[5:7]) + kilometres(b[5:7], a[5:7]) <= 1.2 * kilometres(a[3:5], a[5:7])
        near = abs(a[1] - b[1]) <= dt.timedelta(minutes=10) and a[7] + b[7] <= 4 and kilometres(a[3:5], b[3:5]) <= 0.5
        return a is not b and near and (way(a, b) or way(b, a))

    count = Counter(a[1].hour for a in trips)
    shared = Counter(a[1].hour for a in trips if any(share(a, b) for b in trips))
    found = pooling.shareable_trips_by_hour(spark.createDataFrame(trips + odd, RIDES)).collect()
    assert {tuple(r) for r in found} == {(h, n, shared[h], shared[h] / n) for h, n in count.items()}
    assert 50 < sum(shared.values()) < 650


def test_trips_that_rest_on_one_file(spark):
    later = batch_1(spark).limit(3).withColumn("source_file", F.lit("feed/again.csv"))
    none = batch_2(spark).limit(1).withColumn("source_file", F.lit("feed/none.csv")).withColumn("payment_type", F.lit("x"))
    delivered = batch_1(spark).unionByName(batch_2(spark)).unionByName(later).unionByName(none)
    silver = distinct_trips(conform_trip_records(batch_1(spark).unionByName(batch_2(spark))))
    twice = silver.unionByName(silver.where("trip_distance = 6.0").withColumn("store_and_fwd_flag", F.lit("n")))
    found = matching.file_withdrawal_impact(conform_trip_records(delivered), twice, delivered)
    assert {r.source_file: (r.trips, r.sole_trips, round(r.sole_revenue, 2)) for r in found.collect()} == {
        # Its first trip also came in the second batch, its second in the repeated file.
        "feed/2016-03/b1.csv": (6, 4, 63.64),
        "feed/2016-03/b2.csv": (3, 2, 40.6),
        "feed/again.csv": (2, 0, 0.0),
        "feed/none.csv": (0, 0, 0.0),
    }


def test_months_grow_as_files_arrive(spark):
    late = batch_2(spark).withColumn("landed_at", F.lit("2016-06-01 00:00:00+00:00").cast("timestamp"))
    found = trends.monthly_revenue_restatement(batch_dedup_trips(conform_trip_records(batch_1(spark).unionByName(late))))
    rows = [tuple(r) for r in found.orderBy("landed_month").collect()]
    assert [r[:4] + r[5:6] for r in rows] == [(2016, 3, dt.date(2016, 4, 1), 6, 6), (2016, 3, dt.date(2016, 6, 1), 1, 7)]
    assert [r[4] for r in rows] == pytest.approx([84.74, 20.3]) and [r[6] for r in rows] == pytest.approx([84.74, 105.04])
    assert [r[7] for r in rows] == pytest.approx([6 / 7, 1])


def test_rollup_serves_the_reports(spark):
    trips = distinct_trips(conform_trip_records(batch_1(spark).unionByName(batch_2(spark))))
    trips = trips.unionByName(trips.limit(1).withColumns({"pickup_datetime": F.lit(None).cast("timestamp_ntz"), "tip_amount": F.lit(None).cast("double")}))
    rollup = reports.dashboard_rollup(trips).persist()
    hourly = rollup.where("pick_hour is not null").groupBy("pick_hour").agg(F.sum("trips"), F.sum("distance_sum") / F.sum("distance_count"))
    flat = lambda df: [value for row in sorted(map(tuple, df.collect())) for value in row]
    assert flat(hourly) == pytest.approx(flat(reports.hourly_trips(trips)))
    n, total, squares = F.sum("total_count"), F.sum("total_sum"), F.sum("total_square_sum")
    deviation = F.when(n > 1, F.sqrt((squares - total * total / n) / (n - 1)))
    bands = {r[0]: r[1:] for r in rollup.groupBy("distance_category").agg(F.sum("trips"), total / n, deviation).collect()}
    for r in reports.distance_band_stats(trips).where("trip_count > 0").collect():
        assert bands[r.distance_category] == pytest.approx((r.trip_count, r.avg_total_amount, r.std_total_amount))
    rollup.unpersist()


def test_shares_hold_values_of_any_size(spark):
    rows = [(1, 1e30), (1, 2.0), (2, 9e25), (2, 9e25), (3, None), (9, 5.0)]
    found = reports.revenue_share_by_payment(spark.createDataFrame(rows, "payment_type int, total_amount double"))
    totals = {r.payment_type_desc: (r.total_amount, r.share) for r in found.collect()}
    assert totals["Credit card"] == pytest.approx((1e30, 1 / 1.00018)) and totals["Cash"][0] == 1.8e26
    assert totals["No charge"] == (0.0, 0.0)
    even = spark.createDataFrame([(1, 0.1), (1, 0.2), (2, -0.3)], "payment_type int, total_amount double")
    assert {r.share for r in reports.revenue_share_by_payment(even).collect()} == {None}


def test_no_fraction_counts_as_a_whole_number(spark):
    texts = {
        "1": 1, "1.0": 1, "-2.": -2, ".0": 0, "1e1": 10, "1.5e1": 15, "1." + "0" * 40: 1, "0e-50": 0, "2147483647": 2147483647,
        "1.5": None, "1e-30": None, "0.9999999999999999999": None, "0." + "9" * 40: None, "1." + "0" * 40 + "1": None,
        "2147483648": None, "-1e-300": None, "99999999999999999999999e-23": None, "": None, "two": None,
    }
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_int(F.col("t")).alias("i")).collect()
    assert {r.t: r.i for r in found} == texts
