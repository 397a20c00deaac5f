"""Repairs, the landing directory loader, stored gold tables and versions under late loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.golden import BATCH_1, BATCH_2, HEADER, batch, batch_1, batch_2
from tripyard.operators.dedup import distinct_trips
from tripyard.operators.conform import conform_trip_records
from tripyard.operators.star import MONTH_COLUMNS, fact_by_month, fact_table, star_input
from tripyard.plans.load import LoadStopped, load_batch, publish_table, read_gold, read_stored, refresh_gold, repair_silver, store_rejects, update_gold
from tripyard.plans.load_jobs import load_landed_directory
from tripyard.plans.repairs import backfill_silver, replay_rejects
from tripyard.plans.warehouse import Warehouse, new_id
from tripyard.plans.withdrawal import withdraw_files
from tripyard.schema import STORED_COLUMNS
from tripyard.sources import landed


def values(df) -> list[tuple]:
    return sorted((tuple(map(str, r)) for r in df.select(*STORED_COLUMNS).collect()))


def test_a_load_that_ends_after_a_later_repair_stays_visible(spark, scratch):
    wh = Warehouse(spark, scratch)
    slow = new_id()
    load_batch(wh, batch_1(spark), build_gold=False)
    assert repair_silver(wh).count() == 6
    wh.append("silver", distinct_trips(conform_trip_records(batch_2(spark))), slow)
    assert wh.read("silver").count() == 8
    assert repair_silver(wh).count() == 7 and wh.read("silver").count() == 7
    # A replay of a load that the version took in changes nothing.
    wh.append("silver", distinct_trips(conform_trip_records(batch_2(spark))), slow)
    assert wh.read("silver").count() == 7


def test_backfill_adds_what_silver_missed_once(spark, scratch):
    first = Warehouse(spark, f"{scratch}/first")
    load_batch(first, batch_1(spark), build_gold=False)
    load_batch(first, batch_2(spark), build_gold=False)
    history, typed = f"{scratch}/history", f"{scratch}/typed"
    times = {"pickup_datetime": F.concat("pickup_datetime", F.lit(".25"))}
    first.read("bronze").withColumns(times).write.parquet(history)
    # Silver as an earlier loader left it: without fractions, NaN and None for missing, and without card trips.
    kept = first.read("silver").where("payment_type <> 1").withColumn("trip_id", F.expr("uuid()"))
    kept.withColumn("store_and_fwd_flag", F.lower("store_and_fwd_flag")).write.parquet(typed)

    wh = Warehouse(spark, f"{scratch}/wh", bronze_seed=history, silver_seed=typed)
    added = backfill_silver(wh).collect()
    assert len(added) == 2 and {r.payment_type for r in added} == {1} and {r.pickup_datetime.microsecond for r in added} == {250000}
    assert wh.read("silver").count() == 7 and backfill_silver(wh).count() == 0


# Made up for the test: the same trip on both clocks, faults of other kinds, and times that no clock shows.
CLOCK = [
    ("03/07/2016 08:00:00 AM", "03/07/2016 08:10:00 am", "1"),
    ("03/07/2016 12:30:00 AM", "2016-03-07 12:40:00", "1"),
    ("03/07/2016 12:30:00 pm", "03/07/2016 01:40:00 PM", "1"),
    ("03/07/2016 09:00:00 AM", "2016-03-07 09:10:00", "two"),
    ("03/07/2016 13:00:00 PM", "2016-03-07 13:10:00", "1"),
    ("02/30/2016 01:00:00 PM", "2016-03-07 13:10:00", "1"),
    ("3/7/2016 01:00:00 PM", "2016-03-07 13:10:00", "1"),
]


def test_repaired_rejects_move_to_silver_once(spark, scratch):
    rest = "1.0,-73.98,40.75,1,N,-73.97,40.76,1,7.0,0.0,0.5,2.0,0.0,0.3,9.8"
    text = "\n".join(f"1,{pick},{drop},{count},{rest}" for pick, drop, count in CLOCK + CLOCK[2:3])
    wh = Warehouse(spark, scratch)
    load_batch(wh, batch_1(spark), build_gold=False)
    store_rejects(wh, batch(spark, text, "feed/clock.csv", dt.datetime(2016, 4, 1, tzinfo=dt.timezone.utc)))
    assert wh.read("rejects").count() == 8
    with pytest.raises(LoadStopped):
        replay_rejects(wh, stop_after="silver")
    assert wh.read("rejects").count() == 8 and wh.read("silver").count() == 8
    assert replay_rejects(wh).count() == 0
    hours = wh.read("silver").where("trip_distance = 1.0 and hour(pickup_datetime) in (0, 12)")
    assert sorted(r.pickup_datetime.hour for r in hours.collect()) == [0, 12]
    left = {r.passenger_count: r.errors for r in wh.read("rejects").collect()}
    assert left == {"two": ["passenger_count"], "1": ["pickup_datetime"]} and wh.read("rejects").count() == 4
    assert replay_rejects(wh).count() == 0 and wh.read("rejects").count() == 4


def test_fact_table_by_month_opens_only_the_months_asked_for(spark, scratch):
    wh = Warehouse(spark, scratch)
    load_batch(wh, batch_1(spark), build_gold=False)
    late = wh.read("silver").withColumn("pickup_datetime", F.expr("pickup_datetime + interval 1 month"))
    trips = star_input(wh.read("silver").unionByName(late).unionByName(late.withColumn("pickup_datetime", F.lit(None).cast("timestamp_ntz"))))
    for _ in range(2):
        stored = publish_table(wh, "fact_by_month", fact_by_month(trips), split_by=MONTH_COLUMNS)
    assert stored.columns == [*MONTH_COLUMNS, *fact_table(trips).columns]
    assert sorted(map(str, stored.drop(*MONTH_COLUMNS).collect())) == sorted(map(str, fact_table(trips).collect()))
    assert {(r.pick_year, r.pick_month, r["count"]) for r in stored.groupBy(*MONTH_COLUMNS).count().collect()} == {
        (2016, 3, 6), (2016, 4, 6), (None, None, 6)
    }
    # The plan names null checks only with this setting, which other jobs of the session switch off.
    setting = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    april = read_stored(wh, "fact_by_month", stored.schema).where("pick_year = 2016 and pick_month = 4")
    assert "PartitionFilters: [isnotnull(pick_year" in april._jdf.queryExecution().toString() and april.count() == 6
    spark.conf.set(setting, before)


def write(root: str, path: str, text: str) -> None:
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", newline="") as file:
        file.write(text)


def test_a_landing_directory_reaches_gold_once(spark, scratch):
    names = HEADER.split(",")
    lines = [dict(zip(names, line.split(","))) for line in BATCH_2.splitlines()]
    turned = ["cbd_fee", "", *names[::-1]]
    write(f"{scratch}/in", "incoming/2016-03/a.csv", f"{HEADER}\r\n" + BATCH_1.replace("\n", "\r\n"))
    write(f"{scratch}/in", "incoming/2016-03/b.csv", "\n".join([",".join(turned)] + [",".join(r.get(c, "9") for c in turned) for r in lines]))
    write(f"{scratch}/in", "incoming/2016-03/b_resend.csv", f"{HEADER}\n{BATCH_2}")
    short = [c for c in names if c != "passenger_count"]
    write(f"{scratch}/in", "incoming/2016-04/c.csv", "\n".join([",".join(short)] + [",".join(r[c] for c in short) for r in lines]))
    write(f"{scratch}/in", "incoming/2016-04/only_header.csv", HEADER)
    write(f"{scratch}/in", "incoming/2016-04/old/d.csv", f"{HEADER}\n{BATCH_1}".replace("9.8", "1.1"))
    wh = Warehouse(spark, f"{scratch}/wh")
    assert load_landed_directory(wh, f"{scratch}/in").count() == 7
    assert wh.read("rejects").count() == 3 and {tuple(r.errors) for r in wh.read("rejects").collect()} == {("passenger_count",)}
    both = Warehouse(spark, f"{scratch}/both")
    load_batch(both, batch_1(spark).unionByName(batch_2(spark)), build_gold=False)
    assert values(wh.read("silver")) == values(both.read("silver"))
    before = [wh.read("bronze").count(), wh.read("rejects").count(), sorted(map(str, read_gold(wh)["fact_table"].collect()))]
    assert load_landed_directory(wh, f"{scratch}/in").count() == 0
    assert before == [wh.read("bronze").count(), wh.read("rejects").count(), sorted(map(str, read_gold(wh)["fact_table"].collect()))]


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    write(scratch, "incoming/2016-03/a.csv", f"{HEADER}\n" + BATCH_1 * 200)
    sizes = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.files.openCostInBytes": "1"}
    for key, size in sizes.items():
        spark.conf.set(key, size)
    try:
        rows = landed.read_landed_rows(spark, scratch)
        whole = landed.csv_text_rows(landed.read_landed_directory(spark, scratch))
        assert landed._lines(spark, scratch, header=True).rdd.getNumPartitions() > 5
        assert values(rows) == values(whole) and rows.count() == 1400
    finally:
        for key in sizes:
            spark.conf.unset(key)


def stored(wh: Warehouse) -> dict[str, list[str]]:
    return {name: sorted(map(str, table.collect())) for name, table in read_gold(wh).items()}


def test_gold_grows_as_a_rebuild_would(spark, scratch):
    wh = Warehouse(spark, scratch)
    load_batch(wh, batch_1(spark))
    first = stored(wh)
    assert all(added == 0 for _, _, added, _ in update_gold(wh)) and stored(wh) == first
    load_batch(wh, batch_2(spark), build_gold=False)
    with pytest.raises(LoadStopped):
        update_gold(wh, stop_after="fact_table")
    assert stored(wh) == first
    counts = {name: rest for name, *rest in update_gold(wh)}
    assert counts["fact_table"] == [6, 1, 7] and counts["trip_distance_dim"] == [5, 1, 6] and counts["payment_type_dim"] == [5, 0, 5]
    assert all(before + added == after == len(stored(wh)[name]) for name, (before, added, after) in counts.items())
    third = batch_2(spark).limit(1).withColumns({"trip_distance": F.lit("3.5"), "pickup_longitude": F.lit(None).cast("string")})
    load_batch(wh, third, build_gold=False)
    assert {name: added for name, _, added, _ in update_gold(wh)}["fact_table"] == 1
    grown = stored(wh)
    assert [added for _, _, added, _ in update_gold(wh)] == [0] * 8
    refresh_gold(wh)
    assert stored(wh) == grown
    repair_silver(wh)
    assert [added for _, _, added, _ in update_gold(wh)] == [0] * 8 and stored(wh) == grown


def test_withdrawn_files_leave_every_layer_and_can_come_back(spark, scratch):
    again = batch_1(spark).limit(3).withColumn("source_file", F.lit("feed/again.csv"))
    bad = batch_2(spark).limit(1).withColumns({"source_file": F.lit("feed/again.csv"), "payment_type": F.lit("x")})
    delivered = batch_1(spark).unionByName(batch_2(spark)).unionByName(again).unionByName(bad)
    files = lambda *names: spark.createDataFrame([(f"feed/{name}",) for name in names], "source_file string")
    names = ["2016-03/b1.csv", "again.csv"]

    def loaded(root: str) -> Warehouse:
        wh = Warehouse(spark, f"{scratch}/{root}")
        load_batch(wh, delivered, build_gold=False)
        undelivered = wh.read("silver").limit(1).withColumns({"trip_id": F.lit("own"), "trip_distance": F.lit(77.0)})
        wh.append("silver", undelivered, new_id())
        return wh

    wh = loaded("together")
    before = [values(wh.read(layer)) for layer in ("silver", "bronze", "rejects")]
    with pytest.raises(LoadStopped):
        withdraw_files(wh, delivered, files(*names), stop_after="bronze")
    assert before == [values(wh.read(layer)) for layer in ("silver", "bronze", "rejects")]
    removed = withdraw_files(wh, delivered, files(*names))
    # The first trip also came in the second batch, and one trip came in no file.
    assert removed.count() == 5 and {r.trip_distance for r in wh.read("silver").collect()} == {1.0, 6.0, 77.0}
    # Five copies of the first trip in two spellings, and two of the second batch's own.
    assert wh.read("bronze").count() == 7 and wh.read("rejects").count() == 0
    assert len(stored(wh)["fact_table"]) == 3 and [added for _, _, added, _ in update_gold(wh)] == [0] * 8
    assert withdraw_files(wh, delivered, files(*names)).count() == 0

    single = loaded("single")
    one_by_one = [withdraw_files(single, delivered, files(name)) for name in names]
    assert [df.count() for df in one_by_one] == [4, 1]
    assert values(one_by_one[0].unionByName(one_by_one[1])) == values(removed)
    assert values(single.read("silver")) == values(wh.read("silver")) and values(single.read("bronze")) == values(wh.read("bronze"))

    load_batch(wh, delivered.where("source_file <> 'feed/2016-03/b2.csv'"))
    assert values(wh.read("silver")) == before[0] and wh.read("rejects").count() == 1
    # Both files count again, so the trips that they share with the other one stay.
    assert withdraw_files(wh, delivered, files("2016-03/b2.csv")).count() == 1
