"""Load pipeline: golden batches, re-runs, recovery after a stop, and gold publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.golden import batch_1, batch_2
from tripyard.operators import reports
from tripyard.operators.star import star_consistency_check
from tripyard.plans.load import LoadStopped, load_batch, read_gold
from tripyard.plans.warehouse import Warehouse
from tripyard.schema import GOLD_TABLES


def counts(pairs):
    return dict(pairs)


def test_first_and_second_batch(spark, scratch):
    wh = Warehouse(spark, scratch)
    _, c1 = load_batch(wh, batch_1(spark))
    c1 = counts(c1)
    assert c1["read"] == 7 and c1["staged"] == 7 and c1["rejected"] == 0
    assert c1["silver_appended"] == 6 and c1["bronze_appended"] == 7
    assert {k: c1[k] for k in GOLD_TABLES} == {
        "datetime_dim": 6,
        "passenger_count_dim": 3,
        "trip_distance_dim": 5,
        "payment_type_dim": 5,
        "rate_code_dim": 4,
        "pickup_location_dim": 4,
        "dropoff_location_dim": 3,
        "fact_table": 6,
    }
    trips = reports.star_trips(read_gold(wh))
    stats = reports.summary_stats(wh.read("silver")).collect()[0]
    assert (stats.total_trips, stats.total_revenue) == (6, 84.74)
    assert round(stats.avg_distance, 2) == 5.10 and round(stats.avg_trip_distance, 4) == 4.4167
    revenue = {r.payment_type_desc: r.total_amount for r in reports.revenue_by_payment(trips).collect()}
    assert revenue == {"Cash": 11.3, "Credit card": 78.14, "Dispute": -15.8, "No charge": 3.3}
    hourly = [tuple(r) for r in reports.hourly_demand_and_tips(trips).collect()]
    assert hourly == [(2, 1, 1.0, 0.0, 0.0), (8, 2, 1.5, 2.0, 1.0), (9, 2, 2.5, 0.0, 0.0), (23, 1, 17.5, 10.0, 10.0)]
    bands = [tuple(r) for r in reports.distance_band_stats(trips).collect()]
    assert bands[0][:3] == ("0-1 mile", 2, 8.8) and round(bands[0][3], 4) == 1.4142
    assert bands[3] == ("5-10 miles", 0, None, None, None)
    assert bands[4] == ("10+ miles", 1, 68.34, None, 17.5)

    _, c2 = load_batch(wh, batch_2(spark))
    c2 = counts(c2)
    assert c2["staged"] == 2 and c2["silver_appended"] == 1
    assert wh.read("bronze").count() == 9
    assert wh.read("silver").count() == 7
    assert c2["datetime_dim"] == 6 and c2["fact_table"] == 7
    assert reports.summary_stats(wh.read("silver")).collect()[0].total_revenue == 105.04

    _, c3 = load_batch(wh, batch_2(spark))
    c3 = counts(c3)
    assert c3["staged"] == 0 and c3["silver_appended"] == 0
    assert wh.read("bronze").count() == 9
    check = star_consistency_check(wh.read("silver"), read_gold(wh)).collect()[0]
    assert (check.silver_rows, check.fact_rows, check.dangling_keys, check.duplicate_keys, check.mismatched_rows) == (
        7, 7, 0, 0, 0
    )


def test_two_batches_equal_their_union(spark, scratch):
    one = Warehouse(spark, f"{scratch}/one")
    load_batch(one, batch_1(spark), build_gold=False)
    load_batch(one, batch_2(spark), build_gold=False)
    both = Warehouse(spark, f"{scratch}/both")
    load_batch(both, batch_1(spark).unionByName(batch_2(spark)), build_gold=False)
    a = sorted(r.trip_id for r in one.read("silver").collect())
    b = sorted(r.trip_id for r in both.read("silver").collect())
    assert a == b and len(a) == 7


@pytest.mark.parametrize("stop", ["staging", "rejects", "silver", "bronze", "datetime_dim", "fact_table", "publish"])
def test_resume_after_stop_converges(spark, scratch, stop):
    clean = Warehouse(spark, f"{scratch}/clean")
    load_batch(clean, batch_1(spark))
    stopped = Warehouse(spark, f"{scratch}/stopped")
    with pytest.raises(LoadStopped):
        load_batch(stopped, batch_1(spark), stop_after=stop)
    load_batch(stopped, batch_1(spark))
    assert sorted(map(tuple, stopped.read("silver").collect())) == sorted(map(tuple, clean.read("silver").collect()))
    assert stopped.read("bronze").count() == clean.read("bronze").count() == 7
    gold_a, gold_b = read_gold(stopped), read_gold(clean)
    for name in GOLD_TABLES:
        assert sorted(map(tuple, gold_a[name].collect())) == sorted(map(tuple, gold_b[name].collect()))


def test_rejects_are_stored_once_with_reasons(spark, scratch):
    bad = batch_1(spark).withColumn(
        "passenger_count", F.when(F.col("fare_amount") == "10.0", F.lit("two")).otherwise(F.col("passenger_count"))
    )
    wh = Warehouse(spark, scratch)
    with pytest.raises(LoadStopped):
        load_batch(wh, bad, stop_after="rejects")
    _, c = load_batch(wh, bad)
    assert counts(c)["rejected"] == 1
    rejects = wh.read("rejects").collect()
    assert len(rejects) == 1 and rejects[0].errors == ["passenger_count"] and rejects[0].passenger_count == "two"
    assert wh.read("silver").count() == 5


def test_missing_source_column_fails_the_run(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(ValueError, match="tip_amount"):
        load_batch(wh, batch_1(spark).drop("tip_amount"))


def test_empty_first_batch_writes_empty_bronze_and_no_silver_or_gold(spark, scratch):
    wh = Warehouse(spark, scratch)
    _, c = load_batch(wh, batch_1(spark).limit(0))
    assert counts(c)["staged"] == 0
    assert wh.read("bronze").count() == 0
    assert wh.read("silver") is None and read_gold(wh) is None


def test_readers_keep_previous_gold_until_publish(spark, scratch):
    wh = Warehouse(spark, scratch)
    load_batch(wh, batch_1(spark))
    before = wh.current("gold").version
    with pytest.raises(LoadStopped):
        load_batch(wh, batch_2(spark), stop_after="fact_table")
    assert wh.current("gold").version == before
    assert read_gold(wh)["fact_table"].count() == 6


def test_bronze_rows_missing_from_the_index_still_count_as_seen(spark, scratch):
    from tripyard.plans.load import SEED_INDEX, stage_batch
    from tripyard.plans.warehouse import new_id

    seed = f"{scratch}/seed"
    wh0 = Warehouse(spark, f"{scratch}/first")
    load_batch(wh0, batch_1(spark), build_gold=False)
    wh0.read("bronze").write.parquet(seed)

    wh = Warehouse(spark, f"{scratch}/wh", bronze_seed=seed)
    wh.ensure("bronze")
    assert stage_batch(wh, batch_1(spark)).count() == 0
    assert wh.load_ids("bronze_index") == {SEED_INDEX}
    # Bronze rows appended without their index entries, as after a stop between the two writes.
    staged = stage_batch(wh, batch_2(spark))
    n = staged.count()
    assert n > 0
    wh.append("bronze", staged, new_id())
    assert stage_batch(wh, batch_2(spark)).count() == 0
    assert stage_batch(wh, batch_1(spark).unionByName(batch_2(spark))).count() == 0
    assert wh.load_ids("bronze_index") == {SEED_INDEX}


def test_an_index_folder_left_half_written_does_not_count_as_complete(spark, scratch):
    import os

    from tripyard.plans.load import stage_batch

    wh = Warehouse(spark, scratch)
    load_id, _ = load_batch(wh, batch_1(spark), build_gold=False)
    # As a stop during the write leaves it: some rows there, the marker not.
    index = wh.path("bronze_index", f"load_id={load_id}")
    wh.read("bronze_index").limit(1).write.parquet(f"{scratch}/part")
    spark.read.parquet(f"{scratch}/part").write.mode("overwrite").parquet(index)
    os.remove(f"{index}/_SUCCESS")
    assert stage_batch(wh, batch_1(spark)).count() == 0


def test_rejects_are_stored_once(spark, scratch):
    from tripyard.operators.conform import rejected_trip_rows
    from tripyard.plans.load import store_rejects

    wh = Warehouse(spark, scratch)
    delivered = batch_1(spark).unionByName(batch_2(spark)).withColumn("fare_amount", F.lit("no number"))
    wanted = sorted(map(str, rejected_trip_rows(delivered).collect()))
    assert len(wanted) > 0
    assert sorted(map(str, store_rejects(wh, delivered).collect())) == wanted
    assert sorted(map(str, store_rejects(wh, delivered).collect())) == wanted


def test_seeded_trips_under_other_ids_are_not_added_again(spark, scratch):
    first = Warehouse(spark, f"{scratch}/first")
    load_batch(first, batch_1(spark), build_gold=False)
    seed = f"{scratch}/seed"
    first.read("silver").withColumn("trip_id", F.expr("uuid()")).write.parquet(seed)

    wh = Warehouse(spark, f"{scratch}/wh", silver_seed=seed)
    n = wh.read("silver").count()
    load_batch(wh, batch_1(spark), build_gold=False)
    assert wh.read("silver").count() == n
    ids = wh.read("silver_index").inputFiles()
    load_batch(wh, batch_2(spark), build_gold=False)
    rows = wh.read("silver").drop("trip_id")
    assert rows.count() == rows.distinct().count() > n
    assert wh.read("silver_index").inputFiles() == ids
