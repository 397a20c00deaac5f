"""Load, rebuild and repair jobs over a folder of input tables.

Each job opens a new warehouse in a fresh folder under the session's
shared checkpoint folder, seeded with the input folder's text history
(``bronze_history``) and typed trips (``silver_trips``) as they stand,
runs, and returns its result read back from what it wrote.  The seeds
are only read, never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tripyard.functions.timeparts import utc_date
from tripyard.operators import reports
from tripyard.operators.star import DIMENSIONS, MONTH_COLUMNS, build_star, fact_by_month, lookup_keys, number_keys, star_consistency_check, star_input
from tripyard.plans.load import (
    LoadStopped,
    counts_frame,
    index_load,
    load_batch,
    publish_table,
    read_gold,
    rebuild_silver_from_bronze,
    refresh_gold,
    repair_silver,
    stage_batch,
    store_rejects,
    update_gold,
)
from tripyard.plans.repairs import backfill_silver, replay_rejects
from tripyard.plans.withdrawal import withdraw_files
from tripyard.plans.warehouse import Warehouse, new_id
from tripyard.schema import SILVER_SCHEMA, SOURCE_COLUMNS, STORED_FROM_SOURCE
from tripyard.session import checkpoint_root, prepare_session, scratch_path
from tripyard.sources.landed import read_landed_rows
from tripyard.sources.tables import clean_silver, read_table, spread, table_path


def open_warehouse(spark: SparkSession, tables_dir: str, seeded: bool = True) -> Warehouse:
    prepare_session(spark)
    root = scratch_path(spark, "warehouse")
    if not seeded:
        return Warehouse(spark, root)
    return Warehouse(
        spark,
        root,
        bronze_seed=table_path(tables_dir, "bronze_history"),
        silver_seed=table_path(tables_dir, "silver_trips"),
    )


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "trip_records"))


def csv_batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the delivered rows bronze has not seen and append them to bronze."""
    wh = open_warehouse(spark, tables_dir)
    wh.ensure("bronze")
    staged = stage_batch(wh, _batch(spark, tables_dir))
    load_id = new_id()
    wh.append("bronze", staged, load_id)
    index_load(wh, staged, load_id)
    return staged.drop("fp")


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, type and reject the batch, and return the trips appended to silver."""
    wh = open_warehouse(spark, tables_dir)
    load_id, _ = load_batch(wh, _batch(spark, tables_dir), build_gold=False)
    appended = wh.appended_by("silver", load_id)
    return appended if appended is not None else spark.createDataFrame([], wh.read("silver").schema)


def incremental_trip_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of one batch into bronze, silver and gold; returns counts per stage."""
    wh = open_warehouse(spark, tables_dir)
    _, counts = load_batch(wh, _batch(spark, tables_dir))
    return counts_frame(spark, counts)


def load_landed_directory(wh: Warehouse, landing: str) -> DataFrame:
    """Load all CSV files of a landing directory into bronze, silver and gold; returns the trips added to silver."""
    rows = read_landed_rows(wh.spark, landing).withColumnRenamed("path", "source_file")
    delivered = rows.withColumnsRenamed({stored: source for source, stored in STORED_FROM_SOURCE.items()})
    load_id, _ = load_batch(wh, delivered.select("source_file", "landed_at", *SOURCE_COLUMNS))
    added = wh.appended_by("silver", load_id)
    return added if added is not None else wh.spark.createDataFrame([], SILVER_SCHEMA)


def silver_gap_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the trips that reached the text history but never silver, rebuild gold, and return them."""
    wh = open_warehouse(spark, tables_dir)
    added = backfill_silver(wh)
    refresh_gold(wh)
    return added


def reject_repair_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rows that fail typing, then accept times on a 12-hour clock and move the repaired rows into silver."""
    wh = open_warehouse(spark, tables_dir)
    store_rejects(wh, _batch(spark, tables_dir))
    return replay_rejects(wh)


def gold_fact_by_pickup_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the gold fact table in one folder per pickup month."""
    wh = open_warehouse(spark, tables_dir)
    fact = fact_by_month(star_input(wh.read("silver")))
    return publish_table(wh, "fact_by_month", fact, split_by=MONTH_COLUMNS)


def dashboard_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sums from which the dashboard's figures follow for any month, vendor or code."""
    wh = open_warehouse(spark, tables_dir)
    return publish_table(wh, "dashboard_rollup", reports.dashboard_rollup(clean_silver(wh.read("silver"))))


def gold_incremental_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a batch into silver and add its trips to the gold star as it stands; returns what each table gained."""
    wh = open_warehouse(spark, tables_dir)
    refresh_gold(wh)
    load_batch(wh, _batch(spark, tables_dir), build_gold=False)
    return spark.createDataFrame(update_gold(wh), "table_name string, rows_before long, rows_added long, rows_after long")


def file_withdrawal(spark: SparkSession, tables_dir: str, month: str = "2031-07-01") -> DataFrame:
    """Withdraw the files that first arrived in one month (UTC) from all layers; returns the trips that left silver."""
    wh = open_warehouse(spark, tables_dir)
    delivered = _batch(spark, tables_dir)
    arrived = delivered.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    files = arrived.where(F.trunc(utc_date(F.col("landed_at")), "month") == F.lit(month).cast("date"))
    return withdraw_files(wh, delivered, files)


def initial_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load into an empty warehouse; returns the silver it wrote."""
    wh = open_warehouse(spark, tables_dir, seeded=False)
    load_batch(wh, _batch(spark, tables_dir))
    silver = wh.read("silver")
    return silver if silver is not None else spark.createDataFrame([], SILVER_SCHEMA)


def resume_after_stop(spark: SparkSession, tables_dir: str, stop_after: str = "silver") -> DataFrame:
    """Stop a load right after one of its writes, run it again, and return all silver it added."""
    wh = open_warehouse(spark, tables_dir)
    batch = _batch(spark, tables_dir)
    try:
        load_batch(wh, batch, stop_after=stop_after)
    except LoadStopped:
        pass
    load_batch(wh, batch)
    silver = wh.read("silver", include_load_id=True)
    return silver.where(F.col("load_id").isNotNull()).drop("load_id")


def gold_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the gold star from silver; returns each table's row count."""
    wh = open_warehouse(spark, tables_dir)
    counts = refresh_gold(wh)
    return counts_frame(spark, counts, first="table_name")


def silver_rebuild_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole text history into a new, distinct typed layer."""
    wh = open_warehouse(spark, tables_dir, seeded=False)
    return rebuild_silver_from_bronze(wh, read_table(spark, tables_dir, "bronze_history"))


def silver_dedup_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the typed layer with one row per distinct trip and swap it in."""
    wh = open_warehouse(spark, tables_dir)
    return repair_silver(wh)


def star_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish gold, then validate the published star against silver."""
    wh = open_warehouse(spark, tables_dir)
    refresh_gold(wh)
    return star_consistency_check(wh.read("silver"), read_gold(wh))


def dimension_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve trips to dimensions whose keys are assigned numbers, by joins."""
    prepare_session(spark)
    checkpoint_root(spark)
    silver = read_table(spark, tables_dir, "silver_trips")
    star = build_star(silver)
    dims = {name: number_keys(star[name], name).checkpoint() for name in DIMENSIONS}
    return lookup_keys(silver, dims)


REPORT_MEASURES = {
    "hourly_demand_and_tips": ("pick_hour", ["trip_count", "avg_trip_distance", "tip_total", "avg_tip_amount"]),
    "revenue_share_by_payment": ("payment_type_desc", ["total_amount", "share"]),
    "distance_band_stats": (
        "distance_category",
        ["trip_count", "avg_total_amount", "std_total_amount", "avg_trip_distance"],
    ),
    "summary_stats": (None, ["total_trips", "total_revenue", "avg_distance", "avg_trip_distance"]),
    "summary_formatted": (None, ["total_trips", "total_revenue", "avg_distance"]),
}


def dashboard_report_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish gold, then compute every dashboard table from the star.

    The tables are returned together in long form: report, item (hour,
    label or band; null for headline figures), measure, numeric value
    and display text.
    """
    wh = open_warehouse(spark, tables_dir)
    refresh_gold(wh)
    tables = reports.dashboard_reports(reports.star_trips(read_gold(wh)))
    out = None
    for name, df in tables.items():
        item, measures = REPORT_MEASURES[name]
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        for m in measures:
            numeric = F.col(m).cast("double") if name != "summary_formatted" else F.lit(None).cast("double")
            text = F.col(m) if name == "summary_formatted" else F.lit(None).cast("string")
            part = df.select(
                F.lit(name).alias("report"),
                item_col.alias("item"),
                F.lit(m).alias("measure"),
                numeric.alias("value"),
                text.alias("display"),
            )
            out = part if out is None else out.unionByName(part)
    return out


