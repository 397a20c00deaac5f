"""Read-only report jobs over a folder of input tables.

Each job takes a session and the folder that holds the warehouse's input
tables (``trip_records``, ``bronze_history``, ``silver_trips``,
``landed_files``, each ``<name>.parquet``) and returns the report as a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import (
    approx,
    conform,
    dedup,
    locations,
    matching,
    models,
    occupancy,
    pooling,
    reconcile,
    reports,
    star,
    trends,
)
from tripyard.plans.load import store_rejects
from tripyard.plans.warehouse import Warehouse, new_id
from tripyard.session import prepare_session, scratch_path
from tripyard.sources import landed
from tripyard.sources.tables import read_table, read_trips, spread


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_trips(spark, tables_dir)


def _delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return spread(read_table(spark, tables_dir, "trip_records"))


# Dashboard reports over typed trips.


def hourly_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_trips(_trips(spark, tables_dir))


def hourly_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_tips(_trips(spark, tables_dir))


def hourly_demand_and_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_demand_and_tips(_trips(spark, tables_dir))


def revenue_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_payment(_trips(spark, tables_dir))


def revenue_share_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_share_by_payment(_trips(spark, tables_dir))


def tip_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_rate_by_payment(_trips(spark, tables_dir))


def revenue_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_rate_code(_trips(spark, tables_dir))


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.passenger_count_distribution(_trips(spark, tables_dir))


def distance_band_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_band_stats(_trips(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_stats(_trips(spark, tables_dir))


def summary_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_formatted(reports.summary_stats(_trips(spark, tables_dir)))


# Gold star tables, built from typed trips, written to a warehouse and read back.


def _stored(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    version = new_id()
    path = wh.version_path(table, version)
    star.build_star(_trips(spark, tables_dir))[table].write.parquet(path)
    wh.publish(table, version, path)
    return spark.read.parquet(wh.current(table).path)


def datetime_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "datetime_dim")


def passenger_count_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "passenger_count_dim")


def trip_distance_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "trip_distance_dim")


def payment_type_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "payment_type_dim")


def rate_code_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "rate_code_dim")


def pickup_location_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "pickup_location_dim")


def dropoff_location_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "dropoff_location_dim")


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "fact_table")


# Typing and accounting of delivered rows.


def conform_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_trip_records(_delivered(spark, tables_dir))


def rejected_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the delivered rows that cannot be typed and return the rejects table."""
    return store_rejects(Warehouse(spark, scratch_path(spark, "warehouse")), _delivered(spark, tables_dir))


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.raw_quality_profile(_delivered(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.reject_reason_summary(conform.rejected_trip_rows(_delivered(spark, tables_dir)))


def repeated_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.repeated_line_counts(_delivered(spark, tables_dir))


def delivery_lateness_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.delivery_lateness_by_file(_delivered(spark, tables_dir))


def clock_fault_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.clock_fault_trips(_delivered(spark, tables_dir))


def batch_dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.batch_dedup_trips(conform.conform_trip_records(_delivered(spark, tables_dir)))


def keyed_last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.keyed_last_write_wins(_delivered(spark, tables_dir))


# Calendar, quality and position trends.


def daily_trip_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.daily_trip_volume(_trips(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekday_hour_heatmap(_trips(spark, tables_dir))


def monthly_vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_vendor_summary(_trips(spark, tables_dir))


def trip_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.trip_duration_by_hour(_trips(spark, tables_dir))


def distance_band_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.distance_band_by_hour(_trips(spark, tables_dir))


def missing_position_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.missing_position_by_month(_trips(spark, tables_dir))


def fare_component_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.fare_component_mismatch(_trips(spark, tables_dir))


def trips_by_pickup_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.trips_by_pickup_point(_trips(spark, tables_dir))


def top_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.top_pickup_points(_trips(spark, tables_dir), k=20)


def top_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.top_od_pairs(_trips(spark, tables_dir), k=20)


def bronze_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return reconcile.bronze_duplicate_groups(spread(read_table(spark, tables_dir, "bronze_history")))


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupancy.peak_trips_under_way(_trips(spark, tables_dir))


def _distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return dedup.silver_dedup_repair(spread(read_table(spark, tables_dir, "silver_trips")))


def cab_placement_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupancy.cab_placement_by_area(_distinct_trips(spark, tables_dir))


def shareable_trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooling.shareable_trips_by_hour(_distinct_trips(spark, tables_dir))


def file_withdrawal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    delivered = _delivered(spark, tables_dir)
    return matching.file_withdrawal_impact(conform.conform_trip_records(delivered), _trips(spark, tables_dir), delivered)


def monthly_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_revenue_restatement(batch_dedup_trips(spark, tables_dir))


# Whole landed files.


def landed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return landed.landed_file_validation(read_table(spark, tables_dir, "landed_files"))


def csv_directory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return landed.csv_text_rows(read_table(spark, tables_dir, "landed_files"))


# Approximate answers.


def approx_distinct_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_pickup_points(_trips(spark, tables_dir))


def approx_fare_quantiles_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles_by_band(_trips(spark, tables_dir))


def approx_duration_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles_by_hour(_trips(spark, tables_dir))


def approx_top_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_pickup_points(_trips(spark, tables_dir))


# Learned views.


def pickup_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.pickup_hotspot_clusters(_trips(spark, tables_dir))


def tip_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.tip_amount_model(_trips(spark, tables_dir))


def fare_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fare_anomaly_flags(_trips(spark, tables_dir))


def hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.hourly_demand_forecast(_trips(spark, tables_dir))
