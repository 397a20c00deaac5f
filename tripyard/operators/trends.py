"""Calendar and quality trends over typed trips.

Each is a single group-by on calendar parts of the wall-clock pickup time;
results are as large as the calendar, never as large as the data.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.labels import distance_band, distance_band_order
from tripyard.functions.measures import EXACT, exact_mean, exact_total, ordinary
from tripyard.functions.timeparts import epoch_seconds, utc_date, weekday
from tripyard.schema import MONEY_COLUMNS


def _timed(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_datetime").isNotNull())


def daily_trip_volume(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup date."""
    return (
        _timed(trips)
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_total(F.col("total_amount")).alias("revenue"),
            exact_mean(F.col("trip_distance")).alias("avg_trip_distance"),
        )
        .orderBy("pickup_date")
    )


def weekday_hour_heatmap(trips: DataFrame) -> DataFrame:
    """Trips per (weekday Monday=0, hour) of pickup."""
    return (
        _timed(trips)
        .groupBy(
            weekday(F.col("pickup_datetime")).alias("pick_weekday"),
            F.hour("pickup_datetime").alias("pick_hour"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("pick_weekday", "pick_hour")
    )


def monthly_vendor_summary(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean trip total per pickup year, month and vendor."""
    return (
        _timed(trips)
        .groupBy(
            F.year("pickup_datetime").alias("pick_year"),
            F.month("pickup_datetime").alias("pick_month"),
            "vendor_id",
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_total(F.col("total_amount")).alias("revenue"),
            exact_mean(F.col("total_amount")).alias("avg_total_amount"),
        )
        .orderBy("pick_year", "pick_month", "vendor_id")
    )


def _durations(trips: DataFrame) -> DataFrame:
    both = trips.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    exact = epoch_seconds(F.col("dropoff_datetime")) - epoch_seconds(F.col("pickup_datetime"))
    return both.select(F.hour("pickup_datetime").alias("pick_hour"), exact.alias("exact_seconds"))


def trip_duration_by_hour(trips: DataFrame) -> DataFrame:
    """Per pickup hour: timed trips, mean and largest duration, and negative durations."""
    d = _durations(trips)
    seconds = F.col("exact_seconds")
    return (
        d.groupBy("pick_hour")
        .agg(
            F.count(F.lit(1)).alias("timed_trips"),
            (F.sum(seconds).cast("double") / F.count(seconds)).alias("avg_duration_seconds"),
            F.count_if(seconds < 0).alias("negative_durations"),
            F.max(seconds).cast("double").alias("max_duration_seconds"),
        )
        .orderBy("pick_hour")
    )


def distance_band_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour and distance band; trips in no band are left out."""
    band = distance_band(F.col("trip_distance"))
    return (
        _timed(trips)
        .where(band.isNotNull())
        .groupBy(F.hour("pickup_datetime").alias("pick_hour"), band.alias("distance_category"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("pick_hour", distance_band_order(F.col("distance_category")))
    )


def missing_position_by_month(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips, trips at (0, 0) and trips missing a pickup coordinate."""
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    return (
        _timed(trips)
        .groupBy(F.year("pickup_datetime").alias("pick_year"), F.month("pickup_datetime").alias("pick_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if((lon == 0) & (lat == 0)).alias("zero_position"),
            F.count_if(lon.isNull() | lat.isNull()).alias("null_position"),
        )
        .orderBy("pick_year", "pick_month")
    )


def duration_seconds(trips: DataFrame) -> DataFrame:
    """Pickup hour and trip duration in seconds (DOUBLE) for trips with both times."""
    return _durations(trips).select("pick_hour", F.col("exact_seconds").cast("double").alias("duration_seconds"))



# Components that make up a trip's total: every money column but the total.
TOTAL_PARTS = [c for c in MONEY_COLUMNS if c != "total_amount"]

# A total further than this from the sum of its parts (dollars) is a mismatch.
MISMATCH_TOLERANCE = "0.005"


def fare_component_mismatch(trips: DataFrame) -> DataFrame:
    """Per pickup year, month and vendor: trips whose total is not the sum of its parts.

    A trip is checked when its total and all six components are present;
    it mismatches when the total differs from the components' sum by more
    than half a cent.  Sums are exact decimals, so the figures do not
    depend on partitioning; trips with a value too large for that are compared
    and added as doubles.  ``total_gap`` adds up total minus parts over the
    mismatched trips.
    """
    amounts = ["total_amount", *TOTAL_PARTS]
    difference = lambda total, *parts: total - sum(parts[1:], parts[0])
    gap = difference(*[ordinary(F.col(c)) for c in amounts])
    checked = reduce(and_, [F.col(c).isNotNull() for c in amounts])
    large_gap = F.when(checked & gap.isNull(), difference(*[F.col(c) for c in amounts]))
    tolerance = F.lit(MISMATCH_TOLERANCE)
    mismatched = checked & F.coalesce(F.abs(gap) > tolerance.cast(EXACT), F.abs(large_gap) > tolerance.cast("double"))
    per_month = _timed(trips).groupBy(
        F.year("pickup_datetime").alias("pick_year"),
        F.month("pickup_datetime").alias("pick_month"),
        "vendor_id",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(checked).alias("checked_trips"),
        F.count_if(mismatched).alias("mismatched_trips"),
        (
            F.coalesce(F.sum(F.when(mismatched, gap)), F.lit(0)).cast("double")
            + F.coalesce(F.sum(F.when(mismatched, large_gap)), F.lit(0.0))
        ).alias("total_gap"),
    )
    share = F.when(F.col("checked_trips") > 0, F.col("mismatched_trips") / F.col("checked_trips"))
    return per_month.select(
        "pick_year", "pick_month", "vendor_id", "trips", "checked_trips", "mismatched_trips",
        share.alias("mismatch_share"), "total_gap",
    ).orderBy("pick_year", "pick_month", "vendor_id")


def monthly_revenue_restatement(distinct_deliveries: DataFrame) -> DataFrame:
    """Per pickup month and month of arrival: new trips and revenue, and both so far.

    ``distinct_deliveries`` are distinct trips with their ``first_landed_at``.
    The running totals order the arrival months of one pickup month, a
    handful of rows each.
    """
    landed = F.trunc(utc_date(F.col("first_landed_at")), "month")
    per_month = _timed(distinct_deliveries).groupBy(
        F.year("pickup_datetime").alias("pick_year"),
        F.month("pickup_datetime").alias("pick_month"),
        landed.alias("landed_month"),
    ).agg(F.count(F.lit(1)).alias("new_trips"), exact_total(F.col("total_amount")).alias("new_revenue"))
    month = Window.partitionBy("pick_year", "pick_month")
    so_far = month.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "*",
        F.sum("new_trips").over(so_far).alias("trips_so_far"),
        F.sum("new_revenue").over(so_far).alias("revenue_so_far"),
        (F.sum("new_trips").over(so_far) / F.sum("new_trips").over(month)).alias("share_known"),
    )
