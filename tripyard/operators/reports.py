"""Dashboard reports over typed trips.

Each report reads only the columns it needs and is one partial-then-final
aggregate; the small results (at most 24 hours, six labels, five bands)
are ordered at the end.  Money is summed exactly
(:mod:`tripyard.functions.measures`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.formats import dollars, miles, thousands
from tripyard.functions.labels import BAND_LABELS, distance_band, payment_label, rate_code_label
from tripyard.functions.measures import exact_mean, exact_total, large, ordinary

def pick_hour():
    """Hour 0..23 of the wall-clock pickup time."""
    return F.hour("pickup_datetime").alias("pick_hour")


def _timed(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_datetime").isNotNull())


def hourly_trips(trips: DataFrame) -> DataFrame:
    """Trips and mean distance per pickup hour of day, over all dates."""
    return (
        _timed(trips)
        .groupBy(pick_hour())
        .agg(F.count(F.lit(1)).alias("trip_count"), exact_mean(F.col("trip_distance")).alias("avg_trip_distance"))
        .orderBy("pick_hour")
    )


def hourly_tips(trips: DataFrame) -> DataFrame:
    """Tip total (money) and mean tip per pickup hour of day."""
    return (
        _timed(trips)
        .groupBy(pick_hour())
        .agg(exact_total(F.col("tip_amount")).alias("tip_total"), exact_mean(F.col("tip_amount")).alias("avg_tip_amount"))
        .orderBy("pick_hour")
    )


def hourly_demand_and_tips(trips: DataFrame) -> DataFrame:
    """Hourly trips, mean distance and tips from a single aggregate."""
    return (
        _timed(trips)
        .groupBy(pick_hour())
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            exact_mean(F.col("trip_distance")).alias("avg_trip_distance"),
            exact_total(F.col("tip_amount")).alias("tip_total"),
            exact_mean(F.col("tip_amount")).alias("avg_tip_amount"),
        )
        .orderBy("pick_hour")
    )


def _labelled_payments(trips: DataFrame) -> DataFrame:
    if "payment_type_desc" not in trips.columns:
        trips = trips.withColumn("payment_type_desc", payment_label(F.col("payment_type")))
    return trips.where(
        F.col("payment_type_desc").isNotNull()
    )


def revenue_by_payment(trips: DataFrame) -> DataFrame:
    """Revenue per payment label; trips with unlabelled codes are left out."""
    return (
        _labelled_payments(trips)
        .groupBy("payment_type_desc")
        .agg(exact_total(F.col("total_amount")).alias("total_amount"))
        .orderBy("payment_type_desc")
    )


def revenue_share_by_payment(trips: DataFrame) -> DataFrame:
    """Revenue per payment label with its share of all labelled revenue.

    The share's denominator is a window over the per-label rows, at most
    six of them, so the single window partition is bounded.
    """
    per_label = (
        _labelled_payments(trips)
        .groupBy("payment_type_desc")
        .agg(
            F.coalesce(F.sum(ordinary(F.col("total_amount"))), F.lit(0)).alias("exact"),
            F.coalesce(F.sum(large(F.col("total_amount"))), F.lit(0.0)).alias("large"),
        )
    )
    everything = Window.partitionBy()
    total = F.col("exact").cast("double") + F.col("large")
    overall = F.sum("exact").over(everything).cast("double") + F.sum("large").over(everything)
    return per_label.select(
        "payment_type_desc", total.alias("total_amount"), F.when(overall != 0, total / overall).alias("share")
    ).orderBy("payment_type_desc")


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """Trips, tip and fare totals and tips relative to fares per payment label."""
    out = (
        _labelled_payments(trips)
        .groupBy("payment_type_desc")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_total(F.col("tip_amount")).alias("tip_total"),
            exact_total(F.col("fare_amount")).alias("fare_total"),
        )
    )
    return out.withColumn(
        "tip_rate", F.when(F.col("fare_total") != 0, F.col("tip_total") / F.col("fare_total"))
    ).orderBy("payment_type_desc")


def revenue_by_rate_code(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean trip total per rate-code label."""
    return (
        trips.withColumn("rate_code_desc", rate_code_label(F.col("rate_code_id")))
        .where(F.col("rate_code_desc").isNotNull())
        .groupBy("rate_code_desc")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_total(F.col("total_amount")).alias("total_amount"),
            exact_mean(F.col("total_amount")).alias("avg_total_amount"),
        )
        .orderBy("rate_code_desc")
    )


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips and share of all trips per passenger count."""
    per_count = trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return per_count.withColumn(
        "share", F.col("trips") / F.sum("trips").over(Window.partitionBy())
    ).orderBy("passenger_count")


def distance_band_stats(trips: DataFrame) -> DataFrame:
    """Count, mean and spread of trip totals and mean distance per distance band.

    One global aggregate computes all five bands side by side (empty bands
    included), then the row is unpivoted into five rows in band order.
    """
    band = distance_band(F.col("trip_distance"))
    aggs = []
    for i, label in enumerate(BAND_LABELS):
        inside = band == F.lit(label)
        total = F.when(inside, F.col("total_amount"))
        aggs += [
            F.count_if(inside & F.col("vendor_id").isNotNull()).alias(f"c{i}"),
            exact_mean(total).alias(f"a{i}"),
            F.stddev_samp(total).alias(f"s{i}"),
            exact_mean(F.when(inside, F.col("trip_distance"))).alias(f"d{i}"),
        ]
    wide = trips.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ord"),
                    F.lit(label).alias("distance_category"),
                    F.col(f"c{i}").alias("trip_count"),
                    F.col(f"a{i}").alias("avg_total_amount"),
                    F.col(f"s{i}").alias("std_total_amount"),
                    F.col(f"d{i}").alias("avg_trip_distance"),
                )
                for i, label in enumerate(BAND_LABELS)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*").orderBy("ord").drop("ord")


def summary_stats(trips: DataFrame) -> DataFrame:
    """Trip count, revenue, mean of distinct distances and mean distance per trip.

    Trips are first grouped by distance (one shuffle, reduced map-side), so
    both means come from one small second aggregate with no cross join.
    """
    by_distance = trips.groupBy((F.col("trip_distance") + F.lit(0.0)).alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("trip_distance").alias("n_distance"),
        F.sum(ordinary(F.col("trip_distance"))).alias("distance"),
        F.sum(large(F.col("trip_distance"))).alias("large_distance"),
        F.sum(ordinary(F.col("total_amount"))).alias("revenue"),
        F.sum(large(F.col("total_amount"))).alias("large_revenue"),
    )
    both = lambda name: F.coalesce(F.sum(name).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(f"large_{name}"), F.lit(0.0))
    return by_distance.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_trips"),
        both("revenue").alias("total_revenue"),
        exact_mean(F.col("d")).alias("avg_distance"),
        F.try_divide(both("distance"), F.sum("n_distance")).alias("avg_trip_distance"),
    )


def summary_formatted(stats: DataFrame) -> DataFrame:
    """Headline figures as card text: ``1,234``, ``$1,234.50``, ``3.10 miles``."""
    return stats.select(
        thousands(F.col("total_trips")).alias("total_trips"),
        dollars(F.col("total_revenue")).alias("total_revenue"),
        miles(F.col("avg_distance")).alias("avg_distance"),
    )


def star_trips(star: dict[str, DataFrame]) -> DataFrame:
    """Trips as the dashboard needs them, read back from the gold star.

    The fact joins the datetime dimension (as large as the fact, so a
    sort-merge join on its key) and the distance and payment dimensions
    (small; adaptive execution broadcasts them by measured size).
    """
    fact = star["fact_table"].select(
        "trip_id", "vendor_id", "datetime_id", "trip_distance_id", "payment_type_id", "tip_amount", "total_amount"
    )
    return (
        fact.join(star["datetime_dim"].select("datetime_id", "pickup_datetime"), "datetime_id")
        .join(star["trip_distance_dim"].select("trip_distance_id", "trip_distance"), "trip_distance_id")
        .join(star["payment_type_dim"].select("payment_type_id", "payment_type", "payment_type_desc"), "payment_type_id")
    )


def dashboard_reports(trips: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the dashboard's charts and cards."""
    stats = summary_stats(trips)
    return {
        "hourly_demand_and_tips": hourly_demand_and_tips(trips),
        "revenue_share_by_payment": revenue_share_by_payment(trips),
        "distance_band_stats": distance_band_stats(trips),
        "summary_stats": stats,
        "summary_formatted": summary_formatted(stats),
    }



def dashboard_rollup(trips: DataFrame) -> DataFrame:
    """Sums of all trips by pickup month and hour, vendor, codes and distance band.

    Every column can be added up again over any of the groups, so means,
    deviations and totals of the dashboard follow from these rows alone.
    Trips without a pickup time or band are kept under null.
    """
    groups = {
        "pick_year": F.year("pickup_datetime"),
        "pick_month": F.month("pickup_datetime"),
        "pick_hour": F.hour("pickup_datetime"),
        "distance_category": distance_band(F.col("trip_distance")),
    }
    keys = ["pick_year", "pick_month", "pick_hour", "vendor_id", "payment_type", "rate_code_id", "distance_category"]
    total = F.col("total_amount")
    return trips.withColumns(groups).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("trip_distance").alias("distance_count"),
        exact_total(F.col("trip_distance")).alias("distance_sum"),
        F.count("tip_amount").alias("tip_count"),
        exact_total(F.col("tip_amount")).alias("tip_sum"),
        F.count("total_amount").alias("total_count"),
        exact_total(total).alias("total_sum"),
        exact_total(total * total).alias("total_square_sum"),
    )
