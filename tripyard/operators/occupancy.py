"""How many trips are under way at once and where free cabs must stand, by sweeps over starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.timeparts import hour_start
from tripyard.operators.locations import DROPOFF, PICKUP, travelled

AREAS_PER_DEGREE = 20


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per calendar hour with a pickup: pickups, most trips under way at once, and when first.

    A trip is under way from its pickup until just before its drop-off;
    trips without both times in that order do not count.  Every start adds
    one and every end takes one away.  Changes are first added up per
    moment, then per minute and per hour, so that the running total of a
    minute starts from sums alone: only hours, of which the calendar has
    few, are ever in one task together, and a busy hour is swept minute by
    minute in different tasks.
    """
    counted = trips.where("dropoff_datetime > pickup_datetime").select("pickup_datetime", "dropoff_datetime")
    begins = hour_start(F.col("pickup_datetime"))
    change = lambda at, trips_, pickups: F.struct(at.alias("at"), F.lit(trips_).alias("change"), F.lit(pickups).alias("pickups"))
    # The empty change at the start of the hour gives the trips that the hour begins with a moment of their own.
    events = counted.select(
        F.inline(F.array(change(F.col("pickup_datetime"), 1, 1), change(F.col("dropoff_datetime"), -1, 0), change(begins, 0, 0)))
    )
    moments = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
    moments = moments.withColumns({"hour_start": hour_start(F.col("at")), "minute": F.minute("at")})

    minutes = moments.groupBy("hour_start", "minute").agg(F.sum("change").alias("change"))
    earlier = lambda window: F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = minutes.groupBy("hour_start").agg(F.sum("change").alias("change"))
    hours = hours.select("hour_start", earlier(Window.orderBy("hour_start")).alias("from_hours"))
    minutes = minutes.withColumn("from_minutes", earlier(Window.partitionBy("hour_start").orderBy("minute")))
    carried = minutes.join(hours, "hour_start").select(
        "hour_start", "minute", (F.col("from_hours") + F.col("from_minutes")).alias("carried")
    )

    running = F.sum("change").over(Window.partitionBy("hour_start", "minute").orderBy("at")) + F.col("carried")
    swept = moments.join(carried, ["hour_start", "minute"]).withColumn("under_way", running)
    first_peak = F.max(F.struct("under_way", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("before"), "at"))
    peaks = swept.groupBy("hour_start").agg(F.sum("pickups").alias("pickups"), first_peak.alias("peak"))
    return peaks.where("pickups > 0").select(
        "hour_start", "pickups", F.col("peak.under_way").alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def cab_placement_by_area(trips: DataFrame) -> DataFrame:
    """Per area and day: pickups, drop-offs, free cabs needed at the start, and cabs left at the end.

    Areas are squares of a twentieth of a degree.  A pickup takes a cab from
    its area and a drop-off leaves one, which a pickup at the same moment can
    already take.  The cabs needed are the deepest point of that running total
    below zero.  Changes are added up per moment first and swept hour by
    hour, so that an area with a third of all trips is spread over its hours,
    and only the 24 sums of a day meet.
    """
    area = lambda name, column: F.floor(F.col(column) * F.lit(float(AREAS_PER_DEGREE))).cast("int").alias(name)
    event = lambda at, place, pickups, dropoffs: F.struct(
        area("area_lon", place[0]), area("area_lat", place[1]), F.col(at).alias("at"),
        F.lit(pickups).alias("pickups"), F.lit(dropoffs).alias("dropoffs"),
    )
    events = travelled(trips).select(
        F.inline(F.array(event("pickup_datetime", PICKUP, 1, 0), event("dropoff_datetime", DROPOFF, 0, 1)))
    )
    place = ["area_lon", "area_lat", "day"]
    moments = events.groupBy("area_lon", "area_lat", "at").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    moments = moments.withColumns({"day": F.to_date("at"), "hour": F.hour("at"), "change": F.col("dropoffs") - F.col("pickups")})
    swept = moments.withColumn("level", F.sum("change").over(Window.partitionBy(*place, "hour").orderBy("at")))
    hours = swept.groupBy(*place, "hour").agg(
        *[F.sum(c).alias(c) for c in ("pickups", "dropoffs", "change")], F.min("level").alias("lowest")
    )
    level = F.sum("change").over(Window.partitionBy(*place).orderBy("hour"))
    days = hours.withColumn("lowest", level - F.col("change") + F.col("lowest")).groupBy(*place)
    days = days.agg(*[F.sum(c).alias(c) for c in ("pickups", "dropoffs")], F.greatest(F.lit(0), -F.min("lowest")).alias("cabs_needed"))
    return days.withColumn("cabs_left", F.col("cabs_needed") + F.col("dropoffs") - F.col("pickups"))
