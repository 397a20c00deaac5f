"""Which trips could have shared a cab with another one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.timeparts import epoch_seconds
from tripyard.operators.locations import travelled

EARTH_KM = 6371.0
#: How far apart two pickups may lie.
REACH_KM = 0.5
REACH_SECONDS = 600
PASSENGERS = 4
#: Longest way, against the direct one, that a passenger accepts.
DETOUR = 1.2


def _km(a: list[Column], b: list[Column]) -> Column:
    """Great-circle distance between two (longitude, latitude) positions in radians."""
    half = lambda x, y: F.pow(F.sin((x - y) / 2), 2)
    chord = half(a[1], b[1]) + F.cos(a[1]) * F.cos(b[1]) * half(a[0], b[0])
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_KM)


def _position(of: str, end: str) -> list[Column]:
    return [F.col(f"{of}.{end}_lon"), F.col(f"{of}.{end}_lat")]


def shareable_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Per pickup hour: distinct trips, those that could have shared a cab, and their share.

    Two trips can share when they start close together in time and place,
    fit into one cab, and one of them is not much longer by way of the
    other's drop-off.  Trips are put into cells twice as wide as the reach,
    along the time and the three axes of space, where neither the poles
    nor the date line need care.  Partners can then only lie in two cells
    along each, so a trip is looked up in 16 cells.  The look-up is a
    semi-join, which stops at the first partner and never lists pairs.
    """
    radians = {
        f"{end}_{part}": F.radians(f"{column}_{name}")
        for end, column in (("from", "pickup"), ("to", "dropoff"))
        for part, name in (("lon", "longitude"), ("lat", "latitude"))
    }
    rides = travelled(trips).select(
        "trip_id", "passenger_count", F.hour("pickup_datetime").cast("int").alias("pick_hour"),
        (epoch_seconds(F.col("pickup_datetime")) * 1_000_000).cast("long").alias("at"),
        *[c.alias(name) for name, c in radians.items()],
    )
    lon, lat = F.col("from_lon"), F.col("from_lat")
    # A little more than the reach, so that rounding loses no partner.
    reach = REACH_KM * 1.001
    axes = {
        "cell_x": (F.cos(lat) * F.cos(lon) * EARTH_KM, reach),
        "cell_y": (F.cos(lat) * F.sin(lon) * EARTH_KM, reach),
        "cell_z": (F.sin(lat) * EARTH_KM, reach),
        "cell_t": (F.col("at") / 1e6, REACH_SECONDS * 1.001),
    }
    direct = _km([lon, lat], [F.col("to_lon"), F.col("to_lat")])
    rides = rides.withColumn("direct", direct)
    placed = rides.withColumns({name: F.floor(value / (2 * near)) for name, (value, near) in axes.items()})
    asking = rides
    for name, (value, near) in axes.items():
        first = F.floor((value - near) / (2 * near))
        asking = asking.select("*", F.explode(F.array(first, first + 1)).alias(name))

    a, b = asking.alias("a"), placed.alias("b")
    by_way_of = lambda one, other: _km(_position(one, "from"), _position(other, "to")) + _km(_position(other, "to"), _position(one, "to"))
    same_cell = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in axes]
    can_share = (
        (F.col("a.trip_id") != F.col("b.trip_id"))
        & (F.abs(F.col("a.at") - F.col("b.at")) <= REACH_SECONDS * 1_000_000)
        & (F.col("a.passenger_count") + F.col("b.passenger_count") <= PASSENGERS)
        & (_km(_position("a", "from"), _position("b", "from")) <= REACH_KM)
        & ((by_way_of("a", "b") <= DETOUR * F.col("a.direct")) | (by_way_of("b", "a") <= DETOUR * F.col("b.direct")))
    )
    sharing = a.join(b, [*same_cell, can_share], "left_semi").select("trip_id", "pick_hour").distinct()
    shared = sharing.groupBy("pick_hour").agg(F.count("*").alias("shareable_trips"))
    counts = rides.groupBy("pick_hour").agg(F.count("*").alias("trips")).join(shared, "pick_hour", "left").fillna(0)
    return counts.select("pick_hour", "trips", "shareable_trips", (F.col("shareable_trips") / F.col("trips")).alias("share"))
