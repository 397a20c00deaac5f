"""Reducing typed and text rows to distinct trips.

Every reduction here is a group-by with partially aggregatable functions
(count, min, max over structs), so a trip delivered many times is first
collapsed inside each task and only one row per task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.keys import columns_key
from tripyard.functions.measures import nan_to_null
from tripyard.operators.conform import parse_delivered
from tripyard.schema import DOUBLE_COLUMNS, STORED_COLUMNS, TYPED_SCHEMA

KEY_COLUMNS = ["vendor_id", "pickup_datetime", "dropoff_datetime"]


def normalized_typed(df: DataFrame) -> DataFrame:
    """Typed trips with NaN read as null and ``-0.0`` written as ``0.0``."""
    return df.withColumns({c: nan_to_null(F.col(c)) + F.lit(0.0) for c in DOUBLE_COLUMNS})


def trip_id() -> "F.Column":
    """Content-derived id of a typed trip: equal tuples get equal ids."""
    return columns_key(TYPED_SCHEMA, STORED_COLUMNS)


def distinct_trips(typed: DataFrame) -> DataFrame:
    """One row per distinct 19-value tuple (null equals null), with its content id."""
    trips = normalized_typed(typed.select(*STORED_COLUMNS)).dropDuplicates(STORED_COLUMNS)
    return trips.select(trip_id().alias("trip_id"), *STORED_COLUMNS)


def batch_dedup_trips(conformed_rows: DataFrame) -> DataFrame:
    """Distinct typed trips with how often each was delivered and when first."""
    return (
        normalized_typed(conformed_rows)
        .groupBy(*STORED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed_at"))
    )


def keyed_last_write_wins(delivered: DataFrame) -> DataFrame:
    """One trip per (vendor, pickup, drop-off): the latest delivered version.

    Latest means greatest ``landed_at``, then greatest ``source_file``,
    then greatest tuple of original texts (null lowest).  Taking ``max``
    of a struct ordered that way is a partial aggregate, so a key with a
    third of all rows still reduces map-side.
    """
    parsed = parse_delivered(delivered).where(F.size("errors") == 0)
    rest = [c for c in STORED_COLUMNS if c not in KEY_COLUMNS]
    winner = F.max(
        F.struct(
            F.col("landed_at").alias("landed_at"),
            F.col("source_file").alias("source_file"),
            F.col("raw").alias("raw"),
            F.struct(*[F.col(c) for c in rest]).alias("v"),
        )
    ).alias("w")
    return (
        parsed.groupBy(*KEY_COLUMNS)
        .agg(winner)
        .select(*KEY_COLUMNS, "w.source_file", "w.landed_at", *[F.col(f"w.v.{c}").alias(c) for c in rest])
    )


def silver_dedup_repair(silver: DataFrame) -> DataFrame:
    """Typed layer with NaN cleaned and one row per distinct trip, keeping the smallest id."""
    return (
        normalized_typed(silver)
        .groupBy(*STORED_COLUMNS)
        .agg(F.min("trip_id").alias("trip_id"))
        .select("trip_id", *STORED_COLUMNS)
    )
