"""Telling whether two typed trips are the same one, although one of them lost detail.

Stored trips may have lost fractions of a second, hold NaN or the text
``None`` for a missing value, or spell the flag in another case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.keys import content_fingerprint
from tripyard.functions.measures import exact_total, nan_to_null
from tripyard.functions.timeparts import truncate_to_second
from tripyard.schema import DOUBLE_COLUMNS, STORED_COLUMNS, TIME_COLUMNS, TYPED_SCHEMA


def _coarse(name: str) -> Column:
    if name in TIME_COLUMNS:
        return truncate_to_second(F.col(name))
    if name in DOUBLE_COLUMNS:
        return nan_to_null(F.col(name))
    if name == "store_and_fwd_flag":
        flag = F.upper(name)
        return F.when(flag != "NONE", flag)
    return F.col(name)


def trip_match() -> Column:
    """16 bytes that are equal for trips equal on all 19 values, times compared to the second."""
    return content_fingerprint([(c, _coarse(c), TYPED_SCHEMA[c].dataType) for c in STORED_COLUMNS])


def unmatched(trips: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``trips`` that none of the ``stored`` trips equals; only fingerprints of the stored ones are moved."""
    if stored is None:
        return trips
    return trips.withColumn("match", trip_match()).join(stored.select(trip_match().alias("match")), "match", "left_anti").drop("match")


def file_withdrawal_impact(delivered_trips: DataFrame, stored: DataFrame, files: DataFrame) -> DataFrame:
    """Per file of ``files`` (``source_file``): stored trips it delivered, and those no other file did.

    Whether a trip rests on one file alone follows from the smallest and the
    largest name among its files, a partial aggregate, so a trip that
    thousands of files repeat is no heavier than others.
    """
    pairs = delivered_trips.select("source_file", trip_match().alias("match")).distinct()
    owners = pairs.groupBy("match").agg(F.min("source_file").alias("first"), F.max("source_file").alias("last"))
    held = stored.groupBy(trip_match().alias("match")).agg(
        F.count(F.lit(1)).alias("copies"), F.first("total_amount").alias("total_amount")
    )
    found = pairs.join(held, "match").join(owners, "match")
    sole = F.col("first") == F.col("last")
    per_file = found.groupBy("source_file").agg(
        F.sum("copies").alias("trips"),
        F.sum(F.when(sole, F.col("copies"))).alias("sole_trips"),
        exact_total(F.when(sole, nan_to_null(F.col("total_amount")) * F.col("copies"))).alias("sole_revenue"),
    )
    none = {"trips": 0, "sole_trips": 0, "sole_revenue": 0.0}
    return files.select("source_file").distinct().join(per_file, "source_file", "left").fillna(none)
