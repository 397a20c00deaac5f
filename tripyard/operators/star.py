"""The gold star schema: seven dimensions and one fact, derived from silver.

Dimension keys are content-derived (:mod:`tripyard.functions.keys`), so
the fact is a projection of silver that computes the same keys from each
trip: no join, no shuffle, and a busy pickup point cannot skew anything.
Dimensions are distinct projections, reduced map-side before the shuffle.

:func:`lookup_keys` keeps the join route for dimensions whose keys are
assigned some other way; it matches missing values to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.keys import content_key
from tripyard.functions.labels import payment_label, rate_code_label
from tripyard.functions.measures import nan_to_null
from tripyard.functions.timeparts import truncate_to_second, weekday
from tripyard.schema import DIMENSIONS, DOUBLE_COLUMNS, MONEY_COLUMNS, STORED_COLUMNS

_NATURAL_TYPES = {
    "pickup_datetime": T.TimestampNTZType(),
    "dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.IntegerType(),
    "trip_distance": T.DoubleType(),
    "payment_type": T.IntegerType(),
    "rate_code_id": T.IntegerType(),
    "pickup_latitude": T.DoubleType(),
    "pickup_longitude": T.DoubleType(),
    "dropoff_latitude": T.DoubleType(),
    "dropoff_longitude": T.DoubleType(),
}


def star_input(silver: DataFrame) -> DataFrame:
    """Silver as the star sees it: NaN as null, ``-0.0`` as ``0.0``, times to the second."""
    return silver.withColumns(
        {
            **{c: nan_to_null(F.col(c)) + F.lit(0.0) for c in DOUBLE_COLUMNS},
            "pickup_datetime": truncate_to_second(F.col("pickup_datetime")),
            "dropoff_datetime": truncate_to_second(F.col("dropoff_datetime")),
        }
    )


def dimension_key(dim: str) -> Column:
    """Key of a dimension row, computed from its natural-value columns."""
    _, natural = DIMENSIONS[dim]
    return content_key([(c, F.col(c), _NATURAL_TYPES[c]) for c in natural])


def _distinct_with_key(trips: DataFrame, dim: str) -> DataFrame:
    key, natural = DIMENSIONS[dim]
    return trips.select(*natural).distinct().select(dimension_key(dim).alias(key), *natural)


def datetime_dim(trips: DataFrame) -> DataFrame:
    """Distinct (pickup, drop-off) pairs with hour, day, month, year and weekday of each."""
    dim = _distinct_with_key(trips, "datetime_dim")
    parts = {}
    for prefix, c in (("pick", "pickup_datetime"), ("drop", "dropoff_datetime")):
        ts = F.col(c)
        parts.update(
            {
                f"{prefix}_hour": F.hour(ts),
                f"{prefix}_day": F.dayofmonth(ts),
                f"{prefix}_month": F.month(ts),
                f"{prefix}_year": F.year(ts),
                f"{prefix}_weekday": weekday(ts),
            }
        )
    return dim.withColumns(parts)


def passenger_count_dim(trips: DataFrame) -> DataFrame:
    return _distinct_with_key(trips, "passenger_count_dim")


def trip_distance_dim(trips: DataFrame) -> DataFrame:
    return _distinct_with_key(trips, "trip_distance_dim")


def payment_type_dim(trips: DataFrame) -> DataFrame:
    return _distinct_with_key(trips, "payment_type_dim").withColumn(
        "payment_type_desc", payment_label(F.col("payment_type"))
    )


def rate_code_dim(trips: DataFrame) -> DataFrame:
    return _distinct_with_key(trips, "rate_code_dim").withColumn(
        "rate_code_desc", rate_code_label(F.col("rate_code_id"))
    )


def pickup_location_dim(trips: DataFrame) -> DataFrame:
    return _distinct_with_key(trips, "pickup_location_dim")


def dropoff_location_dim(trips: DataFrame) -> DataFrame:
    return _distinct_with_key(trips, "dropoff_location_dim")


FACT_COLUMNS = [
    "trip_id",
    "vendor_id",
    "datetime_id",
    "passenger_count_id",
    "trip_distance_id",
    "rate_code_dim_id",
    "store_and_fwd_flag",
    "pickup_loc_id",
    "dropoff_loc_id",
    "payment_type_id",
    *MONEY_COLUMNS,
]


def fact_table(trips: DataFrame) -> DataFrame:
    """One row per silver trip with natural values replaced by dimension keys."""
    keys = {DIMENSIONS[d][0]: dimension_key(d) for d in DIMENSIONS}
    return trips.withColumns(keys).select(*FACT_COLUMNS)


MONTH_COLUMNS = ["pick_year", "pick_month"]


def fact_by_month(trips: DataFrame) -> DataFrame:
    """:func:`fact_table` with the calendar year and month of each pickup, null without a pickup time."""
    months = {"pick_year": F.year("pickup_datetime"), "pick_month": F.month("pickup_datetime")}
    keys = {DIMENSIONS[d][0]: dimension_key(d) for d in DIMENSIONS}
    return trips.withColumns(months | keys).select(*MONTH_COLUMNS, *FACT_COLUMNS)


BUILDERS = {
    "datetime_dim": datetime_dim,
    "passenger_count_dim": passenger_count_dim,
    "trip_distance_dim": trip_distance_dim,
    "payment_type_dim": payment_type_dim,
    "rate_code_dim": rate_code_dim,
    "pickup_location_dim": pickup_location_dim,
    "dropoff_location_dim": dropoff_location_dim,
    "fact_table": fact_table,
}


def build_star(silver: DataFrame) -> dict[str, DataFrame]:
    """The eight gold tables (lazy) from silver."""
    trips = star_input(silver)
    return {name: build(trips) for name, build in BUILDERS.items()}


def number_keys(dim: DataFrame, dim_name: str) -> DataFrame:
    """A dimension with its content key replaced by an assigned number (as text).

    The numbers are unique but depend on partitioning, so the result must
    be materialised (checkpointed or written) before it is joined.
    """
    key, _ = DIMENSIONS[dim_name]
    return dim.withColumn(key, F.monotonically_increasing_id().cast("string"))


def lookup_keys(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Resolve each trip to the key of every dimension by its natural values.

    Null-safe equi-joins (a missing coordinate or time matches a missing
    one), left outer so no trip is dropped; dimensions are unique on their
    natural values so none is repeated.  Adaptive execution broadcasts the
    small code dimensions by their measured size and splits a skewed
    location partition; the large dimensions join by sort-merge.
    """
    trips = star_input(silver)
    out = trips.select("trip_id", *{c for d in DIMENSIONS.values() for c in d[1]})
    for dim_name, (key, natural) in DIMENSIONS.items():
        dim = dims[dim_name].select(key, *[F.col(c).alias(f"d_{c}") for c in natural])
        cond = [out[c].eqNullSafe(dim[f"d_{c}"]) for c in natural]
        out = out.join(dim, cond, "left").drop(*[f"d_{c}" for c in natural])
    return out.select("trip_id", *[DIMENSIONS[d][0] for d in DIMENSIONS])


def rebuild_silver(star: dict[str, DataFrame]) -> DataFrame:
    """Silver rows (times to the second) rebuilt by joining the fact to its dimensions."""
    out = star["fact_table"]
    for dim_name, (key, natural) in DIMENSIONS.items():
        out = out.join(star[dim_name].select(key, *natural), key, "left")
    return out.select("trip_id", *STORED_COLUMNS)


def star_consistency_check(silver: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """One row: silver and fact counts, dangling fact keys, duplicate dimension rows,
    and silver rows the star does not rebuild exactly."""
    fact = star["fact_table"]
    parts = [
        _counted(silver, "silver_rows"),
        _counted(fact, "fact_rows"),
    ]
    for dim_name, (key, natural) in DIMENSIONS.items():
        dim = star[dim_name]
        parts.append(_counted(fact.select(key).join(dim.select(key), key, "left_anti"), "dangling_keys"))
        by_key = F.count(F.lit(1)).over(Window.partitionBy(key))
        by_value = F.count(F.lit(1)).over(Window.partitionBy(*natural))
        dup = dim.select(by_key.alias("k"), by_value.alias("v")).where((F.col("k") > 1) | (F.col("v") > 1))
        parts.append(_counted(dup, "duplicate_keys"))

    expected = star_input(silver).select("trip_id", *STORED_COLUMNS)
    rebuilt = rebuild_silver(star)
    same = F.lit(True)
    for c in STORED_COLUMNS:
        same = same & expected[c].eqNullSafe(rebuilt[c])
    mismatched = expected.join(rebuilt, expected["trip_id"] == rebuilt["trip_id"], "left").where(
        rebuilt["trip_id"].isNull() | ~same
    )
    parts.append(_counted(mismatched, "mismatched_rows"))
    return combine_counts(parts, ["silver_rows", "fact_rows", "dangling_keys", "duplicate_keys", "mismatched_rows"])


def _counted(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("measure"), "n")


def combine_counts(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """One row with a column per measure, summing the one-row counts given for it."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(
        *[F.coalesce(F.sum(F.when(F.col("measure") == n, F.col("n"))), F.lit(0)).cast("long").alias(n) for n in names]
    )
