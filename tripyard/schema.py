"""Column names, types and code tables of the trip warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# CSV header names of the 19 delivered columns, in delivery order.
SOURCE_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RatecodeID",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

# The four header names that are stored under another name.
RENAMED = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
}

STORED_COLUMNS = [RENAMED.get(c, c) for c in SOURCE_COLUMNS]
STORED_FROM_SOURCE = dict(zip(SOURCE_COLUMNS, STORED_COLUMNS))

INT_COLUMNS = ["vendor_id", "passenger_count", "rate_code_id", "payment_type"]
TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
TEXT_COLUMNS = ["store_and_fwd_flag"]
DOUBLE_COLUMNS = [
    c for c in STORED_COLUMNS if c not in INT_COLUMNS + TIME_COLUMNS + TEXT_COLUMNS
]
NUMERIC_COLUMNS = [c for c in STORED_COLUMNS if c in INT_COLUMNS or c in DOUBLE_COLUMNS]
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

# Text that stands for a missing value in delivered rows, compared
# case-insensitively after trimming.
MISSING_MARKERS = ["NA", "N/A", "NaN", "null", "None"]

# Missing-value spellings recognised, exactly as written, when raw CSV
# files are split into fields.
CSV_NULL_MARKERS = ["NA", "N/A", "NaN", "nan", "null", "NULL", "None"]


def _spark_type(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in TIME_COLUMNS:
        return T.TimestampNTZType()
    if name in TEXT_COLUMNS:
        return T.StringType()
    return T.DoubleType()


TYPED_FIELDS = [T.StructField(c, _spark_type(c), True) for c in STORED_COLUMNS]
TYPED_SCHEMA = T.StructType(TYPED_FIELDS)

# Silver: a content-derived trip id followed by the 19 typed columns.
SILVER_SCHEMA = T.StructType([T.StructField("trip_id", T.StringType(), False)] + TYPED_FIELDS)

# Bronze: a row id followed by the 19 values as delivered text.
BRONZE_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in STORED_COLUMNS]
)

# Delivered rows: file lineage plus the 19 text columns under header names.
DELIVERED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS]
)

# Staged rows: a fresh row id, file lineage and the 19 texts under stored names.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), False),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in STORED_COLUMNS]
)

# Rejected rows: staged row plus the sorted names of the columns that failed.
REJECTS_SCHEMA = T.StructType(
    list(STAGED_SCHEMA.fields) + [T.StructField("errors", T.ArrayType(T.StringType(), False), False)]
)

# Payment type codes and their labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate codes and their labels.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Distance bands in miles, right-closed: (label, lower bound exclusive,
# upper bound inclusive); None means unbounded.
DISTANCE_BANDS = [
    ("0-1 mile", 0.0, 1.0),
    ("1-2 miles", 1.0, 2.0),
    ("2-5 miles", 2.0, 5.0),
    ("5-10 miles", 5.0, 10.0),
    ("10+ miles", 10.0, None),
]

# Gold tables with their key column and natural-value columns.
DIMENSIONS = {
    "datetime_dim": ("datetime_id", ["pickup_datetime", "dropoff_datetime"]),
    "passenger_count_dim": ("passenger_count_id", ["passenger_count"]),
    "trip_distance_dim": ("trip_distance_id", ["trip_distance"]),
    "payment_type_dim": ("payment_type_id", ["payment_type"]),
    "rate_code_dim": ("rate_code_dim_id", ["rate_code_id"]),
    "pickup_location_dim": ("pickup_loc_id", ["pickup_latitude", "pickup_longitude"]),
    "dropoff_location_dim": ("dropoff_loc_id", ["dropoff_latitude", "dropoff_longitude"]),
}
GOLD_TABLES = list(DIMENSIONS) + ["fact_table"]
