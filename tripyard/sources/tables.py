"""Readers for stored layers, with declared schemas.

Layers are Parquet folders.  An absent folder reads as ``None`` so a
job can tell a first load from a later one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.measures import nan_to_null
from tripyard.schema import DOUBLE_COLUMNS, SOURCE_COLUMNS, STORED_FROM_SOURCE


def read_parquet_or_none(spark: SparkSession, *paths: str) -> DataFrame | None:
    """The Parquet data at ``paths``, or None when none of them exists."""
    found = []
    for p in paths:
        try:
            found.append(spark.read.parquet(p))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    if not found:
        return None
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A named table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    A small input can arrive as a single split (one Parquet row group),
    which leaves typing, a CPU-bound step, on one core.  Below the
    default parallelism the rows are dealt round-robin to that many
    partitions; a large input already has more splits than cores and is
    returned as is, with no shuffle added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def require_source_columns(delivered: DataFrame) -> None:
    """Fail when a delivered frame lacks any of the 19 source columns."""
    missing = [c for c in SOURCE_COLUMNS if c not in delivered.columns]
    if missing:
        raise ValueError(f"delivered rows lack source columns: {', '.join(missing)}")


def with_stored_names(delivered: DataFrame) -> DataFrame:
    """Delivered rows with the four renamed header columns under stored names."""
    require_source_columns(delivered)
    renames = {s: t for s, t in STORED_FROM_SOURCE.items() if s != t}
    return delivered.withColumnsRenamed(renames)


def clean_silver(silver: DataFrame) -> DataFrame:
    """Typed trips with NaN in every double read as null."""
    return silver.withColumns({c: nan_to_null(F.col(c)) for c in DOUBLE_COLUMNS})


def read_trips(spark: SparkSession, root: str, name: str = "silver_trips") -> DataFrame:
    """Typed trips (silver) of a table folder, NaN read as null."""
    return clean_silver(read_table(spark, root, name))


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
