"""Folder layout of a warehouse and its publish log.

::

    <root>/staging/                    the batch being loaded (overwritten per load)
    <root>/staging_typed/              the same rows typed, with the columns that failed
    <root>/bronze/load_id=<id>/        text rows appended by each load
    <root>/bronze_index/load_id=<id>/  value fingerprints of those rows (and of the seed history)
    <root>/silver/load_id=<id>/        typed trips appended by each load
    <root>/silver_index/load_id=<id>/  content ids of the seed's or a version's trips
    <root>/rejects/load_id=<id>/       rows that failed typing, with reasons
    <root>/arrivals/load_id=<id>/      staged rows with lineage, from continuous loads
    <root>/versions/<layer>/<id>/      whole rebuilt tables (gold builds, repaired silver) and additions to gold
    <root>/published/                  append-only log naming the current version of a layer

A layer reads as its current *base* plus the appends which that base does
not hold.  The base is the newest published version, or else the seed table
the warehouse was opened on (the text and typed layers an earlier loader
left), or else nothing.  Every write goes to a new folder; a version
becomes visible only when its log row is appended, which Spark commits
as one job, so readers see either the old or the new version, never a
mix.  Load ids begin with the UTC time at which the load started.  A load may
end long after that, so the log names the loads that each version took in,
and every other load stays visible beside it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import BRONZE_SCHEMA, REJECTS_SCHEMA, SILVER_SCHEMA, STAGED_SCHEMA
from tripyard.sources.tables import read_parquet_or_none

LAYER_SCHEMAS = {
    "bronze": BRONZE_SCHEMA,
    "silver": SILVER_SCHEMA,
    "rejects": REJECTS_SCHEMA,
    # Staged rows with their file lineage, as appended by continuous loads.
    "arrivals": STAGED_SCHEMA,
    # Content ids of the trips in a silver seed or version, one partition for each.
    "silver_index": T.StructType([T.StructField("trip_id", T.StringType(), True)]),
    # 16-byte value fingerprints of bronze rows, one partition per load.  Continuous loads
    # also name the delivered file, since one file may arrive over several micro-batches.
    "bronze_index": T.StructType(
        [T.StructField("fp", T.BinaryType(), False), T.StructField("delivery", T.StringType(), True)]
    ),
}

# Staging: the batch's staged rows with the value fingerprint the reconciliation derived,
# kept so the load can index what it appends to bronze without deriving it again.
STAGING_SCHEMA = T.StructType(list(STAGED_SCHEMA.fields) + [T.StructField("fp", T.BinaryType(), True)])

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("loads", T.ArrayType(T.StringType(), False), False),
        T.StructField("published_at", T.TimestampType(), False),
    ]
)


def new_id() -> str:
    """A time-ordered unique id for a load or a version."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


@dataclass
class Version:
    version: str
    path: str
    loads: frozenset[str] = frozenset()


class Warehouse:
    """One warehouse under ``root``, optionally built on existing seed tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bronze_seed: str | None = None,
        silver_seed: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = {"bronze": bronze_seed, "silver": silver_seed}

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # Publish log.

    def _log(self, layer: str) -> DataFrame | None:
        log = read_parquet_or_none(self.spark, self.path("published"))
        if log is None:
            return None
        newest = [F.col("published_at").desc(), F.col("version").desc()]
        return log.where(F.col("layer") == layer).orderBy(*newest).select("version", "path", "loads")

    def current(self, layer: str) -> Version | None:
        """The newest published version of a layer, or None."""
        log = self._log(layer)
        row = None if log is None else log.first()
        return Version(row.version, row.path, frozenset(row.loads)) if row else None

    def additions(self, version: Version) -> list[Version]:
        """What was published on top of a version, as layer :meth:`on_top_of` it."""
        return [Version(r.version, r.path, frozenset(r.loads)) for r in self._log(self.on_top_of(version)).collect()]

    @staticmethod
    def on_top_of(version: Version) -> str:
        return f"+{version.version}"

    def publish(self, layer: str, version: str, path: str, loads: set[str] = frozenset()) -> None:
        """Make ``path`` the current version of ``layer`` in one committed append.

        ``loads`` are the appended loads whose rows the version took in.
        """
        self.publish_together({layer: Version(version, path, frozenset(loads))})

    def publish_together(self, versions: dict[str, Version]) -> None:
        """:meth:`publish` for several layers at once: readers see all of the new versions or none."""
        now = dt.datetime.now(dt.timezone.utc)
        entries = [(layer, v.version, v.path, sorted(v.loads), now) for layer, v in versions.items()]
        self.spark.createDataFrame(entries, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("published"))

    # Layers.

    def _appends(self, layer: str) -> DataFrame | None:
        schema = T.StructType(list(LAYER_SCHEMAS[layer].fields) + [T.StructField("load_id", T.StringType())])
        try:
            return self.spark.read.schema(schema).option("basePath", self.path(layer)).parquet(self.path(layer))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def open_loads(self, layer: str, complete: bool = False) -> set[str]:
        """Loads that appended to a layer and that no published version took in; on demand only committed ones."""
        loads = self.complete_loads(layer) if complete else self.load_ids(layer)
        log = read_parquet_or_none(self.spark, self.path("published"))
        if log is None or not loads:
            return loads
        taken = log.where(F.col("layer") == layer).select(F.explode("loads").alias("load_id")).distinct()
        return loads - {row.load_id for row in taken.collect()}

    def read(self, layer: str, include_load_id: bool = False, loads: set[str] | None = None) -> DataFrame | None:
        """The base of a layer plus its open loads, or only ``loads`` of them; None when the layer does not exist."""
        version = self.current(layer)
        schema = LAYER_SCHEMAS[layer]
        base = None
        if version is not None:
            base = self.spark.read.schema(schema).parquet(version.path)
            loads = self.open_loads(layer) if loads is None else loads
        elif self.seeds.get(layer):
            base = read_parquet_or_none(self.spark, self.seeds[layer])
            base = base if base is None else base.select(*schema.fieldNames())
        appends = self._appends(layer)
        if appends is not None and loads is not None:
            appends = appends.where(F.col("load_id").isin(sorted(loads)))
        if base is not None:
            base = base.withColumn("load_id", F.lit(None).cast("string"))
        parts = [p for p in (base, appends) if p is not None]
        if not parts:
            return None
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return out if include_load_id else out.drop("load_id")

    def _load_folders(self, layer: str, *inside: str) -> set[str]:
        found = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(layer, "load_id=*", *inside))
        files = found.getFileSystem(self.spark._jsc.hadoopConfiguration())
        folders = [status.getPath() for status in files.globStatus(found) or []]
        return {(path.getParent() if inside else path).getName()[len("load_id=") :] for path in folders}

    def load_ids(self, layer: str) -> set[str]:
        """Ids of the loads that appended to a layer, from its folder names alone."""
        return self._load_folders(layer)

    def complete_loads(self, layer: str) -> set[str]:
        """Ids of the loads whose append to a layer was committed, by the marker written last."""
        return self._load_folders(layer, "_SUCCESS")

    def appended_by(self, layer: str, *load_ids: str) -> DataFrame | None:
        """Rows that the given loads appended to a layer."""
        appends = self._appends(layer)
        return None if appends is None else appends.where(F.col("load_id").isin(*load_ids)).drop("load_id")

    def append(self, layer: str, df: DataFrame, load_id: str) -> None:
        """Append rows as the given load's partition; rewriting the same load replaces it."""
        schema = LAYER_SCHEMAS[layer]
        df.select(*schema.fieldNames()).write.mode("overwrite").parquet(self.path(layer, f"load_id={load_id}"))

    def ensure(self, layer: str) -> None:
        """Create a layer with its declared schema when it does not exist yet."""
        if self.read(layer) is None:
            empty = self.spark.createDataFrame([], LAYER_SCHEMAS[layer])
            empty.write.mode("overwrite").parquet(self.path(layer, "load_id=00000000T000000000000-created"))

    # Staging.

    def write_staging(self, staged: DataFrame) -> DataFrame:
        """Overwrite staging with a batch (also an empty one) and read it back."""
        staged.select(*STAGING_SCHEMA.fieldNames()).write.mode("overwrite").parquet(self.path("staging"))
        return self.staging()

    def staging(self) -> DataFrame:
        return self.spark.read.schema(STAGING_SCHEMA).parquet(self.path("staging"))

    def write_typed(self, parsed: DataFrame) -> DataFrame:
        """Overwrite the typed form of the staged batch and read it back."""
        parsed.write.mode("overwrite").parquet(self.path("staging_typed"))
        return self.spark.read.schema(parsed.schema).parquet(self.path("staging_typed"))

    # Versions.

    def version_path(self, layer: str, version: str) -> str:
        return self.path("versions", layer, version)
