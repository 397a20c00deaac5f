"""Taking delivered files out of a warehouse again, with all that rests on them alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.conform import conform_trip_records
from tripyard.operators.matching import trip_match
from tripyard.operators.reconcile import with_value_fingerprint
from tripyard.plans.load import SEED_INDEX, WITHDRAWN_SCHEMA, read_stored, seen_fingerprints, stop_point, write_gold
from tripyard.plans.warehouse import Version, Warehouse, new_id
from tripyard.sources.tables import clean_silver, with_stored_names


def _resting_on(rows: DataFrame, key: str, files: DataFrame) -> DataFrame:
    """Values of ``key`` that a file withdrawn now delivered, and no file that still counts."""
    named = rows.select("source_file", key).join(files, "source_file", "left")
    owners = named.groupBy(key).agg(F.bool_or(F.col("now").isNull()).alias("kept"), F.bool_or("now").alias("now"))
    return owners.where("now and not kept").select(key)


def withdraw_files(wh: Warehouse, delivered: DataFrame, files: DataFrame, stop_after: str | None = None) -> DataFrame:
    """Take ``files`` (``source_file``) out of all layers; returns the trips that left silver.

    ``delivered`` are the rows of all files delivered so far.  A trip or a
    row of the text history leaves when a withdrawn file delivered it and
    no other file did that still counts; what no file delivered stays.
    Rejected rows leave with their file.  The warehouse remembers the files, so
    that withdrawing them one by one takes out as much as withdrawing them
    together; a batch load that delivers one again makes it count again.

    Every layer is written anew beside the old one and all are published in
    one step.  Stopped before that, nothing has changed, and a repetition
    does and returns the same.
    """
    files = files.select("source_file").distinct().withColumn("now", F.lit(True))
    if wh.current("withdrawn_files") is not None:
        earlier = read_stored(wh, "withdrawn_files", WITHDRAWN_SCHEMA).withColumn("now", F.lit(False))
        files = files.unionByName(earlier).groupBy("source_file").agg(F.max("now").alias("now"))
    version = new_id()
    written: dict[str, Version] = {}

    def write(layer: str, rows: DataFrame, loads: set[str] = frozenset()) -> DataFrame:
        path = wh.version_path(layer, version)
        rows.write.parquet(path)
        written[layer] = Version(version, path, frozenset(loads))
        stop_point(stop_after, layer)
        return wh.spark.read.schema(rows.schema).parquet(path)

    # The loads that each new version takes in are listed before their rows are read; others stay visible beside it.
    files = write("withdrawn_files", files)
    wh.ensure("silver")
    loads = wh.open_loads("silver", complete=True)
    silver = wh.read("silver", loads=loads).withColumn("match", trip_match())
    typed = conform_trip_records(delivered).withColumn("match", trip_match())
    trips = write("withdrawn_matches", _resting_on(typed, "match", files))
    removed = write("withdrawn_trips", clean_silver(silver.join(trips, "match", "left_semi").drop("match")))
    silver = write("silver", silver.join(trips, "match", "left_anti").drop("match"), loads)

    wh.ensure("bronze")
    indexed = wh.open_loads("bronze_index", complete=True)
    loads = wh.open_loads("bronze", complete=True)
    texts = with_value_fingerprint(with_stored_names(delivered))
    rows = write("withdrawn_rows", _resting_on(texts, "fp", files))
    bronze = with_value_fingerprint(wh.read("bronze", loads=loads))
    write("bronze", bronze.join(rows, "fp", "left_anti").drop("fp"), loads)
    write("bronze_index", seen_fingerprints(wh).join(rows, "fp", "left_anti"), indexed | loads | {SEED_INDEX})

    loads = wh.open_loads("rejects", complete=True)
    rejects = wh.read("rejects", loads=loads)
    if rejects is not None:
        write("rejects", rejects.join(files.where("now"), "source_file", "left_anti").select(*rejects.columns), loads)
    gold, _ = write_gold(wh, silver, stop_after)
    written["gold"] = Version(gold.version, gold.path, frozenset([version]))
    wh.publish_together(written)
    return removed
