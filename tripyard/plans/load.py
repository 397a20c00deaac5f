"""Batch loads: delivered rows to bronze and silver, and the gold rebuild.

Write order makes every load safe to repeat after a stop at any point:

1. staging  - overwritten with the rows bronze has not seen, then read
   back, so later steps never re-derive the batch from a changed bronze;
2. rejects  - rows that fail typing, minus those already stored;
3. silver   - distinct typed trips silver does not hold yet (content ids);
4. bronze   - the staged text rows; bronze marks rows as seen, so it is
   written after silver: a stop before it re-stages the same rows, and
   steps 2-3 then add nothing twice;
5. gold     - all eight tables rebuilt from silver into a new version,
   then published in one step.

``stop_after`` names a write after which the load raises
:class:`LoadStopped`; recovery drills use it to show that re-running
converges to the uninterrupted result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.keys import content_fingerprint
from tripyard.operators.conform import conformed, parse_rows, rejected
from tripyard.operators.dedup import distinct_trips, normalized_typed, trip_id
from tripyard.operators.reconcile import unseen_by_fingerprint, with_value_fingerprint
from tripyard.operators.star import build_star
from tripyard.plans.warehouse import Version, Warehouse, new_id
from tripyard.schema import DIMENSIONS, GOLD_TABLES, STORED_COLUMNS
from tripyard.sources.tables import clean_silver, require_source_columns, spread, with_stored_names

STAGED_KEEP = ["trip_id", "source_file", "landed_at"]

WITHDRAWN_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


class LoadStopped(RuntimeError):
    """Raised when a load was told to stop right after a named write."""


def stop_point(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise LoadStopped(step)


# Load id under which the seed history's fingerprints are indexed; it sorts before every load.
SEED_INDEX = "00000000T000000000000-seed"


def fingerprints(rows: DataFrame) -> DataFrame:
    """The value fingerprint column of text rows under stored names."""
    return with_value_fingerprint(rows.select(*STORED_COLUMNS)).select("fp")


def index_load(wh: Warehouse, rows: DataFrame, load_id: str, delivery: Column | None = None) -> None:
    """Index the fingerprints (``fp``) of the rows a load appends to bronze."""
    delivery = F.lit(None) if delivery is None else delivery
    wh.append("bronze_index", rows.select("fp", delivery.cast("string").alias("delivery")), load_id)


def seen_fingerprints(wh: Warehouse, before: str | None = None) -> DataFrame | None:
    """Value fingerprints of every bronze row, or None when bronze does not exist.

    With ``before``, only rows of the seed and of loads whose id sorts
    before it count, so a replayed micro-batch ignores its own output.

    Each load indexes the fingerprints of the rows it appends, and the
    seed history is indexed on first use, so a load reads one 16-byte
    column instead of re-deriving fingerprints from the whole history.
    Bronze parts the index does not cover (a load stopped between its
    two writes, or within the second) are fingerprinted on the fly, so the answer never depends
    on the index being complete.
    """
    history = wh.read("bronze", include_load_id=True)
    if history is None:
        return None
    if before is not None:
        history = history.where(F.col("load_id").isNull() | (F.col("load_id") < F.lit(before)))
    indexed, covered = wh.load_ids("bronze_index"), wh.complete_loads("bronze_index")
    if wh.seeds.get("bronze") and wh.current("bronze") is None and SEED_INDEX not in covered:
        seed = history.where(F.col("load_id").isNull())
        index_load(wh, fingerprints(spread(seed)), SEED_INDEX)
        covered.add(SEED_INDEX)
    # Both lists name the few loads that a stop left behind, however many loads there are.
    uncovered = history.where(F.col("load_id").isin(sorted(wh.load_ids("bronze") - covered)))
    seen = fingerprints(uncovered).withColumn("delivery", F.lit(None).cast("string"))
    index = wh.read("bronze_index", include_load_id=True)
    if index is None:
        return seen
    # A published version of the index carries no load id.
    in_version = F.col("load_id").isNull()
    index = index.where(in_version | ~F.col("load_id").isin(sorted(indexed - covered)))
    if before is not None:
        index = index.where(in_version | (F.col("load_id") < F.lit(before)))
    return index.select("fp", "delivery").unionByName(seen)


def stage_batch(wh: Warehouse, delivered: DataFrame) -> DataFrame:
    """Overwrite staging with the delivered rows bronze has not seen; return it as stored.

    Staged rows carry their value fingerprint (``fp``) for the index.
    """
    require_source_columns(delivered)
    return wh.write_staging(unseen_by_fingerprint(delivered, seen_fingerprints(wh), keep_fingerprint=True))


def _reject_identity() -> F.Column:
    parts = [("source_file", F.col("source_file"), T.StringType()), ("landed_at", F.col("landed_at").cast("string"), T.StringType())]
    parts += [(c, F.col(c), T.StringType()) for c in STORED_COLUMNS]
    return content_fingerprint(parts)


def new_rejects(parsed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rejected staged rows not already in the rejects table (compared by content)."""
    rows = rejected(parsed, keep=STAGED_KEEP)
    if stored is None:
        return rows
    seen = stored.select(_reject_identity().alias("rid"))
    return rows.withColumn("rid", _reject_identity()).join(seen, "rid", "left_anti").drop("rid")


def store_rejects(wh: Warehouse, delivered: DataFrame) -> DataFrame:
    """Append delivered rows that fail typing to the rejects table, unless it holds them; return the table."""
    rows = with_stored_names(delivered).select(
        F.expr("uuid()").alias("trip_id"), "source_file", "landed_at", *STORED_COLUMNS
    )
    wh.append("rejects", new_rejects(parse_rows(rows, keep=STAGED_KEEP), wh.read("rejects")), new_id())
    return wh.read("rejects").select("source_file", "landed_at", *STORED_COLUMNS, "errors")


def held_trip_ids(wh: Warehouse, before: str | None = None) -> DataFrame | None:
    """Content ids (``trip_id``) of every silver trip, or None when silver does not exist.

    With ``before``, of appended trips only those of loads whose id sorts
    before it count.  Appended trips carry their content id.  The seed or
    version below them may hold other ids, so its content ids are derived
    once and kept; after that a load reads a single column of silver.
    """
    silver = wh.read("silver", include_load_id=True)
    if silver is None:
        return None
    appended = silver.where(F.col("load_id").isNotNull())
    if before is not None:
        appended = appended.where(F.col("load_id") < F.lit(before))
    held = appended.select("trip_id")
    version = wh.current("silver")
    if version is None and not wh.seeds.get("silver"):
        return held
    base = version.version if version else SEED_INDEX
    if base not in wh.complete_loads("silver_index"):
        rows = normalized_typed(clean_silver(silver.where(F.col("load_id").isNull())))
        wh.append("silver_index", rows.select(trip_id().alias("trip_id")), base)
    return held.unionByName(wh.appended_by("silver_index", base))


def new_silver_rows(typed: DataFrame, held: DataFrame | None) -> DataFrame:
    """Distinct typed trips whose content id is not among those ``held``."""
    trips = distinct_trips(typed)
    return trips if held is None else trips.join(held, "trip_id", "left_anti")


def reinstate_files(wh: Warehouse, delivered: DataFrame) -> None:
    """Files that were withdrawn count again once they are delivered again."""
    if wh.current("withdrawn_files") is None:
        return
    withdrawn, names = read_stored(wh, "withdrawn_files", WITHDRAWN_SCHEMA), delivered.select("source_file").distinct()
    if not withdrawn.join(names, "source_file", "left_semi").isEmpty():
        publish_table(wh, "withdrawn_files", withdrawn.join(names, "source_file", "left_anti"))


def load_batch(
    wh: Warehouse,
    delivered: DataFrame,
    stop_after: str | None = None,
    build_gold: bool = True,
) -> tuple[str, list[tuple[str, int]]]:
    """Load one delivered batch; returns the load id and (stage, rows) counts."""
    require_source_columns(delivered)
    load_id = new_id()
    counts: list[tuple[str, int]] = [("read", delivered.count())]

    reinstate_files(wh, delivered)
    wh.ensure("bronze")
    staged = stage_batch(wh, delivered)
    stop_point(stop_after, "staging")
    staged_n = staged.count()
    counts.append(("staged", staged_n))

    rejected_n = 0
    appended_n = 0
    if staged_n > 0:
        # The batch is typed once and stored for the count, the rejects and silver.
        parsed = wh.write_typed(parse_rows(staged, keep=STAGED_KEEP))
        rejected_n = parsed.where(F.size("errors") > 0).count()
        wh.append("rejects", new_rejects(parsed, wh.read("rejects")), load_id)
        stop_point(stop_after, "rejects")
        fresh = new_silver_rows(conformed(parsed, keep=[]), held_trip_ids(wh))
        wh.append("silver", fresh, load_id)
        appended_n = wh.appended_by("silver", load_id).count()
        stop_point(stop_after, "silver")
        wh.append("bronze", staged, load_id)
        index_load(wh, staged, load_id)
        stop_point(stop_after, "bronze")
    counts += [("rejected", rejected_n), ("silver_appended", appended_n), ("bronze_appended", staged_n)]

    if build_gold and wh.read("silver") is not None:
        counts += refresh_gold(wh, stop_after=stop_after)
    return load_id, counts


def _silver_parts(wh: Warehouse) -> tuple[str, set[str]]:
    """What silver consists of: its version (or the seed) and the finished loads beside it."""
    version = wh.current("silver")
    return version.version if version else SEED_INDEX, wh.open_loads("silver", complete=True)


def write_gold(wh: Warehouse, silver: DataFrame, stop_after: str | None = None) -> tuple[Version, list[tuple[str, int]]]:
    """Build all eight gold tables from silver in a new folder, not yet published; also returns their row counts."""
    version = new_id()
    base = wh.version_path("gold", version)
    star = build_star(silver)
    counts = []
    for name in GOLD_TABLES:
        path = f"{base}/{name}"
        star[name].write.mode("overwrite").parquet(path)
        counts.append((name, wh.spark.read.parquet(path).count()))
        stop_point(stop_after, name)
    return Version(version, base), counts


def refresh_gold(wh: Warehouse, stop_after: str | None = None) -> list[tuple[str, int]]:
    """Rebuild all eight gold tables from silver into a new version and publish it."""
    # Named before silver is read: trips of a load that ends in between are in gold already when it is updated.
    base, loads = _silver_parts(wh)
    version, counts = write_gold(wh, wh.read("silver"), stop_after)
    wh.publish("gold", version.version, version.path, loads | {base})
    stop_point(stop_after, "publish")
    return counts


def update_gold(wh: Warehouse, stop_after: str | None = None) -> list[tuple[str, int, int, int]]:
    """Add to gold what silver gained since; returns (table, rows before, rows added, rows after).

    Only trips of loads that gold has not taken in are read.  Their facts
    and dimension rows get the keys that a rebuild would give them; those that
    gold lacks are written beside the stored files and published together.
    Stored rows are never rewritten, and of each stored table only the key
    column is read.  Each update adds a folder per table, so a rebuild now and
    then keeps reading fast.  Where silver was replaced as a whole since, or gold
    does not exist, gold is rebuilt.  Updates of one warehouse must not overlap.
    """
    stored, gold = read_gold(wh), wh.current("gold")
    before = {name: stored[name].count() if stored else 0 for name in GOLD_TABLES}
    base, loads = _silver_parts(wh)
    if gold is None or base not in gold.loads:
        return [(name, before[name], n - before[name], n) for name, n in refresh_gold(wh, stop_after)]
    fresh = loads.difference(gold.loads, *[a.loads for a in wh.additions(gold)])
    added = dict.fromkeys(GOLD_TABLES, 0)
    if fresh:
        version = new_id()
        path = wh.version_path("gold", version)
        star = build_star(wh.appended_by("silver", *fresh))
        for name in GOLD_TABLES:
            key = DIMENSIONS[name][0] if name in DIMENSIONS else "trip_id"
            rows = star[name].join(stored[name].select(key), key, "left_anti").select(*stored[name].columns)
            rows.write.parquet(f"{path}/{name}")
            added[name] = wh.spark.read.parquet(f"{path}/{name}").count()
            stop_point(stop_after, name)
        if added["fact_table"]:
            wh.publish(wh.on_top_of(gold), version, path, fresh)
    return [(name, before[name], added[name], before[name] + added[name]) for name in GOLD_TABLES]


def publish_table(wh: Warehouse, name: str, table: DataFrame, split_by: list[str] | None = None) -> DataFrame:
    """Replace the stored table ``name`` as one unit and read it back.

    With ``split_by`` every combination of these columns gets a folder of its
    own, and a reader that filters on them opens no others.  Adaptive
    execution gathers small combinations and splits large ones before the write.
    """
    version = new_id()
    path = wh.version_path(name, version)
    rows = table.hint("rebalance", *split_by) if split_by else table
    rows.write.partitionBy(*split_by or []).parquet(path)
    wh.publish(name, version, path)
    return read_stored(wh, name, table.schema)


def read_stored(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    """The current version of a table stored by :func:`publish_table`."""
    return wh.spark.read.schema(schema).parquet(wh.current(name).path).select(*schema.fieldNames())


def read_gold(wh: Warehouse) -> dict[str, DataFrame] | None:
    """The published gold tables, or None before the first publish."""
    version = wh.current("gold")
    if version is None:
        return None
    paths = [version.path, *[a.path for a in wh.additions(version)]]
    return {name: wh.spark.read.parquet(*[f"{path}/{name}" for path in paths]) for name in GOLD_TABLES}


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]], first: str = "stage") -> DataFrame:
    schema = T.StructType([T.StructField(first, T.StringType(), False), T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)


def rebuild_silver_from_bronze(wh: Warehouse, bronze: DataFrame) -> DataFrame:
    """Replay a whole text history into a new silver version; failed rows go to rejects.

    Returns the new silver as stored.  The history's own row ids play no
    part: trips get content ids, so equal values are one trip.
    """
    # Read first: trips appended while the history is typed stay visible beside the new version.
    loads = wh.open_loads("silver", complete=True)
    no_lineage = {"source_file": F.lit(None).cast("string"), "landed_at": F.lit(None).cast("timestamp")}
    parsed = wh.write_typed(parse_rows(spread(bronze).withColumns(no_lineage), keep=STAGED_KEEP))
    load_id = new_id()
    wh.append("rejects", new_rejects(parsed, wh.read("rejects")), load_id)
    version = new_id()
    path = wh.version_path("silver", version)
    distinct_trips(conformed(parsed, keep=[])).write.mode("overwrite").parquet(path)
    wh.publish("silver", version, path, loads)
    return wh.spark.read.parquet(path)


def repair_silver(wh: Warehouse) -> DataFrame | None:
    """Rewrite silver with NaN cleaned and one row per distinct trip, swapped in as one unit."""
    from tripyard.operators.dedup import silver_dedup_repair

    loads = wh.open_loads("silver", complete=True)
    silver = wh.read("silver", loads=loads)
    if silver is None:
        return None
    version = new_id()
    path = wh.version_path("silver", version)
    silver_dedup_repair(silver).write.mode("overwrite").parquet(path)
    wh.publish("silver", version, path, loads)
    return wh.spark.read.parquet(path)
