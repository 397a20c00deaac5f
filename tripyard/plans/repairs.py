"""Repairs of a warehouse: trips that a layer missed are found again and added once.

Both repairs append to silver first and finish their other table after, and
they add only trips that silver does not hold by value.  One that is stopped
and run again therefore ends in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripyard.functions.parsing import TimeRule, parse_clock_time
from tripyard.operators.conform import conformed, parse_rows, rejected
from tripyard.operators.dedup import distinct_trips
from tripyard.operators.matching import unmatched
from tripyard.plans.load import STAGED_KEEP, LoadStopped
from tripyard.plans.warehouse import Warehouse, new_id
from tripyard.schema import STORED_COLUMNS
from tripyard.sources.tables import spread


def _add_missing(wh: Warehouse, parsed: DataFrame) -> DataFrame:
    """Append the distinct conformed trips that silver does not hold; return them as stored."""
    load_id = new_id()
    trips = distinct_trips(conformed(parsed, keep=[]))
    wh.append("silver", unmatched(trips, wh.read("silver")), load_id)
    return wh.appended_by("silver", load_id)


def backfill_silver(wh: Warehouse) -> DataFrame:
    """Add the trips of the text history that never reached silver, and return them.

    A load skips rows that the history has seen, so a trip lost between the
    two layers never comes back by itself.  Times are compared to the
    second, since silver may have lost fractions.
    """
    wh.ensure("bronze")
    return _add_missing(wh, wh.write_typed(parse_rows(spread(wh.read("bronze").select(*STORED_COLUMNS)), keep=[])))


def replay_rejects(wh: Warehouse, parse_time: TimeRule = parse_clock_time, stop_after: str | None = None) -> DataFrame:
    """Type the stored rejects again under new rules and move those that conform into silver; return the added trips.

    Rejects that still fail stay with the errors they have left.  A repaired
    one leaves the rejects also when silver holds its trip already.
    """
    wh.ensure("rejects")
    loads = wh.open_loads("rejects", complete=True)
    rejects = wh.read("rejects", loads=loads)
    parsed = wh.write_typed(parse_rows(rejects.drop("errors"), keep=STAGED_KEEP, parse_time=parse_time))
    added = _add_missing(wh, parsed)
    if stop_after == "silver":
        raise LoadStopped(stop_after)
    version = new_id()
    path = wh.version_path("rejects", version)
    rejected(parsed, keep=STAGED_KEEP).select(*rejects.columns).write.parquet(path)
    wh.publish("rejects", version, path, loads)
    return added
