"""Typing delivered text rows into trips, and accounting for the rows that fail.

All rules come from :mod:`tripyard.functions.parsing`; one projection
computes the typed values, the original texts and the list of failed
columns, so conformed and rejected rows are two filters of one plan and
together match the input one to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import parsing as P
from tripyard.functions.timeparts import utc_date
from tripyard.schema import STORED_COLUMNS
from tripyard.sources.tables import with_stored_names

LINEAGE = ["source_file", "landed_at"]


def parse_rows(
    rows: DataFrame, keep: list[str] | None = None, parse_time: P.TimeRule = P.parse_local_time
) -> DataFrame:
    """Type rows holding the 19 values as text under stored names, times by ``parse_time``.

    Returns ``keep`` columns, the 19 typed columns, ``raw`` (a struct of
    the original texts) and ``errors`` (sorted names of failed columns).
    Cleaning, typing and rule checks are three projections, so each
    expression is generated once and the whole row stays in one
    compiled stage.
    """
    keep = [c for c in (keep if keep is not None else LINEAGE) if c in rows.columns]
    step1 = rows.select(
        *keep,
        F.struct(*[F.col(c) for c in STORED_COLUMNS]).alias("raw"),
        *[P.cleaned(F.col(c)).alias(f"k_{c}") for c in STORED_COLUMNS],
    )
    step2 = step1.select(
        *keep,
        "raw",
        *[F.col(f"k_{c}") for c in STORED_COLUMNS],
        *[P.typed_from_cleaned(c, F.col(f"k_{c}"), parse_time).alias(c) for c in STORED_COLUMNS],
    )
    failed = [
        F.when(P.breaks_rule_typed(c, F.col(f"k_{c}"), F.col(c)), F.lit(c)) for c in sorted(STORED_COLUMNS)
    ]
    # Joining the failed names and splitting them again keeps the list
    # inside generated code; array_compact is a lambda function that
    # Spark evaluates row by row outside the compiled stage.
    errors = F.array_remove(F.split(F.concat_ws(",", *failed), ","), "")
    # The parsed row leaves through a one-element inline.  A filter on
    # ``errors`` is then not pushed below it, where it would re-parse
    # every value inside the filter (the filter shares no work with the
    # projection), and each value is parsed once.
    step3 = step2.select(*keep, *STORED_COLUMNS, "raw", errors.alias("errors"))
    return step3.select(F.inline(F.array(F.struct(*step3.columns))))


def parse_delivered(delivered: DataFrame) -> DataFrame:
    """:func:`parse_rows` over delivered rows with CSV header names."""
    return parse_rows(with_stored_names(delivered))


def conformed(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = [c for c in (keep if keep is not None else LINEAGE) if c in parsed.columns]
    return parsed.where(F.size("errors") == 0).select(*keep, *STORED_COLUMNS)


def rejected(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = [c for c in (keep if keep is not None else LINEAGE) if c in parsed.columns]
    return parsed.where(F.size("errors") > 0).select(
        *keep, *[F.col(f"raw.{c}").alias(c) for c in STORED_COLUMNS], "errors"
    )


def conform_trip_records(delivered: DataFrame) -> DataFrame:
    """Delivered rows that type cleanly: lineage plus the 19 typed columns."""
    return conformed(parse_delivered(delivered))


def rejected_trip_rows(delivered: DataFrame) -> DataFrame:
    """Delivered rows that do not type: lineage, original texts and failed columns."""
    return rejected(parse_delivered(delivered))


def raw_quality_profile(delivered: DataFrame) -> DataFrame:
    """Per source column: nulls, missing markers, values failing typing, clean values.

    One scan and one global aggregate (partial per task), then the 19
    column summaries are unpivoted into rows.
    """
    rows = with_stored_names(delivered)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in STORED_COLUMNS:
        t = P.trimmed(F.col(c))
        is_null = F.col(c).isNull() | (t == F.lit(""))
        is_marker = ~is_null & P.is_marker(t)
        is_bad = ~is_null & ~is_marker & P.breaks_rule_when_present(c, F.col(c))
        aggs += [
            F.count_if(is_null).alias(f"{c}__null"),
            F.count_if(is_marker).alias(f"{c}__marker"),
            F.count_if(is_bad).alias(f"{c}__bad"),
        ]
    totals = rows.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_values"),
                    F.col(f"{c}__marker").alias("marker_values"),
                    F.col(f"{c}__bad").alias("bad_values"),
                )
                for c in STORED_COLUMNS
            ]
        )
    )
    out = totals.select("rows", per_column.alias("p")).select(
        "p.column_name", "rows", "p.null_values", "p.marker_values", "p.bad_values"
    )
    return out.withColumn(
        "clean_values",
        F.col("rows") - F.col("null_values") - F.col("marker_values") - F.col("bad_values"),
    )


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows per file and failing column; a row counts under each failed column."""
    return (
        rejects.select("source_file", F.explode("errors").alias("column_name"))
        .groupBy("source_file", "column_name")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def delivery_lateness_by_file(delivered: DataFrame) -> DataFrame:
    """Per delivered file: arrival, row counts and how far its trips lie before arrival."""
    parsed = parse_delivered(delivered)
    ok = F.size("errors") == 0
    pickup = F.when(ok, F.col("pickup_datetime"))
    per_file = parsed.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("conformed_rows"),
        F.min(pickup).alias("min_pickup"),
        F.max(pickup).alias("max_pickup"),
    )
    return per_file.select(
        "source_file",
        "landed_at",
        "rows",
        "conformed_rows",
        "min_pickup",
        "max_pickup",
        F.date_diff(utc_date(F.col("landed_at")), F.to_date("min_pickup")).cast("int").alias("max_lag_days"),
    )


def clock_fault_trips(delivered: DataFrame, max_age_days: int = 365) -> DataFrame:
    """Per delivered file: typed pickups dated after its arrival or too long before it.

    A trip cannot be delivered before it happens, and one delivered more
    than ``max_age_days`` after its pickup points at a faulty meter clock
    rather than a late file.  Days are counted between the pickup's
    wall-clock date and the arrival date in UTC.  One group-by over the
    typed rows, partial per task.
    """
    parsed = parse_delivered(delivered)
    timed = (F.size("errors") == 0) & F.col("pickup_datetime").isNotNull()
    lag = F.date_diff(utc_date(F.col("landed_at")), F.to_date("pickup_datetime"))
    per_file = parsed.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if(timed).alias("timed_rows"),
        F.count_if(timed & (lag < 0)).alias("future_pickups"),
        F.count_if(timed & (lag > max_age_days)).alias("stale_pickups"),
    )
    faults = F.col("future_pickups") + F.col("stale_pickups")
    return per_file.select(
        "source_file", "landed_at", "timed_rows", "future_pickups", "stale_pickups",
        F.when(F.col("timed_rows") > 0, faults / F.col("timed_rows")).alias("fault_share"),
    )


def repeated_line_counts(delivered: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows on the exact texts, and repeats.

    Counting distinct rows as a group-by on (file, texts) keeps the work
    spread over all tasks even when one file holds most rows.
    """
    rows = with_stored_names(delivered)
    per_line = rows.groupBy("source_file", *STORED_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed_at")
    )
    per_file = per_line.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_file.select(
        "source_file",
        "landed_at",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )
