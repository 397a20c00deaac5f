"""Approximate answers with stated error bounds, in bounded memory.

* distinct pickup positions: HyperLogLog++ (``approx_count_distinct``),
  relative standard deviation 1%, so 5% is five standard deviations;
* quantiles: Spark's mergeable percentile sketch with accuracy 10,000,
  a rank error of at most 0.01% of the values;
* heavy pickup positions: a Misra-Gries summary of ``counters`` entries
  built per Arrow batch inside each task and merged across tasks.  Every
  reduction removes at least ``counters + 1`` times what it subtracts,
  so all subtractions together stay below N / (counters + 1); adding that
  slack to a surviving count gives an estimate between the exact count
  and the exact count plus N / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.labels import BAND_LABELS, distance_band
from tripyard.operators.locations import PICKUP, positioned
from tripyard.operators.trends import duration_seconds

ACCURACY = 10000


def approx_distinct_pickup_points(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact positioned trip count and estimated distinct pickup positions."""
    p = positioned(trips, PICKUP)
    return p.agg(
        F.count(F.lit(1)).alias("positioned_trips"),
        F.approx_count_distinct(F.struct(*PICKUP), rsd).cast("double").alias("pickup_points_estimate"),
    )


def approx_fare_quantiles_by_band(trips: DataFrame) -> DataFrame:
    """Per distance band: trips with a total, and estimated median and 90th percentile total."""
    band = distance_band(F.col("trip_distance"))
    aggs = []
    for i, label in enumerate(BAND_LABELS):
        value = F.when((band == F.lit(label)), F.col("total_amount"))
        aggs += [
            F.count(value).alias(f"c{i}"),
            F.percentile_approx(value, [0.5, 0.9], ACCURACY).alias(f"q{i}"),
        ]
    wide = trips.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ord"),
                    F.lit(label).alias("distance_category"),
                    F.col(f"c{i}").alias("trip_count"),
                    F.col(f"q{i}")[0].alias("median_total_amount"),
                    F.col(f"q{i}")[1].alias("p90_total_amount"),
                )
                for i, label in enumerate(BAND_LABELS)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*").orderBy("ord").drop("ord")


def approx_duration_quantiles_by_hour(trips: DataFrame) -> DataFrame:
    """Per pickup hour: timed trips and estimated median and 95th percentile duration."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], ACCURACY)
    return (
        duration_seconds(trips)
        .groupBy("pick_hour")
        .agg(F.count(F.lit(1)).alias("timed_trips"), q.alias("q"))
        .select(
            "pick_hour",
            "timed_trips",
            F.col("q")[0].alias("median_duration_seconds"),
            F.col("q")[1].alias("p95_duration_seconds"),
        )
        .orderBy("pick_hour")
    )


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("seen", T.LongType()),
        T.StructField("slack", T.LongType()),
        T.StructField("totals", T.BooleanType()),
    ]
)


def _reduce(counts: pd.Series, counters: int) -> tuple[pd.Series, int]:
    """Misra-Gries step: subtract the (counters+1)-th largest count, keep positives."""
    if len(counts) <= counters:
        return counts, 0
    cut = int(counts.nlargest(counters + 1).iloc[-1])
    kept = counts[counts > cut] - cut
    return kept, cut


def _summarize(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        slack = 0
        for pdf in batches:
            seen += len(pdf)
            batch = pdf.groupby(PICKUP, sort=False).size()
            counts = batch if counts.empty else counts.add(batch, fill_value=0).astype("int64")
            counts, cut = _reduce(counts, counters)
            slack += cut
        types = {PICKUP[0]: "float64", PICKUP[1]: "float64", "n": "int64", "seen": "int64", "slack": "int64"}
        out = counts.rename("n").reset_index() if len(counts) else pd.DataFrame({c: [] for c in types})
        out = out.assign(seen=0, slack=0).astype(types).assign(totals=False)
        totals = pd.DataFrame({PICKUP[0]: [0.0], PICKUP[1]: [0.0], "n": [0], "seen": [seen], "slack": [slack]})
        yield pd.concat([out, totals.astype(types).assign(totals=True)], ignore_index=True)

    return run


def approx_top_pickup_points(trips: DataFrame, share: float = 0.01, counters: int = 399) -> DataFrame:
    """Pickup positions holding more than ``share`` of positioned trips, with upper-bound counts.

    Every position above the share is reported; a reported position holds
    at least ``share - 1/(counters+1)`` of the trips; each estimate is at
    least the exact count and at most the exact count plus
    N / (counters + 1).  Memory per task is bounded by ``counters`` plus
    one Arrow batch.
    """
    points = positioned(trips, PICKUP).select(*PICKUP)
    summaries = points.mapInPandas(_summarize(counters), SUMMARY_SCHEMA)
    meta = summaries.where(F.col("totals")).agg(F.sum("seen"), F.sum("slack")).first()
    total, slack = int(meta[0] or 0), int(meta[1] or 0)
    merged = (
        summaries.where(~F.col("totals"))
        .groupBy(*PICKUP)
        .agg(F.sum("n").alias("n"))
    )
    cut_row = merged.orderBy(F.col("n").desc()).limit(counters + 1).agg(F.count(F.lit(1)), F.min("n")).first()
    cut = int(cut_row[1]) if cut_row[0] == counters + 1 else 0
    estimate = (F.col("n") - F.lit(cut) + F.lit(slack + cut)).cast("long")
    return (
        merged.where(F.col("n") > F.lit(cut))
        .select(*PICKUP, estimate.alias("trips_estimate"))
        .where(F.col("trips_estimate") > F.lit(total * share))
        .orderBy(F.col("trips_estimate").desc(), *PICKUP)
    )
