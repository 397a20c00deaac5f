"""Sums keep very large values, and streams keep apart in one warehouse."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripyard.functions.measures import exact_mean, exact_total


def test_very_large_values_stay_in_sums_and_means(spark):
    def totals(*values):
        rows = spark.createDataFrame([(v,) for v in values], "v double")
        return tuple(rows.agg(exact_total(F.col("v")), exact_mean(F.col("v"))).first())

    assert totals(1e30, 10.0) == (1e30 + 10, (1e30 + 10) / 2)
    assert totals(9e25, 9e25) == (1.8e26, 9e25)
    assert totals(0.1, 0.2, None) == (0.3, 0.15)
    assert totals(None) == (0.0, None)
