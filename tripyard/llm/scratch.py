"""Intermediate tables, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripyard.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    What follows starts from the written files, so a lost executor costs
    a re-read and not a new run of everything before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
