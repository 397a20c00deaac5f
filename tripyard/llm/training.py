"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 20


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(STEPS))


def sampled_evenly(labelled: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label value at most, chosen by a hash of ``key``.

    The same rows are chosen on every run.  Rows without a label are left
    out.  Label values are few (classes of a model), so their counts are
    read on the driver.
    """
    within = F.lit(False)
    for row in labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        share = min(STEPS, STEPS * most // row["count"])
        within = within | ((F.col(label) == row[label]) & (_place(key) < share))
    return labelled.where(within)


def sampled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents at most, in their natural shares.

    Both tables are cut by the same hash of ``doc_id`` before they meet, so
    the join moves the sample and not the corpus.  A document with several
    labels counts with the largest.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(STEPS, STEPS * most // max(1, known.count()))
    chosen = known.where(_place("doc_id") < share).groupBy("doc_id").agg(F.max(label).alias(label))
    return documents.where(_place("doc_id") < share).select("doc_id", "text").join(chosen, "doc_id").select("text", label)
