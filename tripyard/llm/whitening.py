"""Whitening of embeddings: leading principal components, scaled to unit variance.

Vectors are first put on a grid of whole numbers, so that sums over any
number of rows are exact and the same in every run.  Sums and covariance are
added up in a tree; only matrices as wide as a vector reach the driver, where
``spectral`` finds the components, which then travel to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.scratch import saved
from tripyard.llm.spectral import leading_eigenvectors
from tripyard.llm.tree_sum import tree_sum, vector_batch

STEPS = 1024
OFFSET = 100_000
#: Entries from this size on do not fit the grid.
TOO_LARGE = 2.0**40
ROWS_AT_ONCE = 4096


def _on_grid(batch: pa.RecordBatch, width: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows of ``batch`` that take part, and their vectors as whole numbers."""
    lengths = batch["vector"].value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    batch = batch.filter(pa.array(lengths == width))
    entries = batch["vector"].flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    scaled = entries.reshape(-1, width) * STEPS
    fit = (np.abs(scaled) < TOO_LARGE).all(axis=1)
    return batch.filter(pa.array(fit)), np.floor(scaled[fit]).astype(np.int64) + OFFSET


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield _on_grid(batch.slice(lo, ROWS_AT_ONCE), width)


def _summed(width: int, of_rows: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _parts(batches, width):
            own = of_rows(x)
            total = own if total is None else total + own
        if total is not None:
            yield vector_batch(total)

    return run


def _squares(apart: np.ndarray) -> pa.Array:
    """Exact sums of squares of each row, null where one does not fit 64 bits."""
    fit = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62.9
    return pa.array(np.where(fit[:, None], apart, 0).__pow__(2).sum(axis=1), mask=~fit)


def _whitened(width: int, n: int, totals: np.ndarray, directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _parts(batches, width):
            apart = n * x - totals
            scores = pa.array(list(apart / n @ directions), pa.list_(pa.float64()))
            yield pa.record_batch({"vec_id": part["vec_id"], "deviation": _squares(apart), "scores": scores})

    return run


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Whitened scores of ``embeddings`` (``vec_id`` long, ``vector`` array; other columns are ignored).

    Entries become ``floor(1024 * c) + 100000``.  One row per vector and
    component, the largest variance first, with at most ``components`` of
    them: ``vec_id``, ``component`` from 1, ``n`` vectors in all,
    ``deviation`` (squared distance from the mean, times ``n`` squared, null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of all whitened
    scores is from the identity at most).

    Left out are vectors that are null or empty, that hold a null, an entry
    that is not finite or one of 2**30 or more, or whose length is not the
    most frequent one (of equally frequent ones the longest).  Repeated rows
    count and are returned each.  Along a component without variance, as
    where all vectors are equal, ``whitened`` is null.  Sums are exact as long
    as ``n`` times the largest entry on the grid stays below 2**63.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "vector")
    sizes = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    width = usual.width if usual else 1
    counted = _summed(width, lambda x: np.append(len(x), x.sum(axis=0)))
    sums = tree_sum(rows.mapInArrow(counted, "vector binary"), "int64")
    n, totals = (int(sums[0]), sums[1:]) if sums is not None else (0, np.zeros(width, np.int64))

    def products(x: np.ndarray) -> np.ndarray:
        apart = (n * x - totals) / n
        return apart.T @ apart

    values, vectors, spread = np.zeros(0), np.zeros((width, 0)), 0.0
    if n:
        covariance = tree_sum(rows.mapInArrow(_summed(width, products), "vector binary"), "float64").reshape(width, width) / n
        values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, components)
        spread = float(np.trace(covariance))
    varied = values > width * np.finfo(float).eps * spread
    directions = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1.0)), np.nan)
    schema = "vec_id long, deviation long, scores array<double>"
    scored = saved(rows.mapInArrow(_whitened(width, n, totals, directions), schema), "whitened")

    score = lambda i: F.get("scores", F.lit(i))
    live = np.flatnonzero(varied).tolist()
    errors = [F.abs(F.covar_pop(score(i), score(j)) - float(i == j)) for i in live for j in live if i <= j]
    error = scored.agg(F.array_max(F.array(*errors))).first()[0] if errors else None
    shares = [float(v) / spread if spread else None for v in values]
    parts = [
        F.struct(F.lit(i + 1).alias("component"), F.nanvl(score(i), F.lit(None)).alias("whitened"), F.lit(share).cast("double").alias("explained"))
        for i, share in enumerate(shares)
    ]
    empty = F.array().cast("array<struct<component:int,whitened:double,explained:double>>")
    return scored.select("vec_id", "deviation", F.inline(F.array(*parts) if parts else empty)).select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
