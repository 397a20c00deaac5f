"""Adding up one large vector per task without gathering them all in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripyard.llm.scratch import saved

FAN_IN = 32


def vector_batch(vector: np.ndarray) -> pa.RecordBatch:
    """``vector`` as the one row that a task hands to ``tree_sum``."""
    return pa.record_batch({"vector": pa.array([vector.tobytes()], pa.binary())})


def _added(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for raw in batch["vector"]:
                vector = np.frombuffer(raw.as_buffer(), kind)
                total = vector.copy() if total is None else np.add(total, vector, out=total)
        if total is not None:
            yield vector_batch(total)

    return run


def tree_sum(vectors: DataFrame, kind: str) -> np.ndarray | None:
    """The sum of all rows of ``vectors`` (column ``vector``: equally long arrays of numpy type ``kind``).

    Each level adds up to about ``FAN_IN`` vectors a task, one at a time, so
    no task or driver holds more than the vector itself and its next
    summand.  None if there are no rows.
    """
    vectors = saved(vectors, "vectors")
    n = vectors.count()
    while n > 1:
        n = -(-n // FAN_IN)
        vectors = saved(vectors.repartition(n).mapInArrow(_added(kind), "vector binary"), "vectors")
        n = vectors.count() if n > 1 else 1
    row = vectors.first()
    return np.frombuffer(row.vector, kind) if row else None
