"""Session settings and the shared scratch folder used by load jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on.

    Trip times are wall-clock values, but file arrival times are instants;
    pinning the session zone to UTC makes dates of arrival times and the
    display of instants independent of where the job runs.  Adaptive
    execution re-plans joins from runtime sizes, splits skewed join
    partitions and coalesces small shuffle partitions.

    Constraint propagation is switched off: the row fingerprints alias
    dozens of derived columns, and joining such a frame with an aggregate
    of itself makes the optimizer's constraint sets grow combinatorially
    (planning alone then exhausts the driver's memory).  Join keys are
    still filtered for nulls by the joins themselves.

    Typing a row makes a generated method longer than the 8,000 bytes that
    the JVM compiles; it would be interpreted for every row.  Past that
    length Spark generates the expressions as many short methods instead.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder under the system
    temporary directory is created and registered; on a cluster the
    setting is required, since executors must all reach the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripyard-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tripyard/{name}-{uuid.uuid4().hex}"
