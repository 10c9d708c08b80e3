"""Where jobs keep their intermediate and published tables.

Jobs that stage tables, keep streaming checkpoints or cut lineage write under
the shared folder the cluster names in ``spark.checkpoint.dir``. On a cluster
that folder must be on shared storage; it is read from the session, never
invented, except in local mode when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode with no setting, a fresh folder is created and registered as
    the checkpoint folder; on a cluster an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ratings-lakehouse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder as the RDD checkpoint folder if nothing is set."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "ratings-lakehouse", job, uuid.uuid4().hex)


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]):
    """Run a block with some settings of the session changed, then restore them."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    Used where a job knows its own right partition count better than the
    session default: iterative solvers over small tables, and stateful
    streaming queries, which fix their state partition count when they
    first start and then run on a copy of the session.
    """
    with session_settings(spark, {} if n is None else {"spark.sql.shuffle.partitions": str(n)}):
        yield


def cluster_parallelism(spark: SparkSession) -> int:
    """The number of task slots the cluster offers (at least 1)."""
    return max(1, spark.sparkContext.defaultParallelism)


#: Rows that one task groups in memory.
SHARE_ROWS = 500_000


def row_shares(spark: SparkSession, rows: int) -> int:
    """Into how many shares to deal ``rows`` rows, so that a task's share stays the same size however many there are."""
    return max(cluster_parallelism(spark), -(-rows // SHARE_ROWS))
