"""Spark session construction and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every millrace session wants: adaptive execution re-plans shuffles at
# runtime (coalescing small partitions, splitting skewed join partitions), a
# fixed UTC zone keeps timestamp_ntz arithmetic and date() independent of hosts,
# and Spark deletes a checkpoint once nothing refers to it any more.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "millrace", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the millrace defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Jobs that cut lineage or keep state (streams, stored tables) write below
    this folder, which on a cluster must be shared storage every executor can
    reach. It is ``spark.checkpoint.dir`` from the session; when that is unset,
    the context's checkpoint folder. A local session may have neither and then
    uses a ``_checkpoints`` folder inside the SQL warehouse; on a cluster that
    folder could be local to one machine, so a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative algorithms so that a lost executor recomputes from the
    last checkpoint rather than from the first iteration. Writing a checkpoint
    evaluates the plan a second time unless it is cached, so the frame is held
    in executor memory (spilling to disk) only until the checkpoint is written.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Compute ``df`` at most once while the block runs, however many outputs read it.

    Its rows wait on the disks of the executors, not in their memory; rows on a
    lost executor are computed again.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield held
    finally:
        held.unpersist()
