"""Session helpers: where to cut lineage, and bounded broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest per-symbol or per-currency table that is broadcast to every task.
# Such tables have one row per currency pair (or currency) and scenario.
BROADCAST_MAX_ROWS = 200_000


def large_cluster_conf(executors: int, cores_per_executor: int) -> dict[str, str]:
    """Suggested session settings for running the jobs on a large cluster.

    AQE re-plans joins from runtime sizes (turning a small side into a
    broadcast, splitting skewed partitions of sort-merge joins) and coalesces
    small shuffle partitions; the initial shuffle partition count starts at a
    few waves of the cluster's cores so that partitions of the largest
    aggregations stay far below executor memory.
    """
    cores = executors * cores_per_executor
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(cores * 3),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint dir for this run's written tables."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``df`` once, cut its lineage, and return it with its row count.

    The rows are persisted by a counting job first; with a checkpoint folder
    they are then written there from the persisted copy (so the plan runs
    once, and the result survives the loss of an executor).  Without a
    checkpoint folder the result is only cached, which Spark recomputes from
    lineage if a block is lost.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.count()
    if not checkpoint_dir(df.sparkSession):
        return cached, n
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written, n


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (see :func:`materialize_counted`)."""
    return materialize_counted(df)[0]


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``df`` should already be materialized, so counting it is cheap.  Beyond
    the bound the join is left to the planner (shuffle join, with AQE free
    to re-plan it at run time).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
