"""Where jobs keep their lineage cuts and outputs.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster). A local session without that setting gets
a fresh temporary folder; a cluster session without it is an error, because a
machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tributary-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again, so lost executors don't replay it.

    Unlike a checkpoint it computes ``df`` once, and the optimizer knows its size.
    """
    path = run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Session settings for large runs: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes, and splits skewed
# join partitions; 128 MB input splits keep scan tasks in memory.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_scale_conf(spark: SparkSession) -> None:
    """Set ``SCALE_CONF`` on a session (runtime SQL settings only).

    Aggregates start with at least two shuffle partitions a core, which adaptive
    execution merges where they are small; it never splits those of an aggregate.
    """
    for key, value in SCALE_CONF.items():
        spark.conf.set(key, value)
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(least))
