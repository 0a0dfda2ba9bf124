"""Session helpers: shared storage for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs and lineage cuts go there so that every executor can reach
    them.  Where nothing is configured, a new folder in the warehouse, which
    executors share too, becomes the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/papergraph-{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in reliable storage and drop its lineage.

    Used between the steps of iterative jobs so the plan does not grow and a
    lost executor only costs the current step.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table of its own in shared storage and read it back.

    For loops that join their state with itself.  Spark plans later steps
    with the table's real size.  A checkpoint keeps the size guessed before
    it instead; such a guess is squared every round, until working out the
    number takes longer than the job.
    """
    folder = fresh_dir(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Starting settings for a large cluster (about 100 TB of corpus).  Adaptive
# execution sizes the shuffles at run time: it coalesces small partitions to
# the advisory size, splits skewed join partitions (a venue holding a tenth
# of all papers, much-cited papers, prolific authors), and turns a join into
# a broadcast only when the measured side is under the threshold.  Streaming
# state (seen revision ids, per-day counts) lives in RocksDB, off the heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``CLUSTER_CONF`` (or ``conf``) to a session builder."""
    for key, value in (conf or CLUSTER_CONF).items():
        builder = builder.config(key, value)
    return builder
