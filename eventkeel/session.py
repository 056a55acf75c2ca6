"""Session settings eventkeel relies on."""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every eventkeel job expects: UTC instants, adaptive execution, and
# the state of streams on executors' disks, as it can outgrow their memory.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings eventkeel needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's active checkpoint folder, if one is set."""
    current = spark.sparkContext._jsc.getCheckpointDir()
    return current.get() if current.isPresent() else None


def ensure_checkpoint_dir(spark: SparkSession, fallback_parent: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only if none is active.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that one is
    always used.  Only a local session without one gets a fresh folder under
    ``fallback_parent`` or the system temporary folder; elsewhere executors
    would each write to their own disk, so that is an error.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return checkpoint_dir(spark) or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    parent = fallback_parent or tempfile.gettempdir()
    os.makedirs(parent, exist_ok=True)
    folder = tempfile.mkdtemp(prefix="eventkeel-ckpt-", dir=parent)
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_dir(spark) or folder


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables and stream checkpoints.

    It lies inside the session's checkpoint folder, which on a cluster is
    shared by all executors.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df, name: str):
    """Write ``df`` once to the shared workspace and return the written table."""
    path = workspace(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
