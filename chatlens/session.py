"""Session settings and the shared checkpoint location."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Timestamps are zone-free (TIMESTAMP_NTZ), but
# the session zone is pinned so no conversion ever depends on the host.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chatlens") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def cluster_settings(input_bytes: int, total_cores: int, executor_memory_gb: int = 16) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of Parquet.

    Scan splits of 512 MB keep a task's input a small fraction of executor
    memory; the initial shuffle width gives about 256 MB per reducer for a
    shuffle as large as the input, up to 100,000 reducers (text-free shuffles are far smaller, and
    adaptive execution coalesces them to the advisory size); skewed partitions
    over 1 GB are split.  Broadcasts stay behind the measured-size threshold.
    """
    split = 512 << 20
    # Capped so map-output bookkeeping (maps x reducers) stays manageable.
    reducers = min(100_000, max(total_cores * 2, -(-input_bytes // (256 << 20))))
    per_core_memory = (executor_memory_gb << 30) // max(1, total_cores)
    return {
        **SESSION_DEFAULTS,
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(reducers),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(reducers),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(min(64 << 20, max(10 << 20, per_core_memory // 64))),
        "spark.sql.autoBroadcastJoinThreshold": str(10 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    It is the one named by ``spark.checkpoint.dir`` or already set on the
    context.  Only a session that runs on this machine alone gets a private
    folder when none is set; on a cluster that is an error.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        named = tempfile.mkdtemp(prefix="chatlens-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(named)
    return context.getCheckpointDir() if spark.conf.get("spark.checkpoint.dir", None) is None else named


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for a job's own outputs
    (snapshots, quarantine, streaming state).  Its writers create it."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there, so that
    later steps neither repeat its work nor depend on a lost executor."""
    path = scratch_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for the length of a ``with`` block: its folder is deleted at the end.

    Results that outlive the block must have been written in it.
    """
    path = scratch_root(df.sparkSession, name)
    folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
