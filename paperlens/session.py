"""Session settings the jobs are tuned for, and the shared checkpoint folder.

Adaptive query execution sizes shuffles at run time, converts joins to broadcast joins only when a
side's measured size is below the threshold, and splits skewed join partitions; the jobs rely on
it instead of fixed partition counts. Streaming counts keep one state row per key (millions of
author names), so state lives in RocksDB off the JVM heap.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paperlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the default settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Streaming progress and lineage cuts go under it, never to a machine-local temporary folder.
    It is ``spark.checkpoint.dir`` when set, else the context's checkpoint folder, else Spark's
    default streaming checkpoint location. A local session may have none of them and uses a folder
    inside its warehouse; on a cluster that folder may not be shared, so a setting is required.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_paperlens_checkpoints"
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def cut_lineage(df):
    """Write a reused intermediate once under the checkpoint folder and return the written table.

    A lost executor then never forces the plan behind it to rerun, and readers take only the columns
    they need.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_by(df, column: str, *order: str):
    """Write a reused table once, in one folder per value of ``column``, and return the written table.

    A filter on ``column`` then reads the folders of its values only. Large values are spread over
    several files, each sorted by ``column`` and ``order``.
    """
    path = scratch_folder(df.sparkSession, f"by-{column}")
    df.hint("rebalance", column).sortWithinPartitions(column, *order).write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
