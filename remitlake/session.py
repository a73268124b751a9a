"""Session construction and the shared working folder.

Jobs that write (the daily close, streams, versioned bank masters) keep their state
under the folder the cluster names in ``spark.checkpoint.dir``; it must be a shared
file system (HDFS, object store, NFS) so that any executor can be lost without
losing committed output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from remitlake.sources import files

# Settings every remitlake job relies on.  Session time zone is pinned to UTC so
# that timestamp_ntz columns never shift; AQE coalesces small shuffles and splits
# skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "remitlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for working data, from ``spark.checkpoint.dir``.

    Where that is unset, a folder below ``spark.sql.warehouse.dir`` serves, which all
    executors share too; never a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_working"
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and kept in the shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def saved(df: DataFrame) -> DataFrame:
    """The rows of df, written once as Parquet to a new folder in the shared one.

    Smaller on disk than a checkpoint; it stays until its owner clears the shared folder.
    Nothing reads the shuffle files of the write again, so Spark removes them at its end.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/saved/{uuid.uuid4().hex}"
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.saved_path = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the folder that :func:`saved` made for this table, once nothing reads it."""
    files.remove(table.sparkSession, table.saved_path)
