"""Upserting the bank master as feed files land in a folder.

The file source remembers which files it has handed out (in the checkpoint).  The
files of one micro-batch are applied together, which equals applying them one by
one in date order (a line's acceptance never depends on the master), and the result
is published as one committed master version per batch, with the applied file
names and rejected lines beside it.  A batch replayed after a failure finds its
version committed and is skipped, so no bank is added twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlake.operators.upsert import upsert_banks
from remitlake.sources import feed
from remitlake.sources.store import Store

MASTER_TABLE = "stream_bank_master"


def current_master(spark: SparkSession, store: Store, initial: DataFrame) -> DataFrame:
    versions = store.committed(MASTER_TABLE)
    if not versions:
        return initial
    return spark.read.parquet(versions[max(versions)] + "/master")


def start_feed_upsert(spark: SparkSession, landing: str, initial: DataFrame, store: Store,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Watch ``landing`` for ``NEW_BANK_DTLS_*.CSV`` files and apply each batch of
    them to the current master; files are expected to land in date order."""
    files = (spark.readStream.format("text").option("wholetext", True)
             .load(f"{landing.rstrip('/')}/{feed.FEED_FILE_PREFIX}*.CSV")
             .select(F.col("_metadata.file_name").alias("file_name"), "value"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch={batch_id:012d}"
        if unit in store.committed(MASTER_TABLE):
            return
        checked = feed.checked_records(feed.file_lines(batch)).persist()
        master = upsert_banks(current_master(spark, store, initial), feed.accepted_lines(checked))
        path = store.new_attempt(MASTER_TABLE, unit)
        master.write.mode("errorifexists").parquet(f"{path}/master")
        feed.rejected_lines(checked).write.mode("errorifexists").parquet(f"{path}/rejects")
        batch.select("file_name").write.mode("errorifexists").parquet(f"{path}/files")
        store.commit(MASTER_TABLE, unit, path)
        checked.unpersist()

    return (files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
            .trigger(**(trigger or {"availableNow": True})).start())
