"""Streams over arriving payments.

Copies of a payment may arrive any time after the first delivery, so dedup keeps
every seen ``tran_id`` in the state store (RocksDB-backed, spread over the
shuffle partitions by id) rather than forgetting ids after a watermark.  Sinks:

* dedup and split append to Parquet file sinks, which commit files exactly once
  through their metadata log; a late row lands in its own day's partition, which
  amends that day's status table;
* totals run as a stateful aggregation in update mode; each micro-batch's changed
  groups are published as one committed unit of a store table, and the current
  totals are the newest row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlake.operators.routing import is_routed_status
from remitlake.operators.totals import success_total
from remitlake.schemas import PAYMENT_COLUMNS
from remitlake.sources.store import Store


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each ``tran_id`` once, however late its copy arrives."""
    return stream.dropDuplicates(["tran_id"])


TASKS_PER_FOLDER = 4


def gathered(rows: DataFrame, *folders: str) -> DataFrame:
    """Bring the rows of each output folder to a few tasks.

    Deduplication spreads rows by id, so every task would write a file to every folder in
    each batch: their number would grow with the number of tasks."""
    return rows.repartition(*folders, F.pmod("tran_id", F.lit(TASKS_PER_FOLDER)))


def start_dedup(stream: DataFrame, sink: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Append each payment once to a Parquet sink partitioned by day."""
    out = deduplicated(stream.select(*PAYMENT_COLUMNS)).withColumn(
        "tran_day", F.to_date("tran_date"))
    return (gathered(out, "tran_day").writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).partitionBy("tran_day")
            .trigger(**(trigger or {"availableNow": True})).start(sink))


def routed(stream: DataFrame) -> DataFrame:
    """Payments with status exactly S, F or P, each once, with their ``tran_day``; a
    payment without a date belongs to no day and is not routed."""
    dated = stream.select(*PAYMENT_COLUMNS).where(is_routed_status()
                                                  & F.col("tran_date").isNotNull())
    return deduplicated(dated) \
        .withColumn("tran_day", F.to_date("tran_date"))


def start_split(stream: DataFrame, sink: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Route payments into per-status, per-day partitions as they arrive."""
    return (gathered(routed(stream), "tran_status", "tran_day").writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).partitionBy("tran_status", "tran_day")
            .trigger(**(trigger or {"availableNow": True})).start(sink))


def read_routed(spark: SparkSession, sink: str) -> DataFrame:
    """The routed rows committed so far, eleven columns and ``tran_day``."""
    return spark.read.parquet(sink).select(*PAYMENT_COLUMNS, "tran_day")


TOTALS_TABLE = "stream_daily_bank_totals"


def running_totals(stream: DataFrame) -> DataFrame:
    """Per day and bank, amount + charges over successful payments so far."""
    successes = deduplicated(stream.select(*PAYMENT_COLUMNS).where(F.col("tran_status") == "S"))
    return (successes.groupBy(F.to_date("tran_date").alias("tran_day"),
                              F.col("tran_to_bank").alias("bank_name"))
            .agg(success_total().alias("total_tran_amount")))


def start_totals(stream: DataFrame, store: Store, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep per-day, per-bank totals current; each batch's changed groups become one
    committed unit (a replayed batch is published once)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch={batch_id:012d}"
        if unit in store.committed(TOTALS_TABLE):
            return
        path = store.new_attempt(TOTALS_TABLE, unit)
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("errorifexists").parquet(path)
        store.commit(TOTALS_TABLE, unit, path)

    return (running_totals(stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(publish)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_totals(spark: SparkSession, store: Store) -> DataFrame:
    """The newest published total of every (day, bank)."""
    rows = store.read(TOTALS_TABLE, "tran_day date, bank_name string, "
                                    "total_tran_amount decimal(31,2), batch_id long")
    return (rows.groupBy("tran_day", "bank_name")
            .agg(F.max_by("total_tran_amount", "batch_id").alias("total_tran_amount")))
