"""Recording payment and notification requests as they arrive.

A repeated request may arrive long after its first copy, so ``request_id`` is
deduplicated in the state store before recording.  Each micro-batch is then
recorded like a batch run (validation, type or contact lookup, conformance) in
``foreachBatch``: accepted rows (keyed by request id) and rejects of batch ``b`` are
written to a fresh attempt and committed as unit ``b`` of the store, and a batch
replayed after a failure finds its unit committed and is skipped.

Ids are dense in request order over everything recorded, and are given when the
recorded rows are read (bucketed numbering, no single task).  Requests normally
arrive in request order, and then an id, once given, never changes; a request
arriving behind a larger one shifts the ids after it, so the final table always
equals one batch run over all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from remitlake.operators import recording
from remitlake.schemas import PAYMENTS
from remitlake.sources.store import Store

PAYMENTS_TABLE = "recorded_payments"
NOTIFICATIONS_TABLE = "recorded_notifications"


def _record(store: Store, table: str, check, accept, reject):
    def handle(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch={batch_id:012d}"
        if unit in store.committed(table):
            return
        checked = check(batch).persist()
        path = store.new_attempt(table, unit)
        accept(checked).write.mode("errorifexists").parquet(f"{path}/accepted")
        reject(checked).write.mode("errorifexists").parquet(f"{path}/rejects")
        store.commit(table, unit, path)
        checked.unpersist()
    return handle


def start_record_payments(requests: DataFrame, tran_types: DataFrame, store: Store,
                          checkpoint: str, strict: bool = False,
                          trigger: dict | None = None) -> StreamingQuery:
    """Record payment requests continuously."""

    def check(batch: DataFrame) -> DataFrame:
        return recording.checked_payment_requests(batch, tran_types, strict=strict)

    return (requests.dropDuplicates(["request_id"]).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_record(store, PAYMENTS_TABLE, check, recording.conformed_payments, recording.payment_rejects))
            .trigger(**(trigger or {"availableNow": True})).start())


def start_record_notifications(requests: DataFrame, accounts: DataFrame, store: Store,
                               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Record notification requests continuously, contacts filled from accounts."""

    def check(batch: DataFrame) -> DataFrame:
        return recording.checked_notification_requests(batch, accounts)

    return (requests.dropDuplicates(["request_id"]).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_record(store, NOTIFICATIONS_TABLE, check, recording.conformed_notifications,
                                  recording.notification_rejects))
            .trigger(**(trigger or {"availableNow": True})).start())


def _read(spark: SparkSession, store: Store, table: str, part: str) -> DataFrame | None:
    paths = sorted(store.committed(table).values())
    if not paths:
        return None
    return spark.read.parquet(*[f"{p}/{part}" for p in paths])


def recorded_payments(spark: SparkSession, store: Store, first_id: int | Column) -> DataFrame:
    """Everything recorded so far as payments, ids from ``first_id`` (one past the
    largest stored payment id) in request order."""
    df = _read(spark, store, PAYMENTS_TABLE, "accepted")
    if df is None:
        return spark.createDataFrame([], PAYMENTS)
    return recording.number_payments(df, first_id)


def payment_rejects(spark: SparkSession, store: Store) -> DataFrame | None:
    """Every payment request the stream has quarantined, with its reason."""
    return _read(spark, store, PAYMENTS_TABLE, "rejects")


def recorded_notifications(spark: SparkSession, store: Store, first_id: int = 1) -> DataFrame:
    """Everything recorded so far as notifications, ids from ``first_id``."""
    df = _read(spark, store, NOTIFICATIONS_TABLE, "accepted")
    if df is None:
        return spark.createDataFrame([], "not_id long, not_date timestamp_ntz, account_no long, "
                                         "amount decimal(20,2), tran_status string, to_bank string, "
                                         "cust_phno long, cust_email string, reason string")
    return recording.number_notifications(df, first_id)


def notification_rejects(spark: SparkSession, store: Store) -> DataFrame | None:
    """Every notification request the stream has quarantined, with its reason."""
    return _read(spark, store, NOTIFICATIONS_TABLE, "rejects")

