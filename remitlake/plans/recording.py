"""Jobs recording requests and checking the stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators import dedup, errors, recording, validation
from remitlake.operators.errors import logged
from remitlake.operators.numbering import dense_number
from remitlake.schemas import (
    ERROR_CODE_LOAD, ERROR_CODE_PROCESS, MODULE_NOTIFICATIONS, MODULE_PAYMENTS, NOTIFICATION_COLUMNS,
    PAYMENT_COLUMNS)
from remitlake.session import discard, saved, shared_dir
from remitlake.sources.payments_table import append_payments, read_payments
from remitlake.sources.store import Store
from remitlake.sources.tables import read_table

PAYMENTS_TABLE, NOTIFICATIONS_TABLE, PAYER_NOTICES_TABLE = "payments", "notifications", "payer_notifications"


def _checked_payments(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    return recording.checked_payment_requests(read_table(spark, folder, "payment_requests"),
                                              read_table(spark, folder, "tran_types"),
                                              strict=strict)


def new_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/remitlake-recording-{uuid.uuid4().hex[:12]}"


def _given_ids(store: Store, table: str, request_set: str) -> DataFrame | None:
    """The ids that earlier recordings of a request set gave, also to requests since taken out."""
    path = store.committed_path(table, request_set)
    return store.spark.read.parquet(f"{path}/ids") if path else None


def record_payments(spark: SparkSession, folder: str, strict: bool = False, root: str | None = None,
                    request_set: str = "all") -> DataFrame:
    """Record the request table as stored payments and return the rows stored.

    Accepted requests are stored by day and bank group, with ids above the largest one in
    the source payments and in all request sets under ``root`` (by default a new folder
    in the shared one); rejects are stored beside them with their reason. Both are published
    by one commit, so a run stopped between the writes leaves nothing. Recording the same
    ``request_set`` again replaces it: requests recorded before keep their ids, and no id is
    used again. A failure is logged as SP_CUST_PAYMENT_DTLS under ``root`` and raised.
    """
    store = Store(spark, root or new_root(spark))
    with logged(spark, f"{store.root}/error_log", MODULE_PAYMENTS, ERROR_CODE_LOAD):
        attempt = store.new_attempt(PAYMENTS_TABLE, f"requests={request_set}")
        taken = read_table(spark, folder, "payments").select("tran_id")
        for path in store.committed(PAYMENTS_TABLE).values():
            taken = taken.union(spark.read.parquet(f"{path}/ids").select("tran_id"))
        # checked once, then numbered from what was written
        checked = saved(_checked_payments(spark, folder, strict))
        conformed = recording.conformed_payments(checked)
        given = _given_ids(store, PAYMENTS_TABLE, request_set)
        recording.keep_ids(conformed, given, "tran_id", recording.next_tran_id(taken)).write.parquet(f"{attempt}/ids")
        append_payments(conformed.join(spark.read.parquet(f"{attempt}/ids"), "request_id"), f"{attempt}/accepted")
        recording.payment_rejects(checked).write.parquet(f"{attempt}/rejects")
        discard(checked)
        store.commit(PAYMENTS_TABLE, request_set, attempt)
    return read_payments(spark, f"{attempt}/accepted").select(*PAYMENT_COLUMNS)


def record_payments_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`record_payments`, also rejecting unknown type names."""
    return record_payments(spark, folder, strict=True)


def record_payment_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return recording.payment_rejects(_checked_payments(spark, folder, strict=False))


def unknown_type_requests(spark: SparkSession, folder: str) -> DataFrame:
    return recording.unknown_type_requests(read_table(spark, folder, "payment_requests"),
                                           read_table(spark, folder, "tran_types"))


def _checked_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return recording.checked_notification_requests(
        read_table(spark, folder, "notification_requests"), read_table(spark, folder, "accounts"))


def _store_notifications(rows: DataFrame, columns: list[str], path: str) -> DataFrame:
    """Store notifications by day and return them as stored."""
    (rows.select(*columns).withColumn("not_day", F.to_date("not_date")).repartitionByRange("not_day", "not_id")
     .write.partitionBy("not_day").parquet(path))
    return rows.sparkSession.read.schema(rows.select(*columns).schema).parquet(path).select(*columns)


def _next_not_id(store: Store) -> Column:
    """One past the largest notification id given under the store's folder."""
    paths = [f"{path}/ids" for path in store.committed(NOTIFICATIONS_TABLE).values()]
    if not paths:
        return F.lit(1)
    return F.coalesce(store.spark.read.parquet(*paths).select(F.max("not_id")).scalar(), F.lit(0)) + F.lit(1)


def record_notifications(spark: SparkSession, folder: str, root: str | None = None,
                         request_set: str = "all") -> DataFrame:
    """Record the notification requests, contacts filled from the accounts, by day.

    Stored, quarantined, published and replaced as :func:`record_payments` does; new ids
    follow the largest one given under ``root``. A failure is logged as SP_NOTIFICATIONS.
    """
    store = Store(spark, root or new_root(spark))
    with logged(spark, f"{store.root}/error_log", MODULE_NOTIFICATIONS, ERROR_CODE_PROCESS):
        attempt = store.new_attempt(NOTIFICATIONS_TABLE, f"requests={request_set}")
        checked = saved(_checked_notifications(spark, folder))
        conformed = recording.conformed_notifications(checked)
        given = _given_ids(store, NOTIFICATIONS_TABLE, request_set)
        recording.keep_ids(conformed, given, "not_id", _next_not_id(store)).write.parquet(f"{attempt}/ids")
        stored = _store_notifications(conformed.join(spark.read.parquet(f"{attempt}/ids"), "request_id"),
                                      NOTIFICATION_COLUMNS, f"{attempt}/accepted")
        recording.notification_rejects(checked).write.parquet(f"{attempt}/rejects")
        discard(checked)
        store.commit(NOTIFICATIONS_TABLE, request_set, attempt)
    return stored


def notify_payers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Record a notification of every payment's outcome for the customer who paid.

    Notifications are stored by day under ``root``, payments without a known payer beside them
    with the reason, and both are published by one commit. Running it again replaces both,
    with the same ids for the same payments. A failure is logged as SP_NOTIFICATIONS.
    """
    store = Store(spark, root or new_root(spark))
    with logged(spark, f"{store.root}/error_log", MODULE_NOTIFICATIONS, ERROR_CODE_PROCESS):
        attempt = store.new_attempt(PAYER_NOTICES_TABLE, "payments=all")
        notices = saved(recording.payer_notifications(read_table(spark, folder, "payments"), read_table(spark, folder, "accounts")))
        accepted = dense_number(notices.where("reject_reason is null"), "tran_id", "not_id")
        columns = ["not_id", "not_date", "tran_id", *NOTIFICATION_COLUMNS[2:]]
        stored = _store_notifications(accepted, columns, f"{attempt}/accepted")
        notices.where("reject_reason is not null").write.parquet(f"{attempt}/rejects")
        discard(notices)
        store.commit(PAYER_NOTICES_TABLE, "all", attempt)
    return stored


def record_notification_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return recording.notification_rejects(_checked_notifications(spark, folder))


def notification_contact_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Counted before numbering, as ids play no part."""
    return recording.notification_contact_gaps(
        recording.conformed_notifications(_checked_notifications(spark, folder)))


def account_no_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.repeated_keys(read_table(spark, folder, "accounts"), "account_no")


def payment_type_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return validation.payment_type_orphans(read_table(spark, folder, "payments"),
                                           read_table(spark, folder, "tran_types"))


def tran_type_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return validation.name_duplicates(read_table(spark, folder, "tran_types"))


def payment_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return validation.length_violations(read_table(spark, folder, "payments"))


GENERATED_ROWS = 1_000_000
GENERATED_AS_OF = "2025-08-01 06:00:00"


def generate_requests(spark: SparkSession, folder: str, n: int = GENERATED_ROWS, seed: int = 42,
                      as_of: str = GENERATED_AS_OF) -> DataFrame:
    """``n`` repeatable random payment requests drawn from the bank and type masters."""
    import datetime as dt
    from remitlake.operators.synthetic import generate_requests as draw
    return draw(spark, read_table(spark, folder, "banks"), read_table(spark, folder, "tran_types"),
                n=n, seed=seed, as_of=dt.datetime.fromisoformat(as_of))


def error_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One error log entry per request that cannot be recorded, appended to the error log
    table under ``root`` (by default a new folder in the shared one)."""
    path = f"{root or new_root(spark)}/request_errors"
    payments = errors.request_errors(record_payment_rejects(spark, folder), MODULE_PAYMENTS, ERROR_CODE_LOAD)
    notices = errors.request_errors(record_notification_rejects(spark, folder), MODULE_NOTIFICATIONS, ERROR_CODE_PROCESS)
    entries = payments.unionByName(notices)
    entries.write.mode("append").parquet(path)
    return spark.read.schema(entries.schema).parquet(path)


def constraint_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How many stored rows break each declared key, not-null and foreign-key rule.

    The violating rows are stored under ``root``, one table per rule."""
    tables = {name: read_table(spark, folder, name)
              for name in ("accounts", "notification_requests", "payments", "tran_types")}
    return validation.audit(tables, f"{root or new_root(spark)}/violations")
