"""Day selection, status routing and the list partitioning of payments by bank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions.dates import DateLike, on_day, previous_day
from remitlake.operators.dedup import distinct_copies
from remitlake.schemas import BANK_GROUPS, DEFAULT_BANK_GROUP, PAYMENT_COLUMNS, ROUTED_STATUSES


def bank_group(bank: Column | str = "tran_to_bank") -> Column:
    """The storage group of a receiving bank; exact names only, null to the default."""
    column = F.col(bank) if isinstance(bank, str) else bank
    expr = None
    for group, names in BANK_GROUPS.items():
        expr = (F.when(column.isin(names), F.lit(group)) if expr is None
                else expr.when(column.isin(names), F.lit(group)))
    return expr.otherwise(F.lit(DEFAULT_BANK_GROUP))


def tran_day(ts: str = "tran_date") -> Column:
    return F.to_date(F.col(ts))


def assign_bank_groups(payments: DataFrame) -> DataFrame:
    """Each payment once, with its receiving bank and storage group."""
    return (distinct_copies(payments, ["tran_id", "tran_to_bank"])
            .withColumn("bank_group", bank_group("tran_to_bank")))


def is_routed_status(status: str = "tran_status") -> Column:
    """Exactly S, F or P; any other spelling or null is not routed."""
    return F.col(status).isin(ROUTED_STATUSES)


def split_by_status(payments: DataFrame, run_date: DateLike,
                    columns: list[str] | None = None) -> DataFrame:
    """The payments of the day before ``run_date`` with status exactly S, F or P, each
    once, all eleven columns unchanged; ``tran_status`` names the target table.

    The day filter is a range on ``tran_date`` and reaches the Parquet scan before
    the dedup shuffle, so only one day's rows move.  A consumer needing only some
    columns names them (with ``tran_id`` and ``tran_status``): copies are equal in
    every column, so the dedup stays exact and the shuffle narrower."""
    day = previous_day(run_date)
    return distinct_copies(
        payments.where(on_day("tran_date", day) & is_routed_status()), columns or PAYMENT_COLUMNS)


def unrouted_payments(payments: DataFrame, run_date: DateLike) -> DataFrame:
    """The previous day's payments the split leaves out (status null or not S/F/P)."""
    day = previous_day(run_date)
    routed = F.coalesce(is_routed_status(), F.lit(False))
    return distinct_copies(payments.where(on_day("tran_date", day) & ~routed),
                           ["tran_id", "tran_status", "tran_to_bank"])


ASSIGN_BANK_GROUPS_SQL = """
SELECT DISTINCT tran_id, tran_to_bank,
  CASE WHEN tran_to_bank IN ('PUNJAB NATIONAL BANK','INDIAN BANK','STATE BANK OF INDIA') THEN 'BANK_GROUP_1'
       WHEN tran_to_bank IN ('CANARA BANK','UNION BANK OF INDIA','INDIAN OVERSEAS BANK') THEN 'BANK_GROUP_2'
       WHEN tran_to_bank IN ('UCO BANK','BANK OF MAHARASHTRA','PUNJAB AND SINDH') THEN 'BANK_GROUP_3'
       WHEN tran_to_bank IN ('BANK OF INDIA','BANK OF BARODA','CENTRAL BANK OF INDIA') THEN 'BANK_GROUP_4'
       ELSE 'BANK_GROUP_DEFAULT' END AS bank_group
FROM payments
"""

SPLIT_BY_STATUS_SQL = """
SELECT DISTINCT * FROM payments
WHERE tran_status IN ('S','F','P')
  AND tran_date >= TIMESTAMP '2025-07-15 00:00:00' AND tran_date < TIMESTAMP '2025-07-16 00:00:00'
"""

UNROUTED_PAYMENTS_SQL = """
SELECT DISTINCT tran_id, tran_status, tran_to_bank FROM payments
WHERE (tran_status IS NULL OR tran_status NOT IN ('S','F','P'))
  AND tran_date >= TIMESTAMP '2025-07-15 00:00:00' AND tran_date < TIMESTAMP '2025-07-16 00:00:00'
"""
