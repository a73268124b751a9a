"""Removing repeated deliveries and finding repeated keys.

Tables such as ``payments`` promise that rows equal in their key are copies.  One
row per key is then simply ``distinct()`` over the key and the columns a query
needs: a hash aggregate with a map-side pre-aggregation, whose shuffle is spread by
the unique key and so never skewed by a busy account or bank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_copies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per key of a table whose rows equal in the key are copies.

    ``columns`` must include the key; projecting first keeps the shuffle narrow.
    Filter before calling: copies are equal in every column, so a filter on any of
    them commutes with the dedup and is pushed into the scan.
    """
    return (df.select(*columns) if columns else df).distinct()


def repeated_keys(df: DataFrame, key: str, count_col: str = "row_count") -> DataFrame:
    """Each non-null ``key`` value found on two or more rows, with its row count."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


DEDUP_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"

PAYMENT_ID_DUPLICATES_SQL = """
SELECT tran_id, count(*)::BIGINT AS row_count FROM payments
GROUP BY tran_id HAVING count(*) > 1
"""

ACCOUNT_NO_DUPLICATES_SQL = """
SELECT account_no, count(*)::BIGINT AS row_count FROM accounts
WHERE account_no IS NOT NULL GROUP BY account_no HAVING count(*) > 1
"""
