"""Follow money from one account through successful payments.

Every account that money has reached keeps the earliest payment that brought it. In each
round, only the accounts for which an earlier payment was found pass money on: their later
payments may reach others, or the same ones earlier. Payments to an account are reduced to
the earliest before they are shuffled, so a busy payer or payee is no burden. The rounds end
when nothing changes, after about as many as the longest trail has payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators.dedup import distinct_copies
from remitlake.session import discard, saved


def trace_funds(payments: DataFrame, account: int) -> DataFrame:
    """The accounts that money from account can have reached, each with the earliest payment that did so.

    A trail starts with any payment of account and goes on with later payments (by date, then
    id) of whoever was paid. Amounts play no part. The account itself is not listed.
    """
    kept = payments.where((F.col("tran_status") == "S") & F.col("tran_date").isNotNull()
                          & F.col("tran_from_account").isNotNull() & F.col("tran_to_account").isNotNull()
                          & (F.col("tran_to_account") != account))
    paid = saved(distinct_copies(kept, ["tran_id", "tran_date", "tran_from_account", "tran_to_account"]).select(
        F.col("tran_to_account").alias("account_no"),
        F.struct(F.col("tran_date").alias("reached_at"), "tran_id", F.col("tran_from_account").alias("from_account"),
                 F.lit(True).alias("new")).alias("by")))

    def earliest(rows: DataFrame) -> DataFrame:
        return saved(rows.groupBy("account_no").agg(F.min("by").alias("by")))

    reached = earliest(paid.where(F.col("by.from_account") == account))
    while not reached.where("by.new").isEmpty():
        passing = reached.where("by.new").select(F.col("account_no").alias("payer"), F.col("by").alias("since"))
        later = ((F.col("by.from_account") == F.col("payer"))
                 & (F.struct("by.reached_at", "by.tran_id") > F.struct("since.reached_at", "since.tran_id")))
        # of equal payments the known one, which is not new, comes first
        known = reached.select("account_no", F.col("by").withField("new", F.lit(False)).alias("by"))
        before, reached = reached, earliest(known.union(paid.join(passing, later).select("account_no", "by")))
        discard(before)
    discard(paid)
    return reached.select("account_no", "by.reached_at", "by.tran_id", "by.from_account")


TRACE_FUNDS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT tran_id, tran_date, tran_from_account AS payer, tran_to_account AS payee FROM payments
  WHERE tran_status = 'S' AND tran_date IS NOT NULL AND tran_from_account IS NOT NULL AND tran_to_account IS NOT NULL),
trail AS (
  SELECT * FROM p WHERE payer = 399999999001
  UNION
  SELECT p.* FROM p JOIN trail t ON p.payer = t.payee AND (p.tran_date, p.tran_id) > (t.tran_date, t.tran_id))
SELECT payee AS account_no, tran_date AS reached_at, tran_id, payer AS from_account FROM trail
WHERE payee <> 399999999001
QUALIFY row_number() OVER (PARTITION BY payee ORDER BY tran_date, tran_id) = 1
"""
