"""Account statements: every successful payment of an account, in order, with the balance.

A running sum per account would put a busy account's payments into one task. The entries are
therefore cut into ranges of (account, date, id), numbered and summed within each range, and
what an account had in earlier ranges is carried over from a small table of range totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.dedup import distinct_copies
from remitlake.session import saved

_COLUMNS = ["tran_id", "tran_date", "tran_from_account", "tran_to_account", "tran_amount", "tran_charges"]


def statement_entries(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """An OUT row for a payment's known payer and an IN row for its known payee."""
    rows = distinct_copies(payments.where(F.col("tran_status") == "S"), _COLUMNS)

    def side(direction: str, own: str, other: str, movement):
        return F.struct(F.lit(direction).alias("direction"), F.col(own).alias("account_no"),
                        F.col(other).alias("other_account"), movement.cast("decimal(21,2)").alias("movement"))

    sides = F.array(
        side("OUT", "tran_from_account", "tran_to_account", -(F.col("tran_amount") + F.col("tran_charges"))),
        side("IN", "tran_to_account", "tran_from_account", F.col("tran_amount")))
    entries = rows.select("tran_id", "tran_date", F.explode(sides).alias("side")).select("tran_id", "tran_date", "side.*")
    return entries.join(accounts.select("account_no"), "account_no", "left_semi")


def account_statements(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """The entries of each account by date (none first), id, and IN before OUT, numbered from
    1, with the sum of all movements so far; a missing movement adds nothing."""
    order = [F.col("tran_date").asc_nulls_first(), F.col("tran_id"), F.col("direction")]
    entries = saved(statement_entries(payments, accounts).repartitionByRange("account_no", *order)
                    .withColumn("_range", F.spark_partition_id()))
    totals = entries.groupBy("account_no", "_range").agg(F.count(F.lit(1)).alias("_lines"), F.sum("movement").alias("_moved"))
    earlier = Window.partitionBy("account_no").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("account_no", "_range", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines"),
                            F.coalesce(F.sum("_moved").over(earlier), F.lit(0)).alias("_moved"))
    within = Window.partitionBy("account_no", "_range").orderBy(*order)
    so_far = F.coalesce(F.sum("movement").over(within.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    rows = entries.withColumn("_line", F.row_number().over(within)).withColumn("_sum", so_far)
    return rows.join(carried, ["account_no", "_range"]).select(
        "account_no", (F.col("_lines") + F.col("_line")).cast("bigint").alias("line_no"), "tran_id", "tran_date", "direction",
        "other_account", "movement", (F.col("_moved") + F.col("_sum")).cast("decimal(31,2)").alias("balance"))


ACCOUNT_STATEMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE tran_status = 'S'),
e AS (
  SELECT tran_from_account AS account_no, tran_id, tran_date, 'OUT' AS direction, tran_to_account AS other_account,
    CAST(-(tran_amount + tran_charges) AS DECIMAL(21,2)) AS movement FROM p
  UNION ALL
  SELECT tran_to_account, tran_id, tran_date, 'IN', tran_from_account, CAST(tran_amount AS DECIMAL(21,2)) FROM p)
SELECT account_no, row_number() OVER w AS line_no, tran_id, tran_date, direction, other_account, movement,
  CAST(coalesce(sum(movement) OVER w, 0) AS DECIMAL(31,2)) AS balance
FROM e WHERE account_no IN (SELECT account_no FROM accounts)
WINDOW w AS (PARTITION BY account_no ORDER BY tran_date NULLS FIRST, tran_id, direction ROWS UNBOUNDED PRECEDING)
"""
