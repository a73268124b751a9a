"""Payments far above what the payer usually pays.

A payer's usual amount on a day is the median of what they paid on the days before. Sorting
all these amounts per payer and day would put a busy payer's payments into one task. Equal
amounts of a day are therefore counted first, and only days on which a payment may be unusual
are looked at. Amounts are then counted in steps of about two percent. These counts tell in
which step the median lies, and only the amounts of that step are counted one by one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.dedup import distinct_copies
from remitlake.session import discard, saved

_COLUMNS = ["tran_id", "tran_date", "tran_from_account", "tran_amount"]
_GROUP = ["tran_from_account", "day", "history_count"]


def _step(amount: str) -> Column:
    """A number that never falls as the amount rises, the same for amounts close together."""
    return (F.floor(50 * F.ln(F.abs(amount) + 1)) * F.signum(amount)).cast("int")


def _before(days: int) -> Column:
    return F.col("paid_on").between(F.date_sub("day", days), F.date_sub("day", 1))


def _possible_days(amounts: DataFrame, factor: Column, days: int, least: int) -> DataFrame:
    """Payers and days that may have an unusual payment, with the number of amounts in the days before.

    At least half of those amounts must lie far enough below the day's largest one. Where the
    smallest amount of an earlier day does, all of that day's are taken to.
    """
    daily = amounts.groupBy("tran_from_account", "paid_on").agg(
        F.max("tran_amount").alias("largest"), (factor * F.min("tran_amount")).alias("limit"), F.sum("times").alias("times"))
    asked = daily.select("tran_from_account", F.col("paid_on").alias("day"), "largest")
    return (daily.drop("largest").join(asked, "tran_from_account").where(_before(days)).groupBy("tran_from_account", "day")
            .agg(F.sum("times").alias("history_count"), F.sum(F.when(F.col("limit") < F.col("largest"), F.col("times"))).alias("low"))
            .where((F.col("history_count") >= least) & (2 * F.col("low") >= F.col("history_count"))).select(*_GROUP))


def usual_amounts(amounts: DataFrame, asked: DataFrame, days: int) -> DataFrame:
    """The lower median of the amounts in the days before each payer and day in asked."""
    amounts = amounts.withColumn("step", _step("tran_amount"))
    to_step = F.sum("own").over(Window.partitionBy(*_GROUP).orderBy("step"))
    middle = (amounts.groupBy("tran_from_account", "paid_on", "step").agg(F.sum("times").alias("times"))
              .join(asked, "tran_from_account").where(_before(days)).groupBy(*_GROUP, "step").agg(F.sum("times").alias("own"))
              .withColumn("place", F.expr("(history_count + 1) div 2") - to_step + F.col("own"))
              .where(F.col("place").between(1, F.col("own"))))
    counted = F.sum("times").over(Window.partitionBy(*_GROUP).orderBy("tran_amount"))
    return (amounts.join(middle, ["tran_from_account", "step"]).where(_before(days))
            .groupBy(*_GROUP, "place", "tran_amount").agg(F.sum("times").alias("times"))
            .withColumn("counted", counted).where("counted >= place")
            .groupBy(*_GROUP).agg(F.min("tran_amount").alias("usual_amount")))


def unusual_payments(payments: DataFrame, factor: int | str = 50, days: int = 30, least: int = 5) -> DataFrame:
    """Successful payments above factor times the payer's median over the given number of days before.

    The payment's own day is not part of them. Payers with fewer than least payments in these
    days are not judged. Of two middle amounts the lower counts; all comparisons are exact.
    """
    factor = F.lit(Decimal(str(factor)))
    kept = payments.where((F.col("tran_status") == "S") & F.col("tran_date").isNotNull()
                          & F.col("tran_from_account").isNotNull() & F.col("tran_amount").isNotNull())
    paid = saved(distinct_copies(kept, _COLUMNS).withColumn("day", F.to_date("tran_date")))
    amounts = saved(paid.groupBy("tran_from_account", F.col("day").alias("paid_on"), "tran_amount").agg(F.count(F.lit(1)).alias("times")))
    usual = saved(usual_amounts(amounts, _possible_days(amounts, factor, days, least), days))
    discard(amounts)
    return (paid.join(usual, ["tran_from_account", "day"]).where(F.col("tran_amount") > factor * F.col("usual_amount"))
            .select(*_COLUMNS, "usual_amount", "history_count"))


UNUSUAL_PAYMENTS_SQL = """
WITH p AS (
  SELECT DISTINCT tran_id, tran_date, tran_from_account, tran_amount FROM payments
  WHERE tran_status = 'S' AND tran_date IS NOT NULL AND tran_from_account IS NOT NULL AND tran_amount IS NOT NULL)
SELECT p.tran_id, p.tran_date, p.tran_from_account, p.tran_amount,
  quantile_disc(h.tran_amount, 0.5) AS usual_amount, count(*) AS history_count
FROM p JOIN p h ON h.tran_from_account = p.tran_from_account
  AND CAST(h.tran_date AS DATE) BETWEEN CAST(p.tran_date AS DATE) - 30 AND CAST(p.tran_date AS DATE) - 1
GROUP BY ALL
HAVING count(*) >= 5 AND p.tran_amount > 50 * quantile_disc(h.tran_amount, 0.5)
"""
