"""Late arrivals and split coverage.

Payment ids rise with recording time, so a payment whose day is earlier than the
day of some payment with a smaller id was recorded after a later day had begun:
a close run for its day before it arrived missed it, and that run date needs a
rerun.  Finding them needs a running maximum in id order over the whole table;
like the dense numbering, it is computed per bucket of at most ``bucket_width``
consecutive ids plus a prefix maximum over the small table of bucket maxima, so no
task holds more than one bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.dedup import distinct_copies
from remitlake.operators.numbering import DEFAULT_BUCKET_WIDTH
from remitlake.operators.routing import is_routed_status
from remitlake.session import saved


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller
    ``order_col`` (an integer key, unique and not null); null for the first row."""
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    maxima = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select("_bucket", F.max("_bucket_max").over(earlier).alias("_prefix"))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max(value_col).over(within))
    return (local.join(prefix, "_bucket", "inner")
            .withColumn(out_col, F.greatest("_prefix", "_local"))
            .drop("_bucket", "_prefix", "_local"))


def late_arrivals(payments: DataFrame) -> DataFrame:
    """Each payment recorded after a payment of a later day: its day, the latest day
    recorded before it, and by how many days it is late."""
    # read twice below, so deduplicated and written once
    days = saved(distinct_copies(payments, ["tran_id", "tran_date"]).select(
        "tran_id", F.to_date("tran_date").alias("tran_day")))
    with_latest = running_max_before(days, "tran_id", "tran_day", "latest_day_before")
    return (with_latest.where(F.col("tran_day") < F.col("latest_day_before"))
            .select("tran_id", "tran_day", "latest_day_before",
                    F.datediff("latest_day_before", "tran_day").alias("days_late")))


def daily_split_reconciliation(payments: DataFrame) -> DataFrame:
    """Per calendar day of ``tran_date`` (null for undated payments): all payments,
    the success, failure and pending rows the split routes, and the unrouted rest.
    Routed plus unrouted always equals the day's payments."""
    rows = distinct_copies(payments, ["tran_id", "tran_date", "tran_status"])
    status = F.col("tran_status")
    routed = F.coalesce(is_routed_status(), F.lit(False))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (rows.groupBy(F.to_date("tran_date").alias("tran_day"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 count_if(status == "S").alias("success_count"),
                 count_if(status == "F").alias("failure_count"),
                 count_if(status == "P").alias("pending_count"),
                 count_if(~routed).alias("unrouted_count")))


LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT tran_id, CAST(tran_date AS DATE) AS tran_day FROM payments),
r AS (SELECT tran_id, tran_day,
        max(tran_day) OVER (ORDER BY tran_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          AS latest_day_before
      FROM d)
SELECT tran_id, tran_day, latest_day_before,
       CAST(datediff('day', tran_day, latest_day_before) AS INTEGER) AS days_late
FROM r WHERE tran_day < latest_day_before
"""

DAILY_SPLIT_RECONCILIATION_SQL = """
SELECT CAST(tran_date AS DATE) AS tran_day, count(*)::BIGINT AS payment_count,
  count(*) FILTER (WHERE tran_status = 'S')::BIGINT AS success_count,
  count(*) FILTER (WHERE tran_status = 'F')::BIGINT AS failure_count,
  count(*) FILTER (WHERE tran_status = 'P')::BIGINT AS pending_count,
  count(*) FILTER (WHERE tran_status IS NULL OR tran_status NOT IN ('S','F','P'))::BIGINT AS unrouted_count
FROM (SELECT DISTINCT tran_id, tran_date, tran_status FROM payments)
GROUP BY 1
"""


def with_lateness(payments: DataFrame, out_col: str) -> DataFrame:
    """Tell in ``out_col`` which payments were recorded after their day's reports were written.

    A day is reported at 06:00 on the next one. A payment is late if one with a smaller id,
    and so recorded before it, is dated that time or later.
    """
    reported = F.to_date("tran_date").cast("timestamp_ntz") + F.expr("INTERVAL 30 HOURS")
    return (running_max_before(payments, "tran_id", "tran_date", "_latest_before")
            .withColumn(out_col, F.coalesce(F.col("_latest_before") >= reported, F.lit(False))).drop("_latest_before"))


def restated_bank_totals(payments: DataFrame) -> DataFrame:
    """Per day and bank with late successes (see :func:`with_lateness`): the total as first
    reported and as it is now."""
    rows = saved(distinct_copies(payments, ["tran_id", "tran_date", "tran_status", "tran_to_bank", "tran_amount", "tran_charges"]))
    dated = with_lateness(rows, "_late").where((F.col("tran_status") == "S") & F.col("tran_date").isNotNull())
    value = F.col("tran_amount") + F.col("tran_charges")
    return (dated.groupBy(F.to_date("tran_date").alias("tran_day"), F.col("tran_to_bank").alias("bank_name"))
            .agg(F.count_if("_late").alias("late_count"), F.sum(F.when(~F.col("_late"), value)).alias("reported_total"),
                 F.sum(F.when(F.col("_late"), value)).alias("late_total"), F.sum(value).alias("restated_total"))
            .where(F.col("late_count") > 0))


RESTATED_BANK_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
r AS (SELECT *, coalesce(max(tran_date) OVER (ORDER BY tran_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        >= CAST(tran_date AS DATE) + INTERVAL 30 HOURS, false) AS late FROM p)
SELECT CAST(tran_date AS DATE) AS tran_day, tran_to_bank AS bank_name, count(*) FILTER (late) AS late_count,
  CAST(sum(tran_amount + tran_charges) FILTER (NOT late) AS DECIMAL(31,2)) AS reported_total,
  CAST(sum(tran_amount + tran_charges) FILTER (late) AS DECIMAL(31,2)) AS late_total,
  CAST(sum(tran_amount + tran_charges) AS DECIMAL(31,2)) AS restated_total
FROM r WHERE tran_status = 'S' AND tran_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (late) > 0
"""
