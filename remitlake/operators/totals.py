"""Aggregates of successful and all payments: per bank, day, group, month, sender,
type and status.

Each runs as: pruned scan -> filter -> ``distinct`` on the narrow projection (the
one shuffle of fact rows, spread by the unique ``tran_id``) -> partial aggregate
-> a shuffle of per-group partial sums only -> final aggregate.  Sums stay exact
decimals: ``amount + charges`` is decimal(21,2) and its sum decimal(31,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions.dates import DateLike, on_day, previous_day
from remitlake.operators.dedup import distinct_copies
from remitlake.operators.routing import bank_group


def success_total(amount: str = "tran_amount", charges: str = "tran_charges") -> Column:
    """Sum of amount + charges; a row with either null adds nothing (its amount is
    lost too), and a group with only such rows totals null."""
    return F.sum(F.col(amount) + F.col(charges))


def _successes(payments: DataFrame, columns: list[str]) -> DataFrame:
    """Successful payments (status exactly S), each once, narrowed to ``columns``."""
    return distinct_copies(payments.where(F.col("tran_status") == "S"),
                           ["tran_id", *columns])


def daily_bank_totals(routed: DataFrame) -> DataFrame:
    """Per receiving bank (null its own group) the total of amount + charges over the
    routed successful rows of one day."""
    return (routed.where(F.col("tran_status") == "S")
            .groupBy(F.col("tran_to_bank").alias("bank_name"))
            .agg(success_total().alias("total_tran_amount")))


def daily_bank_totals_all_days(payments: DataFrame) -> DataFrame:
    """The daily bank totals of every day at once: per day and bank."""
    rows = _successes(payments, ["tran_date", "tran_to_bank", "tran_amount", "tran_charges"])
    return (rows.groupBy(F.to_date("tran_date").alias("tran_day"),
                         F.col("tran_to_bank").alias("bank_name"))
            .agg(success_total().alias("total_tran_amount")))


def bank_group_daily_totals(payments: DataFrame) -> DataFrame:
    """Per day and bank group: count and amount + charges total of successes."""
    rows = _successes(payments, ["tran_date", "tran_to_bank", "tran_amount", "tran_charges"])
    return (rows.groupBy(F.to_date("tran_date").alias("tran_day"),
                         bank_group("tran_to_bank").alias("bank_group"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 success_total().alias("total_tran_amount")))


def monthly_bank_totals(payments: DataFrame) -> DataFrame:
    """Per month (yyyy-MM) and bank: count and amount + charges total of successes."""
    rows = _successes(payments, ["tran_date", "tran_to_bank", "tran_amount", "tran_charges"])
    return (rows.groupBy(F.date_format("tran_date", "yyyy-MM").alias("month"),
                         F.col("tran_to_bank").alias("bank_name"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 success_total().alias("total_tran_amount")))


def daily_status_counts(payments: DataFrame) -> DataFrame:
    """Per day and raw status value: count, amount sum and charge sum."""
    rows = distinct_copies(payments, ["tran_id", "tran_date", "tran_status",
                                      "tran_amount", "tran_charges"])
    return (rows.groupBy(F.to_date("tran_date").alias("tran_day"), "tran_status")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("tran_amount").alias("amount_total"),
                 F.sum("tran_charges").alias("charges_total")))


def bank_failure_rates(payments: DataFrame) -> DataFrame:
    """Per day and bank: counts of S, F and P payments and the share that failed."""
    rows = distinct_copies(payments.where(F.col("tran_status").isin("S", "F", "P")),
                           ["tran_id", "tran_date", "tran_to_bank", "tran_status"])

    def count_of(status: str) -> Column:
        return F.count(F.when(F.col("tran_status") == status, F.lit(1)))

    counts = (rows.groupBy(F.to_date("tran_date").alias("tran_day"),
                           F.col("tran_to_bank").alias("bank_name"))
              .agg(count_of("S").alias("success_count"),
                   count_of("F").alias("failure_count"),
                   count_of("P").alias("pending_count")))
    total = F.col("success_count") + F.col("failure_count") + F.col("pending_count")
    return counts.withColumn("failure_rate", F.col("failure_count").cast("double") / total)


def sender_daily_totals(payments: DataFrame) -> DataFrame:
    """Per day and paying account: count, amount sum and charge sum of successes.

    One account makes about a tenth of all payments; the partial aggregate folds its
    rows map-side, so only one partial row per task and group is shuffled."""
    rows = _successes(payments, ["tran_date", "tran_from_account", "tran_amount",
                                 "tran_charges"])
    return (rows.groupBy(F.to_date("tran_date").alias("tran_day"), "tran_from_account")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("tran_amount").alias("amount_total"),
                 F.sum("tran_charges").alias("charges_total")))


def type_daily_totals(payments: DataFrame, tran_types: DataFrame) -> DataFrame:
    """Per day and type id: the type's name, count and amount + charges total.

    Aggregates first, then looks names up on the (days x types) result, so the
    join never touches fact rows; ``type_id`` is unique, so rows cannot multiply."""
    rows = _successes(payments, ["tran_date", "tran_type_id", "tran_amount", "tran_charges"])
    sums = (rows.groupBy(F.to_date("tran_date").alias("tran_day"), "tran_type_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 success_total().alias("total_tran_amount")))
    names = tran_types.select(F.col("type_id").alias("tran_type_id"), "type_name")
    return (sums.join(names, on="tran_type_id", how="left")
            .select("tran_day", "tran_type_id", "type_name", "payment_count",
                    "total_tran_amount"))


def excluded_from_totals(payments: DataFrame, run_date: DateLike) -> DataFrame:
    """The previous day's successes whose null amount or charges adds nothing."""
    day = previous_day(run_date)
    rows = payments.where(on_day("tran_date", day) & (F.col("tran_status") == "S")
                          & (F.col("tran_amount").isNull() | F.col("tran_charges").isNull()))
    return distinct_copies(rows, ["tran_id", "tran_to_bank", "tran_amount", "tran_charges"])


_DAY = "tran_date >= TIMESTAMP '2025-07-15 00:00:00' AND tran_date < TIMESTAMP '2025-07-16 00:00:00'"

DAILY_BANK_TOTALS_SQL = f"""
SELECT tran_to_bank AS bank_name,
       CAST(sum(tran_amount + tran_charges) AS DECIMAL(31,2)) AS total_tran_amount
FROM (SELECT DISTINCT * FROM payments WHERE tran_status = 'S' AND {_DAY})
GROUP BY tran_to_bank
"""

DAILY_BANK_TOTALS_ALL_DAYS_SQL = """
SELECT CAST(tran_date AS DATE) AS tran_day, tran_to_bank AS bank_name,
       CAST(sum(tran_amount + tran_charges) AS DECIMAL(31,2)) AS total_tran_amount
FROM (SELECT DISTINCT * FROM payments WHERE tran_status = 'S')
GROUP BY 1, 2
"""

BANK_GROUP_DAILY_TOTALS_SQL = """
SELECT CAST(tran_date AS DATE) AS tran_day,
  CASE WHEN tran_to_bank IN ('PUNJAB NATIONAL BANK','INDIAN BANK','STATE BANK OF INDIA') THEN 'BANK_GROUP_1'
       WHEN tran_to_bank IN ('CANARA BANK','UNION BANK OF INDIA','INDIAN OVERSEAS BANK') THEN 'BANK_GROUP_2'
       WHEN tran_to_bank IN ('UCO BANK','BANK OF MAHARASHTRA','PUNJAB AND SINDH') THEN 'BANK_GROUP_3'
       WHEN tran_to_bank IN ('BANK OF INDIA','BANK OF BARODA','CENTRAL BANK OF INDIA') THEN 'BANK_GROUP_4'
       ELSE 'BANK_GROUP_DEFAULT' END AS bank_group,
  count(*)::BIGINT AS payment_count,
  CAST(sum(tran_amount + tran_charges) AS DECIMAL(31,2)) AS total_tran_amount
FROM (SELECT DISTINCT * FROM payments WHERE tran_status = 'S')
GROUP BY 1, 2
"""

MONTHLY_BANK_TOTALS_SQL = """
SELECT strftime(tran_date, '%Y-%m') AS month, tran_to_bank AS bank_name,
  count(*)::BIGINT AS payment_count,
  CAST(sum(tran_amount + tran_charges) AS DECIMAL(31,2)) AS total_tran_amount
FROM (SELECT DISTINCT * FROM payments WHERE tran_status = 'S')
GROUP BY 1, 2
"""

DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(tran_date AS DATE) AS tran_day, tran_status,
  count(*)::BIGINT AS payment_count,
  CAST(sum(tran_amount) AS DECIMAL(30,2)) AS amount_total,
  CAST(sum(tran_charges) AS DECIMAL(22,2)) AS charges_total
FROM (SELECT DISTINCT * FROM payments)
GROUP BY 1, 2
"""

BANK_FAILURE_RATES_SQL = """
SELECT CAST(tran_date AS DATE) AS tran_day, tran_to_bank AS bank_name,
  count(*) FILTER (WHERE tran_status = 'S')::BIGINT AS success_count,
  count(*) FILTER (WHERE tran_status = 'F')::BIGINT AS failure_count,
  count(*) FILTER (WHERE tran_status = 'P')::BIGINT AS pending_count,
  (count(*) FILTER (WHERE tran_status = 'F'))::DOUBLE / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM payments WHERE tran_status IN ('S','F','P'))
GROUP BY 1, 2
"""

SENDER_DAILY_TOTALS_SQL = """
SELECT CAST(tran_date AS DATE) AS tran_day, tran_from_account,
  count(*)::BIGINT AS payment_count,
  CAST(sum(tran_amount) AS DECIMAL(30,2)) AS amount_total,
  CAST(sum(tran_charges) AS DECIMAL(22,2)) AS charges_total
FROM (SELECT DISTINCT * FROM payments WHERE tran_status = 'S')
GROUP BY 1, 2
"""

TYPE_DAILY_TOTALS_SQL = """
SELECT s.tran_day, s.tran_type_id, t.type_name, s.payment_count, s.total_tran_amount
FROM (SELECT CAST(tran_date AS DATE) AS tran_day, tran_type_id,
             count(*)::BIGINT AS payment_count,
             CAST(sum(tran_amount + tran_charges) AS DECIMAL(31,2)) AS total_tran_amount
      FROM (SELECT DISTINCT * FROM payments WHERE tran_status = 'S')
      GROUP BY 1, 2) s
LEFT JOIN tran_types t ON t.type_id = s.tran_type_id
"""

EXCLUDED_FROM_TOTALS_SQL = f"""
SELECT DISTINCT tran_id, tran_to_bank, tran_amount, tran_charges FROM payments
WHERE tran_status = 'S' AND {_DAY} AND (tran_amount IS NULL OR tran_charges IS NULL)
"""
