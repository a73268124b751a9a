"""The history of the bank master, and payments with the details in force when made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.dedup import distinct_copies
from remitlake.operators.upsert import FEED_FIELDS, upsert_banks
from remitlake.schemas import BANK_COLUMNS

DETAILS = [c for c in BANK_COLUMNS if c not in ("bank_id", "bank_name")]


def bank_change_history(banks: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per bank and version, with the dates from and to which it was in force.

    ``feed`` holds all accepted feed lines. A line that repeats the values in force starts no
    version. A bank has one line per file at most, so its rows are few.
    """
    ids = upsert_banks(banks, feed).select("bank_id", "bank_name")
    changes = feed.join(ids, "bank_name").select(
        "bank_id", "bank_name", *(F.col(FEED_FIELDS[c]).alias(c) for c in DETAILS), F.col("feed_date").alias("valid_from"))
    rows = banks.select(*BANK_COLUMNS, F.lit(None).cast("date").alias("valid_from")).unionByName(changes)
    in_time = Window.partitionBy("bank_id").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*DETAILS)
    fresh = (F.row_number().over(in_time) == 1) | ~values.eqNullSafe(F.lag(values).over(in_time))
    return (rows.withColumn("_fresh", fresh).where("_fresh").withColumn("valid_to", F.lead("valid_from").over(in_time))
            .select(*BANK_COLUMNS, "valid_from", "valid_to"))


def payment_bank_details(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Each payment with what the master held of its receiving bank at that time.

    A change takes effect at 06:00 on its date. Of several banks of one name, the one with
    the smallest id counts. The history is small beside the payments: Spark sends it to them
    while its measured size allows, and otherwise splits the payments of a busy bank.
    """
    start = F.expr("INTERVAL 6 HOURS")
    in_force = history.select(
        F.col("bank_name").alias("_name"), "bank_id", *(F.col(c).alias("bank_status" if c == "status" else c) for c in DETAILS),
        F.coalesce(F.col("valid_from").cast("timestamp_ntz") + start, F.lit("0001-01-01").cast("timestamp_ntz")).alias("_from"),
        F.coalesce(F.col("valid_to").cast("timestamp_ntz") + start, F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")).alias("_to"))
    first = Window.partitionBy("_name")
    in_force = in_force.withColumn("_first", F.min("bank_id").over(first)).where(F.col("bank_id") == F.col("_first"))
    rows = distinct_copies(payments, ["tran_id", "tran_date", "tran_to_bank"])
    at_the_time = ((F.col("tran_to_bank") == F.col("_name")) & (F.col("tran_date") >= F.col("_from")) & (F.col("tran_date") < F.col("_to")))
    return rows.join(in_force, at_the_time, "left").select(*rows.columns, "bank_id", *[c for c in DETAILS if c != "status"], "bank_status")
