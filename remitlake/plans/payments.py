"""Jobs over the payments table: the daily split and its reports, span-wide totals,
estimates and data-quality listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.dates import DateLike
from remitlake.operators import (
    arrivals, bank_history, dedup, estimates, reports, routing, samples, statements, suggestions, totals,
    tracing, unusual)
from remitlake.plans import feeds
from remitlake.session import saved
from remitlake.sources.tables import read_table

DEFAULT_RUN_DATE = "2025-07-16"
DEFAULT_ACCOUNT = 399999999001


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")


def dedup_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payments table with repeated deliveries removed."""
    return dedup.distinct_copies(_payments(spark, folder))


def payment_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids on more than one row (primary-key violations)."""
    return dedup.repeated_keys(_payments(spark, folder), "tran_id")


def assign_bank_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment's storage group from its receiving bank."""
    return routing.assign_bank_groups(_payments(spark, folder))


def split_by_status(spark: SparkSession, folder: str,
                    run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The previous day's S, F and P payments, routed by ``tran_status``."""
    return routing.split_by_status(_payments(spark, folder), run_date)


def unrouted_payments(spark: SparkSession, folder: str,
                      run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The previous day's payments the split leaves out."""
    return routing.unrouted_payments(_payments(spark, folder), run_date)


_TOTALS_COLUMNS = ["tran_id", "tran_status", "tran_to_bank", "tran_amount", "tran_charges"]
_MANIFEST_COLUMNS = ["tran_id", "tran_status", "tran_to_bank"]


def daily_bank_totals(spark: SparkSession, folder: str,
                      run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """Per-bank totals of the previous day's successful payments."""
    routed = routing.split_by_status(_payments(spark, folder), run_date, _TOTALS_COLUMNS)
    return totals.daily_bank_totals(routed)


def excluded_from_totals(spark: SparkSession, folder: str,
                         run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The previous day's successes whose null amount or charges adds nothing."""
    return totals.excluded_from_totals(_payments(spark, folder), run_date)


def daily_totals_report_lines(spark: SparkSession, folder: str,
                              run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The exact lines of the totals CSV for the run date."""
    return reports.daily_totals_report_lines(daily_bank_totals(spark, folder, run_date),
                                             run_date)


def report_manifest(spark: SparkSession, folder: str,
                    run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """Every detail file the run date's bank reports produce."""
    routed = routing.split_by_status(_payments(spark, folder), run_date, _MANIFEST_COLUMNS)
    return reports.report_manifest(routed, run_date)


def bank_detail_reports(spark: SparkSession, folder: str,
                        run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The routed rows of each bank's detail file."""
    return reports.bank_detail_reports(split_by_status(spark, folder, run_date), run_date)


def bank_detail_lines(spark: SparkSession, folder: str,
                      run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The exact lines of every detail file for the run date."""
    return reports.bank_detail_lines(saved(split_by_status(spark, folder, run_date)), run_date)


def daily_bank_totals_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return totals.daily_bank_totals_all_days(_payments(spark, folder))


def bank_group_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals.bank_group_daily_totals(_payments(spark, folder))


def monthly_bank_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals.monthly_bank_totals(_payments(spark, folder))


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return totals.daily_status_counts(_payments(spark, folder))


def bank_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    return totals.bank_failure_rates(_payments(spark, folder))


def sender_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals.sender_daily_totals(_payments(spark, folder))


def type_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals.type_daily_totals(_payments(spark, folder),
                                    read_table(spark, folder, "tran_types"))


def approx_distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_senders(_payments(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_amount_quantiles(_payments(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Payments recorded after a payment of a later day, and how late they are."""
    return arrivals.late_arrivals(_payments(spark, folder))


def daily_split_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: payments, routed S/F/P rows and unrouted rows."""
    return arrivals.daily_split_reconciliation(_payments(spark, folder))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's successful payments in order, with the running balance."""
    return statements.account_statements(_payments(spark, folder), read_table(spark, folder, "accounts"))


def restated_bank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The daily bank totals that late payments changed, before and after."""
    return arrivals.restated_bank_totals(_payments(spark, folder))


def audit_sample(spark: SparkSession, folder: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable random sample of n payments per receiving bank and status."""
    return samples.audit_sample(_payments(spark, folder), n, seed)


def trace_funds(spark: SparkSession, folder: str, account: int = DEFAULT_ACCOUNT) -> DataFrame:
    """Every account that money from the given one can have reached, and when first."""
    return tracing.trace_funds(_payments(spark, folder), account)


def unusual_payments(spark: SparkSession, folder: str, factor: int | str = 50, days: int = 30, least: int = 5) -> DataFrame:
    """Successful payments far above what the payer usually pays, for a fraud check."""
    return unusual.unusual_payments(_payments(spark, folder), factor, days, least)


def payment_bank_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment with its receiving bank's details as they were when it was made."""
    return bank_history.payment_bank_details(_payments(spark, folder), feeds.bank_change_history(spark, folder))


def name_suggestions(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """For every type or bank name in use that no master row has, the name probably meant."""
    requests = read_table(spark, folder, "payment_requests")

    def uses(kind: str, rows: DataFrame, key: str, name: str) -> DataFrame:
        return (rows.select(key, F.col(name).alias("name")).distinct().groupBy(F.lit(kind).alias("kind"), "name")
                .agg(F.count(F.lit(1)).alias("use_count")))

    used = (uses("type", requests, "request_id", "tran_type").unionByName(uses("bank", requests, "request_id", "to_bank"))
            .unionByName(uses("bank", _payments(spark, folder), "tran_id", "tran_to_bank"))
            .groupBy("kind", "name").agg(F.sum("use_count").alias("use_count")))
    master = (read_table(spark, folder, "tran_types").select(F.lit("type").alias("kind"), F.col("type_name").alias("name"))
              .unionByName(read_table(spark, folder, "banks").select(F.lit("bank").alias("kind"), F.col("bank_name").alias("name"))))
    return suggestions.suggest_names(saved(used), master, max_edits)
