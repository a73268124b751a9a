"""Check written report files against the payments as they stand now, and correct them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.dates import DateLike, date_range, ntz_literal, previous_day
from remitlake.operators import arrivals, report_check, reports
from remitlake.operators.dedup import distinct_copies
from remitlake.operators.errors import logged
from remitlake.operators.routing import is_routed_status
from remitlake.plans.close import (
    BACKFILL_RANGE, STEP_DETAILS, STEP_SPLIT, STEP_TOTALS, DailyClose, new_root)
from remitlake.schemas import ERROR_CODE_PROCESS, MODULE_DETAILS, PAYMENT_COLUMNS
from remitlake.session import saved
from remitlake.sources.report_files import read_report_files
from remitlake.sources.tables import read_table


REPORT_STEPS = (STEP_SPLIT, STEP_TOTALS, STEP_DETAILS)


def _with_run_date(payments: DataFrame) -> DataFrame:
    return payments.where(is_routed_status()).withColumn("run_date", F.date_add(F.to_date("tran_date"), 1))


def _date_in_name() -> Column:
    """The run date in a report's file name; null where it has none."""
    stamp = F.regexp_extract("file_name", r"_(\d{2}_\d{2}_\d{4})\.CSV$", 1)
    return F.to_date(F.try_to_timestamp(stamp, F.lit("dd_MM_yyyy")))


def verify_reports(spark: SparkSession, folder: str, first: DateLike = BACKFILL_RANGE[0],
                   last: DateLike = BACKFILL_RANGE[1], report_folders: list[str] | None = None) -> DataFrame:
    """Find report files that are missing, unexpected or differ from the payments.

    One row per file that the run dates from ``first`` to ``last`` should have or that lies in
    ``report_folders``. Without folders, the reports are first written as they were at 06:00 of
    each run date, without the payments that arrived later; the check then shows what those
    changed. An intact file has no missing and no extra lines. No report file is changed.
    """
    dates = date_range(first, last)
    payments = distinct_copies(read_table(spark, folder, "payments"), PAYMENT_COLUMNS)
    if report_folders is None:
        payments = arrivals.with_lateness(saved(payments), "late")
    in_range = (F.col("tran_date") >= ntz_literal(previous_day(dates[0]))) & (F.col("tran_date") < ntz_literal(dates[-1]))
    routed = saved(_with_run_date(payments.where(in_range)))
    if report_folders is None:
        close = DailyClose(spark, folder, new_root(spark), given=routed.where("not late"))
        close.run(dates, steps=REPORT_STEPS)
        report_folders = close.report_folders(dates)

    # a quoted field may hold a line break, which makes two lines of a file
    expected = reports.dated_lines(routed, dates).select("file_name", F.explode(F.split("line", "\n")).alias("line"))
    checked = report_check.compare_files(expected, read_report_files(spark, report_folders))
    return checked.select(_date_in_name().alias("run_date"), *checked.columns)


def reissue_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Correct the report files that late payments change; return them with their old and new rows.

    Run dates that have no reports under ``root`` (by default a new folder) first get those of
    06:00, without the payments that arrived later. Then the days with late payments are split
    anew, and only the files that are new or have other lines are written again, in full. Rows
    and files replace earlier ones, so a run that was stopped or is repeated adds nothing twice.
    The old count of a file that did not exist is null.
    """
    payments = saved(distinct_copies(read_table(spark, folder, "payments"), PAYMENT_COLUMNS))
    routed = saved(_with_run_date(arrivals.with_lateness(payments, "late").where("tran_date is not null")))
    days = routed.groupBy("run_date").agg(F.bool_or("late").alias("late")).orderBy("run_date").collect()
    dates, affected = [r["run_date"] for r in days], [r["run_date"] for r in days if r["late"]]
    first = DailyClose(spark, folder, root or new_root(spark), given=routed.where("not late"))
    first.run(dates, steps=REPORT_STEPS, resume=True)

    again = routed.where(F.col("run_date").isin(affected))
    files = saved(report_check.compare_files(reports.dated_lines(again, affected),
                                             reports.dated_lines(again.where("not late"), affected))
                  .where("found_lines is null or missing_lines + extra_lines > 0")
                  .withColumn("kind", F.when(F.col("file_name").contains("_TRAN_DTLS_"), "detail").otherwise("totals"))
                  .withColumn("run_date", _date_in_name()))
    changed = {kind: [r[0] for r in files.where(F.col("kind") == kind).select("run_date").distinct().orderBy("run_date").collect()]
               for kind in ("totals", "detail")}
    close = DailyClose(spark, folder, first.root, given=again)
    with logged(spark, close.error_log_path, MODULE_DETAILS, ERROR_CODE_PROCESS):
        if affected:
            close.split(affected)
        if changed["totals"]:
            close.write_totals(changed["totals"], keep=True)
        if changed["detail"]:
            close.write_details(changed["detail"], only=files.select("file_name"))
    return files.select("run_date", "file_name", "kind", (F.col("found_lines") - 1).alias("old_row_count"),
                        (F.col("expected_lines") - 1).alias("new_row_count"))
