"""The error log: one row per job failure, appended before the failure is raised.

``error_line_no`` keeps the digits of the last ten characters of the failure's
backtrace (its ``... at line N`` tail), null when there are none; ``status``
defaults to ``A``."""

from __future__ import annotations

import contextlib
import datetime as dt
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.dates import ntz_literal, whole_second
from remitlake.functions.text import digits_of_tail
from remitlake.operators.recording import RECORD_NOTIFICATION_REJECTS_SQL, RECORD_PAYMENT_REJECTS_SQL
from remitlake.schemas import ERROR_LOG


class JobFailed(RuntimeError):
    """A job step failed; it has been logged under ``module`` with the underlying
    error, and is raised with the job's application error ``code``."""

    def __init__(self, module: str, code: int, message: str):
        super().__init__(f"{code}: {module}: {message}")
        self.module, self.code, self.message = module, code, message


def error_log_rows(failures: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Failures (module_name, error_no, error_msg, backtrace and optionally status)
    as error-log rows; ``status`` takes its default ``A`` when not supplied."""
    from remitlake.operators.validation import with_defaults
    return with_defaults(failures, {"status": "A"}).select(
        "module_name",
        F.col("error_no").cast("long").alias("error_no"),
        ntz_literal(as_of).alias("error_date"),
        "error_msg",
        digits_of_tail("backtrace").alias("error_line_no"),
        F.col("status").cast("string").alias("status"))


def request_errors(rejects: DataFrame, module: str, code: int) -> DataFrame:
    """Rejected requests as error log entries: the reason is the message, the time that of
    the request; no program line failed. ``status`` takes its default."""
    from remitlake.operators.validation import with_defaults
    entries = rejects.select(
        F.lit(module).alias("module_name"), "request_id", F.lit(code).cast("long").alias("error_no"),
        whole_second("requested_at").alias("error_date"), F.col("reject_reason").alias("error_msg"),
        F.lit(None).cast("string").alias("error_line_no"))
    return with_defaults(entries, {"status": "A"})


def backtrace_of(error: BaseException) -> str:
    """A backtrace whose tail names the line where ``error`` was raised."""
    frames = traceback.extract_tb(error.__traceback__)
    where = frames[-1] if frames else None
    tail = f"at line {where.lineno}\n" if where else ""
    return "".join(traceback.format_exception_only(type(error), error)) + tail


@contextlib.contextmanager
def logged(spark: SparkSession, log_path: str, module: str, code: int):
    """Run a job step; on failure append an error-log row and raise ``JobFailed``."""
    try:
        yield
    except Exception as error:
        message = str(error) or type(error).__name__
        failures = spark.createDataFrame(
            [(module, code, message, backtrace_of(error))],
            "module_name string, error_no long, error_msg string, backtrace string")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        error_log_rows(failures, now).coalesce(1).write.mode("append").parquet(log_path)
        raise JobFailed(module, code, message) from error


def read_error_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(ERROR_LOG).parquet(log_path)


ERROR_LOG_SQL = f"""
SELECT 'SP_CUST_PAYMENT_DTLS' AS module_name, request_id, -20455::BIGINT AS error_no,
  date_trunc('second', requested_at) AS error_date, reject_reason AS error_msg,
  NULL::VARCHAR AS error_line_no, 'A' AS status
FROM ({RECORD_PAYMENT_REJECTS_SQL})
UNION ALL
SELECT 'SP_NOTIFICATIONS', request_id, -20300, date_trunc('second', requested_at), reject_reason, NULL, 'A'
FROM ({RECORD_NOTIFICATION_REJECTS_SQL})
"""
