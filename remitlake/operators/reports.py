"""The daily reports: per-bank totals, per-status-and-bank detail files, their
manifest, their exact text lines, and the writers that publish them as named CSV
files.

Lines are built with column expressions (no Python per row) and numbered by many tasks.
Every file is then written by one task in line order and renamed to its name.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.functions.dates import DateLike, file_stamp, report_date_text
from remitlake.functions.text import csv_field, csv_line, decimal_text
from remitlake.operators.numbering import dense_number
from remitlake.operators.totals import success_total
from remitlake.schemas import DETAIL_HEADER, PAYMENT_COLUMNS, STATUS_WORDS, TOTALS_HEADER
from remitlake.sources import files


def totals_file_name(run_date: DateLike) -> str:
    return f"DAILY_BANK_AMOUNT_RPT_{file_stamp(run_date)}.CSV"


def detail_file_name(bank: Column, status: Column, run_date: DateLike | Column) -> Column:
    """``<bank>_<SUCCESS|FAILURE|PENDING>_TRAN_DTLS_<stamp>.CSV``; empty bank part for
    a null bank."""
    stamp = F.date_format(run_date, "dd_MM_yyyy") if isinstance(run_date, Column) else F.lit(file_stamp(run_date))
    word = F.lit(None).cast("string")
    for code, name in STATUS_WORDS.items():
        word = F.when(status == code, F.lit(name)).otherwise(word)
    return F.concat(F.coalesce(bank, F.lit("")), F.lit("_"), word, F.lit("_TRAN_DTLS_"), stamp, F.lit(".CSV"))


def report_manifest(routed: DataFrame, run_date: DateLike) -> DataFrame:
    """Every detail file of the day: status, bank, file name and data-row count (0
    for a null bank, whose file holds only the header)."""
    pairs = routed.groupBy("tran_status", F.col("tran_to_bank").alias("bank_name")) \
        .agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.select(
        "tran_status", "bank_name",
        detail_file_name(F.col("bank_name"), F.col("tran_status"), run_date).alias("file_name"),
        F.when(F.col("bank_name").isNull(), F.lit(0)).otherwise(F.col("_rows"))
        .cast("long").alias("row_count"))


def bank_detail_reports(routed: DataFrame, run_date: DateLike) -> DataFrame:
    """The routed rows that go to a bank's detail file, with that file's name."""
    return (routed.where(F.col("tran_to_bank").isNotNull())
            .select(detail_file_name(F.col("tran_to_bank"), F.col("tran_status"),
                                     run_date).alias("file_name"), *PAYMENT_COLUMNS))


def detail_line() -> Column:
    """One detail row as a CSV line: eleven fields, numbers as plain text, dates as
    DD-MON-YY, null as an empty field."""
    text = [
        F.col("tran_id").cast("string"),
        decimal_text("tran_amount"),
        report_date_text("tran_date"),
        F.col("tran_from_account").cast("string"),
        F.col("tran_to_account").cast("string"),
        csv_field("tran_to_bank"),
        csv_field("ifsc_code"),
        csv_field("tran_status"),
        F.col("tran_type_id").cast("string"),
        decimal_text("tran_charges"),
        csv_field("status"),
    ]
    return csv_line(*text)


def bank_detail_lines(routed: DataFrame, run_date: DateLike) -> DataFrame:
    """Every line of every detail file: the header as line 1, then the file's rows by
    ascending ``tran_id``.  Line numbers come from bucketed dense numbering, so a
    large bank's file is numbered by many tasks."""
    # an empty bank name and a null one share a file, and so a header
    names = report_manifest(routed, run_date).select("file_name").distinct()
    headers = names.select("file_name", F.lit(1).cast("long").alias("line_no"),
                              F.lit(DETAIL_HEADER).alias("line"))
    rows = bank_detail_reports(routed, run_date).select(
        "file_name", "tran_id", detail_line().alias("line"))
    numbered = dense_number(rows, "tran_id", "line_no", start=2, by=["file_name"])
    return headers.unionByName(numbered.select("file_name", "line_no", "line"))


def daily_totals_report_lines(totals: DataFrame, run_date: DateLike) -> DataFrame:
    """The totals report's lines: header, then one line per bank in UTF-8 byte order
    of the name, the null bank first.  ``totals`` has one row per bank, so the
    ordering window runs over that small aggregate only."""
    name = totals_file_name(run_date)
    order = Window.orderBy(F.col("bank_name").asc_nulls_first())
    body = totals.select(
        F.lit(name).alias("file_name"),
        (F.row_number().over(order) + 1).cast("long").alias("line_no"),
        total_line().alias("line"))
    header = totals.sparkSession.createDataFrame(
        [(name, 1, TOTALS_HEADER)], "file_name string, line_no long, line string")
    return header.unionByName(body)


def total_line() -> Column:
    """One bank's total as a CSV line."""
    return csv_line(csv_field("bank_name"), decimal_text("total_tran_amount"))


def dated_totals(routed: DataFrame) -> DataFrame:
    """Each bank's total and its report file, for the routed rows of many run dates (``run_date``)."""
    name = F.concat(F.lit("DAILY_BANK_AMOUNT_RPT_"), F.date_format("run_date", "dd_MM_yyyy"), F.lit(".CSV"))
    return (routed.where(F.col("tran_status") == "S")
            .groupBy("run_date", F.col("tran_to_bank").alias("bank_name"))
            .agg(success_total().alias("total_tran_amount")).withColumn("file_name", name))


def dated_details(routed: DataFrame) -> DataFrame:
    """The routed rows of many run dates (``run_date``), each with its detail file."""
    return routed.withColumn("file_name", detail_file_name(
        F.col("tran_to_bank"), F.col("tran_status"), F.col("run_date")))


def dated_lines(routed: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Every line of every report file of ``run_dates``, in no order: file_name and line."""
    details = dated_details(routed)
    headers = routed.sparkSession.createDataFrame(
        [(totals_file_name(r), TOTALS_HEADER) for r in run_dates], "file_name string, line string")
    return (headers.unionByName(dated_totals(routed).select("file_name", total_line().alias("line")))
            .unionByName(details.select("file_name").distinct().withColumn("line", F.lit(DETAIL_HEADER)))
            .unionByName(details.where(F.col("tran_to_bank").isNotNull()).select("file_name", detail_line().alias("line"))))


_UNSAFE = re.compile(r"[%/\\:\x00-\x1f\x7f]")


def safe_file_name(name: str) -> str:
    """A report file name usable on any file system: path separators, colons, control
    characters and percent signs become ``%`` and their code, so names stay different."""
    return _UNSAFE.sub(lambda found: f"%{ord(found[0]):02X}", name)


def write_lines(spark: SparkSession, lines: DataFrame, names: list[str], folder: str) -> dict[str, str]:
    """Write ``lines`` (file_name, line_no, line) as one text file per name into ``folder``.

    Returns the path of each of ``names``. Lines are rendered and numbered by all tasks;
    then each file is streamed by one task in line order, whatever its size, with as many
    tasks as the shuffle has partitions. Spark writes into ``folder/_staging``, one folder per
    file keyed by a 64-bit hash of its name, and the files are renamed from there.

    The key is numeric on purpose: for a string partition column the writer sorts
    on a null-normalised copy of the key, which drops the line order; with a number
    the writer's required ordering is a prefix of (key, line_no) and no sort is added.
    """
    if not names:
        return {}
    staging = f"{folder}/_staging"
    keys = {r[0]: r[1] for r in spark.createDataFrame([(n,) for n in names], "file_name string")
            .select("file_name", F.xxhash64("file_name").alias("k")).collect()}
    if len(set(keys.values())) != len(keys):
        raise ValueError("two report file names share a 64-bit key; rename one")
    (lines.withColumn("file_key", F.xxhash64("file_name"))
     .repartition("file_key")
     .sortWithinPartitions("file_key", "line_no")
     .select("file_key", "line")
     .write.mode("errorifexists").option("lineSep", "\n").option("maxRecordsPerFile", 0)
     # Tasks move their own files into place (in parallel) instead of the driver
     # moving every file at job end; safe because the folder is an unpublished
     # attempt until the caller commits it.
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy("file_key").text(staging))
    written = files.list_tree(spark, staging, suffix=".txt")
    published = {name: f"{folder}/{safe_file_name(name)}" for name in keys}
    files.rename_into(spark, [(written[f"file_key={keys[name]}"][0], path) for name, path in published.items()])
    return published


DAILY_TOTALS_REPORT_LINES_SQL = """
WITH t AS (
  SELECT tran_to_bank AS bank_name, sum(tran_amount + tran_charges) AS total
  FROM (SELECT DISTINCT * FROM payments WHERE tran_status = 'S'
        AND tran_date >= TIMESTAMP '2025-07-15 00:00:00' AND tran_date < TIMESTAMP '2025-07-16 00:00:00')
  GROUP BY 1),
txt AS (
  SELECT bank_name,
    CASE WHEN total IS NULL THEN ''
      ELSE regexp_replace(regexp_replace(CAST(CAST(total AS DECIMAL(31,2)) AS VARCHAR),
             '(\\.\\d*[1-9])0+$|\\.0+$', '\\1'), '^(-?)0\\.', '\\1.') END AS total_text,
    CASE WHEN bank_name IS NULL THEN ''
      WHEN regexp_matches(bank_name, '[,"\\r\\n]') THEN '"' || replace(bank_name, '"', '""') || '"'
      ELSE bank_name END AS bank_text
  FROM t)
SELECT 'DAILY_BANK_AMOUNT_RPT_16_07_2025.CSV' AS file_name, 1::BIGINT AS line_no,
       'BANK_NAME,TOTAL_TRAN_AMOUNT' AS line
UNION ALL
SELECT 'DAILY_BANK_AMOUNT_RPT_16_07_2025.CSV',
       (1 + row_number() OVER (ORDER BY encode(bank_name) NULLS FIRST))::BIGINT,
       bank_text || ',' || total_text
FROM txt
"""

_ROUTED = """(SELECT DISTINCT * FROM payments WHERE tran_status IN ('S','F','P')
   AND tran_date >= TIMESTAMP '2025-07-15 00:00:00' AND tran_date < TIMESTAMP '2025-07-16 00:00:00')"""

_FILE_NAME = """coalesce(tran_to_bank, '') || '_' ||
  CASE tran_status WHEN 'S' THEN 'SUCCESS' WHEN 'F' THEN 'FAILURE' ELSE 'PENDING' END
  || '_TRAN_DTLS_16_07_2025.CSV'"""

REPORT_MANIFEST_SQL = f"""
SELECT tran_status, tran_to_bank AS bank_name, {_FILE_NAME} AS file_name,
  (CASE WHEN tran_to_bank IS NULL THEN 0 ELSE count(*) END)::BIGINT AS row_count
FROM {_ROUTED} GROUP BY tran_status, tran_to_bank
"""

BANK_DETAIL_REPORTS_SQL = f"""
SELECT {_FILE_NAME} AS file_name, * FROM {_ROUTED} WHERE tran_to_bank IS NOT NULL
"""

BANK_DETAIL_LINES_SQL = f"""
WITH r AS {_ROUTED},
files AS (SELECT DISTINCT {_FILE_NAME} AS file_name FROM r),
body AS (
  SELECT {_FILE_NAME} AS file_name, tran_id,
    concat_ws(',',
      CAST(tran_id AS VARCHAR),
      coalesce(regexp_replace(regexp_replace(CAST(tran_amount AS VARCHAR),
        '(\\.\\d*[1-9])0+$|\\.0+$', '\\1'), '^(-?)0\\.', '\\1.'), ''),
      coalesce(upper(strftime(tran_date, '%d-%b-%y')), ''),
      coalesce(CAST(tran_from_account AS VARCHAR), ''),
      coalesce(CAST(tran_to_account AS VARCHAR), ''),
      CASE WHEN regexp_matches(tran_to_bank, '[,"\\r\\n]') THEN '"' || replace(tran_to_bank, '"', '""') || '"' ELSE tran_to_bank END,
      coalesce(CASE WHEN regexp_matches(ifsc_code, '[,"\\r\\n]') THEN '"' || replace(ifsc_code, '"', '""') || '"' ELSE ifsc_code END, ''),
      coalesce(CASE WHEN regexp_matches(tran_status, '[,"\\r\\n]') THEN '"' || replace(tran_status, '"', '""') || '"' ELSE tran_status END, ''),
      coalesce(CAST(tran_type_id AS VARCHAR), ''),
      coalesce(regexp_replace(regexp_replace(CAST(tran_charges AS VARCHAR),
        '(\\.\\d*[1-9])0+$|\\.0+$', '\\1'), '^(-?)0\\.', '\\1.'), ''),
      coalesce(CASE WHEN regexp_matches(status, '[,"\\r\\n]') THEN '"' || replace(status, '"', '""') || '"' ELSE status END, '')
    ) AS line
  FROM r WHERE tran_to_bank IS NOT NULL)
SELECT file_name, 1::BIGINT AS line_no, '{DETAIL_HEADER}' AS line FROM files
UNION ALL
SELECT file_name, (1 + row_number() OVER (PARTITION BY file_name ORDER BY tran_id))::BIGINT, line
FROM body
"""
