"""The daily bank feed: comma-separated text files ``NEW_BANK_DTLS_<DD_MM_YYYY>.CSV``
with a header line and seven positional fields, no quoting convention.

Feeds arrive either as files in a folder or as the ``bank_feed_lines`` table (one
row per file line).  Both are parsed the same way: every field is read as text
first, then conformed to the declared seven-column schema; lines that do not
conform are quarantined with a reason instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.functions.dates import DateLike, file_stamp
from remitlake.functions.text import byte_length
from remitlake.schemas import FEED_FIELDS, FEED_FILE_PREFIX, FEED_PHONE_FIELDS, FEED_TEXT_LIMITS

MAX_PHONE = 2 ** 63
FILE_DATE_PATTERN = r"^NEW_BANK_DTLS_(\d{2}_\d{2}_\d{4})\.CSV$"


def feed_file_name(run_date: DateLike) -> str:
    """The feed file to load on ``run_date``."""
    return f"{FEED_FILE_PREFIX}{file_stamp(run_date)}.CSV"


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files in a folder as (file_name, line_no, line) rows.

    Each file is read whole (feeds are bank masters, a few KB), split at ``\\n`` and
    numbered from 1, so line numbers are exact; a ``\\r`` before the ``\\n`` stays on
    the line and is removed by :func:`feed_records` like any other."""
    raw = (spark.read.text(f"{folder.rstrip('/')}/{FEED_FILE_PREFIX}*.CSV", wholetext=True)
           .select(F.col("_metadata.file_name").alias("file_name"), "value"))
    return file_lines(raw)


def file_lines(raw: DataFrame) -> DataFrame:
    """(file_name, value) whole-file rows to (file_name, line_no, line) rows."""
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (raw.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def file_date(file_name: Column) -> Column:
    """The date in a feed file name (DD_MM_YYYY), null for other names."""
    stamp = F.regexp_extract(file_name, FILE_DATE_PATTERN, 1)
    return F.to_date(F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("dd_MM_yyyy")))


def feed_records(lines: DataFrame) -> DataFrame:
    """Data lines of feed files with their seven text fields.

    Line 1 (the header) is skipped; one trailing carriage return is removed and
    lines then empty are skipped.  The line splits at every comma; missing trailing
    fields are null, extra fields ignored, empty fields null, text kept exactly."""
    text = F.when(F.col("line").endswith("\r"),
                  F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    body = (lines.where(F.col("line_no") != 1)
            .withColumn("_text", text)
            .where(F.col("_text") != ""))
    parts = F.split(F.col("_text"), ",", -1)
    fields = [F.nullif(F.get(parts, i), F.lit("")).alias(name)
              for i, name in enumerate(FEED_FIELDS)]
    return body.select("file_name", "line_no", "line",
                       file_date(F.col("file_name")).alias("feed_date"), *fields)


def _bad_phone(field: str) -> Column:
    value = F.col(field)
    digits = value.rlike(r"\A[0-9]+\z")
    number = value.try_cast("decimal(38,0)")
    fits = F.coalesce(number < F.lit(str(MAX_PHONE)).cast("decimal(38,0)"), F.lit(False))
    return value.isNotNull() & ~(digits & fits)


def _first_reason() -> Column:
    too_long = None
    for field, limit in FEED_TEXT_LIMITS.items():
        over = F.coalesce(byte_length(field) > limit, F.lit(False))
        too_long = over if too_long is None else (too_long | over)
    bad_number = _bad_phone(FEED_PHONE_FIELDS[0]) | _bad_phone(FEED_PHONE_FIELDS[1])
    return (F.when(F.col("bank_name").isNull(), F.lit("null_name"))
            .when(too_long, F.lit("too_long"))
            .when(bad_number, F.lit("bad_number")))


def checked_records(lines: DataFrame) -> DataFrame:
    """Every data line with its fields and ``reject_reason`` (null when accepted).

    A name on two or more lines of one file that pass the other checks rejects all
    of them; the count runs in a window over (file, name), which holds only the
    lines of one name in one file."""
    records = feed_records(lines).withColumn("reject_reason", _first_reason())
    same_name = Window.partitionBy("file_name", "bank_name")
    passing = F.count(F.when(F.col("reject_reason").isNull(), F.lit(1))).over(same_name)
    return records.withColumn(
        "reject_reason",
        F.when(F.col("reject_reason").isNull() & (passing > 1), F.lit("repeated_name"))
        .otherwise(F.col("reject_reason")))


ACCEPTED_COLUMNS = ["file_name", "line_no", "feed_date", *FEED_FIELDS]


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Typed seven-column rows of the accepted lines."""
    return (checked.where(F.col("reject_reason").isNull())
            .select("file_name", "line_no", "feed_date", "bank_name", "bank_address",
                    F.col("phone_no_1").cast("long").alias("phone_no_1"),
                    F.col("phone_no_2").cast("long").alias("phone_no_2"),
                    "email_id_1", "email_id_2", "status"))


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The quarantined lines: raw text as stored and the first reason that applies."""
    return (checked.where(F.col("reject_reason").isNotNull())
            .select("file_name", "line_no", "line", "reject_reason"))


FEED_CHECKED_CTE = """
WITH body AS (
  SELECT file_name, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM bank_feed_lines WHERE line_no <> 1),
f AS (
  SELECT file_name, line_no, line, string_split(t, ',') AS p FROM body WHERE t <> ''),
r AS (
  SELECT file_name, line_no, line,
    CAST(strptime(regexp_extract(file_name, '^NEW_BANK_DTLS_(\\d{2}_\\d{2}_\\d{4})\\.CSV$', 1), '%d_%m_%Y') AS DATE) AS feed_date,
    nullif(p[1], '') AS bank_name, nullif(p[2], '') AS bank_address,
    nullif(p[3], '') AS phone_no_1, nullif(p[4], '') AS phone_no_2,
    nullif(p[5], '') AS email_id_1, nullif(p[6], '') AS email_id_2, nullif(p[7], '') AS status
  FROM f),
c AS (
  SELECT *, CASE
    WHEN bank_name IS NULL THEN 'null_name'
    WHEN coalesce(strlen(bank_name) > 30, false) OR coalesce(strlen(bank_address) > 50, false)
      OR coalesce(strlen(email_id_1) > 30, false) OR coalesce(strlen(email_id_2) > 30, false)
      OR coalesce(strlen(status) > 10, false) THEN 'too_long'
    WHEN (phone_no_1 IS NOT NULL AND NOT coalesce(regexp_full_match(phone_no_1, '[0-9]+')
            AND TRY_CAST(phone_no_1 AS DECIMAL(38,0)) < 9223372036854775808::DECIMAL(38,0), false))
      OR (phone_no_2 IS NOT NULL AND NOT coalesce(regexp_full_match(phone_no_2, '[0-9]+')
            AND TRY_CAST(phone_no_2 AS DECIMAL(38,0)) < 9223372036854775808::DECIMAL(38,0), false))
      THEN 'bad_number' END AS reason0
  FROM r),
checked AS (
  SELECT *, CASE WHEN reason0 IS NULL AND count(*) FILTER (WHERE reason0 IS NULL)
                   OVER (PARTITION BY file_name, bank_name) > 1 THEN 'repeated_name'
                 ELSE reason0 END AS reject_reason
  FROM c)
"""

BANK_FEED_ACCEPTED_SQL = FEED_CHECKED_CTE + """
SELECT file_name, line_no, feed_date, bank_name, bank_address,
       CAST(phone_no_1 AS BIGINT) AS phone_no_1, CAST(phone_no_2 AS BIGINT) AS phone_no_2,
       email_id_1, email_id_2, status
FROM checked WHERE reject_reason IS NULL
"""

BANK_FEED_REJECTS_SQL = FEED_CHECKED_CTE + """
SELECT file_name, line_no, line, reject_reason FROM checked WHERE reject_reason IS NOT NULL
"""
