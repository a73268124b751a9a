"""Jobs over the bank feed and the bank master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.dates import DateLike
from remitlake.operators.upsert import feed_of, upsert_banks
from remitlake.sources import feed
from remitlake.sources.tables import read_table

DEFAULT_RUN_DATE = "2025-07-16"
SPAN_RUN_DATES = ("2025-06-01", "2025-08-01")


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return feed.checked_records(read_table(spark, folder, "bank_feed_lines"))


def bank_feed_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every accepted feed line, over all files."""
    return feed.accepted_lines(_checked(spark, folder))


def bank_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected feed line with its reason."""
    return feed.rejected_lines(_checked(spark, folder))


def _load(spark: SparkSession, folder: str, run_date: DateLike, with_change: bool) -> DataFrame:
    banks = read_table(spark, folder, "banks")
    accepted = feed_of(bank_feed_accepted(spark, folder), feed.feed_file_name(run_date))
    return upsert_banks(banks, accepted, with_change=with_change)


def load_banks(spark: SparkSession, folder: str,
               run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The bank master after loading the feed file dated ``run_date`` (unchanged
    without one)."""
    return _load(spark, folder, run_date, with_change=False)


def bank_upsert_changes(spark: SparkSession, folder: str,
                        run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """For each bank of the loaded master: inserted, updated or untouched."""
    return _load(spark, folder, run_date, with_change=True).select(
        "bank_id", "bank_name", "change")


def replay_bank_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The master after applying every feed file in date order."""
    return upsert_banks(read_table(spark, folder, "banks"), bank_feed_accepted(spark, folder))


def feed_availability(spark: SparkSession, folder: str,
                      first: DateLike = SPAN_RUN_DATES[0],
                      last: DateLike = SPAN_RUN_DATES[1]) -> DataFrame:
    """Per run date of the span: the expected feed file, whether it exists, and its
    data, accepted and rejected line counts."""
    lines = read_table(spark, folder, "bank_feed_lines")
    present = lines.select("file_name").distinct().withColumn("has_file", F.lit(True))
    counts = (feed.checked_records(lines).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count(F.when(F.col("reject_reason").isNull(), F.lit(1))).alias("accepted_lines"),
                   F.count(F.col("reject_reason")).alias("rejected_lines")))
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))).alias("run_date"))
    named = days.withColumn("file_name", F.concat(
        F.lit("NEW_BANK_DTLS_"), F.date_format("run_date", "dd_MM_yyyy"), F.lit(".CSV")))
    zero = F.lit(0).cast("long")
    return (named.join(present, "file_name", "left").join(counts, "file_name", "left")
            .select("run_date", "file_name",
                    F.coalesce("has_file", F.lit(False)).alias("has_file"),
                    F.coalesce("data_lines", zero).alias("data_lines"),
                    F.coalesce("accepted_lines", zero).alias("accepted_lines"),
                    F.coalesce("rejected_lines", zero).alias("rejected_lines")))


FEED_AVAILABILITY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS run_date
              FROM generate_series(DATE '2025-06-01', DATE '2025-08-01', INTERVAL 1 DAY) t(d)),
named AS (SELECT run_date, 'NEW_BANK_DTLS_' || strftime(run_date, '%d_%m_%Y') || '.CSV' AS file_name
          FROM days),
present AS (SELECT DISTINCT file_name FROM bank_feed_lines),
acc AS (SELECT file_name, count(*) AS n FROM (""" + feed.BANK_FEED_ACCEPTED_SQL + """) GROUP BY 1),
rej AS (SELECT file_name, count(*) AS n FROM (""" + feed.BANK_FEED_REJECTS_SQL + """) GROUP BY 1)
SELECT n.run_date, n.file_name, p.file_name IS NOT NULL AS has_file,
  (coalesce(a.n, 0) + coalesce(r.n, 0))::BIGINT AS data_lines,
  coalesce(a.n, 0)::BIGINT AS accepted_lines, coalesce(r.n, 0)::BIGINT AS rejected_lines
FROM named n LEFT JOIN present p USING (file_name) LEFT JOIN acc a USING (file_name)
LEFT JOIN rej r USING (file_name)
"""


def bank_master_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the bank master: one per feed file date, each the master after
    applying the feed files up to that date in order, computed in one set-based job.
    A file whose lines were all rejected gives a version too, equal to the one before."""
    from remitlake.operators.upsert import master_versions
    accepted = bank_feed_accepted(spark, folder)
    file_dates = read_table(spark, folder, "bank_feed_lines").select(
        feed.file_date(F.col("file_name")).alias("feed_date")).distinct()
    dates = sorted(r[0] for r in file_dates.collect() if r[0] is not None)
    banks = read_table(spark, folder, "banks")
    if not dates:
        return banks.where(F.lit(False)).select(
            F.lit(None).cast("date").alias("feed_date"), *banks.columns)
    return master_versions(banks, accepted, dates).withColumnRenamed("version", "feed_date") \
        .select("feed_date", *banks.columns)


def bank_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each bank's details, with the dates it was in force."""
    from remitlake.operators.bank_history import bank_change_history as history
    return history(read_table(spark, folder, "banks"), bank_feed_accepted(spark, folder))
