"""Upserting the bank master from accepted feed lines, matched by exact bank name.

A matched master row takes the feed line's address, phones, emails and status,
nulls included, and keeps its ``bank_id``; an unmatched feed name becomes a new
row whose id follows the master's largest, in line order, without gaps; nothing
is deleted.  Presence flags from the join decide which side wins, so a feed null
overwrites (``coalesce`` would not).  Reloading the same file changes nothing.

Because which lines a file accepts never depends on the master, applying many
files in date order collapses into one set operation: each name ends with the
values of its last accepted line, and new names are numbered by first appearance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.numbering import dense_number
from remitlake.schemas import BANK_COLUMNS

FEED_FIELDS = {  # master column <- feed field
    "bank_address": "bank_address",
    "phone_no_1": "phone_no_1",
    "phone_no_2": "phone_no_2",
    "email_1": "email_id_1",
    "email_2": "email_id_2",
    "status": "status",
}


def _line_order(feed: DataFrame) -> Column:
    """An integer that orders feed lines by file date, then line number."""
    return (F.unix_date(F.col("feed_date")).cast("long") * F.lit(1 << 32)
            + F.col("line_no"))


def _first_new_id(banks: DataFrame) -> Column:
    """One past the master's largest bank id (301 for an empty master), as a scalar
    subquery evaluated inside the same job rather than a round trip to the driver."""
    return F.coalesce(banks.select(F.max("bank_id")).scalar(), F.lit(300)) + F.lit(1)


def upsert_banks(banks: DataFrame, feed: DataFrame, with_change: bool = False) -> DataFrame:
    """Apply accepted feed lines (of one or more files) to the master.

    ``feed`` holds accepted lines with ``feed_date`` and ``line_no``; names are
    unique within a file.  When several files name a bank, the latest line wins.
    With ``with_change`` a column tells inserted, updated or untouched."""
    order = _line_order(feed)
    latest = (feed.withColumn("_order", order)
              .groupBy("bank_name")
              .agg(F.max_by(F.struct(*[F.col(f).alias(f) for f in FEED_FIELDS.values()]),
                            F.col("_order")).alias("_feed"),
                   F.min("_order").alias("_first")))
    master = banks.select(*BANK_COLUMNS).withColumn("_in_master", F.lit(True))
    joined = master.join(latest.withColumn("_in_feed", F.lit(True)), "bank_name", "left")
    matched = F.coalesce(F.col("_in_feed"), F.lit(False))
    kept = joined.select(
        "bank_id", "bank_name",
        *[F.when(matched, F.col(f"_feed.{src}")).otherwise(F.col(dst)).alias(dst)
          for dst, src in FEED_FIELDS.items()],
        F.when(matched, F.lit("updated")).otherwise(F.lit("untouched")).alias("change"))
    new_names = latest.join(master.select("bank_name"), "bank_name", "left_anti")
    inserted = dense_number(new_names, "_first", "bank_id", start=_first_new_id(banks)).select(
        "bank_id", "bank_name",
        *[F.col(f"_feed.{src}").alias(dst) for dst, src in FEED_FIELDS.items()],
        F.lit("inserted").alias("change"))
    result = kept.unionByName(inserted)
    return result if with_change else result.drop("change")


def feed_of(accepted: DataFrame, file_name: str) -> DataFrame:
    return accepted.where(F.col("file_name") == file_name)


def _upsert_sql(feed_filter: str, change: bool) -> str:
    from remitlake.sources.feed import FEED_CHECKED_CTE
    pick = ", change" if change else ""
    return FEED_CHECKED_CTE + f""",
acc AS (
  SELECT *, epoch(feed_date)::BIGINT // 86400 * 4294967296 + line_no AS ord
  FROM checked WHERE reject_reason IS NULL AND {feed_filter}),
latest AS (
  SELECT bank_name, arg_max(struct_pack(bank_address, phone_no_1, phone_no_2, email_id_1,
           email_id_2, status), ord) AS v, min(ord) AS first_ord
  FROM acc GROUP BY bank_name),
kept AS (
  SELECT b.bank_id, b.bank_name,
    CASE WHEN l.bank_name IS NULL THEN b.bank_address ELSE l.v.bank_address END AS bank_address,
    CASE WHEN l.bank_name IS NULL THEN b.phone_no_1 ELSE CAST(l.v.phone_no_1 AS BIGINT) END AS phone_no_1,
    CASE WHEN l.bank_name IS NULL THEN b.phone_no_2 ELSE CAST(l.v.phone_no_2 AS BIGINT) END AS phone_no_2,
    CASE WHEN l.bank_name IS NULL THEN b.email_1 ELSE l.v.email_id_1 END AS email_1,
    CASE WHEN l.bank_name IS NULL THEN b.email_2 ELSE l.v.email_id_2 END AS email_2,
    CASE WHEN l.bank_name IS NULL THEN b.status ELSE l.v.status END AS status,
    CASE WHEN l.bank_name IS NULL THEN 'untouched' ELSE 'updated' END AS change
  FROM banks b LEFT JOIN latest l ON b.bank_name = l.bank_name),
inserted AS (
  SELECT ((SELECT coalesce(max(bank_id), 300) FROM banks)
          + row_number() OVER (ORDER BY first_ord))::BIGINT AS bank_id,
    l.bank_name, l.v.bank_address, CAST(l.v.phone_no_1 AS BIGINT), CAST(l.v.phone_no_2 AS BIGINT),
    l.v.email_id_1, l.v.email_id_2, l.v.status, 'inserted'
  FROM latest l WHERE l.bank_name NOT IN (SELECT bank_name FROM banks WHERE bank_name IS NOT NULL)),
result AS (SELECT * FROM kept UNION ALL SELECT * FROM inserted)
SELECT bank_id, bank_name, bank_address, phone_no_1, phone_no_2, email_1, email_2, status{pick}
FROM result
"""


_DEFAULT_FILE = "file_name = 'NEW_BANK_DTLS_16_07_2025.CSV'"
LOAD_BANKS_SQL = _upsert_sql(_DEFAULT_FILE, change=False)
REPLAY_BANK_FEEDS_SQL = _upsert_sql("true", change=False)
BANK_UPSERT_CHANGES_SQL = ("SELECT bank_id, bank_name, change FROM ("
                           + _upsert_sql(_DEFAULT_FILE, change=True) + ")")


def master_versions(banks: DataFrame, feed: DataFrame, versions: list,
                    known: DataFrame | None = None) -> DataFrame:
    """The master after each of several feed dates at once, as (version, bank...) rows.

    ``versions`` are the feed dates (a short list, one per file).  A feed line is
    in effect from its file's date until the next line naming the same bank, so each
    line is exploded over the versions of that interval only, and every base row
    over all versions: the rows produced are exactly the versions' masters, with no
    pairing of lines against dates.  New names get one id each, by first appearance,
    the same in every version; the result for the last version equals
    :func:`upsert_banks` over all the lines. ``known`` (bank_name, bank_id) are ids given
    before, which their names keep; other new names are numbered above them."""
    dates = F.array(*[F.lit(str(v)).cast("date") for v in versions])
    order = _line_order(feed)
    same_name = Window.partitionBy("bank_name").orderBy("_order")
    effective = (feed.withColumn("_order", order)
                 .withColumn("_until", F.lead("feed_date").over(same_name))
                 .withColumn("version", F.explode(F.filter(
                     dates, lambda d: (d >= F.col("feed_date"))
                     & (F.col("_until").isNull() | (d < F.col("_until"))))))
                 .select("version", "bank_name", *[F.col(f).alias(f"_{f}") for f in FEED_FIELDS.values()]))
    master = banks.select(*BANK_COLUMNS)
    base = master.withColumn("version", F.explode(dates))
    matched = F.col("_matched").isNotNull()
    kept = (base.join(effective.withColumn("_matched", F.lit(True)), ["version", "bank_name"], "left")
            .select("version", "bank_id", "bank_name",
                    *[F.when(matched, F.col(f"_{src}")).otherwise(F.col(dst)).alias(dst)
                      for dst, src in FEED_FIELDS.items()]))
    firsts = (feed.withColumn("_order", order).groupBy("bank_name").agg(F.min("_order").alias("_first"))
              .join(master.select("bank_name"), "bank_name", "left_anti"))
    if known is None:
        ids = dense_number(firsts, "_first", "bank_id", start=_first_new_id(banks)).select("bank_name", "bank_id")
    else:
        everyone = banks.select("bank_id").union(known.select("bank_id"))
        ids = (dense_number(firsts.join(known, "bank_name", "left_anti"), "_first", "bank_id", start=_first_new_id(everyone))
               .select("bank_name", "bank_id")
               .union(firsts.join(known, "bank_name").select("bank_name", "bank_id")))
    inserted = effective.join(ids, "bank_name", "inner").select(
        "version", "bank_id", "bank_name",
        *[F.col(f"_{src}").alias(dst) for dst, src in FEED_FIELDS.items()])
    return kept.unionByName(inserted)
