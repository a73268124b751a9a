"""The daily close: load the bank feed, split the previous day's payments, and write
the totals and detail reports, as one entry point for a run date or a range.

Every step writes through a :class:`~remitlake.sources.store.Store`: its output
goes to a fresh attempt folder and is published by a commit record only once
complete.  Hence a rerun replaces a date's outputs, and a close stopped at any
point is finished by running it again: uncommitted attempts are never read, bank
ids come from the master committed before the run date, and routed rows and report
lines are recomputed from committed inputs, so nothing is added twice.

The payment steps take a list of run dates, so a backfill is the same plan over a
range: one pruned scan, one dedup shuffle and one partitioned write for all days,
instead of a job per day.  Only the bank master, a small table whose versions chain
from date to date, is applied file by file.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.functions.dates import DateLike, as_date, date_range, ntz_literal
from remitlake.operators import reports, totals
from remitlake.operators.errors import logged
from remitlake.operators.numbering import dense_number
from remitlake.operators.routing import is_routed_status
from remitlake.operators.upsert import master_versions
from remitlake.schemas import (
    DETAIL_HEADER, ERROR_CODE_LOAD, ERROR_CODE_PROCESS, MODULE_BANK_LOAD, MODULE_DETAILS,
    MODULE_SPLIT, MODULE_TOTALS, PAYMENT_COLUMNS, PAYMENTS, ROUTED_STATUSES, TOTALS_HEADER)
from remitlake.session import saved, shared_dir
from remitlake.sources import feed, files
from remitlake.sources.payments_table import read_payments
from remitlake.sources.store import Store
from remitlake.sources.tables import read_table

STEP_BANKS = "load_banks"
STEP_SPLIT = "split_by_status"
STEP_TOTALS = "daily_bank_totals"
STEP_DETAILS = "bank_detail_reports"
STEPS = (STEP_BANKS, STEP_SPLIT, STEP_TOTALS, STEP_DETAILS)

_MODULES = {STEP_BANKS: (MODULE_BANK_LOAD, ERROR_CODE_LOAD),
            STEP_SPLIT: (MODULE_SPLIT, ERROR_CODE_PROCESS),
            STEP_TOTALS: (MODULE_TOTALS, ERROR_CODE_PROCESS),
            STEP_DETAILS: (MODULE_DETAILS, ERROR_CODE_PROCESS)}

MANIFEST_SCHEMA = "run_date date, file_name string, kind string, row_count long, path string"
ROUTED_DATA = [f for f in PAYMENTS.fields if f.name != "tran_status"]


def _unit(run_date: dt.date) -> str:
    return f"run_date={run_date.isoformat()}"


def _day_unit(day: dt.date) -> str:
    return f"day={day.isoformat()}"


@dataclass
class DailyClose:
    """The close over the tables in ``source`` with its outputs under ``root``.

    With ``recorded`` it also covers the payments that were recorded under ``root``. With
    ``given`` it covers those payments instead of the table's."""

    spark: SparkSession
    source: str
    root: str
    recorded: bool = False
    given: DataFrame | None = None
    _store: Store = field(init=False)

    def __post_init__(self):
        self._store = Store(self.spark, self.root)

    # -- inputs -------------------------------------------------------------------

    @property
    def store(self) -> Store:
        return self._store

    @property
    def error_log_path(self) -> str:
        return f"{self.root}/error_log"

    def payments(self) -> DataFrame:
        rows = read_table(self.spark, self.source, "payments") if self.given is None else self.given
        rows = rows.select(*PAYMENT_COLUMNS)
        if self.recorded:
            for path in self.store.committed("payments").values():
                rows = rows.unionByName(read_payments(self.spark, f"{path}/accepted").select(*PAYMENT_COLUMNS))
        return rows

    def feed_lines(self) -> DataFrame:
        return read_table(self.spark, self.source, "bank_feed_lines")

    # -- bank master ----------------------------------------------------------------

    def master(self, as_of: DateLike | None = None, before: bool = False) -> DataFrame:
        """The bank master committed for ``as_of`` (the latest version on or, with
        ``before``, strictly before that date); the initial master when none."""
        versions = self.store.committed("banks")
        if as_of is not None:
            bound = _unit(as_date(as_of))
            versions = {u: p for u, p in versions.items()
                        if (u < bound if before else u <= bound)}
        if not versions:
            return read_table(self.spark, self.source, "banks")
        return self.spark.read.parquet(versions[max(versions)])

    def load_banks(self, run_dates: list[DateLike]) -> list[dt.date]:
        """Upsert the feed file of each run date (those that have one) into the
        master, in date order, writing one master version per such date in one job.
        Returns the dates that had a file.

        When a missed date is caught up, the later versions are built anew on top of it.
        A name keeps the id that any version gave it, and new names get ids above all."""
        dates = sorted({as_date(r) for r in run_dates})
        loaded = self.store.committed("banks")
        known = self.master().select("bank_name", "bank_id") if loaded else None
        later = [dt.date.fromisoformat(u.split("=")[1]) for u in loaded]
        dates = sorted({*dates, *(d for d in later if d > dates[0])})
        names = {feed.feed_file_name(d): d for d in dates}
        lines = self.feed_lines().where(F.col("file_name").isin(list(names)))
        present = sorted(names[r[0]] for r in lines.select("file_name").distinct().collect())
        if not present:
            return []
        checked = feed.checked_records(lines).persist()
        base = self.master(present[0], before=True)
        versions = master_versions(base, feed.accepted_lines(checked), present, known)
        attempt = self.store.new_attempt("banks", f"dates={present[0]}_{present[-1]}")
        versions.write.mode("errorifexists").partitionBy("version").parquet(f"{attempt}/master")
        (feed.rejected_lines(checked).withColumn("version", feed.file_date(F.col("file_name")))
         .write.mode("errorifexists").partitionBy("version").parquet(f"{attempt}/rejects"))
        checked.unpersist()
        self.store.commit_many("banks", [(_unit(d), f"{attempt}/master/version={d}")
                                         for d in present])
        return present

    def feed_rejects(self, run_date: DateLike) -> DataFrame:
        path = self.store.committed_path("banks", _unit(as_date(run_date)))
        if path is None:
            return self.spark.createDataFrame(
                [], "file_name string, line_no long, line string, reject_reason string")
        attempt, version = path.rsplit("/master/", 1)
        return self.spark.read.parquet(f"{attempt}/rejects/{version}")

    # -- split ------------------------------------------------------------------------

    def split(self, run_dates: list[dt.date]) -> None:
        """Write the S, F and P tables of the day before each run date (one pass)."""
        days = sorted({r - dt.timedelta(days=1) for r in run_dates})
        start, end = days[0], days[-1] + dt.timedelta(days=1)
        wanted = [d.isoformat() for d in days]
        rows = (self.payments()
                .where((F.col("tran_date") >= ntz_literal(start))
                       & (F.col("tran_date") < ntz_literal(end)) & is_routed_status())
                .select(*PAYMENT_COLUMNS)
                .withColumn("tran_day", F.to_date("tran_date"))
                .where(F.col("tran_day").cast("string").isin(wanted)))
        # One range shuffle both removes copies (they share day, status and id) and
        # lays rows out by (day, status, id): each task writes one or two files, and
        # a busy day or status is spread over many tasks.
        routed = rows.repartitionByRange("tran_day", "tran_status", "tran_id").distinct()
        attempt = self.store.new_attempt("routed", f"days={days[0]}_{days[-1]}")
        (routed.write.mode("errorifexists").partitionBy("tran_day", "tran_status")
         .parquet(attempt))
        empty = self.spark.createDataFrame([], PAYMENTS).select(*[f.name for f in ROUTED_DATA])
        for day in days:
            present = set(files.list_dirs(self.spark, f"{attempt}/tran_day={day}"))
            for status in ROUTED_STATUSES:
                if f"tran_status={status}" not in present:
                    empty.write.mode("errorifexists").parquet(
                        f"{attempt}/tran_day={day}/tran_status={status}")
        self.store.commit_many("routed", [(_day_unit(d), f"{attempt}/tran_day={d}")
                                          for d in days])

    def routed(self, days: list[dt.date]) -> DataFrame:
        """The committed routed rows of ``days`` (eleven columns and ``tran_day``).

        Days published by the same attempt are read as one dataset (one file index,
        partition columns from the folders), so a backfill's days cost one listing."""
        committed = self.store.committed("routed")
        by_attempt: dict[str, list[str]] = {}
        for day in days:
            path = committed.get(_day_unit(day))
            if path is None:
                raise RuntimeError(f"the split for {day} has not been committed")
            by_attempt.setdefault(path.rsplit("/tran_day=", 1)[0], []).append(path)
        schema = T.StructType([*PAYMENTS.fields, T.StructField("tran_day", T.DateType())])
        parts = [self.spark.read.schema(schema).option("basePath", attempt).parquet(*paths)
                 .select(*PAYMENT_COLUMNS, "tran_day")
                 for attempt, paths in sorted(by_attempt.items())]
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result

    # -- reports ----------------------------------------------------------------------

    def _publish(self, step: str, run_dates: list[dt.date], lines: DataFrame,
                 manifest: list[tuple[dt.date, str, str, int]], keep: bool) -> None:
        """Write report lines as named files and commit one unit per run date.

        ``manifest`` rows are (run_date, file_name, kind, data rows). With ``keep`` the other
        files of these dates stay as they are and stay listed."""
        attempt = self.store.new_attempt(f"reports_{step}",
                                         f"dates={run_dates[0]}_{run_dates[-1]}")
        published = reports.write_lines(self.spark, lines, [name for _, name, _, _ in manifest], attempt)
        rows = [(r, name, kind, count, published[name]) for r, name, kind, count in manifest]
        if keep:
            rows += [tuple(r) for r in self.outputs(run_dates, (step,)).collect() if r["file_name"] not in published]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{attempt}/_manifest")
        self.store.commit_many(f"reports_{step}", [(_unit(r), f"{attempt}/_manifest")
                                                   for r in run_dates])

    def write_totals(self, run_dates: list[dt.date], keep: bool = False) -> None:
        """DAILY_BANK_AMOUNT_RPT_<stamp>.CSV for each run date, header only when the
        day has no successes."""
        days = [r - dt.timedelta(days=1) for r in run_dates]
        routed = self.routed(days).withColumn("run_date", F.date_add("tran_day", 1))
        sums = reports.dated_totals(routed)
        order = Window.partitionBy("run_date").orderBy(F.col("bank_name").asc_nulls_first())
        body = sums.select("file_name", (F.row_number().over(order) + 1).cast("long").alias("line_no"),
                           reports.total_line().alias("line"))
        headers = self.spark.createDataFrame(
            [(reports.totals_file_name(r), 1, TOTALS_HEADER) for r in run_dates],
            "file_name string, line_no long, line string")
        counts = {r["run_date"]: r["n"] for r in
                  sums.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
        manifest = [(r, reports.totals_file_name(r), "totals", counts.get(r, 0)) for r in run_dates]
        self._publish(STEP_TOTALS, run_dates, headers.unionByName(body), manifest, keep)

    def write_details(self, run_dates: list[dt.date], only: DataFrame | None = None) -> None:
        """One detail file per status and bank of each day, header-only for a null
        bank, none for a bank and status without rows. With ``only`` (file_name), just
        those files are written and the others stay."""
        days = [r - dt.timedelta(days=1) for r in run_dates]
        routed = self.routed(days).withColumn("run_date", F.date_add("tran_day", 1))
        named = reports.dated_details(routed)
        if only is not None:
            named = named.join(only, "file_name", "left_semi")
        # an empty bank name and a null one share a file
        manifest = [(r["run_date"], r["file_name"], "detail", r["n"]) for r in
                    named.groupBy("run_date", "file_name").agg(F.count("tran_to_bank").alias("n")).collect()]
        rows = named.where(F.col("tran_to_bank").isNotNull()).select(
            "file_name", "tran_id", reports.detail_line().alias("line"))
        numbered = dense_number(rows, "tran_id", "line_no", start=2, by=["file_name"])
        headers = self.spark.createDataFrame([(m[1], 1, DETAIL_HEADER) for m in manifest],
                                             "file_name string, line_no long, line string")
        lines = headers.unionByName(numbered.select("file_name", "line_no", "line"))
        self._publish(STEP_DETAILS, run_dates, lines, manifest, keep=only is not None)

    def report_folders(self, run_dates: list[dt.date]) -> list[str]:
        """The folders that the first close of ``run_dates`` wrote its report files to."""
        committed = [self.store.committed(f"reports_{step}") for step in (STEP_TOTALS, STEP_DETAILS)]
        return sorted({paths[_unit(r)].removesuffix("/_manifest")
                       for paths in committed for r in run_dates if _unit(r) in paths})

    def outputs(self, run_dates: list[dt.date], steps: tuple[str, ...] = (STEP_TOTALS, STEP_DETAILS)) -> DataFrame:
        """The committed report files of ``run_dates``: run_date, file_name, kind,
        row_count and path."""
        own: list[tuple[str, dt.date]] = []
        for step in steps:
            committed = self.store.committed(f"reports_{step}")
            own += [(committed[_unit(r)], r) for r in run_dates if _unit(r) in committed]
        if not own:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        # A manifest may list dates that a later attempt has replaced: each date counts
        # only in the manifest committed for it.
        attempt = F.regexp_extract(F.col("_metadata.file_path"), r"/attempt=([^/]*)/", 1)
        current = self.spark.createDataFrame(
            [(path.split("/attempt=")[1].split("/")[0], r) for path, r in own], "_attempt string, run_date date")
        listed = self.spark.read.schema(MANIFEST_SCHEMA).parquet(*sorted({path for path, _ in own}))
        return (listed.withColumn("_attempt", attempt)
                .join(F.broadcast(current), ["_attempt", "run_date"], "left_semi")
                .select("run_date", "file_name", "kind", "row_count", "path"))

    # -- the close ----------------------------------------------------------------------

    def done(self, step: str, run_date: dt.date) -> bool:
        if step == STEP_BANKS:
            return _unit(run_date) in self.store.committed("banks")
        if step == STEP_SPLIT:
            return _day_unit(run_date - dt.timedelta(days=1)) in self.store.committed("routed")
        return _unit(run_date) in self.store.committed(f"reports_{step}")

    def run(self, run_dates: list[DateLike], steps: tuple[str, ...] = STEPS,
            resume: bool = False) -> DataFrame:
        """Close every run date in order; with ``resume`` a step already committed
        for a date is not redone.  Returns the report files written."""
        dates = sorted(as_date(r) for r in run_dates)
        for step in STEPS:
            if step not in steps:
                continue
            module, code = _MODULES[step]
            todo = [r for r in dates if not (resume and self.done(step, r))]
            if not todo:
                continue
            with logged(self.spark, self.error_log_path, module, code):
                if step == STEP_BANKS:
                    self.load_banks(todo)
                elif step == STEP_SPLIT:
                    self.split(todo)
                elif step == STEP_TOTALS:
                    self.write_totals(todo)
                else:
                    self.write_details(todo)
        return self.outputs(dates)


def new_root(spark: SparkSession) -> str:
    """A new folder in the cluster's shared checkpoint folder."""
    return f"{shared_dir(spark)}/remitlake-close-{uuid.uuid4().hex[:12]}"


def new_close(spark: SparkSession, folder: str, root: str | None = None) -> DailyClose:
    """A close over the tables in ``folder``; outputs under ``root``, by default a new folder."""
    return DailyClose(spark, folder, root or new_root(spark))


DEFAULT_RUN_DATE = "2025-07-16"
BACKFILL_RANGE = ("2025-06-02", "2025-08-01")


def daily_close(spark: SparkSession, folder: str, run_date: DateLike = DEFAULT_RUN_DATE,
                root: str | None = None) -> DataFrame:
    """One day's close; one row per report file written (file_name, kind, row_count)."""
    close = new_close(spark, folder, root)
    return close.run([run_date]).select("file_name", "kind", "row_count")


def backfill_daily_close(spark: SparkSession, folder: str,
                         first: DateLike = BACKFILL_RANGE[0], last: DateLike = BACKFILL_RANGE[1],
                         root: str | None = None) -> DataFrame:
    """The close for every run date from ``first`` to ``last``, in date order."""
    close = new_close(spark, folder, root)
    return close.run(date_range(first, last)).select("run_date", "file_name", "kind", "row_count")


def _figures(df: DataFrame, names: list[str]) -> DataFrame:
    """A one-row aggregate with columns ``names`` as (figure, value) rows."""
    return df.select(*[F.col(n).cast("decimal(38,2)").alias(n) for n in names]) \
        .unpivot([], names, "figure", "value")


def daily_close_figures(spark: SparkSession, folder: str,
                        run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """Audit figures of one day's close, computed from the tables: routed rows per
    status, unrouted rows, totals rows and sum, detail files and rows, bank master
    changes, and the run date's feed lines accepted and rejected."""
    from remitlake.plans import feeds as feed_jobs
    from remitlake.plans import payments as payment_jobs

    routed = saved(payment_jobs.split_by_status(spark, folder, run_date))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    status = F.col("tran_status")
    routed_counts = routed.agg(count_if(status == "S").alias("routed_success"),
                               count_if(status == "F").alias("routed_failure"),
                               count_if(status == "P").alias("routed_pending"))
    unrouted = payment_jobs.unrouted_payments(spark, folder, run_date).agg(
        F.count(F.lit(1)).alias("unrouted"))
    sums = totals.daily_bank_totals(routed).agg(
        F.count(F.lit(1)).alias("totals_rows"),
        F.coalesce(F.sum("total_tran_amount"), F.lit(0)).alias("totals_sum"))
    manifest = reports.report_manifest(routed, run_date).agg(
        F.count(F.lit(1)).alias("detail_files"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("detail_rows"))
    change = F.col("change")
    changes = feed_jobs.bank_upsert_changes(spark, folder, run_date).agg(
        count_if(change == "updated").alias("banks_updated"),
        count_if(change == "inserted").alias("banks_inserted"),
        count_if(change == "untouched").alias("banks_untouched"))
    name = feed.feed_file_name(run_date)
    lines = read_table(spark, folder, "bank_feed_lines").where(F.col("file_name") == name)
    reason = F.col("reject_reason")
    feed_counts = feed.checked_records(lines).agg(
        count_if(reason.isNull()).alias("feed_accepted"),
        count_if(reason.isNotNull()).alias("feed_rejected"))
    parts = [
        _figures(routed_counts, ["routed_success", "routed_failure", "routed_pending"]),
        _figures(unrouted, ["unrouted"]),
        _figures(sums, ["totals_rows", "totals_sum"]),
        _figures(manifest, ["detail_files", "detail_rows"]),
        _figures(changes, ["banks_updated", "banks_inserted", "banks_untouched"]),
        _figures(feed_counts, ["feed_accepted", "feed_rejected"]),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _figures_sql() -> str:
    """Reference SQL for :func:`daily_close_figures` at the default run date, built
    from the reference SQL of the queries it audits."""
    from remitlake.operators import reports as report_sql
    from remitlake.operators import routing as routing_sql
    from remitlake.operators import totals as totals_sql
    from remitlake.operators import upsert as upsert_sql
    from remitlake.sources import feed as feed_sql
    file_filter = "WHERE file_name = 'NEW_BANK_DTLS_16_07_2025.CSV'"
    parts = [
        ("routed_success", f"SELECT count(*) FILTER (WHERE tran_status = 'S') FROM ({routing_sql.SPLIT_BY_STATUS_SQL})"),
        ("routed_failure", f"SELECT count(*) FILTER (WHERE tran_status = 'F') FROM ({routing_sql.SPLIT_BY_STATUS_SQL})"),
        ("routed_pending", f"SELECT count(*) FILTER (WHERE tran_status = 'P') FROM ({routing_sql.SPLIT_BY_STATUS_SQL})"),
        ("unrouted", f"SELECT count(*) FROM ({routing_sql.UNROUTED_PAYMENTS_SQL})"),
        ("totals_rows", f"SELECT count(*) FROM ({totals_sql.DAILY_BANK_TOTALS_SQL})"),
        ("totals_sum", f"SELECT coalesce(sum(total_tran_amount), 0) FROM ({totals_sql.DAILY_BANK_TOTALS_SQL})"),
        ("detail_files", f"SELECT count(*) FROM ({report_sql.REPORT_MANIFEST_SQL})"),
        ("detail_rows", f"SELECT coalesce(sum(row_count), 0) FROM ({report_sql.REPORT_MANIFEST_SQL})"),
        ("banks_updated", f"SELECT count(*) FILTER (WHERE change = 'updated') FROM ({upsert_sql.BANK_UPSERT_CHANGES_SQL})"),
        ("banks_inserted", f"SELECT count(*) FILTER (WHERE change = 'inserted') FROM ({upsert_sql.BANK_UPSERT_CHANGES_SQL})"),
        ("banks_untouched", f"SELECT count(*) FILTER (WHERE change = 'untouched') FROM ({upsert_sql.BANK_UPSERT_CHANGES_SQL})"),
        ("feed_accepted", f"SELECT count(*) FROM ({feed_sql.BANK_FEED_ACCEPTED_SQL}) {file_filter}"),
        ("feed_rejected", f"SELECT count(*) FROM ({feed_sql.BANK_FEED_REJECTS_SQL}) {file_filter}"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS figure, CAST(({query}) AS DECIMAL(38,2)) AS value" for name, query in parts)


DAILY_CLOSE_FIGURES_SQL = _figures_sql()
