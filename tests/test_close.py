"""The daily close end to end: files written match the line queries, a rerun
replaces instead of adding, and a stopped close finishes to the same state."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from remitlake.plans import close as close_jobs
from remitlake.plans import feeds, payments
from remitlake.plans.close import STEP_BANKS, STEP_SPLIT, DailyClose

RUN_DATE = "2025-07-16"


def fresh_close(spark, scratch, folder):
    return DailyClose(spark, folder, os.path.join(scratch, f"close-{uuid.uuid4().hex[:8]}"))


def file_lines(path):
    with open(path, encoding="utf-8", newline="") as handle:
        text = handle.read()
    assert text.endswith("\n")
    return text[:-1].split("\n")


def state_of(close, run_date):
    import datetime as dt
    day = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
    routed = sorted(close.routed([day]).collect())
    master = sorted(close.master(run_date).collect())
    outputs = sorted((r["file_name"], r["kind"], r["row_count"], tuple(file_lines(r["path"])))
                     for r in close.outputs([dt.date.fromisoformat(run_date)]).collect())
    return routed, master, outputs


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_files_match_line_queries(spark, scratch, request, which):
    folder = request.getfixturevalue(which)
    close = fresh_close(spark, scratch, folder)
    written = close.run([RUN_DATE]).collect()
    by_name = {r["file_name"]: r for r in written}
    totals_lines = payments.daily_totals_report_lines(spark, folder, RUN_DATE).collect()
    detail_lines = payments.bank_detail_lines(spark, folder, RUN_DATE).collect()
    expected = {}
    for r in totals_lines + detail_lines:
        expected.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    assert set(by_name) == set(expected)
    for name, rows in expected.items():
        assert file_lines(by_name[name]["path"]) == [line for _, line in sorted(rows)]
        assert by_name[name]["row_count"] == (0 if name.startswith("_") else len(rows) - 1)
    manifest = {r["file_name"]: r["row_count"] for r in
                payments.report_manifest(spark, folder, RUN_DATE).collect()}
    assert {n: r["row_count"] for n, r in by_name.items() if r["kind"] == "detail"} == manifest
    assert sorted(close.master(RUN_DATE).collect()) == \
        sorted(feeds.load_banks(spark, folder, RUN_DATE).collect())


def test_rerun_replaces_and_restart_finishes(spark, scratch, sf01):
    whole = fresh_close(spark, scratch, sf01)
    whole.run([RUN_DATE])
    expected = state_of(whole, RUN_DATE)
    whole.run([RUN_DATE])
    assert state_of(whole, RUN_DATE) == expected
    split_rows = payments.split_by_status(spark, sf01, RUN_DATE).count()
    assert len(expected[0]) == split_rows

    stopped = fresh_close(spark, scratch, sf01)
    stopped.run([RUN_DATE], steps=(STEP_BANKS, STEP_SPLIT))
    # A report attempt left half-written by the stopped run: never committed.
    partial = stopped.store.new_attempt("reports_daily_bank_totals", "dates=partial")
    spark.createDataFrame([("garbage",)], "value string").write.text(partial)
    stopped.run([RUN_DATE], resume=True)
    assert state_of(stopped, RUN_DATE) == expected


def test_backfill_equals_daily_closes(spark, scratch, sf01):
    first, last = "2025-07-14", "2025-07-17"
    back = close_jobs.backfill_daily_close(spark, sf01, first, last,
                                           root=os.path.join(scratch, "backfill"))
    rows = sorted((str(r["run_date"]), r["file_name"], r["row_count"]) for r in back.collect())
    singles = []
    for run_date in ["2025-07-14", "2025-07-15", "2025-07-16", "2025-07-17"]:
        one = close_jobs.daily_close(spark, sf01, run_date,
                                     root=os.path.join(scratch, f"single-{run_date}"))
        singles += [(run_date, r["file_name"], r["row_count"]) for r in one.collect()]
    assert rows == sorted(singles)
    assert back.where(F.col("kind") == "totals").count() == 4


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_figures_agree_with_the_queries(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["figure"]: r["value"] for r in
           close_jobs.daily_close_figures(spark, folder, RUN_DATE).collect()}
    assert len(got) == 13
    split = payments.split_by_status(spark, folder, RUN_DATE)
    for status, figure in [("S", "routed_success"), ("F", "routed_failure"), ("P", "routed_pending")]:
        assert got[figure] == split.where(F.col("tran_status") == status).count()
    assert got["unrouted"] == payments.unrouted_payments(spark, folder, RUN_DATE).count()
    sums = payments.daily_bank_totals(spark, folder, RUN_DATE).collect()
    assert got["totals_rows"] == len(sums)
    assert got["totals_sum"] == sum(r[1] for r in sums if r[1] is not None)
    manifest = payments.report_manifest(spark, folder, RUN_DATE).collect()
    assert got["detail_files"] == len(manifest)
    assert got["detail_rows"] == sum(r["row_count"] for r in manifest)
    changes = [r["change"] for r in feeds.bank_upsert_changes(spark, folder, RUN_DATE).collect()]
    for change in ("updated", "inserted", "untouched"):
        assert got[f"banks_{change}"] == changes.count(change)
    name = "NEW_BANK_DTLS_16_07_2025.CSV"
    assert got["feed_accepted"] == feeds.bank_feed_accepted(spark, folder).where(
        F.col("file_name") == name).count()
    assert got["feed_rejected"] == feeds.bank_feed_rejects(spark, folder).where(
        F.col("file_name") == name).count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_figures_match_reference_sql(spark, request, which):
    from tests.oracle import assert_matches_sql
    folder = request.getfixturevalue(which)
    assert_matches_sql(close_jobs.daily_close_figures(spark, folder), folder,
                       close_jobs.DAILY_CLOSE_FIGURES_SQL)


def payments_to(spark, folder, banks):
    """A folder with made-up payments of 15 July to the given banks, and real masters."""
    rows = [(i, bank) for i, bank in enumerate(banks)]
    (spark.createDataFrame(rows, "tran_id long, tran_to_bank string")
     .selectExpr("tran_id", "cast(1.5 as decimal(20,2)) tran_amount", "timestamp_ntz '2025-07-15 10:00:00' tran_date",
                 "1L tran_from_account", "2L tran_to_account", "tran_to_bank", "'I' ifsc_code", "'S' tran_status",
                 "1L tran_type_id", "cast(0 as decimal(12,2)) tran_charges", "cast(null as string) status")
     .write.parquet(f"{folder}/payments.parquet"))
    return folder


def test_unusual_bank_names_and_long_files(spark, scratch, sf01):
    banks = ["", None, "A/B", "A:B", "A%2FB", "..", "A\nB"] + ["Big"] * 3000
    folder = payments_to(spark, os.path.join(scratch, f"names-{uuid.uuid4().hex[:8]}"), banks)
    for name in ("banks", "bank_feed_lines"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = {r["file_name"]: r for r in fresh_close(spark, scratch, folder).run([RUN_DATE]).collect() if r["kind"] == "detail"}
    assert len(rows) == len({b or "" for b in banks})
    lines = [line for r in rows.values() for line in open(r["path"], encoding="utf-8", newline="").read().split("\n")]
    assert sum(line.startswith("tran_id,") for line in lines) == len(rows)
    big = file_lines(next(r["path"] for n, r in rows.items() if n.startswith("Big_")))
    assert [int(line.split(",")[0]) for line in big[1:]] == list(range(7, 3007))
    assert rows["_SUCCESS_TRAN_DTLS_16_07_2025.CSV"]["row_count"] == 1
    got = payments.bank_detail_lines(spark, folder, RUN_DATE).groupBy("file_name", "line_no").count()
    assert got.where("count > 1").count() == 0


def test_rerun_of_one_date_lists_each_file_once(spark, scratch, sf01):
    close = fresh_close(spark, scratch, sf01)
    dates = ["2025-07-15", "2025-07-16", "2025-07-17"]
    first = sorted(r[:4] for r in close.run(dates).collect())
    close.run(["2025-07-16"])
    import datetime as dt
    assert sorted(r[:4] for r in close.outputs([dt.date.fromisoformat(d) for d in dates]).collect()) == first


def test_missed_feed_loaded_late(spark, scratch, sf01):
    feed_dates = sorted(r[0] for r in feeds.bank_feed_accepted(spark, sf01).select("feed_date").distinct().collect())
    missed, before, after = feed_dates[-3], feed_dates[-2], feed_dates[-1]
    close = fresh_close(spark, scratch, sf01)
    close.load_banks([before])
    close.load_banks([missed])
    close.load_banks([after])
    ids = {}
    for date in (missed, before, after):
        for r in close.master(date).collect():
            assert ids.setdefault(r["bank_id"], r["bank_name"]) == r["bank_name"]
    names = {d: {r["bank_name"] for r in close.master(d).collect()} for d in (missed, before, after)}
    assert names[missed] <= names[before] <= names[after]
