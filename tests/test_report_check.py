"""Report files are checked line by line against the payments, and daily steps store their output."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid
from collections import Counter

import pytest

from remitlake.operators import report_check, reports
from remitlake.plans import close as close_jobs
from remitlake.plans import verification
from remitlake.schemas import DETAIL_HEADER

RUN_DATE = "2025-07-16"


def lines_of(path):
    with open(path, encoding="utf-8", newline="") as handle:
        return handle.read().split("\n")[:-1]


def test_compares_lines_as_often_as_they_occur(spark):
    schema = "file_name string, line string"
    # Made-up lines: one file intact in another order, one with a changed and a doubled line.
    expected = [("same", "a"), ("same", "b"), ("same", "b"), ("changed", "a"), ("changed", "b"), ("lost", "a")]
    found = [("same", "b"), ("same", "a"), ("same", "b"), ("same", None), ("changed", "x"), ("changed", "b"),
             ("changed", "b"), ("new", "a"), ("empty", None)]
    result = report_check.compare_files(spark.createDataFrame(expected, schema), spark.createDataFrame(found, schema))
    assert sorted(tuple(r) for r in result.collect()) == [
        ("changed", 2, 3, 1, 2), ("empty", None, 0, 0, 0), ("lost", 1, None, 1, 0), ("new", None, 1, 0, 1), ("same", 3, 3, 0, 0)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_finds_damaged_files(spark, scratch, request, which):
    folder = request.getfixturevalue(which)
    close = close_jobs.new_close(spark, folder)
    written = [r["path"] for r in close.run([RUN_DATE], steps=close_jobs.STEPS[1:]).collect()]
    copies = os.path.join(scratch, f"reports-{uuid.uuid4().hex[:8]}")
    os.mkdir(copies)
    for path in written:
        shutil.copy(path.removeprefix("file:"), copies)

    def check():
        return {r["file_name"]: tuple(r)[2:] for r in
                verification.verify_reports(spark, folder, RUN_DATE, RUN_DATE, [copies]).collect()}

    intact = check()
    assert len(intact) == len(written)
    assert all(a == b and (missing, extra) == (0, 0) for a, b, missing, extra in intact.values())

    # Deliberately damaged copies of the report files.
    totals_file = f"{copies}/DAILY_BANK_AMOUNT_RPT_16_07_2025.CSV"
    first, *rest = lines_of(totals_file)
    with open(totals_file, "w", encoding="utf-8") as handle:
        handle.write("\n".join([*rest, rest[-1], "changed"]) + "\n")
    with open(f"{copies}/_NEW BANK_SUCCESS_TRAN_DTLS_17_07_2025.CSV", "w", encoding="utf-8") as handle:
        handle.write(DETAIL_HEADER + "\n")
    damaged = check()
    n = len(rest) + 1
    assert damaged.pop(os.path.basename(totals_file)) == (n, n + 1, 1, 2)
    assert damaged.pop("_NEW BANK_SUCCESS_TRAN_DTLS_17_07_2025.CSV") == (None, 1, 0, 1)
    assert damaged == {name: row for name, row in intact.items() if name in damaged}


def test_late_payments_show_in_first_reports(spark, sf001):
    first, last = dt.date(2025, 7, 10), dt.date(2025, 7, 14)
    rows = verification.verify_reports(spark, sf001, first, last).collect()
    assert {r["run_date"] for r in rows} == {first + dt.timedelta(days=i) for i in range(5)}

    # plain loop over the payments in the order of recording
    latest, late = None, Counter()
    payments = {r["tran_id"]: r for r in spark.read.parquet(f"{sf001}/payments.parquet").collect()}
    for _, r in sorted(payments.items()):
        at = r["tran_date"]
        if at is None:
            continue
        run_date = at.date() + dt.timedelta(days=1)
        if latest and latest >= dt.datetime.combine(run_date, dt.time(6)) and first <= run_date <= last \
                and r["tran_status"] in ("S", "F", "P") and r["tran_to_bank"]:
            late[run_date] += 1
        latest = max(latest or at, at)
    assert late
    for run_date, count in late.items():
        details = [r for r in rows if r["run_date"] == run_date and "_TRAN_DTLS_" in r["file_name"]]
        # a detail file that only late payments fill lacks its header too
        assert sum(r["missing_lines"] - (r["found_lines"] is None) for r in details) == count
        assert not any(r["extra_lines"] for r in details)


def state(close, dates):
    files = {r["file_name"]: (r["path"], lines_of(r["path"].removeprefix("file:"))) for r in close.outputs(dates).collect()}
    days = [d - dt.timedelta(days=1) for d in dates]
    return files, sorted(close.routed(days).collect(), key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reissues_only_changed_files(spark, scratch, request, which):
    folder = request.getfixturevalue(which)
    root = os.path.join(scratch, f"reissue-{uuid.uuid4().hex[:8]}")
    dates = [dt.date(2025, 7, d) for d in range(10, 17)]
    first = {r["file_name"]: tuple(r) for r in verification.reissue_reports(spark, folder, root).collect()}
    assert first
    files, routed = state(close_jobs.DailyClose(spark, folder, root), dates)
    complete = close_jobs.new_close(spark, folder)
    complete.run(dates, steps=close_jobs.STEPS[1:])
    wanted, wanted_routed = state(complete, dates)
    assert {name: lines for name, (_, lines) in files.items()} == {name: lines for name, (_, lines) in wanted.items()}
    assert routed == wanted_routed
    for name, (_, lines) in files.items():
        if name in first:
            assert first[name][4] == len(lines) - 1

    again = {r["file_name"]: tuple(r) for r in verification.reissue_reports(spark, folder, root).collect()}
    assert again == first
    repeated, repeated_routed = state(close_jobs.DailyClose(spark, folder, root), dates)
    assert repeated_routed == routed
    assert {name for name in files if repeated[name][0] != files[name][0]} == set(files) & set(first)
    assert {name: lines for name, (_, lines) in repeated.items()} == {name: lines for name, (_, lines) in files.items()}


def test_lines_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    schema = "file_name string, line string"
    lines = spark.createDataFrame([(f"{i % 3}.CSV", str(i)) for i in range(300)], schema)
    checked = report_check.compare_files(lines.mapInArrow(count, schema), lines.where("line != '7'")).collect()
    assert sorted((r.file_name, r.missing_lines, r.extra_lines) for r in checked) == [("0.CSV", 0, 0), ("1.CSV", 1, 0), ("2.CSV", 0, 0)]
    assert made.value == 300
