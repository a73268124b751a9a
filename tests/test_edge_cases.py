"""Hand-written rows for the rules that the generated tables exercise only by
chance: day boundaries, null charges and banks, report text, feed parsing, contact
fallback, rounding, overflow and ambiguous type names.  All rows are made up for
these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from remitlake.functions.text import digits_of_tail
from remitlake.operators import reports, routing, totals
from remitlake.operators.upsert import upsert_banks
from remitlake.schemas import BANKS, PAYMENTS
from remitlake.sources import feed

RUN = "2023-12-06"


def ts(text):
    return dt.datetime.fromisoformat(text)


def payment(tran_id, amount, when, bank, status, charges):
    return (tran_id, Decimal(amount) if amount else None, ts(when), 1111000011, 3333000011, bank,
            "ABCDE123456", status, 1, Decimal(charges) if charges else None, None)


def split_rows(spark):
    rows = [
        payment(1, "100.00", "2023-12-05 00:00:00", "UCO BANK", "S", "2.50"),
        payment(2, "200.25", "2023-12-05 23:59:59", "UCO BANK", "S", "0.25"),
        payment(3, "300.00", "2023-12-05 12:00:00", "UCO BANK", "S", None),
        payment(4, "50.00", "2023-12-05 12:00:00", "CANARA BANK", "S", None),
        payment(5, "0.25", "2023-12-05 12:00:00", None, "S", "0.25"),
        payment(6, "70.00", "2023-12-05 12:00:00", "INDIAN BANK", "F", "3.00"),
        payment(7, "80.00", "2023-12-05 12:00:00", "OTHER BANK A", "P", "4.00"),
        payment(8, "90.00", "2023-12-05 12:00:00", "UCO BANK", "s", "1.00"),
        payment(9, "90.00", "2023-12-05 12:00:00", "UCO BANK", None, "1.00"),
        payment(10, "90.00", "2023-12-04 23:59:59", "UCO BANK", "S", "1.00"),
        payment(11, "90.00", "2023-12-06 00:00:00", "UCO BANK", "S", "1.00"),
    ]
    # Row 1 delivered twice: copies count once.
    return spark.createDataFrame(rows + rows[:1], PAYMENTS)


def test_split_totals_and_reports(spark):
    routed = routing.split_by_status(split_rows(spark), RUN)
    by_status = {}
    for r in routed.collect():
        by_status.setdefault(r["tran_status"], []).append(r["tran_id"])
    assert {k: sorted(v) for k, v in by_status.items()} == {"S": [1, 2, 3, 4, 5], "F": [6], "P": [7]}
    lines = reports.daily_totals_report_lines(totals.daily_bank_totals(routed), RUN).collect()
    text = [r["line"] for r in sorted(lines, key=lambda r: r["line_no"])]
    assert text == ["BANK_NAME,TOTAL_TRAN_AMOUNT", ",.5", "CANARA BANK,", "UCO BANK,303"]
    assert {r["file_name"] for r in lines} == {"DAILY_BANK_AMOUNT_RPT_06_12_2023.CSV"}
    manifest = {r["file_name"]: r["row_count"] for r in reports.report_manifest(routed, RUN).collect()}
    assert manifest == {
        "UCO BANK_SUCCESS_TRAN_DTLS_06_12_2023.CSV": 3,
        "CANARA BANK_SUCCESS_TRAN_DTLS_06_12_2023.CSV": 1,
        "_SUCCESS_TRAN_DTLS_06_12_2023.CSV": 0,
        "INDIAN BANK_FAILURE_TRAN_DTLS_06_12_2023.CSV": 1,
        "OTHER BANK A_PENDING_TRAN_DTLS_06_12_2023.CSV": 1,
    }
    detail = {(r["file_name"], r["line_no"]): r["line"]
              for r in reports.bank_detail_lines(routed, RUN).collect()}
    assert detail[("UCO BANK_SUCCESS_TRAN_DTLS_06_12_2023.CSV", 2)] == \
        "1,100,05-DEC-23,1111000011,3333000011,UCO BANK,ABCDE123456,S,1,2.5,"
    assert detail[("UCO BANK_SUCCESS_TRAN_DTLS_06_12_2023.CSV", 4)] == \
        "3,300,05-DEC-23,1111000011,3333000011,UCO BANK,ABCDE123456,S,1,,"
    assert ("_SUCCESS_TRAN_DTLS_06_12_2023.CSV", 2) not in detail
    unrouted = sorted(r["tran_id"] for r in routing.unrouted_payments(split_rows(spark), RUN).collect())
    assert unrouted == [8, 9]


def test_number_text_and_quoting(spark):
    from remitlake.functions.text import csv_field, decimal_text
    df = spark.createDataFrame(
        [(Decimal("100.50"), 'A "B", C'), (Decimal("0.50"), "plain"), (Decimal("-0.25"), None),
         (Decimal("12.00"), "x\ny"), (Decimal("0.00"), ""), (Decimal("2.25"), "z")],
        "d decimal(20,2), s string")
    got = [(r[0], r[1]) for r in df.select(decimal_text("d"), csv_field("s")).collect()]
    assert got == [("100.5", '"A ""B"", C"'), (".5", "plain"), ("-.25", ""), ("12", '"x\ny"'),
                   ("0", ""), ("2.25", "z")]


def feed_lines(spark, lines, name="NEW_BANK_DTLS_06_12_2023.CSV"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def test_feed_parsing_and_upsert(spark):
    lines = feed_lines(spark, [
        "BANK_NAME,BANK_ADDRESS,PHONE_NO_1,PHONE_NO_2,EMAIL_ID_1,EMAIL_ID_2,STATUS",
        "UCO BANK,2 New Road,1001,1002,a@example.com,b@example.com,A",
        "CANARA BANK,5 Hill Road,2001",
        "OTHER BANK A,7 Lake Road,3001,,c@example.com,,A,ignored\r",
        'OTHER BANK B,"9 Park Road, East",4001,4002,d@example.com,e@example.com,A',
        "OTHER BANK C,1 Mill Road,not-a-number,,,,A",
        "A BANK NAME LONGER THAN THIRTY BYTES,3 Port Road,5001,,,,A",
        "\r",
        ",no name,1,,,,A",
        "TWICE BANK,1 Road,1,,,,A",
        "TWICE BANK,2 Road,2,,,,A",
        "BIG PHONE BANK,1 Road,9223372036854775808,,,,A",
    ])
    checked = feed.checked_records(lines)
    reasons = {r["line_no"]: r["reject_reason"] for r in feed.rejected_lines(checked).collect()}
    # Line 5's quoted comma shifts the fields: status becomes an email, too long.
    assert reasons == {5: "too_long", 6: "bad_number", 7: "too_long", 9: "null_name",
                       10: "repeated_name", 11: "repeated_name", 12: "bad_number"}
    accepted = feed.accepted_lines(checked)
    assert sorted(r["line_no"] for r in accepted.collect()) == [2, 3, 4]
    master = spark.createDataFrame([
        (301, "UCO BANK", "old 1", 1, 2, "o1@example.com", "o2@example.com", "A"),
        (302, "CANARA BANK", "old 2", 3, 4, "o3@example.com", "o4@example.com", "A"),
        (303, "INDIAN BANK", "old 3", 5, 6, "o5@example.com", "o6@example.com", "A"),
    ], BANKS)
    result = {r["bank_id"]: r for r in upsert_banks(master, accepted, with_change=True).collect()}
    assert result[301]["bank_address"] == "2 New Road" and result[301]["change"] == "updated"
    assert (result[302]["bank_address"], result[302]["phone_no_1"], result[302]["phone_no_2"],
            result[302]["email_1"], result[302]["email_2"], result[302]["status"]) == \
        ("5 Hill Road", 2001, None, None, None, None)
    assert result[303]["bank_address"] == "old 3" and result[303]["change"] == "untouched"
    assert result[304]["bank_name"] == "OTHER BANK A" and result[304]["change"] == "inserted"
    assert result[304]["status"] == "A" and result[304]["phone_no_2"] is None
    assert len(result) == 4


def test_backtrace_line_numbers(spark):
    df = spark.createDataFrame([("ORA-06512: at line 64\n",), ("short",), ("no digits here at all",)],
                               "b string")
    assert [r[0] for r in df.select(digits_of_tail("b")).collect()] == ["64", None, None]
    assert F is not None


def test_random_pick_is_one_row_and_repeatable(spark, sf01):
    from remitlake.operators.synthetic import random_pick
    banks = spark.read.parquet(f"{sf01}/banks.parquet")
    one = random_pick(banks, "bank_id", 5).collect()
    assert len(one) == 1 and one == random_pick(banks, "bank_id", 5).collect()
    plan = random_pick(banks, "bank_id", 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    picks = {random_pick(banks, "bank_id", s).first()["bank_id"] for s in range(40)}
    assert len(picks) > 10


def test_defaults_apply_only_to_missing_columns(spark):
    from remitlake.operators.errors import error_log_rows
    failures = spark.createDataFrame(
        [("SP_X", -1, "boom", "at line 7\n")],
        "module_name string, error_no long, error_msg string, backtrace string")
    row = error_log_rows(failures, dt.datetime(2025, 7, 16, 6, 0)).first()
    assert row["status"] == "A" and row["error_line_no"] == "7"
    explicit = failures.withColumn("status", F.lit(None).cast("string"))
    assert error_log_rows(explicit, dt.datetime(2025, 7, 16)).first()["status"] is None


def test_whole_second_in_any_time_zone(spark):
    from remitlake.functions.dates import whole_second
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz '2025-03-09 02:30:15.987654' t, timestamp_ntz '1960-01-01 00:00:00.5' u").select(
            whole_second("t").cast("string"), whole_second("u").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[:] == ("2025-03-09 02:30:15", "1960-01-01 00:00:00")


def test_phone_with_stray_carriage_return_is_rejected(spark):
    from remitlake.sources import feed
    lines = spark.createDataFrame([("NEW_BANK_DTLS_01_07_2025.CSV", i, line) for i, line in enumerate(
        ["header", "B,street,2001\r,2,a,b,A", "C,street,2001,2,a,b,A"], 1)], "file_name string, line_no long, line string")
    assert [r["bank_name"] for r in feed.accepted_lines(feed.checked_records(lines)).collect()] == ["C"]
