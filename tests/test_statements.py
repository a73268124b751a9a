"""Statements of a busy account, restated totals, samples and bank details against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from remitlake.operators.statements import account_statements
from remitlake.plans import feeds
from remitlake.plans import payments as jobs


def test_busy_account_is_summed_over_many_ranges(spark):
    # made-up payments: account 1 makes or gets nearly all of them, many in the same second
    day = dt.datetime(2025, 7, 1)
    rows = [(i, Decimal(i % 90) if i % 50 else None, day + dt.timedelta(seconds=i % 7), 1 if i % 10 else 2, 1 if i % 3 == 0 else 3,
             "S", Decimal("0.25")) for i in range(20000)]
    payments = spark.createDataFrame(rows, "tran_id long, tran_amount decimal(20,2), tran_date timestamp_ntz, tran_from_account long, "
                                           "tran_to_account long, tran_status string, tran_charges decimal(12,2)")
    accounts = spark.createDataFrame([(1,), (2,), (None,)], "account_no long")
    entries = defaultdict(list)
    for i, amount, at, payer, payee, _, charges in rows:
        entries[payee].append((at, i, "IN", amount))
        entries[payer].append((at, i, "OUT", None if amount is None else -(amount + charges)))
    expected = {}
    for account in (1, 2):
        balance = Decimal(0)
        for line, (_, i, direction, movement) in enumerate(sorted(entries[account], key=lambda e: e[:3]), 1):
            balance += movement or 0
            expected[account, line] = (i, direction, movement, balance)
    found = {(r.account_no, r.line_no): (r.tran_id, r.direction, r.movement, r.balance)
             for r in account_statements(payments, accounts).collect()}
    assert found == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_restated_totals_are_the_daily_totals(spark, request, which):
    folder = request.getfixturevalue(which)
    now = {(r[0], r[1]): r["total_tran_amount"] for r in jobs.daily_bank_totals_all_days(spark, folder)
           .select("tran_day", "bank_name", "total_tran_amount").collect()}
    restated = jobs.restated_bank_totals(spark, folder).collect()
    assert restated and all(now[r.tran_day, r.bank_name] == r.restated_total for r in restated)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_sample_has_the_same_rows_however_the_table_is_stored(spark, request, which):
    from remitlake.operators.samples import audit_sample
    payments = spark.read.parquet(f"{request.getfixturevalue(which)}/payments.parquet")
    sizes = Counter((r.tran_to_bank, r.tran_status) for r in payments.distinct().collect())
    rows = audit_sample(payments, 5, seed=1).collect()
    assert Counter((r.tran_to_bank, r.tran_status) for r in rows) == {k: min(n, 5) for k, n in sizes.items()}
    assert all(r.group_size == sizes[r.tran_to_bank, r.tran_status] for r in rows)
    assert {*rows} == {*audit_sample(payments.repartition(13), 5, seed=1).collect()}
    assert {*rows} != {*audit_sample(payments, 5, seed=2).collect()}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_bank_details_are_those_of_the_payments_time(spark, request, which):
    folder = request.getfixturevalue(which)
    details = ["bank_address", "phone_no_1", "phone_no_2", "email_1", "email_2", "status"]
    banks = [r.asDict() for r in spark.read.parquet(f"{folder}/banks.parquet").collect()]
    versions = [(dt.datetime.min, banks)]
    for r in sorted(feeds.bank_feed_accepted(spark, folder).collect(), key=lambda r: (r.feed_date, r.line_no)):
        at = dt.datetime.combine(r.feed_date, dt.time(6))
        if versions[-1][0] != at:
            versions.append((at, [dict(b) for b in versions[-1][1]]))
        master = versions[-1][1]
        values = dict(zip(details, (r.bank_address, r.phone_no_1, r.phone_no_2, r.email_id_1, r.email_id_2, r.status)))
        own = [b for b in master if b["bank_name"] == r.bank_name]
        if not own:
            own = [{"bank_id": max(b["bank_id"] for b in master) + 1, "bank_name": r.bank_name}]
            master += own
        for bank in own:
            bank.update(values)

    runs = defaultdict(list)
    for at, master in versions:
        for bank in master:
            own = runs[bank["bank_id"]]
            if not own or own[-1][1] != bank:
                own.append((None if at == dt.datetime.min else at.date(), bank))
    expected = {(i, since): (bank, own[n + 1][0] if n + 1 < len(own) else None) for i, own in runs.items() for n, (since, bank) in enumerate(own)}
    found = {(r.bank_id, r.valid_from): ({k: r[k] for k in banks[0]}, r.valid_to) for r in feeds.bank_change_history(spark, folder).collect()}
    assert found == expected

    rows = jobs.payment_bank_details(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/payments.parquet").select("tran_id").distinct().count()
    for r in rows:
        master = next((m for at, m in reversed(versions) if r.tran_date and at <= r.tran_date), [])
        bank = min((b for b in master if b["bank_name"] == r.tran_to_bank), key=lambda b: b["bank_id"], default={})
        assert tuple(r)[3:] == (bank.get("bank_id"), *(bank.get(d) for d in details))
