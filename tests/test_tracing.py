"""Traced funds against reference SQL and against one pass over made-up payments in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from remitlake.operators.tracing import TRACE_FUNDS_SQL, trace_funds
from remitlake.plans import payments as jobs
from tests.oracle import assert_matches_sql

SCHEMA = "tran_id long, tran_date timestamp_ntz, tran_from_account long, tran_to_account long, tran_status string"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(jobs.trace_funds(spark, folder), folder, TRACE_FUNDS_SQL)


def test_long_trails_ties_and_odd_rows(spark):
    # made-up payments: a chain of 12 within one second, random ones with many equal times, and rows that cannot count
    rng = random.Random(6)
    start = dt.datetime(2025, 1, 1)
    rows = [(i, start, 1000 + i if i else 1, 1001 + i, "S") for i in range(12)]
    rows += [(i, start + dt.timedelta(hours=rng.randrange(50)), rng.randrange(1, 60), rng.randrange(1, 60), "S")
             for i in range(100, 400)]
    odd = [(900, None, 1, 2001, "S"), (901, start, 1, None, "S"), (902, start, None, 2002, "S"), (903, start, 1, 2003, "P"), rows[0]]
    expected = {}
    for i, at, payer, payee, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        if payee != 1 and (payer == 1 or payer in expected):
            expected.setdefault(payee, (at, i, payer))
    payments = spark.createDataFrame(rows + odd, SCHEMA)
    found = {r[0]: tuple(r[1:]) for r in trace_funds(payments, 1).collect()}
    assert found == expected and 1012 in found and len(found) > 50
    assert trace_funds(payments, 5000).count() == 0
