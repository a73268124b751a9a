"""Unusual payments against reference SQL and, for a busy payer, a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from remitlake.operators import unusual
from remitlake.operators.unusual import UNUSUAL_PAYMENTS_SQL, unusual_payments
from remitlake.plans import payments as jobs
from tests.oracle import assert_matches_sql

SCHEMA = "tran_id long, tran_date timestamp_ntz, tran_from_account long, tran_amount decimal(20,2), tran_status string"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(jobs.unusual_payments(spark, folder), folder, UNUSUAL_PAYMENTS_SQL)


def test_busy_payer_and_odd_rows(spark):
    # made-up payments: payer 1 makes most of them, some amounts are often repeated
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = [(i, start + dt.timedelta(hours=rng.randrange(24 * 40)), 1 if i % 8 else rng.randrange(2, 9),
             Decimal(rng.choice([100, 100, 250, rng.randrange(1, 2000)])) / 100, "S") for i in range(3000)]
    odd = [(9001, None, 1, Decimal(9999), "S"), (9002, start, None, Decimal(9999), "S"), (9003, start, 1, None, "S"),
           (9004, start + dt.timedelta(days=20), 1, Decimal(9999), "F"), rows[7]]
    expected = {}
    for i, at, payer, amount, _ in rows:
        before = sorted(a for _, t, p, a, _ in rows if p == payer and 1 <= (at.date() - t.date()).days <= 7)
        if len(before) >= 4 and amount > Decimal("2.5") * before[(len(before) - 1) // 2]:
            expected[i] = (before[(len(before) - 1) // 2], len(before))
    found = unusual_payments(spark.createDataFrame(rows + odd, SCHEMA), "2.5", 7, 4).collect()
    assert len(found) == len(expected) > 100
    assert {r.tran_id: (r.usual_amount, r.history_count) for r in found} == expected
    assert unusual_payments(spark.createDataFrame([], SCHEMA)).count() == 0


def test_busy_payer_is_counted_in_steps(spark):
    # made-up amounts of one payer: steady for 20 days, then one payment far above them
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(21)]
    rows = [(1, day, Decimal(amount), 1) for day in days for amount in range(100, 200)] + [(1, days[20], Decimal(90000), 1)]
    amounts = spark.createDataFrame(rows, "tran_from_account long, paid_on date, tran_amount decimal(20,2), times long")
    asked = unusual._possible_days(amounts, F.lit(Decimal(50)), 30, 5)
    assert [tuple(r) for r in asked.collect()] == [(1, days[20], 2000)]
    assert [r.usual_amount for r in unusual.usual_amounts(amounts, asked, 30).collect()] == [Decimal(149)]

    cents = spark.range(-10**6, 10**6).select((F.col("id") / 100).cast("decimal(20,2)").alias("amount"))
    steps = cents.groupBy(unusual._step("amount").alias("step")).agg(F.min("amount").alias("least"), F.max("amount").alias("most"))
    found = steps.orderBy("step").collect()
    assert len(found) < 1000 and all(a.most < b.least for a, b in zip(found, found[1:]))
