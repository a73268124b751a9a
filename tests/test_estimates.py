"""Estimates against exact results for every group."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from remitlake.operators import estimates
from tests.conftest import data_root


def assert_quantiles(payments):
    exact = {}
    for r in payments.where("tran_status = 'S' and tran_amount is not null").select("tran_id", "tran_to_bank", "tran_amount").distinct().collect():
        exact.setdefault(r.tran_to_bank, []).append(r.tran_amount)
    rows = estimates.approx_amount_quantiles(payments).collect()
    assert {r.bank_name for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        amounts = sorted(exact[r.bank_name])
        n = len(amounts)
        assert r.amount_count == n
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            low, high = bisect.bisect_left(amounts, value) + 1, bisect.bisect_right(amounts, value)
            assert low <= high, (r.bank_name, value)
            assert low <= q * n + 0.01 * n + 1 and high >= q * n - 0.01 * n - 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_every_group_within_bounds(spark, size):
    payments = spark.read.parquet(os.path.join(data_root(), size, "payments.parquet"))
    exact = (payments.where("tran_status = 'S'").groupBy(F.to_date("tran_date").alias("tran_day"), F.col("tran_to_bank").alias("bank_name"))
             .agg(F.countDistinct("tran_from_account").alias("n")).collect())
    found = {(r.tran_day, r.bank_name): r.sender_estimate for r in estimates.approx_distinct_senders(payments).collect()}
    assert len(found) == len(exact)
    off = [abs(found[r.tran_day, r.bank_name] - r.n) / max(r.n, 1) for r in exact]
    assert max(off) <= 0.15 and sum(x <= 0.05 for x in off) >= 0.95 * len(off)
    assert_quantiles(payments)


def test_amounts_that_doubles_cannot_tell_apart(spark):
    rows = spark.range(4000).selectExpr(
        "id tran_id", "if(id % 2 = 0, null, 'B') tran_to_bank", "'S' tran_status",
        "cast(99999999999999000 + id * 0.01 as decimal(20,2)) tran_amount")
    assert_quantiles(rows)
    nobody = rows.selectExpr("'S' tran_status", "timestamp_ntz '2025-07-01 00:00:00' tran_date", "tran_to_bank", "cast(null as bigint) tran_from_account")
    assert {r.sender_estimate for r in estimates.approx_distinct_senders(nobody).collect()} == {0}
