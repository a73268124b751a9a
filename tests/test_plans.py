"""Physical plans: the day window reaches the Parquet scan, columns are pruned, and
no job evaluates Python per row."""

from __future__ import annotations

import pytest

from remitlake.plans import feeds, payments, recording


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_window_is_pushed_to_the_scan(spark, sf01):
    plan = payments.split_by_status(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tran_date), GreaterThanOrEqual(tran_date," in plan
    assert "LessThan(tran_date," in plan


def scanned_columns(df) -> set[str]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    names: set[str] = set()
    for i in range(leaves.length()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan"):
            names |= set(leaf.requiredSchema().fieldNames())
    return names


def test_totals_read_only_the_columns_they_use(spark, sf01):
    assert scanned_columns(payments.daily_bank_totals(spark, sf01)) == {
        "tran_id", "tran_amount", "tran_date", "tran_to_bank", "tran_status", "tran_charges"}
    assert scanned_columns(payments.daily_status_counts(spark, sf01)) == {
        "tran_id", "tran_amount", "tran_date", "tran_status", "tran_charges"}


JOBS = [payments.dedup_payments, payments.daily_bank_totals, payments.bank_detail_lines,
        payments.daily_status_counts, payments.sender_daily_totals, payments.late_arrivals,
        payments.approx_amount_quantiles, recording.record_payments, recording.record_notifications,
        feeds.bank_feed_accepted, feeds.replay_bank_feeds, recording.generate_requests]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = executed(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
