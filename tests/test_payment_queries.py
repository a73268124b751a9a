"""Payment-table queries against reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from remitlake.operators import arrivals, dedup, reports, routing, statements, totals
from remitlake.plans import payments as jobs
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.dedup_payments, dedup.DEDUP_PAYMENTS_SQL),
    (jobs.payment_id_duplicates, dedup.PAYMENT_ID_DUPLICATES_SQL),
    (jobs.assign_bank_groups, routing.ASSIGN_BANK_GROUPS_SQL),
    (jobs.split_by_status, routing.SPLIT_BY_STATUS_SQL),
    (jobs.unrouted_payments, routing.UNROUTED_PAYMENTS_SQL),
    (jobs.daily_bank_totals, totals.DAILY_BANK_TOTALS_SQL),
    (jobs.excluded_from_totals, totals.EXCLUDED_FROM_TOTALS_SQL),
    (jobs.daily_bank_totals_all_days, totals.DAILY_BANK_TOTALS_ALL_DAYS_SQL),
    (jobs.bank_group_daily_totals, totals.BANK_GROUP_DAILY_TOTALS_SQL),
    (jobs.monthly_bank_totals, totals.MONTHLY_BANK_TOTALS_SQL),
    (jobs.daily_status_counts, totals.DAILY_STATUS_COUNTS_SQL),
    (jobs.bank_failure_rates, totals.BANK_FAILURE_RATES_SQL),
    (jobs.sender_daily_totals, totals.SENDER_DAILY_TOTALS_SQL),
    (jobs.type_daily_totals, totals.TYPE_DAILY_TOTALS_SQL),
    (jobs.daily_totals_report_lines, reports.DAILY_TOTALS_REPORT_LINES_SQL),
    (jobs.report_manifest, reports.REPORT_MANIFEST_SQL),
    (jobs.bank_detail_reports, reports.BANK_DETAIL_REPORTS_SQL),
    (jobs.bank_detail_lines, reports.BANK_DETAIL_LINES_SQL),
    (jobs.late_arrivals, arrivals.LATE_ARRIVALS_SQL),
    (jobs.daily_split_reconciliation, arrivals.DAILY_SPLIT_RECONCILIATION_SQL),
    (jobs.account_statements, statements.ACCOUNT_STATEMENTS_SQL),
    (jobs.restated_bank_totals, arrivals.RESTATED_BANK_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_running_max_across_buckets(spark):
    from remitlake.operators.arrivals import running_max_before
    # Made-up ids spanning several buckets of width 4.
    df = spark.createDataFrame([(i, v) for i, v in
                                [(1, 5), (2, 3), (3, 9), (6, 1), (7, 2), (13, 4), (14, 10), (20, 0)]],
                               "k long, v long")
    got = {r["k"]: r["m"] for r in running_max_before(df, "k", "v", "m", bucket_width=4).collect()}
    assert got == {1: None, 2: 5, 3: 5, 6: 9, 7: 9, 13: 9, 14: 9, 20: 10}
