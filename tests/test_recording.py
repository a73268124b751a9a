"""Recording and validation queries against reference SQL."""

from __future__ import annotations

import pytest

from remitlake.operators import  validation
from remitlake.plans import recording as jobs


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_accepted_plus_rejected_is_every_request(spark, request, which):
    folder = request.getfixturevalue(which)
    for accepted, rejected, table in [
            (jobs.record_payments, jobs.record_payment_rejects, "payment_requests"),
            (jobs.record_notifications, jobs.record_notification_rejects, "notification_requests")]:
        total = spark.read.parquet(f"{folder}/{table}.parquet").select("request_id").distinct().count()
        assert accepted(spark, folder).count() + rejected(spark, folder).count() == total
