"""The whole business day, its reruns and stops, and the ids of replaced request sets."""

from __future__ import annotations

import os
import uuid

import pytest
from remitlake.plans import close, recording
from remitlake.sources.store import Store
from remitlake.sources.tables import TABLES


def with_requests(spark, folder, scratch, keep):
    """The tables with a part of the payment requests."""
    other = f"{scratch}/{uuid.uuid4().hex}"
    os.makedirs(other)
    for name in TABLES:
        if name != "payment_requests":
            os.symlink(f"{folder}/{name}.parquet", f"{other}/{name}.parquet")
    spark.read.parquet(f"{folder}/payment_requests.parquet").where(keep).write.parquet(f"{other}/payment_requests.parquet")
    return other


def test_replaced_requests_keep_their_ids_and_none_is_used_again(spark, sf001, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    some = with_requests(spark, sf001, scratch, "request_id % 10 != 3")

    def ids(folder, request_set):
        recording.record_payments(spark, folder, root=root, request_set=request_set).count()
        return {r.request_id: r.tran_id for r in spark.read.parquet(
            f"{Store(spark, root).committed_path('payments', request_set)}/ids").collect()}

    first = ids(some, "a")
    other = ids(sf001, "b")
    every = ids(sf001, "a")
    assert first and len(every) > len(first)
    assert all(every[r] == i for r, i in first.items())
    assert min(every[r] for r in every.keys() - first.keys()) > max(other.values())
    assert ids(some, "a") == every and ids(sf001, "a") == every


def test_every_payment_is_notified_or_quarantined_once(spark, odd, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    done = recording.notify_payers(spark, odd, root=root).select("tran_id").collect()
    path = Store(spark, root).committed_path("payer_notifications", "all")
    rejects = spark.read.parquet(f"{path}/rejects").select("tran_id").collect()
    payments = spark.read.parquet(f"{odd}/payments.parquet").select("tran_id").distinct().collect()
    assert done and rejects and sorted(done + rejects) == sorted(payments)
