"""Streams write few files, however many tasks deduplicate the payments."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from remitlake.schemas import PAYMENTS
from remitlake.streaming import payments as streams


@pytest.mark.parametrize("start, folders", [(streams.start_split, "tran_status=S/tran_day=*"), (streams.start_dedup, "tran_day=*")])
def test_files_per_folder(spark, tmp_path, start, folders):
    # made-up payments of two days, each delivered twice
    rows = [(i, None, dt.datetime(2025, 7, 1 + i % 2), 1, 2, "A", None, "S", 1, None, None) for i in range(400)]
    spark.createDataFrame(rows + rows, PAYMENTS).coalesce(1).write.parquet(f"{tmp_path}/landing")
    stream = spark.readStream.schema(PAYMENTS).parquet(f"{tmp_path}/landing")
    start(stream, f"{tmp_path}/sink", f"{tmp_path}/checkpoint").awaitTermination()
    found = spark.read.parquet(f"{tmp_path}/sink")
    assert sorted(r.tran_id for r in found.collect()) == list(range(400))
    days = glob.glob(f"{tmp_path}/sink/{folders}")
    assert len(days) == 2
    assert all(len(glob.glob(f"{day}/*.parquet")) <= streams.TASKS_PER_FOLDER for day in days)
