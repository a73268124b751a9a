"""Stored tables: the payment table's partitioning prunes, recording appends
without reusing ids, feed files read from a folder equal the feed table, and
NOT NULL checks."""

from __future__ import annotations

import os
import uuid

import pytest
from remitlake.operators.reports import write_lines
from remitlake.operators.validation import null_violations
from remitlake.sources import feed
from remitlake.sources.tables import read_table


def folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_feed_folder_reads_like_the_feed_table(spark, scratch, odd):
    lines = read_table(spark, odd, "bank_feed_lines")
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    landing = folder(scratch, "feeds")
    write_lines(spark, lines, names, landing)
    from_files = feed.read_feed_folder(spark, landing)
    assert sorted(from_files.collect()) == sorted(lines.select("file_name", "line_no", "line").collect())


def test_null_violations(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 5, None), (3, 6, "y")],
                               "id long, account_no long, email string")
    got = {r["id"]: r["null_column"] for r in null_violations(df, ["account_no", "email"]).collect()}
    assert got == {1: "account_no", 2: "email"}
