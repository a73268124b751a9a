"""Bank feed parsing against reference SQL, and upsert rules on hand-made feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from remitlake.plans import feeds as jobs
from remitlake.sources import feed
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.bank_feed_accepted, feed.BANK_FEED_ACCEPTED_SQL),
    (jobs.bank_feed_rejects, feed.BANK_FEED_REJECTS_SQL),
], ids=["accepted", "rejects"])
def test_feed_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


from remitlake.operators import upsert
from remitlake.operators.upsert import feed_of, upsert_banks
from remitlake.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.load_banks, upsert.LOAD_BANKS_SQL),
    (jobs.bank_upsert_changes, upsert.BANK_UPSERT_CHANGES_SQL),
    (jobs.replay_bank_feeds, upsert.REPLAY_BANK_FEEDS_SQL),
], ids=["load", "changes", "replay"])
def test_upsert_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_replay_equals_files_applied_one_by_one(spark, odd):
    accepted = jobs.bank_feed_accepted(spark, odd).cache()
    names = sorted((r[1], r[0]) for r in
                   accepted.select("file_name", "feed_date").distinct().collect())
    master = read_table(spark, odd, "banks")
    for _, name in names:
        master = upsert_banks(master, feed_of(accepted, name)).checkpoint()
    expected = sorted(master.collect())
    assert sorted(jobs.replay_bank_feeds(spark, odd).collect()) == expected


def test_reload_changes_nothing(spark, sf01):
    once = jobs.load_banks(spark, sf01).checkpoint()
    accepted = feed_of(jobs.bank_feed_accepted(spark, sf01), feed.feed_file_name("2025-07-16"))
    assert sorted(upsert_banks(once, accepted).collect()) == sorted(once.collect())


def test_no_file_leaves_master_unchanged(spark, sf01):
    banks = read_table(spark, sf01, "banks")
    assert sorted(jobs.load_banks(spark, sf01, "2025-07-15").collect()) == sorted(banks.collect())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_feed_availability_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(jobs.feed_availability(spark, folder), folder, jobs.FEED_AVAILABILITY_SQL)


def test_master_versions_equal_files_applied_in_turn(spark, odd):
    from remitlake.operators.upsert import master_versions
    accepted = jobs.bank_feed_accepted(spark, odd).cache()
    dates = sorted(r[0] for r in accepted.select("feed_date").distinct().collect())
    versions = master_versions(read_table(spark, odd, "banks"), accepted, dates).cache()
    master = read_table(spark, odd, "banks")
    for day in dates:
        master = upsert_banks(master, accepted.where(F.col("feed_date") == day)).checkpoint()
        got = versions.where(F.col("version") == day).drop("version")
        assert sorted(got.collect()) == sorted(master.collect()), day


def test_history_ends_at_the_replayed_master(spark, sf01):
    history = jobs.bank_master_history(spark, sf01)
    last = history.agg(F.max("feed_date")).first()[0]
    final = history.where(F.col("feed_date") == last).drop("feed_date")
    assert sorted(final.collect()) == sorted(jobs.replay_bank_feeds(spark, sf01).collect())
    assert history.select("feed_date").distinct().count() == \
        read_table(spark, sf01, "bank_feed_lines").select("file_name").distinct().count()
