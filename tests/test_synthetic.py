"""Generated requests: exact ranges, shares near their chances, repeatability."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from remitlake.plans.recording import generate_requests


def test_generated_requests_follow_their_distributions(spark, sf01):
    n = 200_000
    df = generate_requests(spark, sf01, n=n, seed=7).cache()
    assert df.count() == n
    stats = df.agg(F.min("request_id"), F.max("request_id"), F.countDistinct("request_id"),
                   F.min("amount"), F.max("amount"), F.min("from_account"), F.max("from_account"),
                   F.min("to_account"), F.max("to_account"), F.min("tran_charges"),
                   F.max("tran_charges")).first()
    assert tuple(stats[:3]) == (1, n, n)
    assert 10000 <= stats[3] <= 10010 and 99989 <= stats[4] <= 99999
    assert (stats[5], stats[6]) == (1111000011, 1111000020)
    assert 3333000011 <= stats[7] and stats[8] <= 7776999999
    assert (stats[9], stats[10]) == (2, 500)
    tolerance = 4 / math.sqrt(n)
    shares = {r[0]: r[1] / n for r in df.groupBy("tran_status").count().collect()}
    assert set(shares) == {"F", "P", "S"}
    for status, chance in {"F": 0.25, "P": 0.5, "S": 0.25}.items():
        assert abs(shares[status] - chance) <= tolerance
    ends = {r[0]: r[1] / n for r in df.where(F.col("tran_charges").isin(2, 3, 500))
            .groupBy("tran_charges").count().collect()}
    assert abs(ends[2] - 1 / 996) <= tolerance and abs(ends[500] - 1 / 996) <= tolerance
    assert abs(ends[3] - 1 / 498) <= tolerance
    banks = spark.read.parquet(f"{sf01}/banks.parquet").count()
    bank_shares = [r[1] / n for r in df.groupBy("to_bank").count().collect()]
    assert all(abs(s - 1 / banks) <= tolerance for s in bank_shares)
    assert df.where(~F.col("ifsc").rlike(r"^[A-Z]{5}[0-9]{6}$")).count() == 0
    numbers = df.select(F.substring("ifsc", 6, 6).cast("int").alias("x")).agg(
        F.min("x"), F.max("x")).first()
    assert 111111 <= numbers[0] and numbers[1] <= 999998


def test_same_seed_same_rows_whatever_the_partitioning(spark, sf001):
    a = generate_requests(spark, sf001, n=5000, seed=3)
    b = generate_requests(spark, sf001, n=5000, seed=3).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    c = generate_requests(spark, sf001, n=5000, seed=4)
    assert sorted(a.collect()) != sorted(c.collect())
