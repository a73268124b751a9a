"""Approximate aggregates with stated error bounds: distinct senders (HyperLogLog)
and amount quantiles (Greenwald-Khanna, as ``percentile_approx``).

Both are mergeable sketches, so they aggregate map-side and shuffle one small
sketch per task and group, never the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.operators.dedup import distinct_copies

# Registers of the distinct-count sketch (a power of two): about 1.6% standard error, and
# exact counts for groups far smaller than the sketch.
DISTINCT_LOG_REGISTERS = 12
# percentile_approx accuracy: rank error at most n / accuracy, far inside 0.01 n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_senders(payments: DataFrame) -> DataFrame:
    """Per day and receiving bank, an estimate of distinct paying accounts among
    successful payments.  The sketch ignores repeats, so no dedup shuffle is needed."""
    return (payments.where(F.col("tran_status") == "S")
            .groupBy(F.to_date("tran_date").alias("tran_day"),
                     F.col("tran_to_bank").alias("bank_name"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tran_from_account", F.lit(DISTINCT_LOG_REGISTERS)))
                 .alias("sender_estimate")))


def approx_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Per receiving bank, the exact count and estimated p50/p90/p99 of successful
    amounts, each payment once.

    The sketch holds doubles, which cannot tell very large amounts apart, so each estimate is
    replaced by a stored amount of the bank that has the same double: of several such
    amounts, the one at the estimated quantile's own share of them."""
    rows = distinct_copies(
        payments.where((F.col("tran_status") == "S") & F.col("tran_amount").isNotNull()),
        ["tran_id", "tran_to_bank", "tran_amount"])
    double = F.col("tran_amount").cast("double")
    names = ["p50", "p90", "p99"]
    sketches = (rows.groupBy(F.col("tran_to_bank").alias("bank_name"))
                .agg(F.count(F.lit(1)).alias("amount_count"),
                     F.percentile_approx(double, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q")))
    # equal doubles differ by little: their distance from the double itself is exact enough
    near = rows.join(sketches, F.col("tran_to_bank").eqNullSafe(F.col("bank_name")))
    below = [F.count_if(double < F.col("_q")[i]) for i in range(3)]
    offset = F.col("tran_amount") - double.cast("decimal(38,2)")
    offsets = [F.percentile_approx(F.when(double == F.col("_q")[i], offset.cast("double")), [k / 100 for k in range(101)],
                                   QUANTILE_ACCURACY) for i in range(3)]
    counts = [F.count_if(double == F.col("_q")[i]) for i in range(3)]
    found = near.groupBy("bank_name", "amount_count", "_q").agg(
        *(c.alias(f"_below{i}") for i, c in enumerate(below)), *(c.alias(f"_equal{i}") for i, c in enumerate(counts)),
        *(o.alias(f"_offsets{i}") for i, o in enumerate(offsets)))

    def stored(i: int, share: float) -> Column:
        place = (F.lit(share) * F.col("amount_count") - F.col(f"_below{i}")) / F.col(f"_equal{i}")
        percent = F.least(F.greatest(F.round(100 * place), F.lit(0)), F.lit(100)).cast("int")
        exact = F.col("_q")[i].cast("decimal(38,2)") + F.get(f"_offsets{i}", percent).cast("decimal(38,2)")
        return exact.cast("decimal(20,2)")

    return found.select("bank_name", "amount_count",
                        *(stored(i, q).alias(names[i]) for i, q in enumerate((0.5, 0.9, 0.99))))
