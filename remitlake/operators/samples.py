"""Repeatable random samples of equal size from every group of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.dedup import distinct_copies
from remitlake.schemas import PAYMENT_COLUMNS
from remitlake.session import saved


def audit_sample(payments: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """n payments per receiving bank and status, or all of a smaller group, with its size.

    The payments with the smallest hashes of seed and id are drawn, so neither their other
    values nor the way the table is stored matter. Each task passes on only its n smallest
    per group, however large the group.
    """
    rows = saved(distinct_copies(payments, PAYMENT_COLUMNS))
    by = ["tran_to_bank", "tran_status"]
    smallest = Window.partitionBy(*by).orderBy("_draw", "tran_id")
    drawn = (rows.withColumn("_draw", F.xxhash64(F.lit(seed), "tran_id"))
             .withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= n))
    sizes = rows.groupBy(*(F.col(c).alias(f"_{c}") for c in by)).agg(F.count(F.lit(1)).alias("group_size"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    return drawn.join(sizes, same[0] & same[1]).select(*PAYMENT_COLUMNS, "group_size")
