"""Dense, gap-free numbering of rows without a single-partition window.

``row_number()`` over a whole table (or over one huge group) runs in one task.  Here
rows are cut into buckets of at most ``bucket_width`` consecutive values of a unique
ordering key.  A small table of per-bucket counts gives each bucket its starting
offset (a running sum), and ``row_number`` runs only inside a bucket.  Every task
therefore holds at most ``bucket_width`` rows whatever the skew, the result does not
depend on partitioning, and a recomputed task gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def dense_number(df: DataFrame, order_col: str, out_col: str, start: int | Column = 1,
                 by: list[str] | tuple[str, ...] = (),
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... in ascending ``order_col`` within each
    ``by`` group.  ``order_col`` must be an integer, unique within a group and never
    null."""
    by = list(by)
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket",
                            F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy(order_col)
    ranked = keyed.withColumn("_rank", F.row_number().over(within))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranked.join(offsets, on=[*by, "_bucket"], how="inner")
            .withColumn(out_col, (start_col + F.col("_offset") + F.col("_rank") - 1).cast("long"))
            .drop("_bucket", "_offset", "_rank"))
