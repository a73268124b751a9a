"""Compare report files with the lines they should have.

Every line is made once and kept as two 64-bit hashes, so that texts are neither made again nor
shuffled. A file's fingerprint does not depend on the order of its lines: their number and the
sums of their hashes. Lines themselves are matched only for the files whose fingerprints differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.session import saved


def _hashed(lines: DataFrame, sign: int) -> DataFrame:
    known = F.col("line").isNotNull()
    return lines.select("file_name", F.lit(sign).alias("n"), F.when(known, F.xxhash64("line")).alias("hash"),
                        F.when(known, F.xxhash64(F.lit(1), "line")).alias("other_hash"))


def _line_count(sign: int) -> Column:
    """The number of lines on one side; null where it lacks the file."""
    return F.when(F.bool_or(F.col("n") == sign), F.count_if((F.col("n") == sign) & F.col("hash").isNotNull()))


def _difference(of: str) -> Column:
    return F.coalesce(F.sum(F.col("n") * F.col(of).cast("decimal(20,0)")), F.lit(0))


def compare_files(expected: DataFrame, found: DataFrame) -> DataFrame:
    """One row per file of either side, with its numbers of lines, missing and extra ones.

    Both have file_name and line; a row without a line only tells that the file exists. Lines
    count as often as they occur, in any order. The numbers of a file that one side lacks are
    null there, and all lines of the other side are missing or extra.
    """
    hashes = saved(_hashed(expected, -1).unionByName(_hashed(found, 1)))
    files = saved(hashes.groupBy("file_name").agg(
        _line_count(-1).alias("expected_lines"), _line_count(1).alias("found_lines"),
        ((_difference("hash") != 0) | (_difference("other_hash") != 0)).alias("differs")))
    changed = files.where("expected_lines is not null and found_lines is not null").where(
        F.col("differs") | (F.col("expected_lines") != F.col("found_lines"))).select("file_name")
    surplus = (hashes.where("hash is not null").join(changed, "file_name", "left_semi")
               .groupBy("file_name", "hash", "other_hash").agg(F.sum("n").alias("n")).where("n != 0")
               .groupBy("file_name").agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("missing"),
                                         F.sum(F.greatest("n", F.lit(0))).alias("extra")))

    def lines(of: str, other: str, counted: str) -> Column:
        return F.when(F.col(other).isNull(), F.col(of)).otherwise(F.coalesce(counted, F.lit(0)))

    return files.join(surplus, "file_name", "left").select(
        "file_name", "expected_lines", "found_lines",
        F.coalesce(lines("expected_lines", "found_lines", "missing"), F.lit(0)).cast("long").alias("missing_lines"),
        F.coalesce(lines("found_lines", "expected_lines", "extra"), F.lit(0)).cast("long").alias("extra_lines"))
