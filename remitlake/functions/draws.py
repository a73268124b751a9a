"""Repeatable random draws derived from a seed, a row number and a field number.

Each draw hashes (seed, row, field) with 64-bit xxHash, so a value depends only on
those three numbers: the same seed gives the same rows whatever the partitioning,
and any row can be recomputed alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, row: Column, field: int) -> Column:
    """A 64-bit hash of (seed, row, field)."""
    return F.xxhash64(F.lit(seed).cast("long"), row, F.lit(field).cast("long"))


def uniform_int(seed: int, row: Column, field: int, low: int, high: int) -> Column:
    """A whole number uniform on ``low..high`` inclusive."""
    span = high - low + 1
    return F.lit(low).cast("long") + F.pmod(draw(seed, row, field), F.lit(span).cast("long"))


def uniform_index(seed: int, row: Column, field: int, size: int) -> Column:
    """An index uniform on ``0..size-1``."""
    return F.pmod(draw(seed, row, field), F.lit(size).cast("long"))
