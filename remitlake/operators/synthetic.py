"""Repeatable synthetic payment requests at any size.

Rows come from ``spark.range`` and every value is a hash draw of (seed, row, field),
so the table is the same for a seed whatever the partitioning, and any row can be
regenerated alone.  Banks and types are picked uniformly from their masters: each
master is numbered 0..k-1 and joined on a drawn index, broadcast only when its row
count is checked to be small, with a shuffle join beyond that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.dates import ntz_literal
from remitlake.functions.draws import uniform_index, uniform_int
from remitlake.operators.numbering import dense_number

BROADCAST_ROWS = 100_000

# Value ranges of generated requests (inclusive).
AMOUNT_RANGE = (10_000, 99_999)
FROM_ACCOUNT_RANGE = (1_111_000_011, 1_111_000_020)
TO_ACCOUNT_RANGE = (3_333_000_011, 7_776_999_999)
IFSC_NUMBER_RANGE = (111_111, 999_998)
CHARGES_RANGE = (2, 500)
# Outcome shares: F 1/4, P 1/2, S 1/4.
STATUS_QUARTERS = ["F", "P", "P", "S"]

_FIELD = {name: i for i, name in enumerate(
    ["amount", "from", "to", "bank", "ifsc1", "ifsc2", "ifsc3", "ifsc4", "ifsc5",
     "ifsc_number", "status", "type", "charges"])}


def _pick(master: DataFrame, key: str, value: str, alias: str) -> tuple[DataFrame, int]:
    """The master numbered 0..k-1 by ``key`` (unique), and k."""
    size = master.count()
    numbered = dense_number(master.select(key, value), key, f"_{alias}_index", start=0) \
        .select(f"_{alias}_index", F.col(value).alias(alias))
    if size <= BROADCAST_ROWS:
        numbered = F.broadcast(numbered)
    return numbered, size


def _charges(seed: int, row: Column) -> Column:
    """2..500 with every inner value at chance 1/498 and each end at 1/996."""
    low, high = CHARGES_RANGE
    slots = 2 * (high - low)
    k = uniform_index(seed, row, _FIELD["charges"], slots)
    inner = F.lit(low + 1) + F.floor((k - 1) / 2)
    return (F.when(k == 0, F.lit(low))
            .when(k == slots - 1, F.lit(high))
            .otherwise(inner))


def generate_requests(spark: SparkSession, banks: DataFrame, tran_types: DataFrame, n: int,
                      seed: int, as_of: dt.datetime,
                      partitions: int | None = None) -> DataFrame:
    """``n`` payment requests, ids 1..n, all at ``as_of``."""
    bank_pick, bank_count = _pick(banks, "bank_id", "bank_name", "to_bank")
    type_pick, type_count = _pick(tran_types, "type_id", "type_name", "tran_type")
    if bank_count == 0 or type_count == 0:
        raise ValueError("the bank and type masters must not be empty")
    row = F.col("request_id")
    letters = [F.char(F.lit(65) + uniform_index(seed, row, _FIELD[f"ifsc{i}"], 26))
               for i in range(1, 6)]
    status_index = uniform_index(seed, row, _FIELD["status"], 4)
    status = F.element_at(F.array(*[F.lit(s) for s in STATUS_QUARTERS]),
                          (status_index + 1).cast("int"))
    base = (spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "request_id")
            .select(
                "request_id",
                ntz_literal(as_of).alias("requested_at"),
                uniform_int(seed, row, _FIELD["amount"], *AMOUNT_RANGE)
                .cast("decimal(24,4)").alias("amount"),
                uniform_int(seed, row, _FIELD["from"], *FROM_ACCOUNT_RANGE).alias("from_account"),
                uniform_int(seed, row, _FIELD["to"], *TO_ACCOUNT_RANGE).alias("to_account"),
                uniform_index(seed, row, _FIELD["bank"], bank_count).alias("_to_bank_index"),
                F.concat(*letters, uniform_int(seed, row, _FIELD["ifsc_number"],
                                               *IFSC_NUMBER_RANGE).cast("string")).alias("ifsc"),
                status.alias("tran_status"),
                uniform_index(seed, row, _FIELD["type"], type_count).alias("_tran_type_index"),
                _charges(seed, row).cast("decimal(24,4)").alias("tran_charges")))
    return (base.join(bank_pick, "_to_bank_index").join(type_pick, "_tran_type_index")
            .select("request_id", "requested_at", "amount", "from_account", "to_account",
                    "to_bank", "ifsc", "tran_status", "tran_type", "tran_charges"))


def random_pick(master: DataFrame, key: str, seed: int) -> DataFrame:
    """One uniformly chosen row of ``master`` (``key`` unique), repeatable from
    ``seed``.  Ordering by a hash draw and keeping the first row plans as a
    distributed top-1 (each task keeps its best row), not a sort of the table."""
    return master.orderBy(F.xxhash64(F.lit(seed).cast("long"), F.col(key))).limit(1)
