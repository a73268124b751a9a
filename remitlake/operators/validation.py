"""Table constraints as queries that return the violating rows: primary and unique
keys, foreign keys, ambiguous names and declared text lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions.text import byte_length
from remitlake.operators.dedup import distinct_copies
from remitlake.schemas import PAYMENT_TEXT_LIMITS


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``key`` matches no ``parent_key``."""
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti") \
        .select(*child.columns)


def null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any of ``columns`` (declared NOT NULL) is null, with the first such
    column named in ``null_column``."""
    first = F.lit(None).cast("string")
    for c in reversed(columns):
        first = F.when(F.col(c).isNull(), F.lit(c)).otherwise(first)
    return df.withColumn("null_column", first).where(F.col("null_column").isNotNull())


def payment_type_orphans(payments: DataFrame, tran_types: DataFrame) -> DataFrame:
    rows = distinct_copies(payments.where(F.col("tran_type_id").isNotNull()),
                           ["tran_id", "tran_type_id", "tran_date"])
    return orphans(rows, "tran_type_id", tran_types, "type_id")


def name_duplicates(tran_types: DataFrame) -> DataFrame:
    """Type names held by two or more ids, with those ids in ascending order.  The id
    list of a name is bounded by the size of the type master."""
    return (tran_types.where(F.col("type_name").isNotNull())
            .groupBy("type_name")
            .agg(F.sort_array(F.collect_list("type_id")).alias("type_ids"),
                 F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def length_violations(payments: DataFrame, limits: dict[str, int] = PAYMENT_TEXT_LIMITS) -> DataFrame:
    """One row per payment and text column whose value exceeds its byte limit."""
    columns = list(limits)
    any_over = None
    for c in columns:
        over = F.coalesce(byte_length(c) > limits[c], F.lit(False))
        any_over = over if any_over is None else (any_over | over)
    rows = distinct_copies(payments.where(any_over), ["tran_id", *columns])
    long_form = rows.unpivot("tran_id", columns, "column_name", "value")
    limit_of = F.lit(None).cast("int")
    for c in columns:
        limit_of = F.when(F.col("column_name") == c, F.lit(limits[c])).otherwise(limit_of)
    return (long_form.withColumn("byte_length", byte_length("value"))
            .where(F.col("byte_length") > limit_of)
            .select("tran_id", "column_name", "byte_length", "value"))


PAYMENT_TYPE_ORPHANS_SQL = """
SELECT DISTINCT tran_id, tran_type_id, tran_date FROM payments
WHERE tran_type_id IS NOT NULL AND tran_type_id NOT IN (SELECT type_id FROM tran_types)
"""

TRAN_TYPE_NAME_DUPLICATES_SQL = """
SELECT type_name, list_sort(list(type_id)) AS type_ids, count(*)::BIGINT AS row_count
FROM tran_types WHERE type_name IS NOT NULL GROUP BY type_name HAVING count(*) > 1
"""

PAYMENT_LENGTH_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT tran_id, tran_to_bank, ifsc_code, tran_status, status FROM payments),
l AS (
  SELECT tran_id, 'tran_to_bank' AS column_name, tran_to_bank AS value, 30 AS lim FROM p
  UNION ALL SELECT tran_id, 'ifsc_code', ifsc_code, 11 FROM p
  UNION ALL SELECT tran_id, 'tran_status', tran_status, 10 FROM p
  UNION ALL SELECT tran_id, 'status', status, 10 FROM p)
SELECT tran_id, column_name, CAST(strlen(value) AS INTEGER) AS byte_length, value
FROM l WHERE value IS NOT NULL AND strlen(value) > lim
"""


def with_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Supply a declared column default for each column the rows do not carry.

    A column that is present keeps its values, nulls included: a default applies
    only when the column is omitted, never in place of an explicit null."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def repeated(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``key`` is on two or more rows."""
    keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return df.join(keys.select(key), key, "left_semi").select(*df.columns)


def audit(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """constraint_name, table_name, checked_rows and violating_rows of the five declared
    rules. The violating rows of each are written to ``path``/<rule>."""
    accounts, notices, payments = (tables[name] for name in ("accounts", "notification_requests", "payments"))
    rules = [
        ("UK_CUST_ACCOUNT_NO", "accounts", repeated(accounts, "account_no")),
        ("NN_ACCOUNT_NO", "notification_requests", null_violations(notices, ["account_no"]).drop("null_column")),
        ("FK_ACCOUNT_NO", "notification_requests", orphans(notices, "account_no", accounts, "account_no")),
        ("PK_TRAN_ID", "payments", repeated(payments, "tran_id").unionByName(payments.where("tran_id is null"))),
        ("FK_TRAN_TYPE_ID", "payments", orphans(payments, "tran_type_id", tables["tran_types"], "type_id")),
    ]
    result = None
    for rule, name, rows in rules:
        rows.write.parquet(f"{path}/{rule}")
        broken = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{rule}")
        line = tables[name].agg(F.count(F.lit(1)).alias("checked_rows")).select(
            F.lit(rule).alias("constraint_name"), F.lit(name).alias("table_name"), "checked_rows",
            broken.select(F.count(F.lit(1))).scalar().alias("violating_rows"))
        result = line if result is None else result.unionByName(line)
    return result


CONSTRAINT_AUDIT_SQL = """
SELECT 'UK_CUST_ACCOUNT_NO' AS constraint_name, 'accounts' AS table_name, count(*)::BIGINT AS checked_rows,
  count(*) FILTER (WHERE n > 1 AND account_no IS NOT NULL)::BIGINT AS violating_rows
FROM (SELECT account_no, count(*) OVER (PARTITION BY account_no) AS n FROM accounts)
UNION ALL
SELECT 'NN_ACCOUNT_NO', 'notification_requests', count(*), count(*) FILTER (WHERE account_no IS NULL)
FROM notification_requests
UNION ALL
SELECT 'FK_ACCOUNT_NO', 'notification_requests', count(*), count(*) FILTER (WHERE account_no IS NOT NULL
  AND account_no NOT IN (SELECT account_no FROM accounts WHERE account_no IS NOT NULL))
FROM notification_requests
UNION ALL
SELECT 'PK_TRAN_ID', 'payments', count(*), count(*) FILTER (WHERE n > 1 OR tran_id IS NULL)
FROM (SELECT tran_id, count(*) OVER (PARTITION BY tran_id) AS n FROM payments)
UNION ALL
SELECT 'FK_TRAN_TYPE_ID', 'payments', count(*), count(*) FILTER (WHERE tran_type_id IS NOT NULL
  AND tran_type_id NOT IN (SELECT type_id FROM tran_types WHERE type_id IS NOT NULL))
FROM payments
"""
