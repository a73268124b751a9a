"""A folder of job outputs where every write is an attempt that is published only
when complete.

Each output unit (a day's routed rows, a run date's reports, a bank master version,
a stream batch) is written into a fresh ``attempt=`` folder, and a row naming that
folder is appended to the ``_commits`` table once every write of the unit has
finished.  Readers take the newest committed attempt per unit, so:

* a rerun replaces a unit's output instead of adding to it;
* a run stopped part-way leaves only uncommitted attempts, which readers never see;
* nothing is ever overwritten or deleted, so a reader is never disturbed.

One writer per store is assumed, as for any scheduled batch job; the writer keeps
the commit log it has read in memory and adds its own commits to it, so a close
reads the log once instead of once per step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.sources import files

COMMITS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("sequence", T.LongType()),
])


@dataclass
class Store:
    spark: SparkSession
    root: str
    _log: dict[str, dict[str, tuple[int, str]]] | None = field(default=None, repr=False)

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def new_attempt(self, table: str, unit: str) -> str:
        """A fresh folder for one attempt at writing ``unit`` of ``table``."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{table}/{unit}/attempt={stamp}-{uuid.uuid4().hex[:8]}"

    def commit(self, table: str, unit: str, path: str) -> None:
        """Publish ``path`` as the current output of ``unit``."""
        self.commit_many(table, [(unit, path)])

    def commit_many(self, table: str, units: list[tuple[str, str]]) -> None:
        """Publish several units at once (one small append to the commit log)."""
        if not units:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        sequence = int(now.timestamp() * 1_000_000)
        rows = [(table, unit, path, now, sequence) for unit, path in units]
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append") \
            .parquet(self.commits_path)
        log = self._load()
        for unit, path in units:
            log.setdefault(table, {})[unit] = (sequence, path)

    def _load(self) -> dict[str, dict[str, tuple[int, str]]]:
        """The newest commit per table and unit, read once from the commit log (one
        small row per published unit)."""
        if self._log is None:
            self._log = {}
            if files.exists(self.spark, self.commits_path):
                latest = (self.spark.read.schema(COMMITS).parquet(self.commits_path)
                          .groupBy("table_name", "unit")
                          .agg(F.max_by(F.struct("sequence", "path"), "sequence").alias("c")))
                for r in latest.collect():
                    self._log.setdefault(r["table_name"], {})[r["unit"]] = \
                        (r["c"]["sequence"], r["c"]["path"])
        return self._log

    def committed(self, table: str) -> dict[str, str]:
        """Newest committed attempt folder per unit of ``table``."""
        return {unit: path for unit, (_, path) in self._load().get(table, {}).items()}

    def committed_path(self, table: str, unit: str) -> str | None:
        return self.committed(table).get(unit)

    def read(self, table: str, schema: T.StructType, units: list[str] | None = None,
             fmt: str = "parquet") -> DataFrame:
        """The current rows of ``table`` (only the given units when named)."""
        paths = self.committed(table)
        chosen = [p for u, p in sorted(paths.items()) if units is None or u in units]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(fmt).load(chosen)
