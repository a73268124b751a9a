"""Written report files, read back line by line."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.session import shared_dir
from remitlake.sources import files


def _decoded(name: Column) -> Column:
    """Undo percent codes; a name that has other percent signs stays."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def read_report_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Every line of the CSV files in ``folders``: file_name (as reports name it) and line.

    Each file also gives one row without a line, so that empty files are seen. Spark's readers
    pass over names that begin with ``_`` or ``.``, as those of payments without a bank do.
    Such files are copied under other names into the shared folder and read there.
    """
    copies = f"{shared_dir(spark)}/report-copies-{uuid.uuid4().hex[:12]}"
    names, hidden = [], []
    for folder in folders:
        for name in files.list_names(spark, folder, ".CSV"):
            names.append((unquote(name),))
            if name.startswith(("_", ".")):
                hidden.append(f"{len(hidden)}={name}")
                files.copy(spark, f"{folder}/{name}", f"{copies}/{hidden[-1]}")
    result = spark.createDataFrame(names, "file_name string").withColumn("line", F.lit(None).cast("string"))
    stored = _decoded(F.col("_metadata.file_name"))
    for places, name in ((folders, stored), ([copies] if hidden else [], F.regexp_replace(stored, r"^\d+=", ""))):
        if places:
            lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.CSV").text(places)
            result = result.unionByName(lines.select(_decoded(name).alias("file_name"), F.col("value").alias("line")))
    return result
