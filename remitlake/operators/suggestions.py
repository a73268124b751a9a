"""Suggest the master name that an unknown name was probably meant to be.

Names within k edits of each other become equal when at most k characters are deleted from
each. Both sides are therefore listed under everything that such deletions leave, joined on
that, and the pairs found are verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.text import empty_to_null

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column | str) -> Column:
    """A to Z in lower case; every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def with_deletions(names: DataFrame, text_col: str, most: int) -> DataFrame:
    """The rows of names with ``_left``: its text without any up to ``most`` characters."""
    rows = found = names.withColumn("_left", F.col(text_col))
    for _ in range(most):
        places = F.sequence(F.lit(1), F.char_length("_left"))
        shorter = F.transform(places, lambda at: F.concat(F.substring("_left", F.lit(1), at - 1), F.substring("_left", at + 1, F.char_length("_left"))))
        rows = rows.where(F.char_length("_left") > 0).withColumn("_left", F.explode(F.array_distinct(shorter))).distinct()
        found = found.unionByName(rows)
    return found.distinct()


def suggest_names(used: DataFrame, master: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each kind and name in ``used`` (with use_count) that ``master`` lacks: the nearest
    master name of its kind within ``max_edits``, the first in byte order among equals, and
    the edits it takes. Only the case of A to Z makes no difference."""
    known = master.where(empty_to_null("name").isNotNull()).select("kind", "name").distinct()
    unknown = used.where(empty_to_null("name").isNotNull()).join(known, ["kind", "name"], "left_anti")
    targets = known.select("kind", F.col("name").alias("suggested_name"), lower_ascii("name").alias("_target"))
    texts = unknown.select("kind", "name", lower_ascii("name").alias("_text"))
    # a name much longer than all master names is near none of them
    longest = F.coalesce(targets.select(F.max(F.char_length("_target"))).scalar(), F.lit(0))
    pairs = (with_deletions(texts.where(F.char_length("_text") <= longest + max_edits), "_text", max_edits)
             .join(with_deletions(targets, "_target", max_edits), ["kind", "_left"])
             .select("kind", "name", "suggested_name", F.levenshtein("_text", "_target").cast("bigint").alias("edits")).distinct()
             .where(F.col("edits") <= max_edits))
    best = Window.partitionBy("kind", "name").orderBy("edits", "suggested_name")
    nearest = pairs.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place")
    return unknown.join(nearest, ["kind", "name"], "left").select("kind", "name", "use_count", "suggested_name", "edits")

