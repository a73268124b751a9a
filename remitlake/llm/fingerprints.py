"""Threshold-scaled fingerprints: the word shingles whose hash lies below a fixed limit.

Every text keeps the same share of all possible shingles (one in SCALE), however long it is.
So fingerprints can be merged by union, and the part that a short text shares with a very
long one can be estimated, which fingerprints of a fixed size cannot do. The estimate needs
some tens of shingles: a text of a few words often has none below the limit, and then looks
unlike a longer text that holds it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.sources.tables import read_table

SHINGLE_WORDS = 5
SCALE = 8
LIMIT = -(1 << 63) + (1 << 64) // SCALE
ROWS_PER_RUN = 1000
MAX_RUNS = 100_000


def with_sketch(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column text: sorted distinct hashes below 2^64 / SCALE.

    A text of fewer than five words has its whole sequence as its only shingle. Where no
    hash is below the limit, the smallest one is kept, so only a text without words (or a
    null one) has an empty fingerprint.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \x09-\x0D]+"), "")
    last = F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1))
    shingles = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("_words", i, SHINGLE_WORDS)))
    return (texts.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_shingles", F.when(F.size("_words") > 0, shingles).otherwise(F.array().cast("array<bigint>")))
            .withColumn("_low", F.filter("_shingles", lambda h: h < F.lit(LIMIT)))
            .withColumn(name, F.when(F.size("_low") > 0, F.array_sort(F.array_distinct("_low")))
                        .when(F.size("_shingles") > 0, F.array(F.array_min("_shingles"))).otherwise(F.col("_low")))
            .drop("_words", "_shingles", "_low"))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles found in the other; 1 for two empty texts."""
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def as_string(sketch: Column) -> Column:
    """Sixteen hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add next_<column> from the row that follows in ascending order; the first follows the last.

    The table is cut into runs of neighbouring rows, at ids drawn by their hash, so no task
    orders more than a run. The row that starts a run is sent to the run before as well.
    """
    ids = rows.agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"),
                   F.bool_or(F.col(order).isNull()).alias("nulls")).first()
    every = max(ROWS_PER_RUN, ids.n // MAX_RUNS)
    drawn = rows.where(F.pmod(F.xxhash64(order, F.lit("run")), F.lit(every)) == 0)
    starts = sorted(r[0] for r in drawn.where(F.col(order) > ids["first"]).select(order).distinct().collect())
    key, run = F.col(order), F.lit(0)
    if starts:
        found = F.lit(np.array(starts, np.int64))
        steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))))
        # binary search for the number of starts up to the key
        run = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.get(found, at + step - 1) <= key, at + step).otherwise(at))
    is_first = key.isNull() if ids.nulls else F.coalesce(key == F.lit(ids["first"]), F.lit(False))
    place = lambda at, kind: F.struct(at.alias("run"), F.lit(kind).alias("kind"))
    copies = F.array(place(F.col("_run"), 0),
                     F.when(F.col("_starts"), place(F.col("_run") - 1, 1)),
                     F.when(F.col("_first"), place(F.lit(len(starts)), 2)))
    is_start = F.coalesce(F.get(F.lit(np.array(starts, np.int64)), F.col("_run") - 1) == key, F.lit(False)) if starts else F.lit(False)
    window = Window.partitionBy("_place.run").orderBy("_place.kind", order, *columns)
    return (rows.withColumn("_run", run).withColumn("_starts", is_start & (F.col("_run") > 0)).withColumn("_first", is_first)
            .withColumn("_place", F.explode(F.filter(copies, lambda c: c.isNotNull())))
            .withColumns({f"next_{c}": F.lead(c).over(window) for c in columns})
            .where(F.col("_place.kind") == 0).drop("_run", "_starts", "_first", "_place"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, and their likeness.

    In the edited form, the second half of the characters gives way to the start of the next
    document by doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A null text counts as empty. Null ids
    come first; rows with equal ids follow one another by text. A single document is its
    own next one. Columns other than doc_id and text are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_sketch(texts, "text", "sketch"), "doc_id", ["text", "sketch"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)))
    return with_sketch(rows, "edited", "edited_sketch").select(
        "doc_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_string(F.col("sketch")).alias("fingerprint"), as_string(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all stored documents."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
