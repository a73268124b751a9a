"""Turn a table of documents into training sequences, in five stages.

Each stage takes the documents that the one before it kept and joins its decisions to them
by doc_id; rows without one are left out. All stages but the last return the columns of
the documents table, with n_chars following the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm import jaccard_join, line_dedup, packing, perplexity, substring_dedup
from remitlake.session import saved
from remitlake.sources.tables import read_table


def _with_text(docs: DataFrame) -> DataFrame:
    """Documents that still have a visible character, and their new length."""
    return docs.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and the perplexity band of their language."""
    kept = perplexity.judge(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of lines that an earlier one holds; emptied ones go."""
    return _with_text(line_dedup.drop_repeated_chunks(docs.where("doc_id is not null")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    first = jaccard_join.link_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of 200 bytes found more than once; emptied ones go."""
    remains = substring_dedup.remove_repeated(docs.where("doc_id is not null"), whole_characters=True)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept").cast("string").alias("text")}
    return _with_text(remains.select(*(columns.get(c, F.col("others").getField(c).alias(c)) for c in docs.columns)))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none across documents."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("n-gram Jaccard join", near_duplicates),
    ("suffix-array dedup", repeated_strings),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; each result but the last is written and reread."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
