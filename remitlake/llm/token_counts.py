"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the whole text has, because merges
cross the cuts. Here the whole text is encoded once. The tokens' byte lengths give the
span of each, and the spans are joined to the sections' spans by binary search. A token
over a boundary is counted once, in the section that holds its first byte (rule
"first") or its last one (rule "last"), so the counts of a document add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.byte_tokens import SPLIT_PATTERN, load_ranks
from remitlake.llm.text_arrays import as_texts, sliced
from remitlake.sources.tables import read_table

SECTIONS = "doc_id bigint, section bigint, start_char bigint, n_chars bigint, n_tokens bigint"


def join_fields(docs: DataFrame, fields: list[str]) -> DataFrame:
    """doc_id and a text with one section per field; line breaks within a field become spaces."""
    one_line = [F.regexp_replace(F.coalesce(F.col(name).cast("string"), F.lit("")), "\n", " ")
                for name in fields]
    return docs.select("doc_id", F.concat_ws("\n", *one_line).alias("text"))


def count_section_tokens(docs: DataFrame, rule: str = "first", tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens in each section (a line with its line break) of every document's text.

    One row per section: doc_id, section from 0, its first character and length in
    characters, n_tokens. A null or empty text has one empty section without tokens, and
    a text that ends in a line break has no further section after it. Repeated rows give
    repeated results. Columns other than doc_id and text are ignored.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be first or last, not {rule}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = load_ranks(tokenizer_dir)
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        for batch in sliced(batches, "text"):
            texts = as_texts(batch.column("text"))
            ids = [encoding.encode_to_numpy(text or "", disallowed_special=())
                   for text in batch.column("text").to_pylist()]
            # the tokens of a text tile its bytes, so those of the batch tile the batch
            ends = np.cumsum(lengths[np.concatenate(ids)])
            at = ends - 1 if rule == "last" else ends - lengths[np.concatenate(ids)]
            after_break = np.flatnonzero(texts.data == 10) + 1
            inner = after_break[~np.isin(after_break, texts.offsets)]
            starts = np.sort(np.concatenate([texts.offsets[:-1], inner]), kind="stable")
            document = np.sort(np.concatenate(
                [np.arange(batch.num_rows), np.searchsorted(texts.offsets, inner, "right") - 1]), kind="stable")
            stops = np.append(starts[1:], len(texts.data))
            tokens = np.searchsorted(at, stops) - np.searchsorted(at, starts)
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            first = np.searchsorted(document, np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)),
                 pa.array(np.arange(len(document)) - first[document]),
                 pa.array(chars[starts] - chars[texts.offsets[document]]),
                 pa.array(chars[stops] - chars[starts]), pa.array(tokens)],
                names=["doc_id", "section", "start_char", "n_chars", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(count, SECTIONS))


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of the stored documents."""
    return count_section_tokens(read_table(spark, folder, "documents"))
