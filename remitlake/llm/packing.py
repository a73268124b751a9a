"""Pack tokenised documents into training sequences without mixing documents.

Every document is cut into pieces whose lengths are powers of two: as many pieces of
max_length as fit, then one piece for each binary digit of the rest, longest first. A
piece is a sequence of its own, so no sequence crosses documents and none needs
padding; sequences of equal length form a bucket from which equal-shaped batches are read.

White space only separates words for this tokenizer, so each distinct word of a batch is
encoded once and the ids are gathered for all its places.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.text_arrays import sliced
from remitlake.llm.word_ids import WordIds
from remitlake.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
MAX_LENGTH = 4096
CACHED_WORDS = 1_000_000
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint")


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The vocabulary at path; a worker process keeps it for its next tasks."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return (np.fromiter((i for ids in found for i in ids), np.uint32),
                np.fromiter(map(len, found), np.int64, len(found)))

    return WordIds(encode, CACHED_WORDS)


def encode_documents(texts: pa.Array, vocabulary: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, end-of-document ids included, and each text's count."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    last_word = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    ids, lengths = vocabulary.look_up(words.flatten())
    ends = np.concatenate([[0], np.cumsum(lengths)])[last_word]
    counts = np.diff(ends, prepend=0) + 1
    out = np.full(int(counts.sum()), END_OF_DOCUMENT, np.uint32)
    is_word_id = np.ones(len(out), bool)
    is_word_id[np.cumsum(counts) - 1] = False
    out[is_word_id] = ids
    return out, counts


def cut(counts: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece, in order, for documents of so many ids."""
    whole = counts // max_length
    document = [np.repeat(np.arange(len(counts)), whole)]
    start = [(np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)) * max_length]
    length = [np.full(len(start[0]), max_length)]
    piece = max_length // 2
    while piece:
        having = np.flatnonzero(counts & piece)
        document.append(having)
        start.append(counts[having] // (2 * piece) * (2 * piece))
        length.append(np.full(len(having), piece))
        piece //= 2
    document, start, length = map(np.concatenate, (document, start, length))
    order = np.lexsort((start, document))
    return document[order], start[order], length[order]


def pack(docs: DataFrame, tokenizer_dir: str | None = None, max_length: int = MAX_LENGTH) -> DataFrame:
    """Sequences of at most max_length (a power of two) ids from all documents.

    One row per piece: doc_id, start and length of the piece in its document, ids
    (little-endian unsigned 32-bit), doc_tokens, and its place: sequence_id and offset.
    A null or empty text is the end-of-document id alone. Repeated rows are packed each
    time they occur. Columns other than doc_id and text are ignored. tokenizer_dir
    defaults to the environment variable TOKENIZER_DIR of the executors.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_ids(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in sliced(batches, "text"):
            ids, counts = encode_documents(batch.column("text"), vocabulary)
            document, start, length = cut(counts, max_length)
            ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            binary = pa.Array.from_buffers(
                pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)), pa.array(start), pa.array(length),
                 binary, pa.array(counts[document])],
                names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(pieces, PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("bigint")))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, as batches are read."""
    packed.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every stored document lies, with a checksum of its ids."""
    packed = pack(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
