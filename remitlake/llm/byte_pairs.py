"""Byte-level BPE as relational queries, run by DuckDB inside each Spark partition.

A word is a set of rows, one per token, that starts with its bytes. A recursive query joins
neighbouring tokens to the merge table and contracts the leftmost pair of lowest rank of
every word, until no word has a pair left. Decoding joins ids to their bytes and
concatenates them in order. Each distinct word is encoded once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.byte_tokens import SPLIT_PATTERN, load_ranks
from remitlake.llm.text_arrays import sliced
from remitlake.llm.word_ids import WordIds
from remitlake.sources.tables import read_table

LONG_WORD = 1000
CACHED_WORDS = 500_000
MEMORY_LIMIT = "200MB"

# place numbers the bytes of all words; a pair's key puts its rank before its place, and
# merging it leaves out the row of its second token
CONTRACT = """
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT word, place, token, 0 AS step, lead(token) OVER (ORDER BY place) AS next_token,
           lead(word) OVER (ORDER BY place) AS next_word, lead(place) OVER (ORDER BY place) AS next_place
    FROM symbols
    UNION ALL
    SELECT word, place, token, step + 1, lead(token) OVER (ORDER BY place),
           lead(word) OVER (ORDER BY place), lead(place) OVER (ORDER BY place)
    FROM (
        SELECT s.word, s.place, s.step,
               CASE WHEN s.place = best & 4294967295 THEN (best >> 32)::INTEGER ELSE s.token END AS token
        FROM steps s JOIN (
            SELECT s.word, min((m.merged::BIGINT << 32) | s.place) AS best,
                   arg_min(s.next_place, (m.merged::BIGINT << 32) | s.place) AS second_place
            FROM steps s JOIN merges m ON m.first = s.token AND m.second = s.next_token
            WHERE s.next_word = s.word GROUP BY s.word) USING (word)
        WHERE s.place <> second_place))
SELECT word, token FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
ORDER BY place
"""
CONCATENATE = """
SELECT text, string_agg(chars, '') AS chars
FROM (SELECT text, place, chars FROM ids JOIN vocabulary USING (token) ORDER BY place) GROUP BY text
"""


class Database:
    """A DuckDB of this process, with one thread and bounded memory."""

    def __init__(self, **tables: pa.Table):
        import duckdb

        self.db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY_LIMIT})
        for name, table in tables.items():
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")

    def query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        result = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return result


class Encoder:
    """The merge table of a rank file and the query that applies it."""

    def __init__(self, tokenizer_dir: str | None):
        import regex
        import tiktoken

        ranks = load_ranks(tokenizer_dir)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.whole = tiktoken.Encoding("bytes", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.words = WordIds(self.encode, CACHED_WORDS)
        pairs = np.fromiter((
            part for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
            for part in (ranks[token[:i]], ranks[token[i:]], rank)), np.int32).reshape(-1, 3)
        self.db = Database(merges=pa.table({"first": pairs[:, 0], "second": pairs[:, 1], "merged": pairs[:, 2]}))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.

        The query takes a step for each merge of a word, so words over LONG_WORD bytes,
        such as a megabyte of one letter, are left to the tokenizer library: same ids.
        """
        data = [word.encode() for word in words]
        long = {i: self.whole.encode_ordinary(words[i]) for i, word in enumerate(data) if len(word) > LONG_WORD}
        data = [b"" if i in long else word for i, word in enumerate(data)] if long else data
        symbols = np.frombuffer(b"".join(data), np.uint8)
        found = self.db.query(CONTRACT, "symbols", place=np.arange(len(symbols)), token=self.of_byte[symbols],
                              word=np.repeat(np.arange(len(data), dtype=np.int32), [len(word) for word in data]))
        ids, word = found.column("token").to_numpy(), found.column("word").to_numpy()
        if long:
            word = np.concatenate([word, np.repeat(list(long), [len(x) for x in long.values()])])
            order = np.argsort(word, kind="stable")
            ids, word = np.concatenate([ids, *long.values()])[order], word[order]
        return ids, np.bincount(word, minlength=len(words))


class Decoder:
    """The bytes of each token and the query that concatenates them."""

    def __init__(self, tokenizer_dir: str | None):
        ranks = load_ranks(tokenizer_dir)
        # one character per byte, as the bytes of a token need not be valid UTF-8
        self.db = Database(vocabulary=pa.table({
            "token": np.array(list(ranks.values()), np.int32), "chars": [token.decode("latin-1") for token in ranks]}))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each text, given the ids of all texts and how many each has."""
        found = self.db.query(CONCATENATE, "ids", text=np.repeat(np.arange(len(counts)), counts),
                              place=np.arange(len(ids)), token=ids.astype(np.int32))
        texts = [b""] * len(counts)
        for text, chars in zip(found.column("text").to_pylist(), found.column("chars").to_pylist()):
            texts[text] = chars.encode("latin-1")
        return texts


@lru_cache(maxsize=1)
def encoder(tokenizer_dir: str | None) -> Encoder:
    """A worker process keeps its tables and words for its next tasks."""
    return Encoder(tokenizer_dir)


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and ids of every text. A null or empty text has no ids; repeated rows are each
    encoded. Columns other than doc_id and text are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = encoder(tokenizer_dir)
        for batch in sliced(batches, "text"):
            words = [pairs.split(text or "") for text in batch.column("text").to_pylist()]
            ids, lengths = pairs.words.look_up(pa.array([w for text in words for w in text], pa.large_string()))
            last_word = np.cumsum([len(text) for text in words])
            ends = np.concatenate([[0], np.cumsum(lengths)])[last_word]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, ids array<int>"))


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and the decoded bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer_dir)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column("ids")
                counts = lists.value_lengths().to_numpy(zero_copy_only=False)
                ids = lists.flatten().to_numpy()
                texts = decoder.decode(ids, counts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                digits = pc.binary_join(pa.ListArray.from_arrays(offsets, lists.flatten().cast(pa.string())), ",")
                digests = [hashlib.sha256(text).hexdigest() for text in digits.cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(digests), pa.array(texts, pa.binary())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded"])

    return encoded.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded binary")


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all stored documents; checksums of both sides."""
    decoded = decode(encode(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
