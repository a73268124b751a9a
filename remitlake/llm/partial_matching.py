"""Score texts by prediction by partial matching (PPM) over bytes.

A text is scored as its lower-cased words, one space between them and a line break at the
end. Each byte is predicted from the five before it. If the training text never continued
that context with this byte, the prediction escapes to the context one byte shorter, and so
on down to the empty one and last to all 256 values alike. The chance of an escape is
estimated as in PPM method D: half a count for each kind of byte that followed. Bytes that
the longer context would have predicted are excluded after an escape.

The trie of contexts is kept in cells and grows with the corpus. Contexts that end in the
same three bytes share a cell, so it can resolve every order from three up; only the shorter
contexts, at most 2^24 sequences whatever the corpus, are known to all cells. The texts are
dealt to parts of a few megabytes. A part packs its distinct sequences into one sorted, compressed
array per cell, which carries its counts to the trie and later fetches their probabilities. Word
counts for the baseline go the same way, by a 64-bit hash of the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from remitlake.llm.text_arrays import IS_SPACE, LOWER, Texts, Words, as_texts, find_words, hash_spans, mix, sliced
from remitlake.session import discard, saved
from remitlake.sources.tables import read_table

ORDER = 5
SHARED_ORDER = 2
CELLS = 256
PART_BYTES = 8 << 20
# So many parts ask the same copy of a cell.
PARTS_A_COPY = 4096
MERGE_ROWS = 1 << 21

_PACKED = "part long, cell int, keys binary, counts binary"


def squeeze(values: np.ndarray) -> bytes:
    """Compressed values, all first bytes before all second ones; ascending keys then need about half their size."""
    return ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def unsqueeze(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(ZstdDecompressor().decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


class Followers(NamedTuple):
    """What followed the contexts of one order: one row per context and next byte, ascending.

    total and kinds count the occurrences and different bytes of the row's context; escaped
    is the chance of the byte once the context has not predicted it.
    """
    grams: np.ndarray
    counts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    escaped: np.ndarray

    def chance(self) -> np.ndarray:
        return _chance(self.counts, self.total, self.kinds, self.escaped)


def _chance(count: np.ndarray, total: np.ndarray, kinds: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    twice = 2 * np.maximum(total, 1)
    return np.where(count > 0, (2 * count - 1) / twice, np.where(total > 0, kinds / twice, 1.0) * escaped)


def followers(grams: np.ndarray, counts: np.ndarray, order: int, shorter: Followers | None) -> Followers:
    """The rows of one order, given those of the next shorter; count 0 is a byte only asked for."""
    context = grams >> np.uint64(8)
    starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    context = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(grams))))

    def add(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)[context]

    seen = (counts > 0).astype(np.int64)
    total, kinds = add(counts), add(seen)
    if shorter is None:
        return Followers(grams, counts, total, kinds, 1 / np.maximum(256 - kinds, 1))
    at = np.searchsorted(shorter.grams, grams & _mask(order - 1))
    count = shorter.counts[at]
    escaped = _chance(count, shorter.total[at] - add(count * seen), shorter.kinds[at] - kinds, shorter.escaped[at])
    return Followers(grams, counts, total, kinds, escaped)


def trie(grams: np.ndarray, counts: np.ndarray, lowest: int, highest: int, shorter: Followers | None = None) -> Followers:
    """The highest order's rows, resolved through all orders from the lowest up."""
    orders = [(grams, counts)]
    for order in range(highest - 1, lowest - 1, -1):
        orders.append(add_up(orders[-1][0] & _mask(order), orders[-1][1]))
    for order, rows in zip(range(lowest, highest + 1), reversed(orders)):
        shorter = followers(*rows, order, shorter)
    return shorter


def _mask(order: int) -> np.uint64:
    """A byte and so many before it."""
    return np.uint64((1 << 8 * (order + 1)) - 1)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def spell(texts: Texts, words: Words) -> Texts:
    """Each text as its lower-cased words, a space after each but a line break at the end."""
    n_words = np.diff(words.first)
    empty = np.concatenate([[0], np.cumsum(n_words == 0)])
    ends = np.cumsum(words.ends - words.starts + 1)
    offsets = np.append(0, ends)[words.first] + empty
    data = np.full(offsets[-1], 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[ends - 1 + np.repeat(empty[:-1], n_words)] = False
    inside[offsets[1:] - 1] = False
    data[inside] = LOWER[texts.data[~IS_SPACE[texts.data]]]
    data[offsets[1:] - 1] = 10
    return Texts(data, offsets)


def byte_grams(texts: Texts) -> np.ndarray:
    """For each byte, it and the ORDER before it as one integer; line breaks precede a text."""
    text_of = np.repeat(np.arange(1, len(texts.offsets)), np.diff(texts.offsets))
    at = np.arange(len(texts.data)) + ORDER * text_of
    data = np.full(len(texts.data) + ORDER * (len(texts.offsets) - 1), 10, np.uint64)
    data[at] = texts.data
    grams = np.zeros(len(data), np.uint64)
    for back in range(ORDER + 1):
        grams[back:] |= data[:len(data) - back] << np.uint64(8 * back)
    return grams[at]


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Texts, Words]:
    """Byte sequences and word hashes of a batch of texts."""
    texts = as_texts(column)
    words = find_words(texts)
    spelled = spell(texts, words)
    return byte_grams(spelled), hash_spans(LOWER[texts.data], words.starts, words.ends), spelled, words


def _cells(keys: np.ndarray, first: int) -> np.ndarray:
    """The cell of each byte sequence (first 0) or word hash (first CELLS)."""
    if not first:
        keys = mix(keys >> np.uint64(8) & np.uint64(0xFFFFFF))
    return (keys % np.uint64(CELLS)).astype(np.int32) + first


def pack(part: pa.Table) -> pa.Table:
    """The distinct keys of a part, how often its training texts hold each, by cell."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2
    for batch in sliced(part.to_batches(), "text"):
        grams, hashes, spelled, words = _keys(batch.column("text"))
        learnt = batch.column("learnt").to_numpy(zero_copy_only=False).astype(np.int64)
        for i, (keys, sizes) in enumerate([(grams, np.diff(spelled.offsets)), (hashes, np.diff(words.first))]):
            new, counts = add_up(keys, np.repeat(learnt, sizes))
            found[i] = add_up(np.concatenate([found[i][0], new]), np.concatenate([found[i][1], counts]))
    cells, packed = [], [[], []]
    for i, (keys, counts) in enumerate(found):
        cell_of = _cells(keys, i * CELLS)
        order = np.argsort(cell_of, kind="stable")
        own, starts = np.unique(cell_of[order], return_index=True)
        cells += own.tolist()
        for values, out in zip((keys, counts), packed):
            out += [squeeze(v) for v in np.split(values[order], starts[1:])] if len(own) else []
    number = np.full(len(cells), part.column("part")[0].as_py(), np.int64)
    return pa.table({"part": number, "cell": pa.array(cells, pa.int32()), "keys": pa.array(packed[0], pa.binary()),
                     "counts": pa.array(packed[1], pa.binary())})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield [column[i].as_py() for column in batch.columns]


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the packed rows of each cell, which follow each other; holds its distinct keys."""
    def row(number: int, cell: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"part": pa.array([number]), "cell": pa.array([cell], pa.int32()), "keys": pa.array([squeeze(keys)], pa.binary()),
             "counts": pa.array([squeeze(counts)], pa.binary())})

    now, held, waiting = None, [], 0

    def total() -> tuple[np.ndarray, np.ndarray]:
        return add_up(*(np.concatenate(arrays) for arrays in zip(*held)))

    for number, cell, keys, counts in _rows(batches):
        if now != (number, cell):
            if held:
                yield row(*now, *total())
            now, held, waiting = (number, cell), [], 0
        held.append((unsqueeze(keys, np.uint64), unsqueeze(counts, np.int64)))
        waiting += len(held[-1][0])
        if waiting > MERGE_ROWS + len(held[0][0]):
            held, waiting = [total()], 0
    if held:
        yield row(*now, *total())


def _merged(packed: DataFrame, copy: Column) -> DataFrame:
    rows = packed.withColumn("part", copy)
    return rows.repartition("part", "cell").sortWithinPartitions("part", "cell").mapInArrow(merge, _PACKED)


def short_contexts(cells: DataFrame) -> Followers | None:
    """The contexts that all cells share; at most 2^24 sequences. None without any text."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, counts in _rows(batches):
            grams, counts = add_up(unsqueeze(keys, np.uint64) & _mask(SHARED_ORDER), unsqueeze(counts, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "count"])

    rows = (cells.where(F.col("cell") < CELLS).mapInArrow(shorten, "gram long, count long")
            .groupBy("gram").agg(F.sum("count").alias("count")).orderBy("gram").toArrow())
    if not rows.num_rows:
        return None
    return trie(rows.column("gram").to_numpy().view(np.uint64), rows.column("count").to_numpy(), 0, SHARED_ORDER)


def answer(shared: Followers | None):
    """Look up what parts ask of a cell: log10 of a byte's probability, or a word's count.

    The cell's own row comes first, then those of the parts that ask.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, cell, packed, counts in _rows(batches):
            asked = unsqueeze(packed, np.uint64)
            if part is None:
                keys, values = asked, unsqueeze(counts, np.int64)
                if cell < CELLS:
                    values = np.log10(trie(keys, values, SHARED_ORDER + 1, ORDER, shared).chance()).astype(np.float32)
                continue
            found = squeeze(values[np.searchsorted(keys, asked)])
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part]), "cell": pa.array([cell], pa.int32()), "keys": pa.array([packed], pa.binary()),
                "counts": pa.array([found], pa.binary())})

    return look_up


class Lookup:
    """Values by 64-bit key, found by bisection of the hashes from their leading bits."""

    def __init__(self, rows: list[tuple[bytes, bytes]], kind: type):
        keys = np.concatenate([np.zeros(0, np.uint64), *(unsqueeze(k, np.uint64) for k, _ in rows)])
        values = np.concatenate([np.zeros(0, kind), *(unsqueeze(v, kind) for _, v in rows)])
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        distinct, place = np.unique(keys, return_inverse=True)
        return self.values[np.searchsorted(self.keys, distinct)][place]


def rate(part: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over the tokens and bytes of each text of a part."""
    rows = list(_rows(answers.select(["cell", "keys", "counts"]).to_batches()))
    chances = Lookup([r[1:] for r in rows if r[0] < CELLS], np.float32)
    known = Lookup([r[1:] for r in rows if r[0] >= CELLS], np.int64)
    rated = []
    for batch in sliced(part.to_batches(), "text"):
        grams, hashes, spelled, words = _keys(batch.column("text"))
        counts = known.find(hashes)

        def total(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[offsets])

        rated.append(pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("learnt"), pa.array(np.diff(words.first)),
            pa.array(total(counts > 0, words.first)), pa.array(total(np.log10(counts + 1.0), words.first)),
            pa.array(total(chances.find(grams).astype(np.float64), spelled.offsets))],
            ["doc_id", "learnt", "n_words", "n_known", "word_score", "score"]))
    return pa.Table.from_batches(rated)


def score_texts(docs: DataFrame, learnt: Column) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where learnt is true; null counts as true. Tokens are the
    lower-cased words and one end. base_score is the log10 probability of the tokens by their
    counts alone, with one added to each; score is that of the same text by the model. A null
    text counts as an empty one, which has only its end. Repeated rows are each counted and
    scored. Without any training text all bytes are alike. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.coalesce(learnt, F.lit(True)).alias("learnt"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // PART_BYTES + 1)).alias("part"))
    packed = saved(parts.groupBy("part").applyInArrow(pack, _PACKED))
    copy = F.floor(F.col("part") / PARTS_A_COPY)
    cells = saved(_merged(_merged(packed, copy), F.lit(0).cast("bigint")))
    shared = short_contexts(cells)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, counts in _rows(batches):
            counts = unsqueeze(counts, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([counts.sum()]), pa.array([np.count_nonzero(counts)])], ["n", "v"])

    n_words, kinds = cells.where(F.col("cell") >= CELLS).mapInArrow(sums, "n long, v long").agg(F.sum("n"), F.sum("v")).first()
    ends = docs.where(F.coalesce(learnt, F.lit(True))).count()
    tokens, kinds = (n_words or 0) + ends, (kinds or 0) + (ends > 0)

    copies = F.explode(F.sequence(*(F.lit(n).cast("bigint") for n in (0, size // PART_BYTES // PARTS_A_COPY))))
    asked = (cells.select(copies.alias("copy"), F.lit(None).cast("bigint").alias("part"), "cell", "keys", "counts")
             .union(packed.select(copy, "part", "cell", "keys", F.lit(None).cast("binary"))))
    answers = (asked.repartition("copy", "cell").sortWithinPartitions("copy", "cell", F.col("part").asc_nulls_first())
               .select("part", "cell", "keys", "counts").mapInArrow(answer(shared), _PACKED))
    rated = saved(parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        rate, "doc_id long, learnt boolean, n_words long, n_known long, word_score double, score double"))
    discard(packed)
    discard(cells)
    n_tokens = F.col("n_words") + 1
    base = F.col("word_score") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + kinds + 1))
    return rated.select("doc_id", (~F.col("learnt")).alias("held_out"), n_tokens.alias("n_tokens"),
                        (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
                        base.alias("base_score"), "score")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every stored document; a seventh of them, by a hash of doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents"), ~held_out)
