"""Reject documents by simple text rules and by perplexity under an n-gram model.

The model predicts each UTF-8 byte of a lower-cased text from the four before it, with
interpolated modified Kneser-Ney smoothing. It holds every sequence of up to five bytes
that occurs and grows with the text. It is stored as sorted arrays, one for each cell, to
which a sequence belongs by a hash of its first bytes; no process holds all of them. The
texts are dealt to parts of a few megabytes. Each part packs its distinct sequences and
their counts into an array per cell. These arrays carry the counts to the model and later
fetch the log probabilities, which keep three digits, of just these sequences.
Sequences seen once leave their share to shorter ones, as a text would otherwise vouch for
its own nonsense. Longer ones would do so for near copies.

A document is kept if its mean log probability lies within the band of its language. The
band's two bounds come from the quartiles over all documents of that language which pass
the simple rules: so many interquartile ranges outside them as REACHES has for the language.
These were set where labelled bad documents are rejected and few good ones are. Text that
repeats itself or common passages scores low, scrambled text scores high.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.partial_matching import add_up, squeeze, unsqueeze
from remitlake.llm.text_arrays import (
    IS_SPACE, LOWER, Texts, Words, as_texts, find_words, hash_shingles, hash_spans, mix, sliced)
from remitlake.session import discard, saved
from remitlake.sources.tables import read_table

ORDER = 5
PART_BYTES = 4 << 20
# A prime, as sequences are dealt to cells by the remainder of their first three bytes.
CELLS = 61
# So many parts ask the same copy of a cell.
PARTS_A_COPY = 4096
MERGE_ROWS = 1 << 21
REACHES = {"de": (4.0, 1.25), "en": (2.0, 2.0), "es": (4.0, 1.5), "fr": (4.0, 1.5)}
OTHER_REACHES = (2.0, 2.0)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

_ARRAYS = "part bigint, cell int, grams binary, amounts binary"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def grams(texts: Texts) -> np.ndarray:
    """For each byte, it and those before it, ORDER in all, as one integer; line breaks precede a text."""
    data = np.full(len(texts.data) + (ORDER - 1) * (len(texts.offsets) - 1), 10, np.uint64)
    text_of = np.repeat(np.arange(1, len(texts.offsets)), np.diff(texts.offsets))
    at = np.arange(len(texts.data)) + (ORDER - 1) * text_of
    data[at] = LOWER[texts.data]
    packed = np.zeros(len(data), np.uint64)
    for back in range(ORDER):
        packed[back:] |= data[:len(data) - back] << np.uint64(8 * back)
    return packed[at]


def in_parts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and text, dealt to parts of about PART_BYTES of text."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // PART_BYTES + 1)))


def _table(part: int | None, cells: list[int], grams: list[bytes], amounts: list[bytes]) -> pa.Table:
    return pa.table({"part": pa.array([part] * len(cells), pa.int64()), "cell": pa.array(cells, pa.int32()),
                     "grams": pa.array(grams, pa.binary()), "amounts": pa.array(amounts, pa.binary())})


def count_grams(parts: DataFrame) -> DataFrame:
    """The distinct grams of each part by cell, in ascending order, and how often each occurs."""
    def count(part: pa.Table) -> pa.Table:
        found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in sliced(part.to_batches(), "text"):
            new, times = np.unique(grams(as_texts(batch.column("text"))), return_counts=True)
            found, counts = add_up(np.concatenate([found, new]), np.concatenate([counts, times]))
        cell_of = (found >> np.uint64(16)) % np.uint64(CELLS)
        order = np.argsort(cell_of, kind="stable")
        cells, starts = np.unique(cell_of[order], return_index=True)
        packed = [[squeeze(v) for v in np.split(values[order], starts[1:]) if len(v)] for values in (found, counts)]
        return _table(part.column("part")[0].as_py(), cells.tolist(), *packed)

    return parts.select("part", "text").groupBy("part").applyInArrow(count, _ARRAYS)


def _copy() -> Column:
    """The copy of the model that a part asks."""
    return F.floor(F.col("part") / PARTS_A_COPY)


def add_counts(packed: DataFrame) -> DataFrame:
    """gram and count from packed arrays, mostly one row per gram: arrays of a cell are added up in large groups."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0

        def total() -> pa.RecordBatch:
            found, counts = add_up(*(np.concatenate(arrays) for arrays in zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["gram", "count"])

        for batch in batches:
            for found, counts in zip(batch.column("grams"), batch.column("amounts")):
                held.append((unsqueeze(found.as_py(), np.uint64), unsqueeze(counts.as_py(), np.int64)))
                waiting += len(held[-1][0])
                if waiting > MERGE_ROWS:
                    yield total()
                    held, waiting = [], 0
        if held:
            yield total()

    rows = packed.repartition(_copy(), "cell").sortWithinPartitions("cell").select("grams", "amounts")
    return rows.mapInArrow(add, "gram bigint, count bigint")


def pack_model(model: DataFrame) -> DataFrame:
    """The log probabilities of all grams as one sorted array per cell; part is null."""
    def pack(cell: pa.Table) -> pa.Table:
        found = cell.column("gram").to_numpy().view(np.uint64)
        order = np.argsort(found)
        amounts = np.log(cell.column("probability").to_numpy()[order]).astype(np.float16)
        return _table(None, [cell.column("cell")[0].as_py()], [squeeze(found[order])], [squeeze(amounts)])

    cell = (F.shiftrightunsigned("gram", 16) % CELLS).cast("int")
    return model.withColumn("cell", cell).groupBy("cell").applyInArrow(pack, _ARRAYS)


def look_up(packed: DataFrame, model: DataFrame, copies: int) -> DataFrame:
    """The packed arrays of all parts with log probabilities instead of counts."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = []
            for row in batch.to_pylist():
                asked = unsqueeze(row["grams"], np.uint64)
                if row["part"] is None:
                    known, values = asked, unsqueeze(row["amounts"], np.float16)
                else:
                    answers.append(row | {"amounts": squeeze(values[np.searchsorted(known, asked)])})
            yield pa.RecordBatch.from_pylist(answers, batch.schema)

    copy = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint")))
    rows = model.select(copy.alias("copy"), "*").union(
        packed.select(_copy(), "part", "cell", "grams", F.lit(None).cast("binary")))
    # a cell's own array comes first, then those of the parts that ask
    return (rows.repartition("copy", "cell").sortWithinPartitions("copy", "cell", F.col("part").asc_nulls_first())
            .select("part", "cell", "grams", "amounts").mapInArrow(answer, _ARRAYS))


class HashArray:
    """Values by gram: hashes in ascending order, and where each leading-bits value starts."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.values = np.append(values[order], 0).astype(np.float32)
        bits = max(1, int(len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(hashes[order] >> self.shift, np.arange(1 << bits)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether there is one."""
        wanted = mix(keys)
        at = self.starts[wanted >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        last = len(self.hashes) - 1
        return self.values[at], (self.hashes[at] == wanted) & (at < last)


def discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from counts of counts.

    Where a count of counts is zero (very small inputs), half of the count is taken off.
    """
    if not all(n):
        return np.array([0, 0.5, 0.75, 1.0])
    y = n[0] / (n[0] + 2 * n[1])
    found = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
    return np.array([0, *np.clip(found, 0.05, [0.95, 1.9, 2.8])])


def probabilities(counts: DataFrame) -> DataFrame:
    """gram and the probability of its last byte after the others, for each gram in counts.

    A gram with count 0 is only asked for and changes no other probability.
    """
    level = saved(counts.groupBy("gram").agg(F.sum("count").alias("count")))
    levels = [level]
    for n in range(ORDER - 1, 0, -1):
        level = saved(level.groupBy(_last(n).alias("gram")).agg(F.count_if(F.col("count") > 0).alias("count")))
        levels.append(level)
    lower = None
    for n, level in enumerate(reversed(levels), 1):
        taken = discounts(list(level.agg(*(F.count_if(F.col("count") == i) for i in (1, 2, 3, 4))).first()))
        least = 1 if n == 1 else 2
        own = F.when(F.col("count") >= least, F.col("count") - F.get(
            F.array(*map(F.lit, taken.tolist())), F.least("count", F.lit(3)).cast("int"))).otherwise(0.0)
        rows = level.select("gram", "count", own.alias("own"), F.shiftrightunsigned("gram", 8).alias("context"))
        totals = rows.groupBy("context").agg(F.greatest(F.sum("count"), F.lit(1)).alias("total"), F.sum("own").alias("all_own"))
        rows = rows.join(totals, "context")
        if lower is None:
            rows = rows.withColumn("shorter", F.lit(1 / 256))
        else:
            rows = rows.withColumn("rest", _last(n - 1)).join(
                lower.select(F.col("gram").alias("rest"), F.col("probability").alias("shorter")), "rest")
        left = F.greatest(1 - F.col("all_own") / F.col("total"), F.lit(1e-9))
        found = saved(rows.select("gram", (F.col("own") / F.col("total") + left * F.col("shorter")).alias("probability")))
        discard(level)
        if lower is not None:
            discard(lower)
        lower = found
    return lower


def _last(n: int) -> Column:
    """The last n bytes of column gram."""
    return F.col("gram").bitwiseAND((1 << 8 * n) - 1)


def _repeats(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs again in its text, and whether it did before."""
    _, first, place, times = np.unique(
        hashes ^ mix(text_of.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    return times[place] > 1, first[place] < np.arange(len(hashes))


def measure(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """The figures on which the simple rules decide, for each text."""
    n, offsets, data = len(texts.offsets) - 1, texts.offsets, texts.data

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    line_of = np.sort(np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1]))
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    _, again = _repeats(hash_spans(data, starts[full], ends[full]), line_of[full])

    hashes, text_of = hash_shingles(hash_spans(data, words.starts, words.ends), words.first, 3)
    repeated, _ = _repeats(hashes, text_of)
    at = words.first[text_of] + np.arange(len(text_of)) - np.searchsorted(text_of, text_of)
    covered = np.zeros(len(words.starts) + 2, bool)
    for j in range(3):
        covered[at[repeated] + j] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": total(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(_IS_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_of[full][again], minlength=n),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(covered[:-2])])[words.first]),
    }


def score(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the measures of each text, and surprise: mean negative log probability
    of a byte, null for an empty text."""
    parts = in_parts(docs)
    packed = saved(count_grams(parts))
    model = probabilities(add_counts(packed))
    arrays = saved(pack_model(model))
    discard(model)
    copies = (packed.agg(F.max(_copy())).first()[0] or 0) + 1

    def rate(part: pa.Table, known: pa.Table) -> pa.Table:
        model = HashArray(*(
            np.concatenate([np.zeros(0, kind), *(unsqueeze(v.as_py(), kind) for v in known.column(name))])
            for name, kind in (("grams", np.uint64), ("amounts", np.float16))))
        rated = []
        for batch in sliced(part.to_batches(), "text"):
            texts = as_texts(batch.column("text"))
            measures = measure(texts, find_words(texts))
            sums = np.concatenate([[0], np.cumsum(model.find(grams(texts))[0], dtype=np.float64)])
            sizes = np.diff(texts.offsets)
            surprise = -np.diff(sums[texts.offsets]) / np.maximum(sizes, 1)
            rated.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"),
                 *(pa.array(measures[name].astype(np.int64)) for name in _MEASURES), pa.array(surprise, mask=sizes == 0)],
                names=["doc_id", "lang", *_MEASURES, "surprise"]))
        return pa.Table.from_batches(rated)

    schema = "doc_id bigint, lang string, " + ", ".join(f"{m} bigint" for m in _MEASURES) + ", surprise double"
    scores = saved(parts.groupBy("part").cogroup(look_up(packed, arrays, copies).groupBy("part")).applyInArrow(rate, schema))
    discard(packed)
    discard(arrays)
    return scores


def fails_rules() -> Column:
    """Too few words, or too many in repeated three-word sequences."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _reach(side: int) -> Column:
    """Interquartile ranges from the lower (0) or upper (1) quartile to the bound, by lang."""
    found = F.lit(OTHER_REACHES[side])
    for lang, reaches in REACHES.items():
        found = F.when(F.col("lang") == lang, reaches[side]).otherwise(found)
    return found


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, kept, surprise and the band.

    A null text counts as empty and fails the simple rules. Documents without a language
    form a language of their own. Repeated rows are each judged and counted. A language of
    which no document passes the rules has no band. Other columns are ignored.
    """
    scores = score(docs).withColumn("base_failed", fails_rules())
    quartiles = F.percentile_approx("surprise", [0.25, 0.75], 10000)
    bands = scores.where(~F.col("base_failed")).groupBy("lang").agg(quartiles.alias("q"))
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.01))
    bands = bands.select(F.col("lang").alias("band_lang"), (F.col("q")[0] - _reach(0) * spread).alias("lower"),
                         (F.col("q")[1] + _reach(1) * spread).alias("upper"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("surprise").between(F.col("lower"), F.col("upper")), F.lit(False))
    return (scores.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select("doc_id", *_MEASURES, "base_failed", kept.alias("kept"), "surprise", "lower", "upper"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored document."""
    return judge(read_table(spark, folder, "documents"))
