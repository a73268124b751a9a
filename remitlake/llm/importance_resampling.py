"""Draw the documents that look most like a target text collection.

Documents and target texts are compared by their hashed word n-grams. The n-grams fall into
10,000 buckets; a bucket's gain is the log ratio of its share in the target and in the
documents, and a document weighs the sum of the gains of its n-grams. Gumbel noise from a
hash of doc_id is added to the weights, so taking the highest scores is a random draw
without replacement in proportion to the weights, and the same one every time.

N-grams are interned per batch: an open-addressed table finds each by the xxHash64 of its
words' hashes and compares the bytes, so the CRC that chooses the bucket is taken once per
distinct n-gram.
The texts are read twice, first for the bucket counts and then for the weights. Between the
passes only the bucket counts are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from remitlake.llm.text_arrays import LOWER, as_texts, sliced
from remitlake.session import saved
from remitlake.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
SCALE = 1000
# Words to intern at a time, so a long text needs no more memory than a short one.
BLOCK_WORDS = 1 << 16

# The five odd constants of xxHash64.
_PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)
# What each byte value adds to the CRC when so many bytes follow it.
_CRC_AHEAD = np.array([[crc32(bytes([b, *bytes(n)])) ^ crc32(bytes(n + 1)) for b in range(256)] for n in range(8)], np.uint64)
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxhash64(lanes: list[np.ndarray]) -> np.ndarray:
    """xxHash64 of rows of up to three 64-bit integers, given by column."""
    h = np.full(len(lanes[0]), _PRIMES[4] + np.uint64(8 * len(lanes)))
    for lane in lanes:
        h ^= _rotate(lane * _PRIMES[1], 31) * _PRIMES[0]
        h = _rotate(h, 27) * _PRIMES[0] + _PRIMES[3]
    h = (h ^ h >> np.uint64(33)) * _PRIMES[1]
    h = (h ^ h >> np.uint64(29)) * _PRIMES[2]
    return h ^ h >> np.uint64(32)


def crc32_spans(lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of many parts of one text, none empty, all eight bytes further at a time.

    lanes holds the eight bytes from every place. The CRC is linear, so each part can start
    with zeros to a multiple of eight bytes; what these and its length change is added at the end.
    """
    before = -lengths % 8
    lane, at = lanes[starts] << (8 * before).astype(np.uint64), starts + 8 - before
    found, left = np.zeros(len(starts), np.uint64), np.arange(len(starts))
    while len(left):
        values = (lane ^ found[left]).view(np.uint8).reshape(-1, 8)
        state = _CRC_AHEAD[7][values[:, 0]]
        for i in range(1, 8):
            state ^= _CRC_AHEAD[7 - i][values[:, i]]
        found[left] = state
        left = left[at[left] < starts[left] + lengths[left]]
        lane = lanes[at[left]]
        at[left] += 8
    sizes, place = np.unique(lengths, return_inverse=True)
    return found ^ np.array([crc32(bytes(n)) for n in sizes.tolist()], np.uint64)[place]


class NGrams:
    """Interns the n-grams of a block of words in an open-addressed table, probed in step.

    slots holds the table slot of each occurrence; bucket and count are filled per slot.
    keys are the hashes of the occurrences, which start and end at these places of data.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray):
        size = 1 << max(4, int(2 * len(starts)).bit_length())
        # eight bytes from any place, also past the end
        padded = np.append(data, np.zeros(8, np.uint8))
        self.lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.starts, self.lengths = starts, ends - starts
        owner = np.full(size, -1, np.int32)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int32)
        waiting = np.arange(len(starts), dtype=np.int32)
        while len(waiting):
            at = self.slots[waiting]
            free = owner[at] < 0
            # of several n-grams that want a free slot one gets it; the others then find it taken
            owner[at[free]] = waiting[free]
            holder = owner[at]
            same = keys[holder] == keys[waiting]
            same[same] = self._equal(holder[same], waiting[same])
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        first = owner[used]
        self.bucket, self.count = np.zeros(size, np.int32), np.bincount(self.slots, minlength=size)
        self.bucket[used] = crc32_spans(self.lanes, starts[first], self.lengths[first]) % np.uint64(BUCKETS)

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pairs of n-grams have the same bytes, compared eight at a time."""
        equal = self.lengths[a] == self.lengths[b]
        left, at = np.flatnonzero(equal & (a != b)), 0
        while len(left):
            rest = np.minimum(self.lengths[a[left]] - at, 8)
            unread = (8 * (8 - rest)).astype(np.uint64)
            differ = (self.lanes[self.starts[a[left]] + at] ^ self.lanes[self.starts[b[left]] + at]) << unread != 0
            equal[left[differ]] = False
            at += 8
            left = left[~differ & (self.lengths[a[left]] > at)]
        return equal


def joined_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of all texts, each followed by a space: bytes, starts, ends, words per text."""
    texts = as_texts(column)
    data = LOWER[texts.data]
    inside = np.append(_IN_WORD[data], False)
    first = np.zeros(len(data) + 1, bool)
    first[texts.offsets[:-1]] = True
    starts = inside & ~np.append(False, inside[:-1]) | inside & first
    number = np.cumsum(starts)
    size = number[-1] if len(number) else 0
    inside = inside[:-1]
    word_of = number[:-1][inside] - 1
    joined = np.full(np.count_nonzero(inside) + size, 32, np.uint8)
    joined[np.arange(len(word_of)) + word_of] = data[inside]
    lengths = np.bincount(word_of, minlength=size)
    ends = np.cumsum(lengths + 1) - 1
    return joined, ends - lengths, ends, np.diff(np.append(0, number)[texts.offsets])


def interned(column: pa.Array) -> Iterator[tuple[NGrams, np.ndarray, np.ndarray]]:
    """N-grams of a batch of texts in blocks, the text of each, and the number of words per text."""
    data, starts, ends, n_words = joined_words(column)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    for low in range(0, max(len(starts), 1), BLOCK_WORDS):
        high = min(low + BLOCK_WORDS, len(starts))
        # the last n-grams of a block reach into the next
        last = min(high + LONGEST - 1, len(starts))
        base, end = (starts[low], ends[last - 1]) if last else (0, 0)
        block, begins, stops = data[base:end], starts[low:last] - base, ends[low:last] - base
        text = block.tobytes()
        hashes = np.array([xxh64_intdigest(text[a:b]) for a, b in zip(begins.tolist(), stops.tolist())], np.uint64)
        found = []
        for n in range(LONGEST):
            at = np.arange(min(high - low, last - low - n))
            at = at[text_of[low + at] == text_of[low + at + n]]
            found.append((begins[at], stops[at + n], xxhash64([hashes[at + i] for i in range(n + 1)]), text_of[low + at]))
        begins, stops, keys, texts = map(np.concatenate, zip(*found))
        yield NGrams(block, begins, stops, keys), texts, n_words


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; one row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in sliced(batches, "text"):
            for found, _, _ in interned(batch.column("text")):
                total += np.bincount(found.bucket, found.count, BUCKETS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = (texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and the source, in thousandths."""
    ratio = ((target + 1) * float(source.sum() + BUCKETS)) / ((source + 1) * float(target.sum() + BUCKETS))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each document."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            weight, features = (np.zeros(batch.num_rows, np.int64) for _ in range(2))
            for found, text_of, n_words in interned(batch.column("text")):
                gain = gains[found.bucket][found.slots]
                # sums of whole numbers below 2^53 are exact in doubles
                weight += np.bincount(text_of, gain, batch.num_rows).astype(np.int64)
                features += np.bincount(text_of, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(features), pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        add, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of the seed and doc_id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-float(SCALE) * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("bigint")


def ranks(scores: DataFrame, drawn: int) -> DataFrame:
    """doc_id and rank of the rows with the highest scores, ties by smaller doc_id.

    Offsets come from the number of rows per score, summed within cells of 1,000 scores and
    then over the cells, so no task sorts more than the rows of one score.
    """
    counts = scores.groupBy("score").agg(F.count(F.lit(1)).alias("n")).withColumn("cell", F.floor(F.col("score") / 1000))
    higher = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.groupBy("cell").agg(F.sum("n").alias("n")).select("cell", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))
    within = Window.partitionBy("cell").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = (counts.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(cells, "cell")
              .select("score", (F.col("above") + F.col("within")).alias("before")).where(F.col("before") < drawn))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "row"))
    return (scores.join(before, "score").select("row", (F.col("before") + place).alias("rank"))
            .where(F.col("rank") <= drawn))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank, null if not drawn.

    percent of the documents with at least MIN_WORDS words are drawn. A null text has no words
    and weighs nothing. Repeated rows are each weighed and may each be drawn, one after the
    other. An empty target makes rare n-grams of the documents gain. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = saved(weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed))
                    .withColumn("row", F.monotonically_increasing_id()))
    eligible = weighed.where(F.col("n_words") >= MIN_WORDS)
    drawn = saved(ranks(eligible.select("row", "doc_id", "score"), percent * eligible.count() // 100))
    return weighed.join(drawn, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents that look most like the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
