"""Group the spellings of a corpus: link each word to the common word one edit away.

Words one edit apart are found through an index of variable-length grams. The dictionary
holds the grams that are frequent among the words; a gram grows by a character as long as it
is frequent, so common beginnings split into longer, rarer grams. One edit touches only the
grams that cover its place. The rarest gram that it leaves alone stands in both words, after
the same beginning or before the same end. A word is therefore listed under its rarest grams,
as many as an edit can touch and one more, each with the text before or after it. The lists
are merged, and every pair found is verified by its edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.session import discard, saved
from remitlake.sources.tables import read_table

# Includes a mark for the start and one for the end of the word.
SHORTEST, LONGEST = 2, 5
# Words must be as long as the longest gram, or one edit could touch all grams of a word.
MIN_LENGTH = LONGEST
MIN_COUNT = 3
# At most so many grams of each length are frequent, however many words there are.
FREQUENT_GRAMS = 1 << 16
ERROR_EVERY = 97
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and run: each run of Latin letters of each text, with A to Z lower-cased."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))).alias("run"))


def with_slips() -> Column:
    """The run, without one letter in one of ERROR_EVERY, both chosen by a hash of doc_id and run."""
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run"))
    h = F.crc32(key.cast("binary"))
    at = (h % F.char_length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    return F.when(h % ERROR_EVERY == 0, cut).otherwise(F.col("run"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams held by more than 1 in FREQUENT_GRAMS of all places, with their counts."""
    marked = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    places = words.agg(F.sum(F.char_length("word") + 2)).first()[0] or 0

    def all_of(size: int) -> Column:
        places = F.sequence(F.lit(1), F.char_length("word") + 3 - size)
        return F.transform(places, lambda at: F.substring(marked, at, F.lit(size)))

    grams = F.flatten(F.array(*map(all_of, range(SHORTEST, LONGEST + 1))))
    found = (words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > places // FREQUENT_GRAMS + 1).toArrow())
    return dict(zip(found.column("gram").to_pylist(), found.column("n").to_pylist()))


def list_keys(word: str, frequent: dict[str, int]) -> list[str]:
    """Keys of the lists that hold a word: what it shares with a near word, up to or from a gram.

    Grams are taken rarest first. One matters only for edits that touch all rarer ones, so the
    places still open shrink with each gram, and the rest is left out when none is open. Place
    2i is the character i of the marked word, 2i - 1 the gap before it.
    """
    marked = f"^{word}$"
    grams = []
    for at in range(len(marked) - 1):
        end = at + SHORTEST
        while end < min(at + LONGEST, len(marked)) and marked[at:end] in frequent:
            end += 1
        grams.append((frequent.get(marked[at:end], 0), marked[at:end], at))
    keys, first, last = [], 1, 2 * len(word) + 1
    for _, gram, at in sorted(grams):
        end = at + len(gram)
        if last > 2 * end - 2:
            keys.append(marked[:end])
        if first < 2 * at:
            keys.append(marked[at:])
        first, last = max(first, 2 * at), min(last, 2 * end - 2)
        if first > last:
            break
    return keys


def letter_bits(word: str) -> int:
    """One of 64 bits for each letter of a word, another when it comes again; an edit changes at most two."""
    bits, seen = 0, {}
    for letter in word:
        seen[letter] = seen.get(letter, 0) + 1
        bits |= 1 << (ord(letter) + 27 * seen[letter]) % 64
    return bits - (bits >> 63 << 64)


def index(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """word, n, size, bits and key for every list that holds the word."""
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            keys = [list_keys(word, frequent) for word in words]
            rows = pa.array([i for i, own in enumerate(keys) for _ in own], pa.int64())
            columns = [*batch.columns, pa.array(map(len, words), pa.int32()), pa.array(map(letter_bits, words), pa.int64())]
            yield pa.RecordBatch.from_arrays([*(column.take(rows) for column in columns),
                                              pa.array([key for own in keys for key in own], pa.string())],
                                             ["word", "n", "size", "bits", "key"])

    return words.select("word", "n").mapInArrow(decompose, "word string, n long, size int, bits long, key string")


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for all pairs of words one edit apart, both ways."""
    entries = saved(index(words, frequent_grams(words)))
    one, two = (entries.select("key", *(F.col(c).alias(f"{side}_{c}") for c in ("word", "n", "size", "bits"))) for side in "ab")
    # most pairs in a list differ in more letters than an edit changes, which is cheap to see
    alike = ((F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 2) & (F.abs(F.col("a_size") - F.col("b_size")) <= 1)
             & (F.col("a_word") < F.col("b_word")) & (F.levenshtein("a_word", "b_word", 1) == 1))
    pairs = saved(one.join(two, (one["key"] == two["key"]) & alike).select("a_word", "a_n", "b_word", "b_n").distinct())
    discard(entries)
    sides = [F.struct(F.col(f"{a}_word").alias("word"), F.col(f"{b}_word").alias("near"), F.col(f"{b}_n").alias("near_n")) for a, b in ("ab", "ba")]
    return pairs.select(F.explode(F.array(*sides)).alias("r")).select("r.*")


def roots(forms: DataFrame) -> DataFrame:
    """word and root for all rows of word and form, following forms to the last.

    Each step doubles the distance followed. A form is at least twice as common as its word,
    so chains are short, and only so many words are one edit from the same form.
    """
    now = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        discard(now)
        if not step.where("moved").limit(1).count():
            return step.select("word", "root")
        now = step


def group_variants(words: DataFrame) -> DataFrame:
    """One row per word of a table of distinct words and their counts n.

    n_near counts the words one edit away. form is the most common of these, the first in
    code-point order among equals, if it is at least twice as common as the word; root is
    the last form reached from the word, itself without one. Words must have MIN_LENGTH
    characters or more.
    """
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    known = words.join(near, "word", "left")
    common = -F.col("best.less") >= 2 * F.col("n")
    known = saved(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
                               F.when(common, -F.col("best.less")).alias("form_n")))
    return known.join(roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: the words of all texts, slips included, that are long and common enough.

    A null or empty text has none, repeated rows count again, and other columns are ignored.
    """
    long = F.char_length("run") >= MIN_LENGTH
    counts = letter_runs(docs).where(long).groupBy(with_slips().alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") >= MIN_COUNT) & (F.char_length("word") >= MIN_LENGTH))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the stored documents."""
    return group_variants(saved(word_counts(read_table(spark, folder, "documents"))))
