"""Link documents whose sets of five-word shingles are nearly the same.

Two texts link if at least 80 % of all their distinct shingles are common to both. The
join is exact. It orders the shingles of every text from rare to frequent. If linked texts
share a rare one, they share one among the first fifth of each, the prefix; those are indexed
one by one. A single frequent shingle (of a common passage or a large group of copies)
tells little. Texts that share only such ones differ in few of them, at most D. So a text's
frequent shingles are dealt into more than D classes, and the combination of all shingles in
each class is indexed: some class is the same in both texts. As D depends on both texts,
this is done for 2, 4, 8... classes, and a pair counts where the number suits its D.

Texts that share a mere passage have too few common entries in their prefixes to link, and
drop out by that count.

Texts that meet under an index entry are compared with one of them, the hub, which has the
most shingles that others have. Groups of copies thus need as many comparisons as members.
Only where an entry still joins texts of different groups afterwards are those compared with
each other. All comparisons are of whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.llm.components import connected_components
from remitlake.llm.text_arrays import (
    LOWER, Texts, as_texts, find_words, hash_shingles, hash_spans, mix, sliced)
from remitlake.session import discard, saved
from remitlake.sources.tables import read_table

SHINGLE_WORDS = 5
COUNTER_BITS = 20
COUNTER_BLOCKS = 64
FREQUENT = 50
SALTS = 16
ID_BITS = 26
SINGLE, COMBINED, WHOLE = 0, 1, 2
ENTRIES = "kind int, classes int, entry bigint, salt int, doc_id bigint, size int, rest int"


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, letters A to Z in lower case, and the text of each."""
    texts = as_texts(column)
    texts = Texts(LOWER[texts.data], texts.offsets)
    words = find_words(texts)
    return hash_shingles(hash_spans(texts.data, words.starts, words.ends), words.first, SHINGLE_WORDS)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def count_shingles(docs: DataFrame) -> np.ndarray:
    """How often shingles of all documents fall on each of 2^COUNTER_BITS counters."""
    width = (1 << COUNTER_BITS) // COUNTER_BLOCKS
    schema = "block int, counts binary"

    def blocks(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
            names=["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in sliced(batches, "text"):
            total += np.bincount(_counter(shingle_sets(batch.column("text"))[0]), minlength=len(total))
        yield blocks(dict(enumerate(total.reshape(-1, width))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield blocks(sums)

    total = np.zeros((COUNTER_BLOCKS, width), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def frequency_classes(counters: np.ndarray) -> np.ndarray:
    """0 for counters of rare shingles; else a number that rises with the count.

    A counter is frequent above twice the mean of all, which chance alone does not reach.
    """
    above = np.maximum(counters / (2 * counters.mean() + FREQUENT), 1)
    return np.ceil(8 * np.log2(above)).astype(np.int16)


def combined_entries(hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
    """The number of classes, entries and texts for each number of classes.

    hashes are the frequent shingles of the texts, which have sizes shingles in all.
    Texts as large as can link differ in frequent - 3/4 size of them at most. Some class must
    be the same and hold a shingle, so there are twice as many classes as differences; a text
    with half of its classes empty gets an entry for that too.
    """
    frequent = np.bincount(text, minlength=len(sizes))
    most = 2 * (np.maximum(4 * frequent - 3 * sizes, 0) // 4 + 1)
    dealt = mix(hashes + np.uint64(1))
    order = np.lexsort((dealt, text))
    dealt, text, values = dealt[order], text[order], mix(dealt[order])
    bits = 1
    while len(text):
        group = text * (1 << bits) + (dealt >> np.uint64(64 - bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        owner, count = text[starts], np.full(len(sizes), 1 << bits)
        filled = np.bincount(owner, minlength=len(sizes))
        hollow = np.flatnonzero((filled > 0) & (2 * filled < count))
        entries = np.concatenate([mix(np.add.reduceat(values, starts) + np.uint64(bits)),
                                  np.full(len(hollow), bits, np.uint64)])
        yield 1 << bits, entries, np.concatenate([owner, hollow])
        more = (most > 1 << bits)[text]
        dealt, text, values = dealt[more], text[more], values[more]
        bits += 1


def index_entries(column: pa.Array, classes: np.ndarray) -> dict[str, np.ndarray]:
    """The entries of all texts: kind, entry, row of the text, set size, and rest, the most
    shingles that a text first met under this entry can share."""
    hashes, text = shingle_sets(column)
    rank = classes[_counter(hashes)].astype(np.int64)
    order = np.lexsort((hashes, text * (1 << 16) + rank))
    hashes, text, rank = hashes[order], text[order], rank[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text, rank = hashes[new], text[new], rank[new]

    sizes = np.bincount(text, minlength=len(column))
    place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
    prefix = sizes - (4 * sizes + 4) // 5 + 1
    frequent = np.bincount(text[rank > 0], minlength=len(column))
    digest = np.zeros(len(column), np.uint64)
    np.add.at(digest, text, mix(hashes))

    whole = np.flatnonzero(sizes)
    single = np.flatnonzero((rank == 0) & (place < prefix[text]) & (sizes[text] > 3))
    parts = [(WHOLE, 0, digest[whole], whole, sizes[whole]),
             # 1 marks texts whose whole prefix is rare, so that all of it is indexed
             (SINGLE, (prefix <= sizes - frequent).astype(np.int64)[text[single]], hashes[single], text[single], sizes[text[single]] - place[single])]
    common = (rank > 0) & ((sizes > 3) & (5 * frequent >= 4 * sizes))[text]
    parts += [(COMBINED, count, entry, owner, frequent[owner])
              for count, entry, owner in combined_entries(hashes[common], text[common], sizes)]
    lengths = [len(part[2]) for part in parts]
    return {"kind": np.repeat([part[0] for part in parts], lengths), "sizes": sizes,
            "classes": np.concatenate([np.broadcast_to(part[1], n) for part, n in zip(parts, lengths)]),
            "entry": np.concatenate([part[2] for part in parts]).astype(np.int64),
            "text": np.concatenate([part[3] for part in parts]),
            "rest": np.concatenate([part[4] for part in parts])}


def build_index(docs: DataFrame) -> DataFrame:
    """Index entries of all documents; entries that many may share are dealt into salts."""
    classes = docs.sparkSession.sparkContext.broadcast(frequency_classes(count_shingles(docs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = index_entries(batch.column("text"), classes.value)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[found["text"]]
            salt = np.where(found["kind"] == SINGLE, 0, mix(ids.astype(np.uint64)) % np.uint64(SALTS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["kind"].astype(np.int32)), pa.array(found["classes"].astype(np.int32)), pa.array(found["entry"]), pa.array(salt.astype(np.int32)),
                 pa.array(ids.astype(np.int64)), pa.array(found["sizes"][found["text"]].astype(np.int32)),
                 pa.array(found["rest"].astype(np.int32))], names=["kind", "classes", "entry", "salt", "doc_id", "size", "rest"])

    return docs.mapInArrow(run, ENTRIES)


def _with_hub(entries: DataFrame, *key: str) -> DataFrame:
    """Add hub (doc_id, size, rest, classes), the first row of each key, and whether a row follows."""
    window = Window.partitionBy(*key).orderBy(F.desc(9 * F.col("rest") - 8 * F.col("size")), "doc_id")
    return (entries.withColumn("hub", F.first(F.struct("doc_id", "size", "rest", "classes")).over(
                window.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("followed", F.lead("doc_id").over(window).isNotNull()))


def _met(kind: Column, a: tuple[Column, ...], b: tuple[Column, ...]) -> list[Column]:
    """Columns for two texts (doc_id, size, rest, classes) that meet under an entry."""
    return [F.least(a[0], b[0]).alias("a"), F.greatest(a[0], b[0]).alias("b"), (kind == SINGLE).alias("is_single"),
            (9 * F.least(a[2], b[2]) >= 4 * (a[1] + b[1])).alias("may_link"),
            ((a[3] == 1) & (b[3] == 1)).alias("all_counted"),
            (a[1] + b[1]).alias("total"), F.greatest(a[1], b[1]).alias("larger")]


def _promising(met: DataFrame) -> DataFrame:
    """Pairs a, b that can be similar enough, from the entries under which they meet.

    Beyond its prefix a text has less than 4/5 of its shingles; the rest of what linked texts
    share must be common entries.
    """
    counted = 9 * (F.count_if("is_single") + F.ceil(4 * F.max("larger") / 5) - 1) >= 4 * F.max("total")
    few = F.bool_or(F.col("is_single") & F.col("all_counted")) & ~counted
    return (met.groupBy("a", "b").agg(
        F.bool_or(~F.col("is_single") & F.col("may_link")).alias("combined"),
        (F.bool_or(F.col("is_single") & F.col("may_link")) & ~few).alias("single"))
        .where("combined or single").select("a", "b"))


def _star(entries: DataFrame) -> DataFrame:
    """Each text and the hub of its entry."""
    names = ("doc_id", "size", "rest", "classes")
    return entries.where(F.col("doc_id") != F.col("hub.doc_id")).select(
        *_met(F.col("kind"), tuple(F.col(n) for n in names), tuple(F.col(f"hub.{n}") for n in names)))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = saved(pairs)
    sets = saved(_sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    a, b = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = saved(pairs.join(a, "a").join(b, "b")
                  .where(100 * common >= 80 * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))
    discard(sets)
    discard(pairs)
    return links


def _likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most documents that are not among ids, so that their texts need no shuffle.

    The ids set bits of a bitmap of 2^ID_BITS bits, 8 MB at every size of the input, which is
    broadcast. The more ids there are, the more other documents stay; none of the ids is lost.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS)) + 1
    bitmap = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    position = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1
    return (docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("bucket"))
            .where(is_set).select("doc_id", "text"))


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            hashes, text = shingle_sets(batch.column("text"))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.astype(np.int64)))],
                names=["doc_id", "shingles"])

    ids = saved(ids)
    single = _likely_among(docs, ids).dropDuplicates(["doc_id"])
    return (single.join(ids, "doc_id", "left_semi").mapInArrow(run, "doc_id bigint, shingles array<bigint>")
            .withColumn("shingles", F.array_distinct("shingles")))


def across_groups(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs a, b that may link and meet under an entry, but are not in one group yet."""
    grouped = (index.join(groups, F.col("doc_id") == F.col("node"), "left")
               .select("kind", "classes", "entry", "doc_id", "size", "rest", F.coalesce("component", "doc_id").alias("group")))
    mixed = (grouped.groupBy("kind", "entry").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low != high").select("kind", "entry"))
    rows = saved(grouped.join(mixed, ["kind", "entry"]))
    # at most this many frequent shingles are in one of two linked texts only, and the pair
    # counts under the first number of classes that is twice as high; one of the two texts
    # has its half of them
    differing = "a.rest + b.rest - 2 * ceil(4 * (a.size + b.size) / 9) + 1"
    suits = F.expr(f"a.kind = {SINGLE} or 2 * ({differing}) <= a.classes and 4 * ({differing}) > a.classes")
    half = F.expr(f"kind = {SINGLE} or 8 * (9 * rest - 8 * size) > 9 * (classes - 4)")
    # of single entries all are counted, so each pair comes once, from its smaller id
    once = F.expr(f"a.kind != {SINGLE} or a.doc_id < b.doc_id")
    a, b = rows.where(half).alias("a"), rows.alias("b")
    same_entry = (F.col("a.kind") == F.col("b.kind")) & (F.col("a.entry") == F.col("b.entry"))
    names = ("doc_id", "size", "rest", "classes")
    met = a.join(b, same_entry & (F.col("a.group") != F.col("b.group")) & once & suits).select(
        *_met(F.col("a.kind"), tuple(F.col(f"a.{n}") for n in names), tuple(F.col(f"b.{n}") for n in names)))
    pairs = saved(_promising(met))
    discard(rows)
    return pairs


def link_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    component_id is the smallest doc_id that links reach, its own included. A text of fewer
    than five words has its whole sequence as its one shingle. A null text, an empty one and
    one without words have none and link with nothing. Repeated rows each get their result;
    a null doc_id gets a null component_id. Columns other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    known = docs.where("doc_id is not null")
    entries = saved(_with_hub(build_index(known), "kind", "entry", "salt")
                    .where(f"kind != {SINGLE} or followed or doc_id != hub.doc_id"))

    # equal sets need no comparison, and one text stands for them from here on
    whole = _with_hub(entries.where(f"kind = {WHOLE} and doc_id = hub.doc_id").drop("hub", "followed"), "entry")
    equal = (entries.where(f"kind = {WHOLE}").select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))
             .union(whole.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))).where("a != b"))
    index = saved(entries.where(f"kind != {WHOLE}").join(equal.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"))

    salted = _with_hub(index.where(f"kind = {COMBINED} and doc_id = hub.doc_id").drop("hub", "followed"), "entry")
    links = _verified(_promising(_star(index).union(_star(salted))), known).union(equal)
    links = links.union(_verified(across_groups(index, connected_components(links)), known))
    discard(index)
    groups = connected_components(links)

    sizes = entries.where(f"kind = {WHOLE}").select("doc_id", "size").distinct()
    return (docs.select("doc_id").join(sizes, "doc_id", "left")
            .join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all stored documents."""
    return link_groups(read_table(spark, folder, "documents"))
