"""Remove every byte that lies in a 200-byte string found more than once.

Equal strings must meet without sorting the suffixes of the whole corpus in one place. Of the
64-byte grams in a string the one with the smallest hash is its anchor. Equal strings have
equal anchors, so only passages around equal anchors are compared; the rest of the text
is settled by counting anchors. Neighbouring strings mostly share an anchor: together they
form a passage of up to 336 bytes.

- Passages found twice as a whole are repeated throughout.
- The others (at the edges of copied text) go to shards by their anchor. Each shard sorts
  the suffixes of its passages and takes common prefixes of at least 200 bytes.
- An anchor with more passages than a shard takes is dealt over several shards. The hashes
  of their strings are then merged in order, by Spark's sort-merge join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.llm.suffix_arrays import common_prefixes, suffix_array
from remitlake.llm.text_arrays import SpanHashes, Texts, as_texts, hash_spans, mix, sliced
from remitlake.session import saved
from remitlake.sources.tables import read_table

LENGTH = 200
GRAM = 64
SHARD_PASSAGES = 20_000
SHARD_BYTES = 2 << 20

_PLACE_BITS = np.uint64(28)
_PLACE = np.uint64((1 << 28) - 1)


def passages(texts: Texts) -> dict[str, np.ndarray]:
    """The passages of all texts: text, first and last start of a string in data, hash of the
    anchor, and digest of the passage with the anchor's place in it."""
    n = len(texts.data)
    empty = np.zeros(0, np.int64)
    if n < LENGTH:
        return {"text": empty, "low": empty, "high": empty, "anchor": empty, "digest": empty}
    hashes = SpanHashes(texts.data)
    grams = hashes.rolling(GRAM)
    # hash above, place below: the smallest value names the first smallest gram
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < LENGTH - GRAM + 1:
        step = min(width, LENGTH - GRAM + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[:len(least)]
    starts = np.flatnonzero(np.arange(LENGTH, LENGTH + len(least)) <= texts.offsets[text + 1])
    anchor = (least[starts] & _PLACE).astype(np.int64)
    begins = np.ones(len(starts), bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(starts) > 1)
    at = np.flatnonzero(begins)
    low, high, anchor = starts[at], starts[np.append(at[1:], len(starts))[:len(at)] - 1], anchor[at]
    digest = mix(hashes.of(low, high + LENGTH) + (anchor - low).astype(np.uint64))
    return {"text": text[low], "low": low, "high": high, "anchor": mix(grams[anchor]).astype(np.int64),
            "digest": digest.astype(np.int64)}


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            anchors, counts = np.unique(passages(as_texts(batch.column("text")))["anchor"], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(counts)], names=["anchor", "n"])

    return (docs.select("text").mapInArrow(count, "anchor bigint, n bigint")
            .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))


def _all_passages(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts = as_texts(batch.column("text"))
            found = passages(texts)
            base = texts.offsets[found["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["anchor"]), pa.array(found["digest"]), batch.column("doc_id").take(pa.array(found["text"])),
                 pa.array((found["low"] - base).astype(np.int32)), pa.array((found["high"] - base).astype(np.int32))],
                names=["anchor", "digest", "doc_id", "low", "high"])

    return docs.mapInArrow(find, "anchor bigint, digest bigint, doc_id bigint, low int, high int")


def _runs(doc_ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """doc_id, low, high of runs of neighbouring starts."""
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    new = np.ones(len(starts), bool)
    new[1:] = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > 1)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(starts))[:len(at)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids[at]), pa.array(starts[at].astype(np.int32)), pa.array(starts[last].astype(np.int32))],
        names=["doc_id", "low", "high"])


def _strings(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bytes, string starts and ends in them, and how many 200-byte strings each has."""
    lengths = pc.binary_length(rows.column("passage")).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(rows.column("passage").to_pylist()), np.uint8)
    ends = np.cumsum(lengths)
    return data, ends - lengths, ends, lengths - LENGTH + 1


def _search_shard(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The repeated strings among the passages of a shard."""
    data, starts, ends, counts = _strings(rows)
    end_at = np.repeat(ends, ends - starts)
    order, rank = suffix_array(data, end_at)
    shared = common_prefixes(data, starts, counts, end_at, order, rank, LENGTH)
    second = np.flatnonzero(shared >= LENGTH)
    places = np.unique(np.concatenate([second, order[rank[second] - 1]]))
    of = np.searchsorted(ends, places, "right")
    doc_ids, low = (rows.column(name).to_numpy() for name in ("doc_id", "low"))
    return _runs(doc_ids[of], low[of] + places - starts[of])


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in groups of about SHARD_BYTES that never part an anchor's shard."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            held.append(batch.slice(start, 2000))
            if sum(pc.sum(pc.binary_length(b.column("passage"))).as_py() for b in held) < SHARD_BYTES:
                continue
            rows = joined()
            anchor, salt = (rows.column(name).to_numpy() for name in ("anchor", "salt"))
            last = np.flatnonzero((anchor != anchor[-1]) | (salt != salt[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield rows.slice(0, cut)
            held = [rows.slice(cut)]
    if held:
        yield joined()


def _across_shards(crowded: DataFrame) -> DataFrame:
    """Repeated strings of anchors dealt over several shards: doc_id, low, high."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                rows = batch.slice(start, 2000)
                data, starts, _, counts = _strings(rows)
                of = np.repeat(np.arange(rows.num_rows), counts)
                step = np.arange(len(of)) - (np.cumsum(counts) - counts)[of]
                places = starts[of] + step
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hash_spans(data, places, places + LENGTH).astype(np.int64)), rows.column("salt").take(pa.array(of)),
                     rows.column("doc_id").take(pa.array(of)), pa.array((rows.column("low").to_numpy()[of] + step).astype(np.int32))],
                    names=["string", "salt", "doc_id", "low"])

    found = crowded.mapInArrow(strings, "string bigint, salt int, doc_id bigint, low int")
    several = (found.groupBy("string").agg(F.min("salt").alias("first"), F.max("salt").alias("last"))
               .where("first != last").select("string"))
    return found.join(several, "string").select("doc_id", "low", F.col("low").alias("high"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id and the first and last start (in bytes) of runs of repeated strings; runs may touch."""
    # saved first, so that the join shuffles both sides and a frequent anchor is split
    anchors = saved(_repeated_anchors(docs))
    found = saved(_all_passages(docs).join(anchors, "anchor"))
    kinds = saved(found.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "low", "high")).alias("one")))
    throughout = (found.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])
                  .select("doc_id", "low", "high"))
    # anchors with a passage found once, and another one that may share a part of it
    edges = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 and least = 1").select("anchor", F.ceil(F.col("kinds") / SHARD_PASSAGES).alias("shards")))
    wanted = kinds.join(edges, "anchor").select(
        "anchor", F.pmod("digest", "shards").cast("int").alias("salt"), "shards", "one.*")
    passage = F.substring(F.col("text").cast("binary"), F.col("low") + 1, F.col("high") - F.col("low") + LENGTH)
    shards = saved(wanted.join(docs, "doc_id").select("anchor", "salt", "shards", "doc_id", "low", passage.alias("passage")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_key(batches):
            yield _search_shard(rows)

    runs = "doc_id bigint, low int, high int"
    in_shards = (shards.drop("shards").repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
                 .mapInArrow(search, runs))
    return throughout.union(in_shards).union(_across_shards(shards.where("shards > 1").drop("shards")))


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """gone, widened to all bytes of characters that it holds a part of."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(starts):
        return gone
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(data))))


def remove_repeated(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes) and others (a struct of
    the other columns) of every document.

    A repeated string may start or end within a character; with whole_characters all of
    that character goes, so that the rest is text again.

    Texts count as UTF-8 bytes. A string may repeat within a text, and overlaps itself in a
    long run of one letter. All copies go, the first one included. A null text counts as empty.
    Repeated rows are copies of each other. A row with a null doc_id is left whole and is not
    searched.
    """
    others = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")))
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), others.alias("others"))
    runs = (repeated_runs(docs.drop("others").where("doc_id is not null and octet_length(text) >= 200"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts, lists = as_texts(batch.column("text")), pc.fill_null(batch.column("runs").value_lengths(), 0)
            text = np.repeat(np.arange(batch.num_rows), lists.to_numpy(zero_copy_only=False))
            found = batch.column("runs").flatten()
            low, high = (found.field(i).to_numpy() + texts.offsets[text] for i in range(2))
            depth = np.bincount(low, minlength=len(texts.data) + 1) - np.bincount(high + LENGTH, minlength=len(texts.data) + 1)
            gone = np.cumsum(depth[:-1]) > 0
            if whole_characters:
                gone = _whole_characters(texts.data, gone)
            sums = np.concatenate([[0], np.cumsum(gone)])[texts.offsets]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            begins[edges] = gone[edges]
            spans = np.concatenate([[0], np.cumsum(begins)])[texts.offsets]
            kept, ends = texts.data[~gone], (texts.offsets - sums).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(kept)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(np.diff(sums)), pa.array(np.diff(spans)), binary,
                 batch.column("others")], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "others"])

    schema = T.StructType([*(T.StructField(name, T.LongType()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType()), docs.schema["others"]])
    return docs.join(runs, "doc_id", "left").mapInArrow(cut, schema)


def document_remains(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings leave of all stored documents, with a checksum of the rest."""
    remains = remove_repeated(read_table(spark, folder, "documents"))
    return remains.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
