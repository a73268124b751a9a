"""Remove passages of several lines that other documents hold too.

Texts are cut into chunks of lines at places that the content chooses, where a rolling hash
over the hashes of two neighbouring lines has a local minimum, and repeated chunks are looked
up first. The first and last chunk of a passage also hold lines around it, and a short passage
may lie within one chunk. Pairs of neighbouring lines that no repeated chunk covers are
therefore looked up next: they extend a match line by line and find short passages, so a
passage goes from its first line to its last, whatever stands around it. Parts with equal
hashes are compared byte by byte. The first occurrence, by document and place, stays.

A run of blank lines counts as one line, so every part has a visible character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.session import discard, saved
from remitlake.sources.tables import read_table


def _lines(text: Column) -> Column:
    """The lines of a text, split where the line before or after has a visible character."""
    return F.split(text, r"\n(?:(?<=\S\n)|(?=[^\S\n]*\S))", -1)


def _cuts(hashes: Column) -> Column:
    """Where the chunks of lines with these hashes start, and the number of lines."""
    def at(i: Column) -> Column:
        return F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1))

    inner = F.when(F.size(hashes) > 3, F.sequence(F.lit(2), F.size(hashes) - 2)).otherwise(
        F.array().cast("array<int>"))
    found = F.filter(inner, lambda i: (at(i) < at(i - 1)) & (at(i) <= at(i + 1)))
    return F.concat(F.array(F.lit(0)), found, F.array(F.size(hashes)))


def _with(value: Column, use) -> Column:
    """The array use(value), with value computed once."""
    return F.flatten(F.transform(F.array(value), use))


def _hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def line_chunks(text: Column) -> Column:
    """The chunks of a text in order; joined with line breaks they give the text again."""
    return _with(_lines(text), lambda lines: _with(_with(_hashes(lines), _cuts), lambda cuts: F.transform(
        F.slice(cuts, 1, F.size(cuts) - 1),
        lambda start, k: F.array_join(F.slice(lines, start + 1, F.get(cuts, k + 1) - start), "\n"))))


def line_parts(text: Column) -> Column:
    """First line, number of lines and hash of all chunks of several lines and all pairs of lines."""
    def part(place: Column, size: Column, is_chunk: bool) -> Column:
        return F.struct(place.alias("place"), size.alias("size"), F.lit(is_chunk).alias("is_chunk"))

    def parts(hashes: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: part(i, F.lit(2), False))
        chunks = _with(_cuts(hashes), lambda cuts: F.transform(
            F.slice(cuts, 1, F.size(cuts) - 1), lambda start, k: part(start, F.get(cuts, k + 1) - start, True)))
        return F.transform(
            F.concat(F.slice(pairs, 1, F.size(hashes) - 1), F.filter(chunks, lambda c: c["size"] > 1)),
            lambda p: F.struct(p["place"].alias("place"), p["size"].alias("size"), p["is_chunk"].alias("is_chunk"),
                               F.xxhash64(F.slice(hashes, p["place"] + 1, p["size"]), p["size"]).alias("hash")))

    return _with(_hashes(_lines(text)), parts)


def _firsts(parts: DataFrame) -> DataFrame:
    """hash and first occurrence of the parts found more than once."""
    place = F.struct("doc", "place")
    return saved(parts.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                 .where("first != last").select("hash", "first"))


def _occurrences(parts: DataFrame, firsts: DataFrame) -> DataFrame:
    """All places of repeated parts; what overlaps the first occurrence stays with it."""
    stays = (F.col("doc") == F.col("first.doc")) & (F.col("place") < F.col("first.place") + F.col("size"))
    return parts.join(firsts, "hash").select("doc", "place", "size", "hash", stays.alias("stays"))


def repeated_parts(parts: DataFrame) -> DataFrame:
    """Places of repeated chunks, and of repeated pairs of lines that none of them covers.

    A pair's first occurrence is never covered, as the chunk would have an earlier one too.
    """
    # saved first, so that the joins shuffle both sides and a frequent part is split
    chunks = _firsts(parts.where("is_chunk"))
    matches = saved(_occurrences(parts.where("is_chunk"), chunks))
    covered = matches.where("not stays").select(
        "doc", F.explode(F.sequence("place", F.col("place") + F.col("size") - 2)).alias("place"))
    pairs = saved(parts.where("not is_chunk").join(covered, ["doc", "place"], "left_anti").select(parts.columns))
    firsts = _firsts(pairs)
    found = saved(matches.union(_occurrences(pairs, firsts)))
    for table in (chunks, matches, pairs, firsts):
        discard(table)
    return found


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """docs with repeated passages of two or more lines taken out of column text.

    All rows and columns are kept; a text may become empty. A null text stays null. Rows
    with equal doc_id and text count as one document, and of documents with a null doc_id
    nothing is removed. Should different parts share a hash, they all stay.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text",
                       F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("others"))
    parts = saved(rows.where(F.col("text").contains("\n")).select("doc", F.inline(line_parts(F.col("text")))))
    repeated = repeated_parts(parts)
    discard(parts)
    found = repeated.groupBy("doc").agg(F.collect_set(F.struct("place", "size", "hash", "stays")).alias("found"))
    marked = saved(rows.join(found, "doc", "left"))
    discard(repeated)
    texts = _with(_lines(F.col("text")), lambda lines: F.transform("found", lambda p: F.struct(
        p["hash"].alias("hash"), F.array_join(F.slice(lines, p["place"] + 1, p["size"]), "\n").alias("part"))))
    unequal = saved(marked.where("found is not null").select(F.inline(texts))
                    .groupBy("hash").agg(F.min("part").alias("least"), F.max("part").alias("most"))
                    .where("least != most").agg(F.collect_set("hash").alias("unequal")))
    removed = F.flatten(F.transform(
        F.filter("found", lambda p: ~p["stays"] & ~F.array_contains("unequal", p["hash"])),
        lambda p: F.sequence(p["place"], p["place"] + p["size"] - 1)))
    left = _with(_lines(F.col("text")), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda i: F.get(lines, i)))
    doc_id = F.col("doc.doc_id")
    return (marked.crossJoin(F.broadcast(unequal))
            .withColumn("text", F.when(F.col("found").isNull() | doc_id.isNull(), F.col("text"))
                        .otherwise(F.array_join(left, "\n")))
            .select(*(doc_id.alias(c) if c == "doc_id" else F.col(c) if c == "text"
                      else F.col("others").getField(c).alias(c) for c in docs.columns)))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents without the passages they repeat from others."""
    docs = drop_repeated_chunks(read_table(spark, folder, "documents"))
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))
