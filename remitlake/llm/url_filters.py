"""Allow or block URLs by rules held in cascades of Bloom filters.

A rule is a host and a path prefix, such as ``example.com/en/``. It fits its host and all
subdomains of it where the URL's path starts with the rule's; the longest fitting rule
decides. Each URL has only a few keys that a rule could have: the last labels of its host
with the start of its path.

The first filter of a cascade holds the listed keys, the second those unlisted keys of the
corpus which pass the first by chance, the third the listed keys which pass the second,
and so on until none is left. Since every key of the corpus was tried, membership is exact
for all of them, and URLs are judged within the scan, without a join. The filters travel
with the plan, so their size is checked: a larger rule list is joined to the keys instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.session import checkpointed
from remitlake.sources.tables import read_table

RULES = "host string, path string, verdict string"
# Example rules: whole top-level domains, sections of a site and exceptions from them.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
BITS_PER_KEY = 12
HASHES = 4
BLOCK_BITS = 32768
MAX_FILTER_BYTES = 32 << 20


def url_host(url: Column) -> Column:
    """What follows the first ``://``, to the next slash, question mark or hash; lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, to the question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Filter:
    """A Bloom filter over the strings in column key, built by Spark's bitmap aggregates."""

    def __init__(self, keys: DataFrame, n_keys: int, level: int):
        self.level = level
        self.bits = -(-n_keys * BITS_PER_KEY // BLOCK_BITS) * BLOCK_BITS
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place"))
        blocks = (places.groupBy(F.floor(F.col("place") / BLOCK_BITS).alias("block"))
                  .agg(F.bitmap_construct_agg(F.col("place") % BLOCK_BITS).alias("bitmap"))).collect()
        data = bytearray(self.bits // 8)
        for row in blocks:
            data[row.block * BLOCK_BITS // 8:(row.block + 1) * BLOCK_BITS // 8] = row.bitmap
        self.data = F.lit(data)

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.bits)) for i in range(HASHES)]

    def may_hold(self, key: Column) -> Column:
        held = F.lit(True)
        for place in self._places(key):
            byte = F.substring(self.data, (F.floor(place / 8) + 1).cast("int"), F.lit(1))
            value = F.conv(F.hex(byte), 16, 10).cast("int")
            held = held & (F.floor(value / F.pow(F.lit(2), place % 8)) % 2 == 1)
        return held


class Cascade:
    """Exact membership for the strings in column key: listed tells which are in."""

    def __init__(self, keys: DataFrame):
        self.filters: list[Filter] = []
        inside, outside = keys.where("listed"), keys.where(~F.col("listed"))
        while n := inside.count():
            self.filters.append(Filter(inside, n, len(self.filters)))
            inside, outside = outside.where(self.filters[-1].may_hold(F.col("key"))), inside

    def holds(self, key: Column) -> Column:
        answer = F.lit(len(self.filters) % 2 == 1)
        for i in range(len(self.filters) - 1, -1, -1):
            answer = F.when(self.filters[i].may_hold(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every url in pages.

    A URL that no rule fits, and one that is null, empty or has no ``://``, is allowed and
    has a null rule. Of rules of equal length the one with the longer host decides; of
    repeated rules that disagree, block does. Rules with a null or empty host are ignored,
    a null path fits every path. Repeated pages are each judged; other columns are ignored.
    """
    rules = (rules.where(F.length("host") > 0)
             .select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"),
                     F.length("path").alias("start"), (F.col("verdict") == "block").alias("blocked")))
    shape = rules.agg(F.collect_set("labels").alias("labels"), F.collect_set("start").alias("starts"),
                      F.approx_count_distinct("key").alias("n")).first()
    if not shape.n:
        shape = {"labels": [1], "starts": [0], "n": 0}
    labels, starts = (F.array(*map(F.lit, sorted(shape[name]))) for name in ("labels", "starts"))

    def keys_of(host: Column, path: Column) -> Column:
        fitting_hosts = F.transform(
            F.filter(labels, lambda n: (host != "") & (n <= F.size(F.split(host, r"\.")))),
            lambda n: F.array_join(F.slice(F.split(host, r"\."), -n, n), "."))
        fitting_starts = F.transform(F.filter(starts, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
        return F.flatten(F.transform(fitting_hosts, lambda h: F.transform(fitting_starts, lambda p: F.struct(
            (F.length(h) + F.length(p)).alias("length"), F.length(h).alias("host_length"), F.concat(h, p).alias("key")))))

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    listed = rules.groupBy("key").agg(F.bool_or(F.coalesce("blocked", F.lit(False))).alias("blocked"))
    if shape["n"] * BITS_PER_KEY // 8 > MAX_FILTER_BYTES:
        return _judge_by_join(urls, listed, keys_of)
    corpus = urls.select(F.explode(keys_of(F.col("host"), F.col("path"))["key"]).alias("key")).distinct()
    corpus = checkpointed(corpus.join(listed, "key", "left"))
    any_rule = Cascade(corpus.select("key", F.col("blocked").isNotNull().alias("listed")))
    blocking = Cascade(corpus.where("blocked is not null").select("key", F.col("blocked").alias("listed")))
    fitting = F.filter(keys_of(F.col("host"), F.col("path")), lambda k: any_rule.holds(k["key"]))
    return (urls.withColumn("rule", F.array_max(fitting)["key"])
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & blocking.holds(F.col("rule")), "block").otherwise("allow")))


def _judge_by_join(urls: DataFrame, listed: DataFrame, keys_of) -> DataFrame:
    """The same verdicts for rule lists too large for filters."""
    places = urls.select("host", "path").distinct()
    keys = places.select("host", "path", F.explode(keys_of(F.col("host"), F.col("path"))).alias("k"))
    best = (keys.join(listed, keys["k.key"] == listed["key"]).groupBy("host", "path")
            .agg(F.max(F.struct("k", "blocked")).alias("best")))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.k.key").alias("rule"),
        F.when(F.col("best.blocked"), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of SITE_RULES on all stored pages."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(SITE_RULES, RULES))
