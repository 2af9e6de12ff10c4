"""URL rules behind a cascade of Bloom filters, which answers exactly and without a join.

The first filter holds the listed keys. Over all keys that the corpus can ask for, some that
are not listed pass it; the next filter holds those, the one after it the listed keys that
wrongly pass the second, and so on until nothing passes wrongly. The filters take a few bytes
per listed key, whatever the size of the corpus, and are plain numbers inside the query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.storage import stored

#: Host and path prefix to verdict; a rule holds for all subdomains and the longest that fits wins.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: The filters are part of the plan; at about 4 bytes a key this many take less than half a megabyte.
MOST_LISTED = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class BloomLevel:
    words: list[int]
    hashes: int
    seed: int

    def passes(self, key: Column) -> Column:
        words = F.expr("array(" + ",".join(f"{w}L" if w > -(2**63) else "bigint('-9223372036854775808')" for w in self.words) + ")")
        found = F.lit(True)
        for p in _positions(key, len(self.words) * 64, self.hashes, self.seed):
            found &= F.getbit(F.get(words, (p / 64).cast("int")), (p % 64).cast("int")) == 1
        return found


def _positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(bits)) for i in range(hashes)]


@dataclass
class FilterCascade:
    """Exact membership for every key of the universe that it was built over."""

    levels: list[BloomLevel]

    def contains(self, key: Column) -> Column:
        listed = F.lit(False)
        for k, level in reversed(list(enumerate(self.levels))):
            listed = level.passes(key) & ~listed if k < len(self.levels) - 1 else level.passes(key)
        return listed


def build_cascade(keys: DataFrame) -> FilterCascade:
    """Builds the cascade from (key, listed), one row per key of the universe."""
    inside, outside = keys.where("listed").select("key"), keys.where("NOT listed").select("key")
    n_in, n_out = inside.count(), outside.count()
    if n_in > MOST_LISTED:
        raise ValueError(f"{n_in} listed keys; join lists of over {MOST_LISTED} keys instead of filtering by them")
    levels: list[BloomLevel] = []
    while n_in:
        hashes = max(1, math.ceil(math.log2(max(2.0, n_out / n_in))))
        words = math.ceil(n_in * hashes / math.log(2) / 64)
        spots = F.explode(F.array(*_positions(F.col("key"), words * 64, hashes, len(levels))))
        set_bits = (
            inside.select(spots.alias("p"))
            .groupBy((F.col("p") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 AS int))")).alias("bits"))
        )
        filled = [0] * words
        for row in set_bits.collect():
            filled[row["word"]] = row["bits"]
        levels.append(BloomLevel(filled, hashes, len(levels)))
        wrong = outside.where(levels[-1].passes(F.col("key")))
        inside, outside = wrong, inside
        n_in, n_out = wrong.count(), n_in
    return FilterCascade(levels)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: dict[str, str] = URL_RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    `rules` maps host and path prefix to allow or block. A url without a fitting rule is on no
    list and is allowed; null and malformed urls have an empty host and path. Repeated pages
    are judged each.
    """
    parts = [r.partition("/") for r in rules]
    depths = sorted({host.count(".") + 1 for host, _, _ in parts})
    lengths = sorted({1 + len(path) for _, _, path in parts})
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # The only keys that can name a rule: as many labels and as long a path as some rule has.
    asked = F.array_distinct(F.array_compact(F.array(*[
        F.when(F.length("path") >= n, F.concat(F.substring_index("host", ".", -d), F.substring("path", 1, n)))
        for d in depths for n in lengths
    ])))
    judged = judged.withColumn("asked", asked)
    listed = pages.sparkSession.createDataFrame([(k, True, v == "block") for k, v in rules.items()], "key string, listed boolean, blocked boolean")
    universe = judged.select(F.explode("asked").alias("key")).distinct().select("key", F.lit(False).alias("listed"), F.lit(False).alias("blocked"))
    keys = stored(universe.unionByName(listed).groupBy("key").agg(F.max("listed").alias("listed"), F.max("blocked").alias("blocked")), "url-keys")
    on_list = build_cascade(keys.select("key", "listed"))
    on_block_list = build_cascade(keys.select("key", F.col("blocked").alias("listed")))
    fitting = F.filter("asked", on_list.contains)
    longest = F.expr("aggregate(fitting, cast(NULL AS string), (a, b) -> if(a IS NULL OR length(b) > length(a), b, a))")
    return judged.withColumn("fitting", fitting).withColumn("rule", longest).select(
        "page_id", "host", "path", "rule",
        F.when(on_block_list.contains(F.col("rule")), "block").otherwise("allow").alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every crawled page judged by the url rules."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
