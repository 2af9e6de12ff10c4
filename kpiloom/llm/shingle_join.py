"""Joins documents whose sets of word shingles are nearly equal, and groups them.

All sets are put into one order, rarest shingles first. Two sets that share 90 of 100 shingles
then share one within the first tenth of each, so only these prefixes are joined. A pair must
also agree in length, have enough shingles left behind the place where it met, and have its
shingles spread alike over ranges of hashes. What remains is compared whole, once.

Groups of near copies would still pair up in full. So each document is first compared with the
one that stands foremost in their shared prefixes; afterwards only pairs that the found links
don't connect already are looked at. No link between groups is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.components import connected_components
from kpiloom.llm.shingles import Shingler
from kpiloom.llm.storage import documents, stored, text_key

#: Counters that estimate how common a shingle is. Any estimate gives right results; better ones join fewer rows.
COUNTERS = 1 << 20
COUNTER_BLOCK = 1 << 14
#: Ranges of hashes in which two sets' sizes are compared.
RANGES = 32
#: Documents to compare whole are picked by a broadcast list of ids up to this many (8 bytes each).
BROADCAST_IDS = 1_000_000


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (set_id, n, spread) and, from each task, its counters in blocks (block, counts)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, total = Shingler(size), np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            rows, seen, held = [], [], 0
            for doc_id, text_key, text in zip(batch["doc_id"].astype(object), batch["text_key"], batch["text"], strict=True):
                grams = shingler(text)
                spread = np.bincount(grams >> np.uint64(59), minlength=RANGES)
                rows.append((doc_id, text_key, blake2b(grams.tobytes(), digest_size=16).digest(), len(grams), spread, None, None))
                seen.append(grams % np.uint64(COUNTERS))
                held += len(grams)
                if held > COUNTERS:
                    total += np.bincount(np.concatenate(seen).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
                    seen, held = [], 0
            if seen:
                total += np.bincount(np.concatenate(seen).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "set_id", "n", "spread", "block", "counts"])
        blocks = total.reshape(-1, COUNTER_BLOCK)
        yield pd.DataFrame({"doc_id": None, "text_key": None, "set_id": None, "n": None, "spread": None, "block": range(len(blocks)), "counts": [b.tobytes() for b in blocks]})

    return docs.mapInPandas(run, "doc_id long, text_key string, set_id binary, n int, spread array<int>, block int, counts binary")


def _summed_counters(blocks: DataFrame) -> np.ndarray:
    """Adds the tasks' counters up, block by block, in memory that does not grow with their number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.int64)
        yield pd.DataFrame({"block": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    total = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), dtype=np.int64)
    for row in blocks.repartition("block").mapInPandas(run, "block int, counts binary").collect():
        total[row["block"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return total.ravel()


def _prefixes(docs: DataFrame, size: int, percent: int, counters: np.ndarray) -> DataFrame:
    """The first shingles of each set in the common order: gram, set_id, n, place."""
    common = docs.sparkSession.sparkContext.broadcast(counters)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(size), set()
        for batch in batches:
            parts, owners = [], []
            for text in batch["text"]:
                grams = shingler(text)
                set_id = blake2b(grams.tobytes(), digest_size=16).digest()
                if not len(grams) or set_id in seen:
                    continue
                seen.add(set_id)
                if len(seen) > 1_000_000:
                    seen.clear()
                n = len(grams)
                first = n - -(-percent * n // 100) + 1
                order = np.argsort(common.value[grams % np.uint64(COUNTERS)], kind="stable")[:first]
                parts.append(grams[order].view(np.int64))
                owners.append((set_id, n, len(order)))
            if owners:
                ids, n, sizes = zip(*owners, strict=True)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "gram": np.concatenate(parts), "set_id": np.repeat(np.array(ids, dtype=object), sizes),
                    "n": np.repeat(n, sizes), "place": np.arange(ends[-1]) - np.repeat(ends - sizes, sizes),
                })

    return docs.select("text").mapInPandas(run, "gram long, set_id binary, n int, place int")


def _needed(percent: int) -> Column:
    """Shingles that sets of n and m shingles must share: intersection / union >= percent / 100."""
    return F.ceil(F.lit(percent) * (F.col("n") + F.col("m")) / (100 + percent))


def _may_link(percent: int) -> Column:
    """The length and the positional filter, for a pair that met at `place` and `spot` of its prefixes."""
    length = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    return length & (F.least(F.col("n") - F.col("place"), F.col("m") - F.col("spot")) >= _needed(percent))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set_ids that are similar enough, compared whole."""
    one = sets.select(F.col("set_id").alias("a"), "n", F.col("spread").alias("s"))
    other = sets.select(F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("spread").alias("t"))
    apart = F.expr("aggregate(zip_with(s, t, (x, y) -> abs(x - y)), 0, (x, y) -> x + y)")
    alike = pairs.join(one, "a").join(other, "b").where(apart <= F.col("n") + F.col("m") - 2 * _needed(percent))
    pairs = stored(alike.select("a", "b"), "pairs")
    wanted = stored(pairs.select("a").union(pairs.select("b")).distinct().join(sets, F.col("a") == F.col("set_id")).select("doc_id").distinct(), "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(size)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = shingler(text)
                rows.append((blake2b(grams.tobytes(), digest_size=16).digest(), grams.tobytes()))
            yield pd.DataFrame(rows, columns=["set_id", "grams"])

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    wanted = wanted.withColumnRenamed("doc_id", "wanted_id")
    full = stored(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text").mapInPandas(whole, "set_id binary, grams binary").dropDuplicates(["set_id"]), "sets")
    both = pairs.join(full.select(F.col("set_id").alias("a"), F.col("grams").alias("x")), "a").join(full.select(F.col("set_id").alias("b"), F.col("grams").alias("y")), "b")
    return both.mapInPandas(shared, "a binary, b binary")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, text_key, stays.

    Two documents link when their sets of distinct `size`-word shingles have a Jaccard similarity
    of at least `percent` / 100; component_id is the smallest doc_id reachable over links. A text of
    fewer words is one shingle. Null texts and texts without words link with nothing, and a row
    without doc_id has no component of its own to name. Rows that repeat a doc_id are each returned.
    One text of each component `stays`: that of the smallest doc_id, or of equal ids the one with the
    smallest text_key (the text's MD5).
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"), text_key(F.col("text")).alias("text_key"))
    described = stored(_describe(docs, size), "shingle-sets")
    rows = described.where("set_id IS NOT NULL")
    foremost_row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    # Equal sets are one from here on, so exact copies never meet each other.
    sets = stored(rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min(foremost_row).alias("stays"), F.first("n").alias("n"), F.first("spread").alias("spread")), "distinct-sets")
    prefixes = stored(_prefixes(docs, size, percent, _summed_counters(described.where("block IS NOT NULL"))), "prefixes")

    foremost = F.min(F.struct("place", "n", "set_id"))
    shared = prefixes.groupBy("gram").agg(foremost.alias("lead"), F.max("set_id").alias("last"), F.min("set_id").alias("first")).where("first != last")
    met = prefixes.join(shared.select("gram", "lead"), "gram").select(
        "gram", "set_id", "n", "place", F.col("lead.set_id").alias("lead"), F.col("lead.n").alias("m"), F.col("lead.place").alias("spot")
    )
    met = stored(met, "shared-prefixes")
    star = met.where((F.col("set_id") != F.col("lead")) & _may_link(percent)).groupBy("set_id").agg(F.min(F.struct("spot", "lead")).alias("best"))
    links = stored(_verified(star.select(F.col("set_id").alias("a"), F.col("best.lead").alias("b")), sets, docs, size, percent), "first-links")

    roots = connected_components(links)
    grouped = met.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("root", "set_id")).drop("node", "root")
    grouped = grouped.join(roots, F.col("lead") == F.col("node"), "left").withColumn("lead_group", F.coalesce("root", "lead")).drop("node", "root", "m", "spot")
    # Of two sets in different groups, one at least is not in the group of the foremost set.
    strangers = grouped.where("group != lead_group").select("gram", F.col("set_id").alias("a"), "n", "place", F.col("group").alias("a_group"))
    everyone = grouped.select("gram", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("place").alias("spot"), F.col("group").alias("b_group"))
    rest = strangers.join(everyone, "gram").where((F.col("a_group") != F.col("b_group")) & _may_link(percent))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _verified(rest, sets, docs, size, percent)
    roots = connected_components(links.union(more))

    members = sets.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "doc_id", "stays", F.coalesce("root", "set_id").alias("root"))
    smallest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min("stays").alias("foremost"))
    named = members.join(smallest, "root").select("set_id", "component_id", "foremost")
    return rows.join(named, "set_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        "text_key", (F.col("foremost").isNull() | foremost_row.eqNullSafe(F.col("foremost"))).alias("stays"),
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies: 3-word shingles, similarity 0.9 or more."""
    return near_copies(documents(spark, sf_dir), size=3, percent=90)
