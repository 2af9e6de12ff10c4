"""Interleaves the blocks of all sources by target weight, as a fair scheduler would.

Each source's documents form blocks. If all sources flowed at once, each at the rate of its weight
among those that still have blocks, a block would start and end at certain slots: its release and
its deadline. Giving each slot to the released block with the earliest deadline meets every
deadline, so no source is ever a whole block ahead of or behind its share, however small it is.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.storage import documents, new_folder

BLOCK_DOCUMENTS = 100
#: Rows that are ranked together when documents are dealt into blocks.
BUCKET_ROWS = 1000
#: The sources' sizes are broadcast up to this many sources and joined by a shuffle beyond.
BROADCAST_SOURCES = 10_000
#: Slots that are planned before they are written.
PLANNED_SLOTS = 500_000
PLAN = pa.schema([("source", pa.string()), *[(name, pa.int64()) for name in ("block", "slot", "release", "deadline")]])


def plan_slots(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(source's index, block, slot, release, deadline) for every slot in turn; memory grows with the sources only."""
    ends = sorted((n / w, n, w) for n, w in zip(blocks, weights, strict=True))
    times = [e for e, _, _ in ends]
    done = [0, *accumulate(n for _, n, _ in ends)]
    rates = [*accumulate((w for _, _, w in reversed(ends)), initial=0.0)][::-1]

    def flowed(time: float) -> float:
        """Blocks of all sources that have flowed by then."""
        k = bisect_right(times, time)
        return done[k] + time * rates[k]

    def window(i: int, block: int) -> tuple[int, int, int, int]:
        return math.floor(flowed(block / weights[i])), math.ceil(flowed((block + 1) / weights[i])), i, block

    waiting = [window(i, 0) for i in range(len(blocks))]
    heapq.heapify(waiting)
    released: list[tuple[int, int, int, int]] = []
    for slot in range(sum(blocks)):
        while waiting and (waiting[0][0] <= slot or not released):
            release, deadline, i, block = heapq.heappop(waiting)
            heapq.heappush(released, (deadline, i, block, release))
        deadline, i, block, release = heapq.heappop(released)
        yield i, block, slot, release, deadline
        if block + 1 < blocks[i]:
            heapq.heappush(waiting, window(i, block + 1))


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights (source, weight) that lift small sources: the number of documents to a power below 1."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Adds a struct column `mix` to every document: block, slot, release, deadline.

    Reading the documents by mix.slot gives the mixture. Every document appears once; when a
    source runs out, the others go on in the proportion of their weights. `weights` has a source
    and a positive weight per row; a source missing there, and a null source, takes part with
    the smallest share. A source's blocks have equally many documents up to a few per cent.
    """
    exponent_weights = weights if weights is not None else tempered_weights(docs)
    wanted = exponent_weights.select(F.struct("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    counted = docs.groupBy(F.struct("source").alias("of")).agg(F.count(F.lit(1)).alias("n")).join(wanted, "of", "left")
    sources = counted.select("of.source", "weight", F.greatest(F.lit(1), F.round(F.col("n") / block_documents)).cast("long").alias("blocks"))

    every = sources.orderBy("source").toPandas()
    given = every["weight"].where(every["weight"] > 0).astype(float)
    slots = plan_slots(given.fillna(given.min()).fillna(1.0).tolist(), every["blocks"].tolist())
    names, path = every["source"].tolist(), new_folder(docs.sparkSession, "mixing-plan")
    some = [(names[i], *rest) for i, *rest in islice(slots, PLANNED_SLOTS)]
    while True:
        columns = pa.table([*zip(*some, strict=True)] or [[]] * 5, schema=PLAN)
        docs.sparkSession.createDataFrame(columns).coalesce(1).write.mode("append").parquet(path)
        some = [(names[i], *rest) for i, *rest in islice(slots, PLANNED_SLOTS)]
        if not some:
            break
    plan = docs.sparkSession.read.parquet(path).select(F.struct("source").alias("of"), "block", "slot", "release", "deadline")
    shares = sources.select(F.struct("source").alias("of"), "blocks")
    if len(every) <= BROADCAST_SOURCES:
        shares = F.broadcast(shares)

    n_buckets = max(1, docs.count() // BUCKET_ROWS)
    spread = F.xxhash64("doc_id")
    bucket = Window.partitionBy("of", "bucket")
    place = (F.col("bucket") + (F.row_number().over(bucket.orderBy("spread", "row.doc_id")) - 1) / F.count(F.lit(1)).over(bucket)) / n_buckets
    dealt = (
        docs.select(F.struct("*").alias("row"), F.struct("source").alias("of"), F.pmod(spread, F.lit(n_buckets)).alias("bucket"), F.xxhash64("doc_id", F.lit(1)).alias("spread"))
        .withColumn("place", place)
        .join(shares, "of")
        .withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    )
    return dealt.join(plan, ["of", "block"]).select("row.*", F.struct("block", "slot", "release", "deadline").alias("mix"))


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents with their own columns, sorted into the mixture."""
    mixed = mix_sources(docs.select(F.struct("*").alias("whole"), "doc_id", "source"), weights)
    return mixed.orderBy("mix.slot", F.xxhash64("doc_id")).select("whole.*")


def mixing_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its source, block and slot in the mixture, and the slots its block may take."""
    docs = documents(spark, sf_dir).select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "mix.*")
