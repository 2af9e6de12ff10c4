"""Audits how much the wording of the sources differs within each language.

Sources that share a language should share most of its vocabulary. Terms are counted with Arrow
inside the tasks, summed by Spark, and turned into smoothed shares of each source. The sum of the
differences between two sources' shares says how far apart they are, and the terms that a source
uses most above the language's own share say why.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.storage import documents, stored

#: What separates terms: all of ASCII but the letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A term is kept in a language if this many of its documents hold it.
LEAST_DOCUMENTS = 30
#: Occurrences added to every kept term, and the whole that shares are parts of.
SMOOTHING = 5
WHOLE = 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 50
#: Bytes of text that a task cuts at once, and shares that one comparison task holds.
SLICE_BYTES = 1 << 24
SHARD_SHARES = 1 << 20

GROUP = ("lang", "source")


def _count_slice(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.Table:
    """Occurrences (n) and documents (docs) of each term per language and source."""
    lists = pc.split_pattern_regex(pc.ascii_lower(text), BETWEEN_TERMS)
    row, terms = pc.list_parent_indices(lists), pc.list_flatten(lists).dictionary_encode()
    in_rows = pa.table({"row": row, "code": terms.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
    place = pa.table({"lang": lang, "source": source})
    place = place.take(in_rows["row"]).append_column("code", in_rows["code"]).append_column("n", in_rows["count_all"])
    counts = place.group_by([*GROUP, "code"]).aggregate([("n", "sum"), ([], "count_all")])
    named = pa.table({
        "lang": counts["lang"], "source": counts["source"],
        "term": terms.dictionary.take(counts["code"].combine_chunks()), "n": counts["n_sum"], "docs": counts["count_all"],
    })
    return named.filter(pc.not_equal(named["term"], ""))


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents per lang, source and term: lang, source, term, n, docs.

    Nulls count as empty strings. Only A-Z are lower-cased. Each task sends one row per term of each
    slice of texts, so a source with a third of all documents is summed up before it is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            edges = np.flatnonzero(np.diff(size // SLICE_BYTES, prepend=-1))
            for first, last in zip(edges, [*edges[1:], len(size)]):
                part = batch.slice(first, last - first)
                yield from _count_slice(part["lang"], part["source"], part["text"]).to_batches()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counts = rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """1 + floor(WHOLE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exact for any counts; null without terms."""
    above = f"CAST({WHOLE} AS DECIMAL(10, 0)) * CAST({count} + {SMOOTHING} AS DECIMAL(20, 0))"
    return F.expr(f"1 + {above} DIV NULLIF(CAST({total} + {SMOOTHING} * terms AS DECIMAL(20, 0)), 0)")


def _compare_sources(shard: pa.Table) -> pa.Table:
    """Sums of |p - q| over a shard's terms for each two sources of its language.

    A row without a term gives a source's share of the terms that it lacks.
    """
    named = pc.is_valid(shard["term"])
    lacking, shares = shard.filter(pc.invert(named)), shard.filter(named)
    sources = lacking["source"].combine_chunks()
    column = pc.index_in(shares["source"], value_set=sources).to_numpy()
    terms = shares["term"].combine_chunks().dictionary_encode()
    p = np.tile(lacking["share"].to_numpy(), (len(terms.dictionary), 1))
    p[terms.indices.to_numpy(zero_copy_only=False), column] = shares["share"].to_numpy()
    sums = np.array([np.abs(p - p[:, k : k + 1]).sum(axis=0) for k in range(len(sources))]).reshape(-1)
    every = np.arange(len(sources))
    return pa.table({
        "lang": pa.repeat(shard["lang"][0], len(sums)), "source": sources.take(pa.array(np.repeat(every, len(every)))),
        "item": sources.take(pa.array(np.tile(every, len(every)))), "value": sums,
    })


def audit_sources(docs: DataFrame) -> DataFrame:
    """How far each source's wording is from the others of its language: lang, source, part, item, value, rank.

    Part `pair` has a row for each other source of the language, with the sum of the differences
    between both sources' shares over all kept terms; part `term` has the terms that the source uses
    most above the language's share, TOP_TERMS at most. Shares are parts of WHOLE. Null lang, source
    and text count as empty strings. A language without kept terms has pairs of value 0. Rows that
    repeat a document count each time; other columns are ignored.
    """
    counts = stored(count_terms(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")
    kept = stored(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")

    present = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP]).distinct()
    of_source = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = present.join(of_source, [*GROUP], "left").join(of_lang, "lang", "left").na.fill(0)
    shards = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) * F.col("terms") / SHARD_SHARES)
    sources = stored(sources.withColumn("shards", F.greatest(shards, F.lit(1))), "sources")

    shares = kept.join(sources, [*GROUP]).select(
        *GROUP, "term", F.expr("pmod(xxhash64(term), shards)").alias("shard"),
        _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"),
    )
    lacking = sources.select(
        *GROUP, F.lit(None).cast("string").alias("term"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
        F.coalesce(_share("0", "total"), F.lit(0)).alias("share"),
    )
    compared = shares.drop("lang_share").unionByName(lacking).groupBy("lang", "shard").applyInArrow(
        _compare_sources, "lang string, source string, item string, value long"
    )
    pairs = compared.where("source != item").groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
    above = shares.where("share > lang_share").select(*GROUP, F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    ranked = [
        pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")),
        above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term")),
    ]
    return ranked[0].unionByName(ranked[1]).select(*GROUP, "part", "item", "value", "rank")


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(documents(spark, sf_dir))
