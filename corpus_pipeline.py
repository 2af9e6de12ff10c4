"""Turns a raw document table into token digests, in stages that each write what they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import document_quality, exact_dedup, shingle_join, source_mixing, trie_bpe
from kpiloom.llm.storage import documents, stored, without


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules or the forest reject, each row by its own text."""
    judged = document_quality.judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, judged.where("NOT kept"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of equal documents."""
    return exact_dedup.drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies (5-word shingles, similarity 0.8).

    Rows that share a doc_id, or have none, are documents of their own.
    """
    return without(docs, shingle_join.near_copies(docs).where("NOT stays"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sorts the documents so that every stretch holds the sources by their target weights."""
    return source_mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the documents: doc_id, n_tokens, ids, the text that the ids decode to, and the mixing slot.

    Files of a table are read in any order, so the slot is what tells the mixture. Rows that share
    a doc_id get the first slot of them.
    """
    of = F.struct("doc_id").alias("of")  # equal for null ids too
    slots = source_mixing.mix_sources(docs.select("doc_id", "source")).groupBy(of).agg(F.min("mix.slot").alias("slot"))
    encoded = trie_bpe.encode_and_decode(docs, trie_bpe.read_vocabulary("word_bpe_49k.json"))
    return encoded.withColumn("of", of).join(slots, "of").drop("of")


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", keep_one_exact_copy),
    ("near-copy dedup", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each reads what the one before it wrote."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
