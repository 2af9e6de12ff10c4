"""Exact deduplication of documents by content hash, with the bytes compared inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.storage import documents

BLANKS = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def copy_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per distinct text that occurs more than once: content_key, text_sha256, first_id, group_size.

    Rows meet under a 128-bit content hash, and grouping by the text itself beside it compares
    the bytes, so texts that only share the hash stay apart. Copies collapse before the shuffle:
    a text that fills a third of the table sends one row per task.
    """
    text = normalised(F.col("text"))
    rows = docs.select(F.col("doc_id").alias("id"), text.alias("whole"))
    groups = rows.groupBy(content_hash(F.col("whole")).alias("content_key"), "whole").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("group_size")
    )
    return groups.where("group_size > 1").select("content_key", F.sha2("whole", 256).alias("text_sha256"), "first_id", "group_size")


def find_exact_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    The smallest doc_id of equal texts stays. Null and empty texts equal each other. Rows that
    repeat a doc_id with its text share its fate; a null doc_id stays only without an equal text
    that has one. Other columns of `docs` are ignored.
    """
    return _marked(docs.select("doc_id", "text"), content_hash).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat a doc_id with its text, one."""
    marked = _marked(docs.select(F.struct("*").alias("row"), "doc_id", "text"), F.md5)
    return marked.where("kept").dropDuplicates(["doc_id", "content_key", "text_sha256"]).select("row.*")


def _marked(docs: DataFrame, content_hash: Callable[[Column], Column]) -> DataFrame:
    text = normalised(F.col("text"))
    hashed = docs.withColumns({"content_key": content_hash(text), "text_sha256": F.sha2(text, 256)})
    marked = hashed.join(copy_groups(docs, content_hash), ["content_key", "text_sha256"], "left")
    return marked.withColumns({
        "keep_id": F.coalesce("first_id", "doc_id"),
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("first_id")),
    })


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the equal document that stays for it."""
    return find_exact_copies(documents(spark, sf_dir))
