"""Intermediate tables of the corpus jobs, in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.plans.locations import APP_FOLDER, shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table below spark.checkpoint.dir; nothing is created yet.

    A local session without that setting gets a temporary folder; a cluster without it fails,
    because executors cannot read each other's local folders.
    """
    try:
        root = shared_root(spark)
    except ValueError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix=f"{APP_FOLDER}-"))
        root = shared_root(spark)
    return f"{root}/{APP_FOLDER}/{name}-{uuid.uuid4().hex}"


#: Removes a query's shuffle files at its end instead of when the driver next collects garbage.
FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, codec: str = "zstd", keep_shuffles: bool = True) -> DataFrame:
    """Writes the rows once and returns a reader of them, which cuts the lineage.

    Without `keep_shuffles`, the disk that the shuffles behind the rows took is free right afterwards.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(FILE_CLEANUP, "false")
    spark.conf.set(FILE_CLEANUP, before if keep_shuffles else "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(FILE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells rows apart that share a doc_id, or have none; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def without(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The documents whose doc_id (nulls equal) and text are not both in a row of `marked` (doc_id, text_key)."""
    marked = marked.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    return docs.join(marked, F.col("doc_id").eqNullSafe(F.col("__id")) & (text_key(F.col("text")) == F.col("__key")), "left_anti")


def first_by_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows whose keys have the smallest hashes: a sample that depends on the rows only.

    Rows above a threshold on the hash, set by their number, are dropped first, so that tasks do not
    send n rows each however many there are.
    """
    steps = 1 << 30
    place = F.pmod(F.xxhash64(key), F.lit(steps))
    share = (2 * n + 100) / max(1, df.count())
    return df.where(place < int(min(1.0, share) * steps)).orderBy(place, key).limit(n)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")
