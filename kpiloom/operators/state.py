"""Current-state tables: one row per entity, its latest exported version.

Picking the latest version is a per-key top-1, which Spark plans as a group limit before
the shuffle, so each partition forwards at most one row per key and a key with many
versions never lands whole on one task. Merging a new batch into the state is the same
top-1 over state and batch together, which makes the merge order-insensitive and
idempotent: a late or replayed older version can never win over a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SNAPSHOT = "snapshot"


def latest_versions(df: DataFrame, key: str | Sequence[str], version_col: str = "exported_at") -> DataFrame:
    """One row per key: the greatest `version_col`; ties go to the row that is smallest
    comparing the remaining columns in order, nulls first (text in binary order)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != version_col]
    order = Window.partitionBy(*keys).orderBy(
        F.col(version_col).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest]
    )
    return df.withColumn("__version_rank", F.row_number().over(order)).where("__version_rank = 1").drop(
        "__version_rank"
    )


def merge_latest(
    state: DataFrame | None, updates: DataFrame, key: str | Sequence[str], version_col: str = "exported_at"
) -> DataFrame:
    """The state after applying `updates`: per key, the latest of the old and new versions."""
    combined = updates if state is None else state.unionByName(updates)
    return latest_versions(combined, key, version_col)


def read_state(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest complete snapshot of a state table and its number (None, 0 if empty).

    A log beside the snapshots names each one after its files are all written, so what a
    stopped merge left behind is never read.
    """
    try:
        newest = spark.read.schema("snapshot bigint").parquet(f"{path}/complete").agg(F.max("snapshot")).first()[0]
    except AnalysisException:
        return None, 0
    if newest is None:
        return None, 0
    return spark.read.parquet(f"{path}/{SNAPSHOT}-{newest}"), int(newest)


def upsert_latest(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str | Sequence[str],
    version_col: str = "exported_at",
) -> DataFrame:
    """Merge `updates` into the state table at `path` and return the new current state.

    The merged state is written as the next snapshot; earlier ones stay readable until the
    table's owner expires them, so a failed merge leaves the previous state current, and the
    next merge overwrites its remains. `updates` need not be deduplicated.
    """
    state, number = read_state(spark, path)
    merged = merge_latest(state, updates, key, version_col)
    merged.write.mode("overwrite").parquet(f"{path}/{SNAPSHOT}-{number + 1}")
    spark.range(1).select(F.lit(number + 1).cast("bigint").alias("snapshot")).write.mode("append").parquet(f"{path}/complete")
    current, _ = read_state(spark, path)
    return current


def version_history(versions: DataFrame, key: str, version_col: str = "exported_at") -> DataFrame:
    """The time span in which each state of an entity was valid: valid_from, valid_to, is_current.

    `versions` has one row per key and `version_col`. A version equal to the one before it is no
    change and continues its span.
    """
    values = F.struct(*[c for c in versions.columns if c not in (key, version_col)])
    by_time = Window.partitionBy(key).orderBy(version_col)
    changed = versions.withColumn("__same", values.eqNullSafe(F.lag(values).over(by_time))).where("NOT __same").drop("__same")
    return (
        changed.withColumnRenamed(version_col, "valid_from")
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
        .withColumn("is_current", F.col("valid_to").isNull())
    )
