"""The department dimension: one row per canonical name, and checks around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_COLUMNS = ("department_key", "department_name", "business_unit", "region")


def department_dim(clean_master: DataFrame) -> DataFrame:
    """Keep, per department_name, the whole row with the smallest department_key.

    Keys compare in binary string order ('DP-' sorts before 'DPT-'); a null key sorts
    last. All null names form one group. Expressed as a min over a struct so it
    pre-aggregates before the shuffle instead of sorting every row.
    """
    best = F.min(
        F.struct(
            F.col("department_key").isNull().alias("key_missing"),
            F.col("department_key"),
            F.col("business_unit"),
            F.col("region"),
        )
    ).alias("best")
    return clean_master.groupBy("department_name").agg(best).select(
        F.col("best.department_key").alias("department_key"),
        F.col("department_name"),
        F.col("best.business_unit").alias("business_unit"),
        F.col("best.region").alias("region"),
    )


def department_name_conflicts(clean_master: DataFrame) -> DataFrame:
    """Names claimed by more than one cleaned master row, with the key the dimension keeps."""
    kept = F.min(F.struct(F.col("department_key").isNull(), F.col("department_key")))
    return (
        clean_master.groupBy("department_name")
        .agg(
            F.count(F.lit(1)).alias("master_rows"),
            F.countDistinct("business_unit").alias("business_units"),
            kept.alias("kept"),
        )
        .where(F.col("master_rows") > 1)
        .select(
            "department_name",
            "master_rows",
            "business_units",
            F.col("kept.department_key").alias("kept_key"),
        )
    )


def check_many_to_one(dim: DataFrame, key: str = "department_name") -> DataFrame:
    """Keys that repeat in a dimension; empty when a join on `key` is many-to-one."""
    return dim.groupBy(key).count().where(F.col("count") > 1)


def assert_many_to_one(dim: DataFrame, key: str = "department_name") -> None:
    """Raise if `key` repeats in the dimension, since the join would multiply fact rows."""
    repeated = check_many_to_one(dim, key).limit(5).collect()
    if repeated:
        raise ValueError(f"dimension key {key!r} repeats: {[r[key] for r in repeated]}")


def enrich_with_dimension(fact: DataFrame, dim: DataFrame, left_on: str = "department") -> DataFrame:
    """Left-join the dimension on `left_on` = department_name, keeping every fact row.

    `dim` must be unique on department_name (department_dim guarantees it) and should
    arrive with a size-checked broadcast hint. Orphans get null dimension columns; a
    null department matches nothing.
    """
    right = dim.select(*DIMENSION_COLUMNS)
    return fact.join(right, fact[left_on] == right["department_name"], "left")


def canonical_departments(raw_departments: DataFrame, aliases: DataFrame, dim: DataFrame) -> DataFrame:
    """Audit of the spelling map: each raw department text, its canonical value, its use.

    `raw_departments` is a single `department` column of raw fact rows (repeats
    included). Counting per raw text first pre-aggregates on the map side, so the hot
    department never lands whole on one task; the alias map and the dimension's names
    are then joined to the small counted result.
    """
    from kpiloom.functions import is_missing
    from kpiloom.operators.clean import canonicalize_department

    counted = (
        raw_departments.where(~is_missing("department"))
        .groupBy(F.col("department").alias("raw_department"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    canonical = canonicalize_department(
        counted.withColumn("canonical_department", F.col("raw_department")), "canonical_department", aliases
    )
    names = dim.select(F.col("department_name").alias("__known")).where(F.col("__known").isNotNull())
    joined = canonical.join(names, F.col("canonical_department") == F.col("__known"), "left")
    return joined.select(
        "raw_department",
        "canonical_department",
        F.col("fact_rows").cast("bigint").alias("fact_rows"),
        F.col("__known").isNotNull().alias("in_master"),
    )


def orphan_departments(orphans_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """Cleaned rows per (dataset, department) whose department the dimension does not know.

    Each input holds the violating rows of a dataset's department_not_in_master rule.
    """
    from functools import reduce

    parts = [
        df.groupBy("department")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows"))
        .select(F.lit(name).alias("dataset"), "department", "orphan_rows")
        for name, df in orphans_by_dataset.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def department_spelling_suggestions(orphans: DataFrame, dim: DataFrame, blocks: int = 64) -> DataFrame:
    """The known name nearest to each unknown department, by edit distance regardless of case.

    `orphans` has (department, orphan_rows), a department once per dataset at most. The known names
    are dealt into `blocks` lists; each spelling meets every list and takes the best name of each, so
    no row holds more than a fraction of the names and pairs are never rows. Ties go to the
    smallest name. Without any known name the suggestion is null.
    """
    unknown = orphans.where(F.col("department").isNotNull()).groupBy("department").agg(F.sum("orphan_rows").alias("affected_rows"))
    names = (
        dim.where(F.col("department_name").isNotNull())
        .groupBy(F.pmod(F.xxhash64("department_name"), F.lit(blocks)).cast("int").alias("block"))
        .agg(F.collect_set("department_name").alias("names"))
    )
    nearest = F.array_min(F.transform("names", lambda name: F.struct(
        F.levenshtein(F.lower("department"), F.lower(name)).alias("edit_distance"), name.alias("suggested_department"),
    )))
    return (
        unknown.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .join(names, "block", "left")
        .groupBy("department", "affected_rows")
        .agg(F.min(nearest).alias("best"))
        .select("department", "affected_rows", "best.suggested_department", "best.edit_distance")
    )
