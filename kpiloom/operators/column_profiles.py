"""Stored profiles of each month's exports that merge, so that old exports need no second reading.

A profile is a row per column and month: how many rows there were, how many had a value, and a
HyperLogLog sketch of the values. Sketches of several months unite into the one that a single pass
over all of their rows would give.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions import null_if_token

#: Each sketch has 2^14 registers: 16 KB at most and an error of about 0.8 %, so 5 % is six times that.
SKETCH_BITS = 14
PROFILES = "column_name string, row_count bigint, filled_rows bigint, sketch binary, dataset string, export_month string"


def profile_months(raw: DataFrame) -> DataFrame:
    """One row per column and month of `exported_at`: column_name, export_month, row_count, filled_rows, sketch.

    Null tokens count as missing. One aggregate reads the table once; each task sends a sketch per
    column and month, however many rows it has.
    """
    columns = [c for c in raw.columns if c != "exported_at"]
    nulled = raw.select(F.date_format("exported_at", "yyyy-MM").alias("export_month"), *[null_if_token(c).alias(c) for c in columns])
    profiled = nulled.groupBy("export_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.struct(F.count(c).alias("filled_rows"), F.hll_sketch_agg(c, SKETCH_BITS).alias("sketch")).alias(c) for c in columns],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.filled_rows"), F.col(f"`{c}`.sketch")) for c in columns])
    return profiled.select("export_month", "row_count", F.inline(rows))


def store_profiles(raw: dict[str, DataFrame], path: str) -> None:
    """Profiles the exports given by dataset name and stores them, replacing profiles of the same months.

    Give whole months; those profiled before need not be given again.
    """
    profiles = reduce(DataFrame.unionByName, [profile_months(df).withColumn("dataset", F.lit(d)) for d, df in raw.items()])
    profiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "export_month").parquet(path)


def running_profiles(spark: SparkSession, path: str) -> DataFrame:
    """What each month's exports held and how many distinct values had been seen by then, from stored profiles only."""
    stored = spark.read.schema(PROFILES).parquet(path)
    so_far = Window.partitionBy("dataset", "column_name").orderBy("export_month")
    return stored.select(
        "dataset", "column_name", "export_month", "row_count", "filled_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_so_far"),
    )
