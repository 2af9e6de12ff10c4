"""Profiling of raw and cleaned tables, returned as DataFrames instead of printed.

Each profile is one aggregate per table (a few use a pre-aggregating group-by first) whose
single row is unpivoted with inline(); nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kpiloom.functions import is_missing, norm, null_if_token, strip_ws
from kpiloom.functions.parse import parse_columns


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _token_nulled(df: DataFrame) -> DataFrame:
    """Null tokens read as null in every text column; nothing else changes."""
    return df.select(*[null_if_token(c).alias(c) if _is_text(df, c) else F.col(c) for c in df.columns])


def profile_shape(stages: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows, column count and column names of each (stage, dataset, DataFrame)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("dataset"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        )
        for stage, name, df in stages
    ]
    return _union(parts)


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values (null or an exact null token) per column of each table, zeros included."""
    parts = []
    for name, df in tables.items():
        def missing(c: str, df: DataFrame = df) -> Column:
            return is_missing(c) if _is_text(df, c) else F.col(c).isNull()

        counts = df.agg(*[F.count_if(missing(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
        entries = F.array(
            *[
                F.struct(
                    F.lit(name).alias("dataset"),
                    F.lit(c).alias("column_name"),
                    F.col(f"c{i}").cast("bigint").alias("null_count"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(counts.select(F.inline(entries)))
    return _union(parts)


def profile_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Surplus whole-row copies per table, null tokens read as null: three equal rows count 2.

    Rows are told apart by 128 bits of hash (nulls equal), which keeps the groups in a task small
    however wide the rows are. Grouping pre-aggregates on the map side, so many copies of one row
    never reach a single task.
    """
    parts = []
    for name, df in tables.items():
        # The null flags keep (null, x) apart from (x, null).
        row = [F.col(c).isNull() for c in df.columns] + [F.col(c) for c in df.columns]
        hashes = [F.xxhash64(F.lit(seed), *row).alias(f"hash_{seed}") for seed in (1, 2)]
        copies = _token_nulled(df).select(*hashes).groupBy("hash_1", "hash_2").count()
        parts.append(
            copies.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
            .select(F.lit(name).alias("dataset"), "duplicate_rows")
        )
    return _union(parts)


def profile_sample(tables: Mapping[str, DataFrame], order_by: Mapping[str, Sequence[str]], n: int = 5) -> DataFrame:
    """The first n rows of each table under an explicit order, as JSON text for inspection.

    A top-n per table (each partition forwards at most n rows), so the sample stays cheap
    at any table size.
    """
    parts = []
    for name, df in tables.items():
        keys = [F.col(c).asc_nulls_last() for c in order_by.get(name, df.columns)]
        top = df.orderBy(*keys).limit(n)
        position = F.row_number().over(Window.orderBy(*keys))
        parts.append(
            top.select(
                F.lit(name).alias("dataset"),
                position.cast("int").alias("position"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
            )
        )
    return _union(parts)


def cleaning_summary(before_dedup: Mapping[str, DataFrame]) -> DataFrame:
    """Per cleaned dataset and column: rows kept, duplicates removed, nulls after dedup.

    `before_dedup` maps each dataset to its cleaned rows before the final whole-row
    deduplication. One group-by over all columns gives all three figures at once.
    """
    parts = []
    for name, df in before_dedup.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        stats = groups.agg(
            F.count(F.lit(1)).alias("rows_after"),
            F.coalesce(F.sum("__copies"), F.lit(0)).alias("rows_before"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(name).alias("dataset"),
                    F.lit(c).alias("column_name"),
                    F.col("rows_after").cast("bigint").alias("rows_after"),
                    (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("duplicates_removed"),
                    F.col(f"n{i}").cast("bigint").alias("null_count"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(stats.select(F.inline(entries)))
    return _union(parts)


def profile_categories(tables: Mapping[str, DataFrame], columns: Sequence[str] = ("severity", "status")) -> DataFrame:
    """Vocabulary of label columns: normalised label, row count and raw spellings per label.

    Counts each raw spelling first (map-side pre-aggregation, so a dominant label never
    concentrates rows), then folds spellings into labels.
    """
    parts = []
    for name, df in tables.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
        spellings = (
            df.select(F.inline(pairs))
            .groupBy("column_name", "raw")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        label = F.when(~is_missing("raw"), norm("raw"))
        parts.append(
            spellings.withColumn("label", label)
            .groupBy("column_name", "label")
            .agg(
                F.sum("rows").cast("bigint").alias("rows"),
                F.count(F.when(F.col("label").isNotNull(), F.col("raw"))).cast("bigint").alias("spellings"),
            )
            .select(F.lit(name).alias("dataset"), "column_name", "label", "rows", "spellings")
        )
    return _union(parts)


def approx_distinct_profile(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++), null tokens as null.

    Each row is unpivoted into (column, value) pairs and one sketch is kept per column,
    so the aggregation holds a single sketch-sized buffer per group and merges only
    sketches across the shuffle. A null per column is added, so that an empty table has a row
    for each too. rsd=0.01 keeps estimates well within a few percent while a sketch stays about 13 KB.
    """
    parts = []
    for name, df in tables.items():
        pairs = F.array(
            *[F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns)]
        )
        no_values = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("position"), F.lit(None).cast("string").alias("value"))
        sketches = (
            _token_nulled(df).select(F.inline(pairs)).union(no_values)
            .groupBy("position")
            .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
        )
        names = F.array(*[F.lit(c) for c in df.columns])
        parts.append(
            sketches.select(
                F.lit(name).alias("dataset"),
                F.element_at(names, F.col("position") + 1).alias("column_name"),
                "approx_distinct",
            )
        )
    return _union(parts)


def coercion_failures(tables: Mapping[str, DataFrame], typed: Mapping[str, Mapping[str, Sequence[str]]]) -> DataFrame:
    """Per typed column: raw values present, values parsed, values lost to parsing.

    `typed` maps a table to its {"dates": [...], "decimals": [...], "wholes": [...]}
    columns, listed in report order. A value is present when it is neither null nor a
    null token, and parsed when the cleaning parser gives a non-null result.
    """
    parts = []
    for name, df in tables.items():
        spec = typed[name]
        cols = [c for kind in ("dates", "wholes", "decimals") for c in spec.get(kind, ())]
        cols = [c for c in df.columns if c in cols]
        flagged = df.select(*[F.col(c) for c in cols], *[(~is_missing(c)).alias(f"__present_{c}") for c in cols])
        parsed = parse_columns(
            flagged,
            dates=spec.get("dates", ()),
            decimals=spec.get("decimals", ()),
            wholes=spec.get("wholes", ()),
        )
        counts = parsed.agg(
            *[F.count_if(F.col(f"__present_{c}")).alias(f"r{i}") for i, c in enumerate(cols)],
            *[F.count_if(F.col(c).isNotNull()).alias(f"p{i}") for i, c in enumerate(cols)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(name).alias("dataset"),
                    F.lit(c).alias("column_name"),
                    F.col(f"r{i}").cast("bigint").alias("raw_values"),
                    F.col(f"p{i}").cast("bigint").alias("parsed_values"),
                    (F.col(f"r{i}") - F.col(f"p{i}")).cast("bigint").alias("failed_values"),
                )
                for i, c in enumerate(cols)
            ]
        )
        parts.append(counts.select(F.inline(entries)))
    return _union(parts)


def header_normalization(spark, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each raw column's 1-based position, raw header and normalised header.

    The same rule as clean_header, which the cleaners apply to the DataFrames themselves,
    written as a Spark expression over the tables' schemas.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("dataset"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("raw_name"),
            )
            for name, df in tables.items()
            for i, c in enumerate(df.columns)
        ]
    )
    headers = spark.range(1).select(F.inline(entries))
    clean_name = F.replace(F.lower(strip_ws("raw_name")), F.lit(" "), F.lit("_"))
    return headers.withColumn("clean_name", clean_name)


def export_latency_profile(facts: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Days from event to export per dataset and event month: row_count, extremes and percentiles.

    `facts` names each cleaned fact with its event date column. A percentile is the smallest
    latency that so many per cent of the rows don't exceed. Rows are counted per latency first, so
    the running totals see one row for each distinct number of days. Days are UTC days. Rows
    without an export time count in row_count only.
    """
    exported = F.floor(F.unix_seconds("exported_at") / 86400)
    parts = [
        df.select(F.lit(ds).alias("dataset"), F.date_format(date, "yyyy-MM").alias("month"), (exported - F.unix_date(date)).cast("int").alias("days"))
        .groupBy("dataset", "month", "days").agg(F.count(F.lit(1)).alias("n"))
        for ds, (df, date) in facts.items()
    ]
    group = Window.partitionBy("dataset", "month")
    timed = F.when(F.col("days").isNotNull(), F.col("n"))
    running = (
        _union(parts)
        .withColumn("up_to", F.sum(timed).over(group.orderBy(F.col("days").asc_nulls_first())))
        .withColumn("all", F.sum(timed).over(group))
    )

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("days"))).alias(f"p{p}_days")

    return running.groupBy("dataset", "month").agg(
        F.sum("n").alias("row_count"), F.min("days").alias("min_days"),
        percentile(50), percentile(90), percentile(99), F.max("days").alias("max_days"),
    )
