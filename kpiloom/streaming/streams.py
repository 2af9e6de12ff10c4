"""Continuous versions of the incident quality check and the incident and finding KPIs.

Raw export files are read as an unbounded file stream and cleaned with the same expressions
as the batch job. Each micro-batch keeps the rows that it counted and its counts, under its
own number. A row that comes again, however late, is found among the rows kept for its export
day (equal rows share exported_at) and not counted twice. A batch that is replayed after a
stop ignores and replaces what it wrote before, so the sum over all batches always equals the
batch answer over the rows seen so far.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators import features, kpi, quality
from kpiloom.operators.clean import alias_lookup, clean_departments, clean_values
from kpiloom.operators.departments import department_dim
from kpiloom.sources.raw import RAW_SCHEMAS, declared_columns, read_raw_table


GROUP_COLUMNS = "department string, business_unit string, quarter string"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and the rows and counts of its batches."""

    checkpoint: str
    result: str


def read_export_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An unbounded stream of raw export files in `landing_dir`, as text under the declared columns.

    `file_glob` restricts the stream to matching file names (for a folder holding several
    tables); `max_files_per_trigger` bounds each micro-batch. Columns are found by their normalised
    headers, as in the batch reader; the files that are there when the stream starts tell the spelling.
    """
    glob = {"pathGlobFilter": file_glob} if file_glob else {}
    try:
        schema = spark.read.options(**glob).parquet(landing_dir).schema
    except AnalysisException:  # nothing has landed yet
        schema = RAW_SCHEMAS[table]
    reader = spark.readStream.schema(schema).options(**glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return declared_columns(reader.parquet(landing_dir), table, landing_dir)


def landing_place(spark: SparkSession, exports_dir: str, table: str) -> tuple[str, str | None]:
    """The folder and file name pattern under which a stream finds `<table>.parquet`, be it one file or a folder of them."""
    name = f"{table}.parquet"
    path = f"{exports_dir.rstrip('/')}/{name}"
    files = spark.read.schema(RAW_SCHEMAS[table]).parquet(path).inputFiles()
    return (exports_dir, name) if files and files[0].endswith(f"/{name}") else (path, None)


def _departments(spark: SparkSession, departments_dir: str) -> tuple[DataFrame, DataFrame]:
    def raw(t: str) -> DataFrame:
        return read_raw_table(spark, f"{departments_dir.rstrip('/')}/{t}.parquet", t)

    aliases = alias_lookup(raw("department_aliases"))
    return aliases, department_dim(clean_departments(raw("department_master"), aliases))


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote under `path`; None before the first."""
    try:
        return spark.read.schema(f"{schema}, batch bigint").parquet(path).where(F.col("batch") < batch_id).drop("batch")
    except AnalysisException:
        return None


def _unseen(rows: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The distinct rows that `seen` lacks; only the export days that the rows touch are compared."""
    rows = rows.dropDuplicates()
    if seen is None:
        return rows
    days = [r[0] for r in rows.select(F.to_date("exported_at")).distinct().collect()]
    day = F.to_date(F.col("exported_at"))
    touched = seen.where(day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False)))
    old, new = touched.alias("old"), rows.alias("new")
    same = reduce(Column.__and__, [F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")) for c in rows.columns])
    return new.join(old, same, "left_anti")


def _run(
    raw_stream: DataFrame,
    paths: StreamPaths,
    prepare: Callable[[DataFrame], DataFrame],
    counts: Callable[[DataFrame], DataFrame],
    matters: Column,
    query_name: str,
) -> None:
    """Counts each row once. Only rows that satisfy `matters` can add to a count, so only they are kept."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        fresh = _unseen(rows.where(matters), _earlier(spark, f"{paths.result}/rows", schema, batch_id))
        kept = f"{paths.result}/rows/batch={batch_id}"
        fresh.write.mode("overwrite").parquet(kept)
        counted = spark.read.schema(schema).parquet(kept).unionByName(rows.where(~matters))
        counts(counted).write.mode("overwrite").parquet(f"{paths.result}/counts/batch={batch_id}")

    query = (
        raw_stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", paths.checkpoint)
        .queryName(query_name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _result(spark: SparkSession, paths: StreamPaths, keys: str, measures: str) -> DataFrame:
    """The counts of all batches added up; empty if the stream has not produced a batch yet."""
    every = _earlier(spark, f"{paths.result}/counts", f"{keys}, {measures}", 1 << 62)
    if every is None:
        return spark.createDataFrame([], f"{keys}, {measures}")
    names = [m.split()[0] for m in measures.split(", ")]
    return every.groupBy(*[k.split()[0] for k in keys.split(", ")]).agg(*[F.sum(m).alias(m) for m in names])


def incident_quality_stream(
    spark: SparkSession, landing_dir: str, departments_dir: str, paths: StreamPaths, file_glob: str | None = None
) -> DataFrame:
    """Keep the five incident rule counts current; returns the counts after the stream drains.

    `landing_dir` is the folder export files land in; `departments_dir` holds the static
    department_master and department_aliases tables.
    """
    aliases, dim = _departments(spark, departments_dir)

    def prepare(batch: DataFrame) -> DataFrame:
        return quality.with_rule_flags(features.enrich(clean_values(batch, "incidents", aliases), "incidents", dim), "incidents")

    def counts(rows: DataFrame) -> DataFrame:
        return quality.summary_counts(rows, "incidents").drop("description")

    raw = read_export_stream(spark, landing_dir, "incidents", file_glob)
    _run(raw, paths, prepare, counts, quality.breaks_any_rule("incidents"), "incident_quality")
    return _result(spark, paths, "dataset string, rule_name string", "affected_rows bigint").orderBy(
        F.col("dataset"), F.col("affected_rows").desc(), F.col("rule_name")
    )


def open_incidents_stream(
    spark: SparkSession, landing_dir: str, departments_dir: str, paths: StreamPaths, file_glob: str | None = None
) -> DataFrame:
    """Keep open-incident counts per department, business unit and quarter current."""
    aliases, dim = _departments(spark, departments_dir)

    def prepare(batch: DataFrame) -> DataFrame:
        return features.enrich(clean_values(batch, "incidents", aliases), "incidents", dim)

    raw = read_export_stream(spark, landing_dir, "incidents", file_glob)
    _run(raw, paths, prepare, kpi.kpi_open_incidents, F.col("is_open"), "open_incidents")
    return _result(spark, paths, GROUP_COLUMNS, "open_incidents bigint")


def findings_kpi_stream(
    spark: SparkSession, landing_dir: str, departments_dir: str, paths: StreamPaths, file_glob: str | None = None
) -> DataFrame:
    """Keep open-critical and high-risk finding counts per department and quarter current."""
    aliases, dim = _departments(spark, departments_dir)

    def prepare(batch: DataFrame) -> DataFrame:
        return features.enrich(clean_values(batch, "findings", aliases), "findings", dim)

    raw = read_export_stream(spark, landing_dir, "findings", file_glob)
    matters = (F.col("is_critical") & F.col("is_open")) | F.col("risk_flag")
    _run(raw, paths, prepare, kpi.kpi_findings, matters, "findings_kpi")
    return _result(spark, paths, GROUP_COLUMNS, "open_critical_findings bigint, high_risk_findings bigint")
