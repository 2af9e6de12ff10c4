"""Declared all-text schemas of the raw exports and the readers that apply them.

Every business field is read as a string under a declared schema, never inferred, so
column types never depend on the data in a given export.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType


def _text_schema(*names: str, exported_at: bool = True) -> StructType:
    fields = [StructField(n, StringType(), True) for n in names]
    if exported_at:
        fields.append(StructField("exported_at", TimestampType(), True))
    return StructType(fields)


RAW_SCHEMAS: dict[str, StructType] = {
    "incidents": _text_schema(
        "incident_id", "created_date", "resolved_date", "department", "severity", "status",
        "category", "response_hours",
    ),
    "findings": _text_schema(
        "finding_id", "department", "severity", "open_date", "close_date", "status", "owner_team",
    ),
    "awareness_campaigns": _text_schema(
        "department", "campaign_date", "emails_sent", "clicks", "failures", "completion_rate",
    ),
    "patch_scans": _text_schema(
        "department", "scan_date", "assets_total", "assets_compliant", "compliance_rate",
    ),
    "department_master": _text_schema(
        "department_key", "department_name", "business_unit", "region", exported_at=False,
    ),
    "department_aliases": _text_schema("alias_name", "canonical_name", exported_at=False),
}

#: Most bytes of compressed exports that one task reads within `small_scans`: about two million rows.
SCAN_BYTES = 32 << 20
SCAN_SETTING = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Let every task that starts in this block read at most SCAN_BYTES, or less if the session says so.

    Deduplication keeps the distinct rows of a task in memory, where they take over ten times the room of
    the compressed files. Spark's usual 128 MB of files would overflow it and be spilled to disk.
    """
    before = spark.conf.get(SCAN_SETTING, None)
    if before is None or _bytes(before) > SCAN_BYTES:
        spark.conf.set(SCAN_SETTING, str(SCAN_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SCAN_SETTING)
        else:
            spark.conf.set(SCAN_SETTING, before)


def _bytes(size: str) -> int:
    """The bytes of a size as Spark settings give it: '16m', '128MB' or a plain number."""
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def read_raw_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw export stored as Parquet, its columns found by their normalised headers.

    ' Created Date' in the file is created_date here. Business fields are read as text, whatever
    the file holds. Raises if a declared column is missing.
    """
    return declared_columns(spark.read.parquet(path), table, path)


def declared_columns(raw: DataFrame, table: str, path: str, optional: tuple[str, ...] = ()) -> DataFrame:
    """The declared columns of a table, in order, found by normalised header in whatever was read from `path`."""
    from kpiloom.operators.clean import clean_header

    found: dict[str, int] = {}
    for position, name in enumerate(raw.columns):
        found.setdefault(clean_header(name), position)
    fields = RAW_SCHEMAS[table].fields
    missing = [f.name for f in fields if f.name not in found and f.name not in optional]
    if missing:
        raise ValueError(f"{table}: columns missing from {path}: {missing}")
    raw = raw.toDF(*[f"c{k}" for k in range(len(raw.columns))])
    return raw.select(*[
        (F.col(f"c{found[f.name]}") if f.name in found else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields
    ])


def read_raw_csv(
    spark: SparkSession, path: str, table: str, sep: str = ";", mode: str = "PERMISSIVE", line_breaks: bool = True
) -> DataFrame:
    """Read one raw export stored as delimited text with a header line.

    Every field is read as text. Headers are normalised and matched by name to the declared
    schema, so column order and header spelling in the file do not matter; exported_at may be
    missing and is null then. Quoted values may hold separators and line breaks, so a file is read
    by one task. Say `line_breaks=False` if no value holds one: then many tasks share a large file. `mode="FAILFAST"` rejects lines with
    the wrong number of fields.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", mode)
        .option("multiLine", line_breaks)
        .option("inferSchema", False)
        .csv(path)
    )
    return declared_columns(raw, table, path, optional=("exported_at",))
