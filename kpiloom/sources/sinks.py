"""Writers for published outputs: CSV and Parquet files and catalog tables.

Every writer replaces its output as a whole, so a rerun or a run restarted after a
failure leaves exactly what one clean run leaves. Everything is written compressed: the CSV
files of a run would otherwise take several times the disk of all its tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

#: Codec of the Parquet files.
CODEC = "zstd"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory of gzipped comma-separated part files with a header.

    Dates are ISO, nulls are empty fields, and values keep their leading and trailing
    whitespace (Spark's CSV writer trims unless told otherwise).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("compression", "gzip")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a Parquet directory, optionally partitioned (e.g. by quarter)."""
    writer = df.write.mode("overwrite").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(df: DataFrame, name: str, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Create or replace a catalog table stored at `path` and return a reader of it.

    The reader goes by the path: another run may publish its own table under the same name.
    The table is external (it has an explicit location), so a later session can publish
    it again without a LOCATION_ALREADY_EXISTS failure.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet").option("path", path).option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def table_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL in which the given names stand for the given DataFrames, for this statement only."""
    try:
        for name, df in (tables or {}).items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        for name in tables or {}:
            spark.catalog.dropTempView(name)
