"""Readers for the raw exports and writers for the published outputs."""

from kpiloom.sources.raw import RAW_SCHEMAS, read_raw_csv, read_raw_table
from kpiloom.sources.sinks import publish_table, table_query, write_csv, write_parquet

__all__ = [
    "RAW_SCHEMAS",
    "publish_table",
    "read_raw_csv",
    "read_raw_table",
    "table_query",
    "write_csv",
    "write_parquet",
]
