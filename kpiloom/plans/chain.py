"""The lazy chain from raw exports to the KPI table, shared by every query and job.

A KpiChain holds the DataFrames of one run: raw reads, cleaned facts, the department
dimension, enriched facts, rule flags and KPIs. Each is built once per chain and only
planned, never collected. The two department tables are small and broadcast after a look at their
size, so joining them to the facts never shuffles fact rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators import features, kpi, quality, reports
from kpiloom.operators.clean import RAW_TABLE, alias_lookup, clean_departments, clean_fact, clean_values
from kpiloom.operators.departments import department_dim
from kpiloom.sources.raw import read_raw_csv, read_raw_table

DATASETS = ("incidents", "findings", "awareness", "patch")
RAW_FACTS = tuple(RAW_TABLE[d] for d in DATASETS)
#: Rows of the department master up to which the dimension is broadcast.
BROADCAST_ROWS = 100_000


READERS = {"parquet": read_raw_table, "csv": read_raw_csv, "csv_lines": partial(read_raw_csv, line_breaks=False)}


def table_path(base_dir: str, table: str, file_format: str = "parquet") -> str:
    """Location of a raw table inside an export folder: <base_dir>/<table>.<file_format>."""
    return f"{base_dir.rstrip('/')}/{table}.{file_format.partition('_')[0]}"


class KpiChain:
    """Lazy DataFrames of one run over the raw exports found in `base_dir`.

    `file_format` says how the exports are stored: "parquet", or "csv" for semicolon-separated
    text with a header line ("csv_lines" if no value holds a line break: large files are then read by
    many tasks). For exports that come without department_aliases, `alias_dir` names another folder
    that holds it as a Parquet table, or `alias_names` gives it as a mapping.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        as_of: dt.date = features.DEFAULT_AS_OF,
        weights: reports.ScoreWeights = reports.DEFAULT_WEIGHTS,
        file_format: str = "parquet",
        alias_dir: str | None = None,
        alias_names: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_of
        self.weights = weights
        self.file_format = file_format
        self.alias_dir = alias_dir
        self.alias_names = alias_names
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}
        self._enriched: dict[str, DataFrame] = {}
        self._flagged: dict[str, DataFrame] = {}
        self._violating: dict[str, DataFrame] = {}

    # raw inputs -------------------------------------------------------------------
    def as_exported(self, table: str) -> DataFrame:
        """A raw table with the headers and types of its file."""
        return self.spark.read.parquet(table_path(self.base_dir, table))

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            path = table_path(self.base_dir, table, self.file_format)
            self._raw[table] = READERS[self.file_format](self.spark, path, table)
        return self._raw[table]

    def raw_fact(self, dataset: str) -> DataFrame:
        return self.raw(RAW_TABLE[dataset])

    # departments ------------------------------------------------------------------
    @cached_property
    def aliases(self) -> DataFrame:
        if self.alias_names is not None:
            return self.spark.createDataFrame(list(self.alias_names.items()), "alias_name string, canonical_name string")
        if self.alias_dir:
            return alias_lookup(read_raw_table(self.spark, table_path(self.alias_dir, "department_aliases"), "department_aliases"))
        return alias_lookup(self.raw("department_aliases"))

    @cached_property
    def clean_departments(self) -> DataFrame:
        return clean_departments(self.raw("department_master"), self.aliases)

    @cached_property
    def dim(self) -> DataFrame:
        """The dimension, marked for broadcasting unless the master is large.

        The optimizer takes the join with the aliases for as large as the product of both tables, and would
        shuffle all facts by department: the largest department, or all missing ones, to one task.
        """
        dim = department_dim(self.clean_departments)
        rows = self.raw("department_master").limit(BROADCAST_ROWS + 1).count()
        return F.broadcast(dim) if rows <= BROADCAST_ROWS else dim

    # facts ------------------------------------------------------------------------
    def clean_values(self, dataset: str) -> DataFrame:
        """Cleaned and typed rows before deduplication."""
        return clean_values(self.raw_fact(dataset), dataset, self.aliases)

    def clean(self, dataset: str) -> DataFrame:
        if dataset not in self._clean:
            self._clean[dataset] = clean_fact(self.raw_fact(dataset), dataset, self.aliases)
        return self._clean[dataset]

    def enriched(self, dataset: str) -> DataFrame:
        if dataset not in self._enriched:
            params = {"as_of": self.as_of} if dataset == "findings" else {}
            self._enriched[dataset] = features.enrich(self.clean(dataset), dataset, self.dim, **params)
        return self._enriched[dataset]

    def flagged(self, dataset: str) -> DataFrame:
        """Enriched rows with one boolean per quality rule of the dataset."""
        if dataset not in self._flagged:
            self._flagged[dataset] = quality.with_rule_flags(self.enriched(dataset), dataset)
        return self._flagged[dataset]

    def violating(self, dataset: str) -> DataFrame:
        """The distinct enriched rows that break at least one rule, with their flags.

        A flag depends only on the row and the dimension, so rows are judged before they are
        deduplicated and only the few that break a rule are shuffled.
        """
        if dataset not in self._violating:
            params = {"as_of": self.as_of} if dataset == "findings" else {}
            rows = features.enrich(self.clean_values(dataset), dataset, self.dim, **params)
            flagged = quality.with_rule_flags(rows, dataset)
            self._violating[dataset] = flagged.where(quality.breaks_any_rule(dataset)).dropDuplicates()
        return self._violating[dataset]

    def all_violating(self) -> dict[str, DataFrame]:
        return {d: self.violating(d) for d in DATASETS}

    # KPIs and reports -------------------------------------------------------------
    @cached_property
    def kpi_summary(self) -> DataFrame:
        return kpi.kpi_summary(
            self.enriched("incidents"),
            self.enriched("findings"),
            self.enriched("awareness"),
            self.enriched("patch"),
        )

    @cached_property
    def quality_summary(self) -> DataFrame:
        return quality.quality_summary(self.all_violating())

    @cached_property
    def quality_details(self) -> DataFrame:
        return quality.quality_details(self.all_violating())
