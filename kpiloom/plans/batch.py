"""Batch jobs: raw exports in; cleaned, validated, enriched and published tables out.

Every output is written whole with overwrite semantics, so a rerun, or a run restarted
after a failure, leaves the same outputs as one clean run. Each stage reads the previous
stage's written tables instead of recomputing it, which cuts lineage (a lost executor
recomputes at most one stage) and lets the cleaning and its deduplication shuffle run
once however many outputs depend on them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators import features, kpi, quality, reports
from kpiloom.operators.departments import assert_many_to_one, department_dim
from kpiloom.plans.chain import DATASETS, KpiChain
from kpiloom.sources.raw import small_scans
from kpiloom.sources.sinks import publish_table, table_query, write_csv, write_parquet

# Catalog names of the published enriched facts.
ENRICHED_TABLE = {
    "incidents": "incidents_clean",
    "findings": "findings_clean",
    "awareness": "awareness_clean",
    "patch": "patch_clean",
}
REPORTS = (
    "kpi_overview",
    "findings_exposure",
    "sla_performance",
    "awareness_risk",
    "patch_risk",
    "quality_issues",
    "risk_prioritisation",
    "business_unit_summary",
)


@dataclass(frozen=True)
class Outputs:
    """Layout of a run's outputs under one root folder.

    data/<name>: Parquet datasets between stages; tables/<name>: locations of catalog
    tables; files/<name>: CSV exports for people and spreadsheets, without the columns named in
    `not_in_files`.
    """

    root: str
    database: str | None = None
    csv_exports: bool = True
    not_in_files: tuple[str, ...] = ()

    def data(self, name: str) -> str:
        return f"{self.root}/data/{name}"

    def location(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def file(self, name: str) -> str:
        return f"{self.root}/files/{name}.csv"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name


def publish(df: DataFrame, out: Outputs, name: str, as_file: bool = False) -> DataFrame:
    """Write a catalog table (and its CSV export) and return a reader of it."""
    if out.database:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {out.database}")
    with small_scans(df.sparkSession):
        published = publish_table(df, out.table(name), out.location(name))
    if as_file and out.csv_exports:
        write_csv(published.drop(*out.not_in_files), out.file(name))
    return published


def write_stage(df: DataFrame, out: Outputs, name: str, as_file: bool = True) -> DataFrame:
    """Write an intermediate dataset (and its CSV export) and return a reader of it."""
    with small_scans(df.sparkSession):
        write_parquet(df, out.data(name))
    if as_file and out.csv_exports:
        write_csv(df.sparkSession.read.parquet(out.data(name)).drop(*out.not_in_files), out.file(name))
    return df.sparkSession.read.parquet(out.data(name))


def _clean_stage(chain: KpiChain, out: Outputs) -> tuple[dict[str, DataFrame], DataFrame]:
    # Rows of one department and day side by side make all files that are written from here on smaller.
    ordered = {d: chain.clean(d).sortWithinPartitions("department", features.QUARTER_SOURCE[d]) for d in DATASETS}
    clean = {d: write_stage(df, out, f"clean_{d}") for d, df in ordered.items()}
    departments = write_stage(chain.clean_departments, out, "clean_departments")
    return clean, departments


def _flagged(enriched: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {d: quality.with_rule_flags(df, d) for d, df in enriched.items()}


def _quality_outputs(flagged: dict[str, DataFrame], out: Outputs) -> DataFrame:
    publish(quality.quality_details(flagged), out, "data_quality_details", as_file=True)
    return publish(quality.quality_summary(flagged), out, "data_quality_summary", as_file=True)


def security_kpi_batch(
    spark: SparkSession,
    raw_dir: str,
    out: Outputs,
    as_of: dt.date = features.DEFAULT_AS_OF,
    file_format: str = "parquet",
    alias_dir: str | None = None,
) -> DataFrame:
    """The whole chain; returns the published department-by-quarter KPI table in order.

    `file_format` is that of the raw exports: "parquet" or "csv". `alias_dir` holds the department
    aliases if `raw_dir` does not.

    Outputs: the five cleaned tables, the quality summary and details, the department
    dimension, the four enriched facts and the KPI table (tables and CSV files).
    """
    _mark_run(spark, out, complete=False)
    chain = KpiChain(spark, raw_dir, as_of=as_of, file_format=file_format, alias_dir=alias_dir)
    clean, departments = _clean_stage(chain, out)

    dim = publish(department_dim(departments), out, "department_dim")
    assert_many_to_one(dim)

    enriched = {}
    for d in DATASETS:
        params = {"as_of": as_of} if d == "findings" else {}
        enriched[d] = publish(features.enrich(clean[d], d, dim, **params), out, ENRICHED_TABLE[d], as_file=True)

    _quality_outputs(_flagged(enriched), out)
    summary = kpi.kpi_summary(enriched["incidents"], enriched["findings"], enriched["awareness"], enriched["patch"])
    published = publish(summary, out, "kpi_summary", as_file=True)
    _mark_run(spark, out, complete=True)
    return published.orderBy(*kpi.kpi_order())


def data_quality_batch(spark: SparkSession, raw_dir: str, out: Outputs, file_format: str = "parquet") -> DataFrame:
    """Read, clean and validate the four facts; returns the rule counts in review order.

    Outputs: the five cleaned tables, and the quality details and summary (tables and
    CSV files). Violating rows stay in the cleaned tables.
    """
    chain = KpiChain(spark, raw_dir, file_format=file_format)
    clean, departments = _clean_stage(chain, out)
    dim = department_dim(departments)
    enriched = {d: features.enrich(clean[d], d, dim) for d in DATASETS}
    summary = _quality_outputs(_flagged(enriched), out)
    return summary.select("dataset", "rule_name", "affected_rows").orderBy(*quality.summary_order())


def quarantine_kpi_batch(
    spark: SparkSession,
    raw_dir: str,
    out: Outputs,
    as_of: dt.date = features.DEFAULT_AS_OF,
    weights: reports.ScoreWeights = reports.DEFAULT_WEIGHTS,
    file_format: str = "parquet",
) -> DataFrame:
    """Parts every fact into trusted and quarantined rows and scores the departments on both.

    A row that breaks any quality rule is quarantined. Outputs: the cleaned facts, and for each the
    tables <fact>_trusted and <fact>_quarantined, the latter with the names of all rules that a row
    breaks in `broken_rules`. Returns one row per department, business unit and quarter of the KPI table:
    how many of its rows are quarantined, its risk score on all rows and on trusted ones (null if those
    give it no KPI), and the difference.
    """
    chain = KpiChain(spark, raw_dir, as_of=as_of, file_format=file_format)
    dim = publish(chain.dim, out, "department_dim")
    every, trusted, quarantined = {}, {}, {}
    for d in DATASETS:
        params = {"as_of": as_of} if d == "findings" else {}
        every[d] = features.enrich(write_stage(chain.clean(d), out, f"clean_{d}", as_file=False), d, dim, **params)
        flagged = quality.with_rule_flags(every[d], d)
        broken = quality.broken_rules(d)
        trusted[d] = publish(flagged.where(~quality.breaks_any_rule(d)).select(*every[d].columns), out, f"{d}_trusted")
        quarantined[d] = publish(flagged.where(quality.breaks_any_rule(d)).select(*every[d].columns, broken.alias("broken_rules")), out, f"{d}_quarantined")

    def scores(facts: dict[str, DataFrame], name: str) -> DataFrame:
        return kpi.kpi_summary(*[facts[d] for d in DATASETS]).select(*kpi.GROUP, reports.risk_priority_score(weights).alias(name))

    held_back = [df.groupBy(*kpi.GROUP).agg(F.count(F.lit(1)).alias("rows")) for df in quarantined.values()]
    counted = reduce(DataFrame.unionByName, held_back).groupBy(*kpi.GROUP).agg(F.sum("rows").alias("quarantined_rows"))
    compared = kpi.merge_kpis([scores(every, "reported_score"), scores(trusted, "trusted_score"), counted])
    result = compared.where("reported_score IS NOT NULL").select(
        *kpi.GROUP,
        F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
        "reported_score",
        "trusted_score",
        (F.col("reported_score") - F.col("trusted_score")).alias("score_change"),
    )
    return publish(result, out, "trusted_scores", as_file=True)


def _published(spark: SparkSession, out: Outputs, name: str) -> DataFrame:
    return spark.read.parquet(out.location(name))


def is_published(spark: SparkSession, out: Outputs) -> bool:
    """True when the last run under `out` wrote all of its tables."""
    try:
        return spark.read.parquet(out.data("run_state")).first()["complete"]
    except AnalysisException:
        return False


def _mark_run(spark: SparkSession, out: Outputs, complete: bool) -> None:
    write_parquet(spark.range(1).select(F.lit(complete).alias("complete")), out.data("run_state"))


def management_reports_batch(
    spark: SparkSession,
    raw_dir: str,
    out: Outputs,
    weights: reports.ScoreWeights = reports.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Run the eight management reports over the published tables; returns the risk ranking.

    Builds the published tables first if they are missing. Reports read the published KPI
    table, so its rounded values are what the reports round again.
    """
    if not is_published(spark, out):
        security_kpi_batch(spark, raw_dir, out)
    kpi_table = _published(spark, out, "kpi_summary")
    incidents = _published(spark, out, ENRICHED_TABLE["incidents"])
    awareness = _published(spark, out, ENRICHED_TABLE["awareness"])
    patch = _published(spark, out, ENRICHED_TABLE["patch"])
    summary = _published(spark, out, "data_quality_summary")
    results = {
        "kpi_overview": reports.kpi_overview(kpi_table),
        "findings_exposure": reports.findings_exposure(kpi_table),
        "sla_performance": reports.sla_performance(incidents),
        "awareness_risk": reports.awareness_risk(awareness),
        "patch_risk": reports.patch_risk(patch),
        "quality_issues": reports.quality_issues(summary),
        "risk_prioritisation": reports.risk_prioritisation(kpi_table, weights),
        "business_unit_summary": reports.business_unit_summary(kpi_table, weights),
    }
    for name, df in results.items():
        publish(df, out, f"report_{name}", as_file=True)
    ranked = _published(spark, out, "report_risk_prioritisation")
    return ranked.orderBy(
        *[F.col(c).desc_nulls_last() for c in reports.RISK_ORDER],
        *[F.col(c).asc_nulls_first() for c in ("department", "quarter", "business_unit")],
    )


def csv_export_batch(spark: SparkSession, csv_dir: str, alias_dir: str, root: str) -> DataFrame:
    """The whole chain from semicolon-separated exports to twelve CSV result files under `root`/files.

    Such exports carry no export time, so the files have no such column either. Returns the KPI table.
    """
    out = Outputs(root, not_in_files=("exported_at",))
    return security_kpi_batch(spark, csv_dir, out, file_format="csv", alias_dir=alias_dir)


# An ad-hoc question over the published tables: exposure per region and quarter.
REGION_QUARTER_EXPOSURE_SQL = """
SELECT d.region,
       k.quarter,
       COUNT(*) AS departments,
       SUM(COALESCE(k.open_incidents, 0)) AS open_incidents,
       SUM(COALESCE(k.open_critical_findings, 0)) AS open_critical_findings,
       SUM(COALESCE(k.high_risk_findings, 0)) AS high_risk_findings,
       ROUND(AVG(k.avg_compliance_rate) * 100.0D, 1) AS avg_compliance_rate_pct
FROM kpi_summary k
LEFT JOIN department_dim d ON k.department = d.department_name
GROUP BY d.region, k.quarter
ORDER BY d.region ASC NULLS FIRST, k.quarter ASC NULLS FIRST
"""


def published_table_sql(spark: SparkSession, raw_dir: str, out: Outputs, sql: str = REGION_QUARTER_EXPOSURE_SQL) -> DataFrame:
    """Run SQL over the published tables, publishing them first if they are missing.

    The tables are registered under their published names (kpi_summary, department_dim,
    incidents_clean, findings_clean, awareness_clean, patch_clean, data_quality_summary,
    data_quality_details), so the SQL reads them by name.
    """
    if not is_published(spark, out):
        security_kpi_batch(spark, raw_dir, out)
    names = ("kpi_summary", "department_dim", *ENRICHED_TABLE.values(), "data_quality_summary", "data_quality_details")
    tables = {n: _published(spark, out, n) for n in names}
    return table_query(spark, sql, tables)
