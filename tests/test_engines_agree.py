"""Each query, run by Spark, returns the same rows as its DuckDB statement.

The DuckDB statements in kpiloom.plans.duckdb_sql restate every query independently of
the Spark plans. Both engines read the same sample exports; rows are compared as
multisets (and in order where the query defines one).
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from kpiloom.plans import duckdb_sql as sql
from kpiloom.plans import queries as q
from tests.conftest import data_dir

RAW_TABLES = ("incidents", "findings", "awareness_campaigns", "patch_scans", "department_master", "department_aliases")

STATEMENTS = {
    "clean_incidents": sql.CLEAN_INCIDENTS_SQL,
    "clean_findings": sql.CLEAN_FINDINGS_SQL,
    "clean_awareness": sql.CLEAN_AWARENESS_SQL,
    "clean_patch": sql.CLEAN_PATCH_SQL,
    "clean_departments": sql.CLEAN_DEPARTMENTS_SQL,
    "department_dim": sql.DEPARTMENT_DIM_SQL,
    "department_name_conflicts": sql.DEPARTMENT_NAME_CONFLICTS_SQL,
    "canonical_departments": sql.CANONICAL_DEPARTMENTS_SQL,
    "enriched_incidents": sql.ENRICHED_INCIDENTS_SQL,
    "enriched_findings": sql.ENRICHED_FINDINGS_SQL,
    "enriched_awareness": sql.ENRICHED_AWARENESS_SQL,
    "enriched_patch": sql.ENRICHED_PATCH_SQL,
    "kpi_open_incidents": sql.KPI_OPEN_INCIDENTS_SQL,
    "kpi_findings": sql.KPI_FINDINGS_SQL,
    "kpi_awareness": sql.KPI_AWARENESS_SQL,
    "kpi_patch": sql.KPI_PATCH_SQL,
    "kpi_resolution": sql.KPI_RESOLUTION_SQL,
    "kpi_summary": sql.KPI_SUMMARY_SQL,
    "kpi_overview": sql.KPI_OVERVIEW_SQL,
    "findings_exposure": sql.FINDINGS_EXPOSURE_SQL,
    "sla_performance": sql.SLA_PERFORMANCE_SQL,
    "awareness_risk": sql.AWARENESS_RISK_SQL,
    "patch_risk": sql.PATCH_RISK_SQL,
    "risk_prioritisation": sql.RISK_PRIORITISATION_SQL,
    "business_unit_summary": sql.BUSINESS_UNIT_SUMMARY_SQL,
    "business_unit_quarter_summary": sql.BUSINESS_UNIT_QUARTER_SUMMARY_SQL,
    "top_risk_departments_per_quarter": sql.TOP_RISK_DEPARTMENTS_PER_QUARTER_SQL,
    "kpi_quarter_over_quarter": sql.KPI_QUARTER_OVER_QUARTER_SQL,
    "open_findings_aging": sql.OPEN_FINDINGS_AGING_SQL,
    "sla_breaches_by_severity": sql.SLA_BREACHES_BY_SEVERITY_SQL,
    "incident_backlog_by_age_band": sql.INCIDENT_BACKLOG_BY_AGE_BAND_SQL,
    "department_data_quality_score": sql.DEPARTMENT_DATA_QUALITY_SCORE_SQL,
    "export_latency_profile": sql.EXPORT_LATENCY_PROFILE_SQL,
    "quality_summary": sql.QUALITY_SUMMARY_SQL,
    "quality_issues": sql.QUALITY_ISSUES_SQL,
    "quality_details": sql.QUALITY_DETAILS_SQL,
    "violations_by_department": sql.VIOLATIONS_BY_DEPARTMENT_SQL,
    "orphan_departments": sql.ORPHAN_DEPARTMENTS_SQL,
    "profile_nulls": sql.PROFILE_NULLS_SQL,
    "profile_duplicates": sql.PROFILE_DUPLICATES_SQL,
    "profile_categories": sql.PROFILE_CATEGORIES_SQL,
    "incident_rule_flags": sql.RULE_FLAGS_SQL["incidents"],
    "findings_rule_flags": sql.RULE_FLAGS_SQL["findings"],
    "awareness_rule_flags": sql.RULE_FLAGS_SQL["awareness"],
    "patch_rule_flags": sql.RULE_FLAGS_SQL["patch"],
    **sql.RULE_VIOLATIONS_SQL,
}

# Queries whose row order is part of their result, with the columns they sort on. Rows
# that tie on every sort column may come in either order.
ORDER_COLUMNS = {
    "kpi_summary": ("business_unit", "department", "quarter"),
    "kpi_overview": ("business_unit", "department", "quarter"),
    "findings_exposure": ("open_critical_findings", "high_risk_findings", "department", "quarter", "business_unit"),
    "sla_performance": ("sla_breach_rate_pct", "avg_resolution_days", "total_incidents", "department", "business_unit", "quarter"),
    "awareness_risk": ("fail_rate_pct", "click_rate_pct", "department", "quarter", "business_unit"),
    "patch_risk": ("calculated_compliance_rate_pct", "non_compliant_assets", "department", "quarter", "business_unit"),
    "risk_prioritisation": ("risk_priority_score", "open_critical_findings", "high_risk_findings", "department", "quarter", "business_unit"),
    "business_unit_summary": ("highest_risk_priority_score", "open_critical_findings", "high_risk_findings", "business_unit"),
    "quality_summary": ("dataset", "affected_rows", "rule_name"),
    "quality_issues": ("dataset", "affected_rows", "rule_name"),
    "top_risk_departments_per_quarter": ("quarter", "rank"),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def engines(request, spark):
    base = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield base, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_spark_matches_duckdb(spark, engines, name):
    base, con = engines
    df = getattr(q, name)(spark, base)
    spark_rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    result = con.execute(STATEMENTS[name])
    duck_cols = [d[0] for d in result.description]
    duck_rows = [tuple(_norm(x) for x in r) for r in result.fetchall()]
    assert df.columns == duck_cols
    assert sorted(spark_rows, key=_key) == sorted(duck_rows, key=_key)
    if name in ORDER_COLUMNS:
        idx = [df.columns.index(c) for c in ORDER_COLUMNS[name]]
        assert [tuple(r[i] for i in idx) for r in spark_rows] == [tuple(r[i] for i in idx) for r in duck_rows]
