"""Derived columns, KPIs and reports on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from kpiloom.operators import departments, features, kpi, reports
from kpiloom.plans.chain import KpiChain
from kpiloom.sources.raw import RAW_SCHEMAS, read_raw_csv
from kpiloom.sources.sinks import table_query
from tests.exports import TABLES, write_exports

D = dt.date


def _column(df, name):
    return [r[name] for r in df.orderBy("k").collect()]


def test_incident_columns(spark):
    rows = [
        (0, D(2026, 1, 1), D(2026, 1, 1), "Critical", "Open", 24.0),
        (1, D(2026, 1, 31), D(2026, 2, 2), " CRITICAL\t", "in progress", 24.1),
        (2, D(2026, 1, 5), D(2026, 1, 3), "High", " OPEN ", 0.0),
        (3, D(2026, 1, 5), None, None, "Resolved", None),
        (4, None, D(2026, 1, 5), "Criticality", None, -1.0),
    ]
    got = features.incident_features(spark.createDataFrame(rows, "k int, created_date date, resolved_date date, severity string, status string, response_hours double"))
    assert _column(got, "resolution_days") == [0, 2, -2, None, None]
    assert _column(got, "is_critical") == [True, True, False, False, False]
    assert _column(got, "is_open") == [True, True, True, False, False]
    assert _column(got, "sla_breach_flag") == [False, True, False, False, False]


def test_finding_ages_run_to_the_closing_day_or_the_fixed_day(spark):
    rows = [(0, D(2026, 7, 1), None), (1, D(2026, 7, 1), D(2026, 7, 4)), (2, D(2026, 7, 12), None), (3, None, D(2026, 7, 4)), (4, D(2026, 7, 20), None)]
    df = spark.createDataFrame([(*r, "Low", "Open") for r in rows], "k int, open_date date, close_date date, severity string, status string")
    assert _column(features.finding_features(df), "finding_age_days") == [11, 3, 0, None, -8]
    assert _column(features.finding_features(df, as_of=D(2026, 7, 2)), "finding_age_days") == [1, 3, -10, None, -18]


def test_rates_at_their_limits(spark):
    sent = spark.createDataFrame([(0, 100, 14), (1, 100, 15), (2, 100, 16), (3, 0, 5), (4, None, 5)], "k int, emails_sent long, failures long")
    awareness = features.awareness_features(sent.selectExpr("*", "0L AS clicks", "date'2026-01-01' AS campaign_date"))
    assert _column(awareness, "high_fail_rate_flag") == [False, False, True, False, False]
    assets = spark.createDataFrame([(0, 100, 89), (1, 100, 90), (2, 100, 91), (3, 4, 5), (4, 0, 0)], "k int, assets_total long, assets_compliant long")
    patch = features.patch_features(assets.selectExpr("*", "date'2026-01-01' AS scan_date"))
    assert _column(patch, "low_compliance_flag") == [True, False, False, False, False]
    assert _column(patch, "compliance_gap") == [pytest.approx(0.11), pytest.approx(0.1), pytest.approx(0.09), -0.25, None]


@pytest.fixture(scope="module")
def incidents(spark):
    rows = [
        ("A", "U", "2026Q1", True, None, True), ("A", "U", "2026Q1", True, 1, False), ("A", "U", "2026Q1", False, 2, False), ("A", "U", "2026Q1", False, 2, False),
        ("B", "U", "2026Q1", False, 7, True), ("B", "U", "2026Q2", False, None, False), (None, None, None, True, None, True),
    ]
    return spark.createDataFrame(rows, "department string, business_unit string, quarter string, is_open boolean, resolution_days int, sla_breach_flag boolean")


def test_incident_kpis(incidents):
    assert {tuple(r) for r in kpi.kpi_open_incidents(incidents).collect()} == {("A", "U", "2026Q1", 2), (None, None, None, 1)}
    assert {tuple(r) for r in kpi.kpi_resolution(incidents).collect()} == {("A", "U", "2026Q1", 1.67), ("B", "U", "2026Q1", 7.0)}


def test_sla_performance_lists_the_worst_first(incidents):
    assert [tuple(r) for r in reports.sla_performance(incidents).collect()] == [
        ("B", "U", "2026Q1", 1, 1, 100.0, 7.0), (None, None, None, 1, 1, 100.0, None),
        ("A", "U", "2026Q1", 4, 1, 25.0, 1.67), ("B", "U", "2026Q2", 1, 0, 0.0, None),
    ]


def test_kpi_reports_choose_and_order_rows(spark):
    rows = [("B", "V", "2026Q1", 0, 0), ("A", "V", "2026Q2", 0, 3), ("A", "V", "2026Q1", 2, 0), ("C", "U", "2026Q1", 2, 5), ("D", None, None, None, None), (None, None, "2026Q1", 2, 0)]
    schema = "department string, business_unit string, quarter string, open_critical_findings long, high_risk_findings long"
    table = spark.createDataFrame(rows, schema)
    order = [tuple(r)[:3] for r in reports.kpi_overview(table).collect()]
    assert order == [(None, None, "2026Q1"), ("D", None, None), ("C", "U", "2026Q1"), ("A", "V", "2026Q1"), ("A", "V", "2026Q2"), ("B", "V", "2026Q1")]
    exposed = [tuple(r) for r in reports.findings_exposure(table).collect()]
    assert exposed == [("C", "U", "2026Q1", 2, 5), (None, None, "2026Q1", 2, 0), ("A", "V", "2026Q1", 2, 0), ("A", "V", "2026Q2", 0, 3)]


def test_a_repeated_dimension_key_is_reported(spark):
    dim = spark.createDataFrame([("Finance",), ("Legal",), ("Finance",), (None,)], "department_name string")
    assert [tuple(r) for r in departments.check_many_to_one(dim).collect()] == [("Finance", 2)]
    with pytest.raises(ValueError, match="'Finance'"):
        departments.assert_many_to_one(dim)
    departments.assert_many_to_one(dim.distinct())


def test_sql_over_given_tables(spark):
    one, other = spark.createDataFrame([("A", 2), ("B", 3)], "d string, n int"), spark.createDataFrame([("A", "EMEA")], "d string, region string")
    got = table_query(spark, "SELECT region, sum(n) AS n FROM counts LEFT JOIN places USING (d) GROUP BY region ORDER BY n", {"counts": one, "places": other})
    assert [tuple(r) for r in got.collect()] == [("EMEA", 2), (None, 3)]
    assert not spark.catalog.tableExists("counts")


def test_large_csv_files_are_read_by_many_tasks(spark, scratch):
    rows = spark.range(20_000).selectExpr("concat('INC-', id) AS incident_id", *[f"'x' AS {c}" for c in RAW_SCHEMAS["incidents"].names[1:-1]])
    rows.coalesce(1).write.options(header=True, sep=";").csv(f"{scratch}/incidents.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = read_raw_csv(spark, f"{scratch}/incidents.csv", "incidents", line_breaks=False)
        assert split.rdd.getNumPartitions() > 3
        assert split.select("incident_id").distinct().count() == split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_aliases_may_be_a_mapping(spark, scratch):
    base = write_exports(spark, scratch, {k: v for k, v in TABLES.items() if k != "department_aliases"})
    chain = KpiChain(spark, base, alias_names={"IT": "Information Technology", "OPS": "Operations"})
    assert {r.department for r in chain.clean("findings").collect()} == {"Information Technology", "Operations", "Finance", None}
