"""KPIs and reports on hand-built exports: null keys, null versus zero, score thresholds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiloom.operators import reports
from kpiloom.plans import queries as q
from tests.exports import write_exports


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    return write_exports(spark, str(tmp_path_factory.mktemp("exports")))


def test_unknown_department_in_several_facts_gives_one_row_per_quarter(spark, exports):
    kpi = [r.asDict() for r in q.kpi_summary(spark, exports).collect()]
    keys = [(r["department"], r["business_unit"], r["quarter"]) for r in kpi]
    assert len(keys) == len(set(keys))
    unknown = [r for r in kpi if r["department"] == "Unknown Dept" and r["quarter"] == "2026Q1"]
    assert len(unknown) == 1
    assert unknown[0]["business_unit"] is None
    assert unknown[0]["open_incidents"] is None
    assert unknown[0]["avg_completion_rate"] == 1.0


def test_missing_measures_stay_null_and_counts_keep_zero(spark, exports):
    kpi = {(r["department"], r["quarter"]): r.asDict() for r in q.kpi_summary(spark, exports).collect()}
    legal = kpi[("Legal", "2026Q1")]
    assert legal["open_incidents"] is None and legal["open_critical_findings"] is None
    assert legal["avg_compliance_rate"] == 0.85
    ops = kpi[("Operations", "2026Q1")]
    assert ops["open_critical_findings"] == 0 and ops["high_risk_findings"] == 1
    assert ops["avg_fail_rate"] == 1.2 and ops["avg_click_rate"] == 0.2


def test_kpi_table_order_puts_null_business_units_last(spark, exports):
    units = [r["business_unit"] for r in q.kpi_summary(spark, exports).collect()]
    non_null = [u for u in units if u is not None]
    assert non_null == sorted(non_null)
    assert units[len(non_null):] == [None] * (len(units) - len(non_null))


@pytest.mark.parametrize(
    "row,score",
    [
        ({"open_critical_findings": 1, "high_risk_findings": 1}, 6),
        ({"open_critical_findings": 2, "high_risk_findings": 3}, 14),
        ({"avg_fail_rate": 0.15}, 2),
        ({"avg_fail_rate": 0.1499}, 0),
        ({"avg_compliance_rate": 0.85}, 0),
        ({"avg_compliance_rate": 0.8499}, 2),
        ({"avg_compliance_rate": None}, 0),
        ({"open_incidents": 0}, 0),
        ({"open_incidents": 3}, 1),
        ({}, 0),
    ],
)
def test_risk_priority_score_thresholds(spark, row, score):
    cols = {
        "open_critical_findings": None, "high_risk_findings": None, "open_incidents": None,
        "avg_fail_rate": None, "avg_compliance_rate": None,
    }
    cols.update(row)
    df = spark.createDataFrame(
        [tuple(cols.values())],
        "open_critical_findings bigint, high_risk_findings bigint, open_incidents bigint, "
        "avg_fail_rate double, avg_compliance_rate double",
    )
    assert df.select(reports.risk_priority_score().alias("s")).first()["s"] == score


def test_risk_prioritisation_order_and_business_units(spark, exports):
    ranked = [r.asDict() for r in q.risk_prioritisation(spark, exports).collect()]
    keys = [(-r["risk_priority_score"], -(r["open_critical_findings"] or -1)) for r in ranked]
    assert [k[0] for k in keys] == sorted(k[0] for k in keys)
    units = {r["business_unit"]: r for r in q.business_unit_summary(spark, exports).collect()}
    assert units["Legacy"]["highest_risk_priority_score"] == max(
        r["risk_priority_score"] for r in ranked if r["business_unit"] == "Legacy"
    )


def test_quarter_over_quarter_needs_the_adjacent_quarter(spark):
    kpi = spark.createDataFrame(
        [
            ("A", "U", "2025Q3", 1, None, None, None, None),
            ("A", "U", "2025Q4", 2, None, None, None, None),
            ("A", "U", "2026Q2", 0, None, None, None, None),
            (None, None, "2025Q4", None, 1, None, None, None),
            (None, None, "2026Q1", None, 0, None, None, None),
        ],
        "department string, business_unit string, quarter string, open_incidents bigint, "
        "open_critical_findings bigint, high_risk_findings bigint, avg_fail_rate double, avg_compliance_rate double",
    )
    out = {(r["department"], r["quarter"]): r for r in reports.kpi_quarter_over_quarter(kpi).collect()}
    assert out[("A", "2025Q4")]["previous_score"] == 1
    assert out[("A", "2026Q2")]["previous_score"] is None
    assert out[(None, "2026Q1")]["previous_score"] == 4
    assert out[(None, "2026Q1")]["score_change"] == -4


def test_top_risk_keeps_at_most_ten_per_quarter(spark):
    rows = [(f"D{i:02d}", "U", "2026Q1", None, i, None, None, None) for i in range(15)]
    kpi = spark.createDataFrame(
        rows,
        "department string, business_unit string, quarter string, open_incidents bigint, "
        "open_critical_findings bigint, high_risk_findings bigint, avg_fail_rate double, avg_compliance_rate double",
    )
    top = reports.top_risk_departments_per_quarter(kpi).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert top[0]["department"] == "D14"


def test_awareness_and_patch_reports_use_ratios_of_sums(spark, exports):
    aw = {(r["department"], r["quarter"]): r for r in q.awareness_risk(spark, exports).collect()}
    ops = aw[("Operations", "2026Q1")]
    assert ops["emails_sent"] == 50 and ops["fail_rate_pct"] == 126.0
    patch = {(r["department"], r["quarter"]): r for r in q.patch_risk(spark, exports).collect()}
    ops_p = patch[("Operations", "2026Q1")]
    assert ops_p["assets_total"] == 200 and ops_p["non_compliant_assets"] == 0
    assert ops_p["calculated_compliance_rate_pct"] == 0.0
    it = patch[("Information Technology", "2026Q1")]
    assert it["calculated_compliance_rate_pct"] == 96.5


def test_sla_reports(spark, exports):
    sla = q.sla_performance(spark, exports)
    assert sla.where(F.col("total_incidents") < F.col("sla_breaches")).count() == 0
    by_sev = {(r["quarter"], r["severity_label"]): r for r in q.sla_breaches_by_severity(spark, exports).collect()}
    assert by_sev[("2026Q2", "high")]["sla_breaches"] == 2
    assert by_sev[("2026Q2", "high")]["breach_rate_pct"] == 100.0
