"""Invariants of the chain and properties of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiloom.operators.clean import clean_fact
from kpiloom.plans import queries as q
from kpiloom.plans.chain import KpiChain
from tests.conftest import data_dir

PLAN_CHECKED = (
    "clean_incidents", "department_dim", "enriched_findings", "kpi_summary", "risk_prioritisation",
    "quality_summary", "quality_details", "violations_by_department", "canonical_departments",
    "cleaning_summary", "profile_duplicates", "approx_distinct_profile", "incident_latest_state",
    "incident_backlog_by_age_band", "department_data_quality_score", "export_latency_profile",
    "top_risk_departments_per_quarter", "kpi_quarter_over_quarter", "profile_categories",
)
# Queries that write their table and return a reader of it; the plan to look at is what they write.
COMPUTED = {
    "clean_incidents": lambda chain: chain.clean("incidents"),
    "department_dim": lambda chain: chain.dim,
    "enriched_findings": lambda chain: chain.enriched("findings"),
    "kpi_summary": lambda chain: chain.kpi_summary,
    "quality_summary": lambda chain: chain.quality_summary,
    "quality_details": lambda chain: chain.quality_details,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def test_enrichment_keeps_row_count(spark, base):
    chain = KpiChain(spark, base)
    for d in ("incidents", "findings", "awareness", "patch"):
        assert chain.enriched(d).count() == chain.clean(d).count()


def test_dedup_is_idempotent(spark, base):
    chain = KpiChain(spark, base)
    once = chain.clean("awareness")
    assert once.dropDuplicates().count() == once.count()


def test_results_do_not_depend_on_partitioning(spark, base):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _sorted(q.kpi_summary(spark, base))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = _sorted(q.kpi_summary(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_results_do_not_depend_on_input_order(spark, base):
    chain = KpiChain(spark, base)
    shuffled = chain.raw("incidents").orderBy(F.rand(11))
    assert _sorted(clean_fact(shuffled, "incidents", chain.aliases)) == _sorted(chain.clean("incidents"))


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_on_the_jvm_without_cartesian_products(spark, base, name):
    plan = _plan(COMPUTED[name](KpiChain(spark, base)) if name in COMPUTED else getattr(q, name)(spark, base))
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_dimension_joins_are_broadcast(spark, base):
    plan = KpiChain(spark, base).enriched("incidents")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_only_a_small_dimension_is_marked_for_broadcasting(spark, base, monkeypatch):
    def plan():
        return KpiChain(spark, base).dim._jdf.queryExecution().logical().toString()

    assert "broadcast" in plan()
    monkeypatch.setattr("kpiloom.plans.chain.BROADCAST_ROWS", 3)
    assert "broadcast" not in plan()


def test_quality_summary_scans_each_fact_once(spark, base):
    df = KpiChain(spark, base).quality_summary
    text = _plan(df)
    for table in ("incidents", "findings", "awareness_campaigns", "patch_scans"):
        assert text.count(f"/{table}.parquet]") == 1, table


def test_rule_query_prunes_columns_at_the_scan(spark, base):
    df = q.negative_response_hours(spark, base)
    assert df.columns == ["incident_id", "department", "response_hours"]
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text
