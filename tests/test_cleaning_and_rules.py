"""Cleaning, the dimension and every quality rule on hand-built exports with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from kpiloom.plans import queries as q
from tests.exports import write_exports


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    return write_exports(spark, str(tmp_path_factory.mktemp("exports")))


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_clean_incidents_types_canonicalises_and_dedups(spark, exports):
    clean = rows(q.clean_incidents(spark, exports))
    by_id = {}
    for r in clean:
        by_id.setdefault(r["incident_id"], []).append(r)
    # INC-2: padded alias and decimal comma collapse into one row after cleaning.
    assert len(by_id["INC-2"]) == 1
    assert by_id["INC-2"][0]["department"] == "Information Technology"
    assert by_id["INC-2"][0]["response_hours"] == 24.0
    assert by_id["INC-2"][0]["status"] == " resolved "
    # INC-3: the lower-case alias does not map.
    assert by_id["INC-3"][0]["department"] == "it"
    assert by_id["INC-3"][0]["response_hours"] == -1.5
    # INC-4: an impossible day is null. INC-5: ISO dates and junk numbers are null.
    assert by_id["INC-4"][0]["created_date"] is None
    assert by_id["INC-5"][0]["created_date"] is None
    assert by_id["INC-5"][0]["response_hours"] is None
    # INC-6: exact copies collapse; the later version stays as its own row.
    assert len(by_id["INC-6"]) == 2
    assert by_id["INC-7"][0]["response_hours"] is None
    assert by_id["INC-1"][0]["created_date"] == dt.date(2026, 1, 5)


def test_department_dim_keeps_lowest_key_per_canonical_name(spark, exports):
    dim = {r["department_name"]: r for r in rows(q.department_dim(spark, exports))}
    assert dim["Information Technology"]["department_key"] == "DP-001"
    assert dim["Information Technology"]["business_unit"] == "Legacy"
    assert dim["Operations"]["department_key"] == "DPT-0002"
    assert dim["Finance"]["region"] is None
    conflicts = {r["department_name"]: r for r in rows(q.department_name_conflicts(spark, exports))}
    assert set(conflicts) == {"Information Technology", "Operations"}
    assert conflicts["Information Technology"]["master_rows"] == 2
    assert conflicts["Information Technology"]["business_units"] == 2
    assert conflicts["Information Technology"]["kept_key"] == "DP-001"


def test_clean_awareness_and_patch_whole_counts(spark, exports):
    aw = rows(q.clean_awareness(spark, exports))
    fin = [r for r in aw if r["department"] == "Finance"][0]
    assert fin["emails_sent"] is None
    unknown = [r for r in aw if r["department"] == "Unknown Dept"][0]
    assert unknown["emails_sent"] == 120 and unknown["failures"] is None
    patch = rows(q.clean_patch(spark, exports))
    legal = [r for r in patch if r["department"] == "Legal"][0]
    assert legal["assets_total"] == 1000 and legal["compliance_rate"] is None


EXPECTED_VIOLATIONS = {
    "resolved_date_before_created_date": {"INC-1"},
    "resolved_status_missing_resolved_date": {"INC-2"},
    "open_status_with_resolved_date": {"INC-3", "INC-5", "INC-6"},
    "negative_response_hours": {"INC-3"},
    "incidents_not_in_master": {"INC-3", "INC-4", "INC-5", "INC-7"},
    "close_date_before_open_date": {"FND-2"},
    "closed_status_missing_close_date": {"FND-3"},
    "open_status_with_close_date": {"FND-4"},
    "missing_owner_team": {"FND-3", "FND-5"},
    "findings_not_in_master": {"FND-6"},
}


@pytest.mark.parametrize("rule", sorted(EXPECTED_VIOLATIONS))
def test_fact_rules_with_ids(spark, exports, rule):
    hits = rows(getattr(q, rule)(spark, exports))
    key = "incident_id" if "incident" in rule or rule in (
        "resolved_date_before_created_date", "resolved_status_missing_resolved_date",
        "open_status_with_resolved_date", "negative_response_hours") else "finding_id"
    assert {r[key] for r in hits} == EXPECTED_VIOLATIONS[rule]


def test_open_status_with_resolved_date_counts_each_cleaned_row(spark, exports):
    hits = rows(q.open_status_with_resolved_date(spark, exports))
    assert sorted(r["incident_id"] for r in hits) == ["INC-3", "INC-5", "INC-6"]


def test_awareness_and_patch_rules(spark, exports):
    def depts(rule):
        return sorted((r["department"] or "<null>") for r in rows(getattr(q, rule)(spark, exports)))

    assert depts("clicks_greater_than_emails_sent") == ["Information Technology", "Operations"]
    assert depts("failures_greater_than_emails_sent") == ["Operations", "Operations"]
    assert depts("completion_rate_out_of_range") == ["Finance", "Information Technology", "Operations"]
    assert depts("awareness_not_in_master") == ["Unknown Dept"]
    assert depts("assets_compliant_greater_than_assets_total") == ["Information Technology"]
    assert depts("compliance_rate_out_of_range") == ["Information Technology"]
    assert depts("missing_compliance_rate") == ["Legal", "Operations"]
    assert depts("patch_not_in_master") == ["<null>"]


def test_quality_summary_has_every_rule_and_matches_details(spark, exports):
    summary = rows(q.quality_summary(spark, exports))
    assert len(summary) == 18
    details = rows(q.quality_details(spark, exports))
    for s in summary:
        n = sum(1 for d in details if d["dataset"] == s["dataset"] and d["rule_name"] == s["rule_name"])
        assert n == s["affected_rows"]
    order = [(s["dataset"], -s["affected_rows"], s["rule_name"]) for s in summary]
    assert order == sorted(order)
    neg = [d for d in details if d["rule_name"] == "negative_response_hours"][0]
    assert neg["status"] is None and neg["response_hours"] == -1.5
    issues = rows(q.quality_issues(spark, exports))
    assert [i for i in issues] == [s for s in summary if s["affected_rows"] > 0]


def test_rule_flags_are_never_null(spark, exports):
    for name in ("incident_rule_flags", "findings_rule_flags", "awareness_rule_flags", "patch_rule_flags"):
        df = getattr(q, name)(spark, exports)
        flag_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "boolean"]
        assert flag_cols
        for r in df.collect():
            assert all(r[c] is not None for c in flag_cols)


def test_orphans_and_canonical_departments(spark, exports):
    orphans = {(r["dataset"], r["department"]): r["orphan_rows"] for r in rows(q.orphan_departments(spark, exports))}
    assert orphans[("incidents", "Unknown Dept")] == 2
    assert orphans[("incidents", None)] == 1
    assert orphans[("patch", None)] == 1
    canon = {r["raw_department"]: r for r in rows(q.canonical_departments(spark, exports))}
    assert canon[" IT "]["canonical_department"] == "Information Technology"
    assert canon[" IT "]["in_master"] is True
    assert canon["it"]["canonical_department"] == "it" and canon["it"]["in_master"] is False
    assert canon["Operations"]["fact_rows"] == 9


def test_violations_by_department_sum_to_summary(spark, exports):
    by_dept = rows(q.violations_by_department(spark, exports))
    summary = {(r["dataset"], r["rule_name"]): r["affected_rows"] for r in rows(q.quality_summary(spark, exports))}
    totals = {}
    for r in by_dept:
        totals[(r["dataset"], r["rule_name"])] = totals.get((r["dataset"], r["rule_name"]), 0) + r["violating_rows"]
    assert totals == {k: v for k, v in summary.items() if v > 0}
