"""Version history, quarterly flow, restated scores and spelling suggestions, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from kpiloom.operators import departments, state
from kpiloom.operators.reports import incident_flow_by_quarter, risk_prioritisation
from kpiloom.operators.kpi import kpi_summary
from kpiloom.plans import queries as q
from kpiloom.plans.chain import DATASETS, KpiChain
from tests.conftest import data_dir
from tests.exports import ts

FOLDERS = ["sf0.001", "odd"]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _quarter(day: dt.date) -> str:
    return f"{day.year}Q{(day.month + 2) // 3}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_spelling_suggestions_are_the_nearest_names(spark, folder):
    base = data_dir(folder)
    names = [r.department_name for r in KpiChain(spark, base).dim.collect() if r.department_name is not None]
    rows = Counter()
    for r in q.orphan_departments(spark, base).where("department IS NOT NULL").collect():
        rows[r.department] += r.orphan_rows
    expected = {}
    for department, n in rows.items():
        distance, name = min((_distance(department.lower(), name.lower()), name.encode()) for name in names)
        expected[department] = (n, name.decode(), distance)
    got = q.department_spelling_suggestions(spark, base).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == len(expected)


def test_spelling_suggestions_by_hand(spark):
    schema = "department_name string"
    orphans = spark.createDataFrame([("cloud platform", 2), ("Cloud Platfrom", 1), ("Cloud Platfrom", 4), (None, 9)], "department string, orphan_rows long")
    names = spark.createDataFrame([("Cloud Platform",), ("Finance",), (None,)], schema)
    got = departments.department_spelling_suggestions(orphans, names).collect()
    assert sorted(map(tuple, got)) == [("Cloud Platfrom", 5, "Cloud Platform", 2), ("cloud platform", 2, "Cloud Platform", 0)]
    unnamed = departments.department_spelling_suggestions(orphans, spark.createDataFrame([], schema)).collect()
    assert sorted(map(tuple, unnamed)) == [("Cloud Platfrom", 5, None, None), ("cloud platform", 2, None, None)]


def test_flow_by_hand(spark):
    d = dt.date
    incidents = spark.createDataFrame([
        ("Finance", "Corporate", "Resolved", d(2025, 1, 5), d(2025, 7, 1)),
        ("Finance", "Corporate", "Resolved", d(2025, 2, 5), d(2025, 3, 31)),
        ("Finance", "Corporate", "Open", d(2025, 7, 5), None),
        ("Finance", "Corporate", "Open", d(2025, 7, 5), d(2025, 8, 5)),
        ("Finance", "Corporate", "Resolved", d(2025, 7, 5), None),
        ("Finance", "Corporate", "Resolved", d(2025, 7, 5), d(2025, 7, 4)),
        (None, None, "In Progress", d(2025, 7, 5), None),
        (None, None, "Open", None, None),
    ], "department string, business_unit string, status string, created_date date, resolved_date date")
    got = {tuple(r) for r in incident_flow_by_quarter(incidents).collect()}
    assert got == {
        ("Finance", "Corporate", "2025Q1", 2, 1, 1),
        ("Finance", "Corporate", "2025Q3", 1, 1, 1),
        (None, None, "2025Q3", 1, 0, 1),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_restated_scores_equal_a_run_without_the_late_rows(spark, folder):
    base = data_dir(folder)
    chain = KpiChain(spark, base)
    late, punctual = Counter(), {}
    for d in DATASETS:
        df, keep = chain.enriched(d), []
        for r in df.collect():
            exported = r.exported_at.astimezone(dt.timezone.utc)
            if r.quarter is not None and _quarter(exported) > r.quarter:
                late[r.department, r.business_unit, r.quarter] += 1
            else:
                keep.append(r)
        punctual[d] = spark.createDataFrame(keep, df.schema)

    def scores(kpi):
        return {tuple(r[:3]): r.risk_priority_score for r in risk_prioritisation(kpi).collect() if r.quarter is not None}

    closing = scores(kpi_summary(**punctual))
    expected = set()
    for group, now in scores(chain.kpi_summary).items():
        then = closing.get(group)
        expected.add((*group, late[group], then, now, None if then is None else now - then))
    got = [tuple(r) for r in q.quarter_close_restatement(spark, base).collect()]
    assert set(got) == expected and len(got) == len(expected)


def _versions(spark, rows):
    return spark.createDataFrame(rows, "incident_id string, status string, hours double, exported_at timestamp")


def test_history_places_late_versions_in_the_past(spark, scratch):
    first = [("INC-1", "Open", 1.0, ts(1)), ("INC-1", "Open", 1.0, ts(5)), ("INC-2", None, None, ts(2)), ("INC-2", None, None, ts(3))]
    late = [("INC-1", "Resolved", 1.0, ts(3)), ("INC-1", "Open", 1.0, ts(1))]
    keys = ["incident_id", "exported_at"]

    def spans(versions):
        rows = state.version_history(versions, "incident_id").select("incident_id", "status", "valid_from", "valid_to", "is_current").collect()
        hours = {ts(k).astimezone().replace(tzinfo=None): k for k in range(9)} | {None: None}
        return sorted((r[0], r[1], hours[r[2]], hours[r[3]], r[4]) for r in rows)

    assert spans(state.upsert_latest(spark, scratch, _versions(spark, first), keys)) == [("INC-1", "Open", 1, None, True), ("INC-2", None, 2, None, True)]
    for _ in range(2):
        merged = spans(state.upsert_latest(spark, scratch, _versions(spark, late), keys))
        assert merged == [("INC-1", "Open", 1, 3, False), ("INC-1", "Open", 5, None, True), ("INC-1", "Resolved", 3, 5, False), ("INC-2", None, 2, None, True)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_ends_with_the_latest_state(spark, folder):
    base = data_dir(folder)
    history = q.incident_version_history(spark, base).collect()
    latest = {r.incident_id: tuple(r[:8]) for r in state.latest_versions(q.clean_incidents(spark, base), "incident_id").collect()}
    assert {r.incident_id: tuple(r[:8]) for r in history if r.is_current} == latest
    assert sum(r.is_current for r in history) == len(latest)
    spans = defaultdict(list)
    for r in history:
        spans[r.incident_id].append((r.valid_from, r.valid_to))
    for own in spans.values():
        own.sort(key=lambda span: span[0])
        assert [end for _, end in own[:-1]] == [start for start, _ in own[1:]]
