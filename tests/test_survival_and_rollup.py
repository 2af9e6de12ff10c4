"""Median resolution times and the KPI roll-up against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from kpiloom.operators import features, reports, state
from kpiloom.plans import queries as q
from kpiloom.plans.chain import KpiChain
from tests.conftest import data_dir

AS_OF = dt.date(2026, 7, 12)
SCHEMA = "department string, business_unit string, quarter string, status string, created_date date, resolved_date date"


def _medians(rows):
    groups = defaultdict(list)
    for r in rows:
        status = (r.status or "").strip().lower()
        made, done = r.created_date, r.resolved_date
        if made is None or (done and done < made) or (status == "resolved" and not done) or (status in ("open", "in progress") and done):
            continue
        if done or made <= AS_OF:
            groups[r.department, r.business_unit, r.quarter].append((((done or AS_OF) - made).days, bool(done)))
    out = set()
    for key, times in groups.items():
        share, median = 1.0, None
        for day in sorted({d for d, _ in times}):
            share *= 1 - sum(d == day and done for d, done in times) / sum(d >= day for d, _ in times)
            if share <= 0.5 + 1e-9:
                median = day
                break
        out.add((*key, len(times), sum(not done for _, done in times), median))
    return out


def test_medians_by_hand(spark):
    day = dt.date(2026, 1, 1)
    rows = [("A", "U", "2026Q1", "Resolved", day, day + dt.timedelta(n)) for n in (1, 2, 3, 10)]
    rows += [("B", "U", "2026Q1", "Resolved", day, day + dt.timedelta(1)), ("B", "U", "2026Q1", "Open", day, None), ("B", "U", "2026Q1", "Open", day, None)]
    rows += [(None, None, None, "Open", None, None), ("C", None, "2026Q3", "Open", dt.date(2026, 7, 13), None)]
    got = {tuple(r) for r in reports.resolution_time_survival(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("A", "U", "2026Q1", 4, 0, 2), ("B", "U", "2026Q1", 3, 2, None)}


@pytest.mark.parametrize("folder", ["odd"])
def test_medians_equal_plain_computation(spark, folder):
    chain = KpiChain(spark, data_dir(folder))
    latest = features.enrich(state.latest_versions(chain.clean_values("incidents"), "incident_id"), "incidents", chain.dim)
    got = q.resolution_time_survival(spark, data_dir(folder)).collect()
    assert {tuple(r) for r in got} == _medians(latest.collect()) and len(got) > 100


def test_rollup_equals_plain_sums(spark):
    chain = KpiChain(spark, data_dir("odd"))
    counts = {"incidents": (None, "sla_breach_flag"), "awareness": ("emails_sent", "failures"), "patch": ("assets_total", "assets_compliant")}
    sums = defaultdict(lambda: [0, 0, None, None, None, None])
    for k, (dataset, columns) in enumerate(counts.items()):
        for r in chain.enriched(dataset).collect():
            places = [("all", None, None, None), ("region", r.region, None, None), ("business_unit", r.region, r.business_unit, None), ("department", r.region, r.business_unit, r.department)]
            for place in places:
                for key in ((place[0], True, *place[1:], None), (place[0], False, *place[1:], r.quarter)):
                    for j, c in enumerate(columns):
                        value = 1 if c is None else r[c]
                        if value is not None:
                            sums[key][2 * k + j] = (sums[key][2 * k + j] or 0) + int(value)
                        sums[key]  # a group exists even if it has only nulls
    got = q.kpi_rollup(spark, data_dir("odd")).collect()
    names = ("total_incidents", "sla_breaches", "emails_sent", "failures", "assets_total", "assets_compliant")
    assert {tuple(r)[:6]: [r[c] for c in names] for r in got} == dict(sums) and len(got) == len(sums)
    for r in got:
        for part, whole, rate in (("sla_breaches", "total_incidents", "sla_breach_rate_pct"), ("failures", "emails_sent", "fail_rate_pct"), ("assets_compliant", "assets_total", "calculated_compliance_rate_pct")):
            expected = 100 * r[part] / r[whole] if r[whole] and r[part] is not None else None
            assert r[rate] is None if expected is None else abs(r[rate] - expected) <= 0.0500001
