"""Critical exposure and incidents around campaigns against day-by-day counting in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from kpiloom.operators import features, state
from kpiloom.plans import queries as q
from kpiloom.plans.chain import KpiChain
from tests.conftest import data_dir

AS_OF, DAY = dt.date(2026, 7, 12), dt.timedelta(1)


def _label(text):
    return (text or "").strip().lower()


def _latest(chain, dataset, key):
    return features.enrich(state.latest_versions(chain.clean_values(dataset), key), dataset, chain.dim).collect()


def test_exposure_equals_a_count_of_every_day(spark):
    base, open_on = data_dir("odd"), Counter()
    for r in _latest(KpiChain(spark, base), "findings", "finding_id"):
        status, first, last = _label(r.status), r.open_date, r.close_date
        if _label(r.severity) != "critical" or first is None or (last and last < first) or (status == "closed" and not last) or (status == "open" and last):
            continue
        while first <= AS_OF and (last is None or first < last):
            open_on[r.department, r.business_unit, first] += 1
            first += DAY
    groups = defaultdict(list)
    for (department, unit, day), n in open_on.items():
        groups[department, unit, f"{day.year}Q{(day.month + 2) // 3}"].append(n)
    got = q.critical_exposure_days(spark, base).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (len(v), max(v)) for k, v in groups.items()} and len(got) == len(groups) > 50


def test_campaign_counts_equal_all_pairs(spark):
    base = data_dir("odd")
    chain, campaigns = KpiChain(spark, base), defaultdict(set)
    for r in chain.clean("awareness").collect():
        if r.department is not None and r.campaign_date and r.campaign_date <= dt.date(2026, 6, 12):
            campaigns[r.department].add(r.campaign_date)
    expected = defaultdict(lambda: [0, 0])
    for r in _latest(chain, "incidents", "incident_id"):
        for day in campaigns.get(r.department, ()) if r.created_date else ():
            gap = (r.created_date - day).days
            if 1 <= abs(gap) <= 30:
                expected[r.business_unit, None if r.category is None else _label(r.category)][gap > 0] += 1
    got = q.incidents_around_campaigns(spark, base).collect()
    assert {tuple(r)[:2]: list(tuple(r)[2:]) for r in got} == dict(expected) and len(got) == len(expected) > 10
