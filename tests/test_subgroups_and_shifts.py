"""Violation subgroups, lasting shifts and merged column profiles against plain Python."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from kpiloom.functions.text import NULL_TOKENS
from kpiloom.operators import column_profiles
from kpiloom.operators.change_points import best_cuts
from kpiloom.operators.quality import rules_for
from kpiloom.operators.subgroups import ATTRIBUTES, LABELS
from kpiloom.plans import queries as q
from kpiloom.plans.chain import DATASETS, KpiChain
from tests.conftest import data_dir


def _expected_subgroups(flagged):
    out = {}
    for dataset, df in flagged.items():
        rows = df.collect()
        for rule in rules_for(dataset):
            used = [a for a in ATTRIBUTES if a in df.columns and not (a == "status" and "status" in rule.rule_name)]
            n, v = Counter(), Counter()
            for r in rows:
                values = [(a, (r[a].strip().lower() if a in LABELS else r[a])) for a in used if r[a] is not None]
                for size in range(len(values) + 1):
                    for group in itertools.combinations(values, size):
                        n[group] += 1
                        v[group] += r[rule.query_name]
            for group in n:
                if group and v[group] >= 10 and 20 * v[group] >= v[()]:
                    smaller = [tuple(c for c in group if c != gone) for gone in group]
                    if all(2 * v[group] * n[s] >= 3 * v[s] * n[group] for s in smaller):
                        out[dataset, rule.rule_name, group] = (n[group], v[group])
    return out


def test_subgroups_equal_plain_counts(spark):
    base = data_dir("sf0.001")
    chain = KpiChain(spark, base)
    expected = _expected_subgroups({d: chain.flagged(d) for d in DATASETS})
    got = q.violation_subgroups(spark, base).collect()
    found = {(r.dataset, r.rule_name, tuple((a, r[a]) for a in ATTRIBUTES if r[a] is not None)): (r.group_rows, r.violating_rows) for r in got}
    assert found == expected and len(got) == len(expected) > 0
    assert all(math.isclose(r.violation_rate, r.violating_rows / r.group_rows) for r in got)


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(level, 0.4, rng.integers(4, 8)) for level in rng.permutation(3)])
    n, noise = len(values), np.mean(np.diff(values) ** 2) / 2

    def total(cuts):
        return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + 3 * noise * math.log(n) * len(cuts)

    allowed = [
        list(cuts) for k in range(5) for cuts in itertools.combinations(range(4, n - 3), k)
        if all(b - a >= 4 for a, b in itertools.pairwise([0, *cuts, n]))
    ]
    assert best_cuts(values) == min(allowed, key=total)


def test_series_without_shifts_have_no_cuts():
    assert best_cuts(np.array([])) == best_cuts(np.ones(1)) == best_cuts(np.ones(50)) == best_cuts(np.arange(7.0)) == []
    assert best_cuts(np.array([0.0, 0.1] * 5 + [5.0, 5.1] * 5)) == [10]


def test_weekly_figures_parse_each_row_once(spark):
    plan = q.kpi_change_points(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def test_profiles_merge_in_any_order(spark, scratch):
    base = data_dir("odd")
    chain = KpiChain(spark, base)
    expected = {}
    for dataset in DATASETS:
        months = defaultdict(list)
        for r in chain.raw_fact(dataset).collect():
            months[r.exported_at.strftime("%Y-%m")].append(r)
        for column in (c for c in chain.raw_fact(dataset).columns if c != "exported_at"):
            seen = set()
            for month in sorted(months):
                filled = [r[column] for r in months[month] if r[column] is not None and r[column] not in NULL_TOKENS]
                seen |= set(filled)
                expected[dataset, column, month] = (len(months[month]), len(filled), len(set(filled)), len(seen))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in q.mergeable_column_profiles(spark, base).collect()}
    assert set(got) == set(expected)
    for key, (rows, filled, distinct, so_far) in expected.items():
        assert got[key][:2] == (rows, filled)
        assert abs(got[key][2] - distinct) <= 0.05 * distinct and abs(got[key][3] - so_far) <= 0.05 * so_far
    late_first = {d: chain.raw_fact(d) for d in DATASETS}
    for part in ("exported_at >= '2025-03-01'", "exported_at < '2025-03-01'"):
        column_profiles.store_profiles({d: df.where(part) for d, df in late_first.items()}, f"{scratch}/profiles")
    again = {tuple(r)[:3]: tuple(r)[3:] for r in column_profiles.running_profiles(spark, f"{scratch}/profiles").collect()}
    assert again == got
