"""Duplicate candidates against a plain comparison of all pairs, on incidents made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from kpiloom.operators import linkage
from kpiloom.operators.linkage import duplicate_incidents

SCHEMA = "incident_id string, department string, created_date date, severity string, category string, response_hours double, resolved_date date, status string"


def _incidents(n, copied, seed):
    rng = random.Random(seed)
    day = dt.date(2026, 1, 1)
    rows = []
    for k in range(n):
        made = (
            f"INC-{k}", rng.choice(["Finance", "Operations", None]), rng.choice([day, day + dt.timedelta(1), None]),
            rng.choice(["Low", " low", "High", "Critical", None]), rng.choice(["Spam", "spam ", "Phishing", "DDoS", "Leak", None]),
            rng.choice([None, *[x / 2 for x in range(30)]]), rng.choice([None, *[day + dt.timedelta(x) for x in range(20)]]), "Open",
        )
        rows.append(made)
        if rng.random() < copied:
            changed = list(made)
            changed[0] += "/2"
            changed[rng.randint(3, 7)] = None
            rows.append(tuple(changed))
    return rows


def _expected(rows):
    def label(x):
        return x and x.strip().lower()

    patterns = {}
    for a, b in itertools.combinations(sorted(rows, key=lambda r: r[0].encode()), 2):
        if a[1] and a[2] and a[1:3] == b[1:3]:
            patterns[a[0], b[0]] = tuple(x is not None and x == y for x, y in ((label(a[3]), label(b[3])), (label(a[4]), label(b[4])), (a[5], b[5]), (a[6], b[6])))
    values = [0.1, *[0.9] * 4, *[0.1] * 4]

    def probability(pattern):
        duplicate, stranger = values[0], 1 - values[0]
        for k, agrees in enumerate(pattern):
            duplicate *= values[1 + k] if agrees else 1 - values[1 + k]
            stranger *= values[5 + k] if agrees else 1 - values[5 + k]
        return duplicate / (duplicate + stranger)

    moved = 1
    while patterns and moved >= 1e-9:
        weights = [(p, probability(p)) for p in patterns.values()]
        total = sum(w for _, w in weights)
        new = [total / len(weights)]
        new += [sum(w for p, w in weights if p[k]) / total for k in range(4)]
        new += [sum(1 - w for p, w in weights if p[k]) / (len(weights) - total) for k in range(4)]
        moved, values = max(abs(a - b) for a, b in zip(new, values, strict=True)), new
    return {pair: q for pair, p in patterns.items() if (q := probability(p)) >= 0.9}


@pytest.mark.parametrize(("n", "copied", "seed"), [(150, 0.2, 1), (200, 0.6, 2), (60, 0.0, 3)])
def test_pairs_and_probabilities_equal_plain_comparison(spark, n, copied, seed):
    rows = _incidents(n, copied, seed)
    got = duplicate_incidents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = _expected(rows)
    assert {tuple(r[:2]) for r in got} == set(expected) and len(got) == len(expected)
    assert all(abs(r[2] - expected[r[0], r[1]]) < 1e-6 for r in got)


def test_without_pairs_there_are_no_candidates(spark):
    assert duplicate_incidents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert duplicate_incidents(spark.createDataFrame(_incidents(1, 0, 1), SCHEMA)).count() == 0


def test_pairs_are_counted_in_parts_of_whole_blocks(spark, monkeypatch):
    monkeypatch.setattr(linkage, "RECORDS_AT_ONCE", 10)
    rows = [(f"{k % 23}", None if k % 7 == 0 else k % 3, [0.0, -0.0, 1.5, None][k % 4]) for k in range(200)]
    counts = dict.fromkeys(range(4), 0)
    for a, b in itertools.combinations(rows, 2):
        if a[0] == b[0]:
            counts[sum(1 << k for k in (0, 1) if a[k + 1] is not None and a[k + 1] == b[k + 1])] += 1
    records = spark.createDataFrame(rows, "block string, whole int, number double")
    assert linkage.pattern_counts(records, ["block"], ["whole", "number"]) == counts
