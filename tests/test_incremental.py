"""The incrementally kept KPI table equals one computed from all rows received so far."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kpiloom.operators import features, incremental, kpi
from kpiloom.operators.state import latest_versions
from kpiloom.plans import queries as q
from kpiloom.plans.chain import DATASETS, KpiChain
from tests.conftest import data_dir
from tests.exports import INCIDENTS, TABLES, ts, write_exports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _from_scratch(facts, dim):
    """kpi_summary over the latest version of every incident and finding, and all distinct other rows."""
    current = {d: latest_versions(df, incremental.KEYS[d]) if incremental.KEYS[d] else df.dropDuplicates() for d, df in facts.items()}
    return kpi.kpi_summary(**{d: features.enrich(df, d, dim) for d, df in current.items()})


def test_query_equals_a_full_computation(spark):
    base = data_dir("odd")
    chain = KpiChain(spark, base)
    expected = _rows(_from_scratch({d: chain.clean_values(d) for d in DATASETS}, chain.dim))
    assert _rows(q.incremental_kpi_maintenance(spark, base)) == expected
    assert _rows(q.incremental_kpi_maintenance(spark, base)) == expected


def test_any_order_of_batches_with_repeats_and_merges(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_PARTS", 2)
    chain = KpiChain(spark, data_dir("odd"))
    dealt = {d: chain.clean_values(d).withColumn("__part", F.pmod(F.xxhash64("exported_at"), F.lit(3))).cache() for d in DATASETS}
    order = [0, 1, 2, 0]
    random.Random(1).shuffle(order)
    seen = set()
    for part in order:
        seen.add(part)
        batch = {d: df.where(F.col("__part") == part).drop("__part") for d, df in dealt.items()}
        incremental.apply_exports(spark, scratch, batch)
        received = {d: df.where(F.col("__part").isin(seen)).drop("__part") for d, df in dealt.items()}
        got = incremental.current_kpis(incremental.stored_sums(spark, scratch), chain.dim)
        assert _rows(got) == _rows(_from_scratch(received, chain.dim))


def test_a_newer_version_takes_the_older_share_back(spark, scratch):
    """INC-7 is first open in one department, then resolved in another; the rows are made up."""
    def facts(name, incidents):
        folder = write_exports(spark, f"{scratch}/{name}", TABLES | {"incidents": incidents, "findings": [], "awareness_campaigns": [], "patch_scans": []})
        chain = KpiChain(spark, folder)
        return {d: chain.clean_values(d) for d in DATASETS}, chain.dim

    opened = ("INC-7", "20.05.2026", None, "Finance", "Low", "Open", "Spam", "1", ts(1))
    moved = ("INC-7", "20.05.2026", "25.05.2026", "Operations", "Low", "Resolved", "Spam", "1", ts(2))
    store = f"{scratch}/store"

    def kpis():
        return [(r.department, r.business_unit, r.open_incidents, r.avg_resolution_days) for r in incremental.current_kpis(incremental.stored_sums(spark, store), dim).collect()]

    first, dim = facts("first", [opened])
    incremental.apply_exports(spark, store, first)
    assert kpis() == [("Finance", "Corporate", 1, None)]
    incremental.apply_exports(spark, store, facts("second", [moved, moved])[0])
    assert kpis() == [("Operations", "Core Services", None, 5.0)]
    incremental.apply_exports(spark, store, first)
    assert kpis() == [("Operations", "Core Services", None, 5.0)]


def test_a_stopped_batch_leaves_no_trace(spark, scratch, monkeypatch):
    folder = write_exports(spark, f"{scratch}/raw", TABLES | {"incidents": INCIDENTS})
    chain = KpiChain(spark, folder)
    facts = {d: chain.clean_values(d) for d in DATASETS}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental, "_complete", stop)
        with pytest.raises(RuntimeError):
            incremental.apply_exports(spark, f"{scratch}/store", facts)
    assert incremental.stored_sums(spark, f"{scratch}/store").count() == 0
    incremental.apply_exports(spark, f"{scratch}/store", facts)
    assert _rows(incremental.current_kpis(incremental.stored_sums(spark, f"{scratch}/store"), chain.dim)) == _rows(_from_scratch(facts, chain.dim))
