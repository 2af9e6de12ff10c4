"""Parting rows into trusted and quarantined ones, and the scores on either side."""

from __future__ import annotations

from collections import Counter

from kpiloom.operators import kpi, quality, reports
from kpiloom.plans import batch
from kpiloom.plans import queries as q
from kpiloom.plans.chain import DATASETS, KpiChain
from tests.conftest import data_dir
from tests.exports import write_exports


def test_rows_and_scores_of_made_up_exports(spark, scratch):
    out = batch.Outputs(f"{scratch}/out", csv_exports=False)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in batch.quarantine_kpi_batch(spark, write_exports(spark, f"{scratch}/raw"), out).collect()}
    broken = {r["finding_id"]: r["broken_rules"] for r in spark.read.parquet(out.location("findings_quarantined")).collect()}
    assert broken["FND-3"] == ["closed_status_missing_close_date", "missing_owner_team"]
    assert "FND-1" not in broken and [r[0] for r in spark.read.parquet(out.location("findings_trusted")).select("finding_id").collect()] == ["FND-1"]
    # All rows: one open critical finding (4) and two high-risk ones (2 each). Trusted rows: one finding
    # (4 + 2) and only the campaign that 15 % failed (2). Two incidents, a finding, a campaign and a scan are held back.
    assert next(v for k, v in got.items() if k[0] == "Information Technology" and k[2].endswith("1")) == (5, 8, 8, 0)
    assert all(v[2] is None and v[3] is None for k, v in got.items() if k[0] in (None, "Unknown Dept"))


def test_quarantine_equals_plain_computation(spark, scratch):
    base = data_dir("odd")
    out = batch.Outputs(f"{scratch}/out", csv_exports=False)
    for _ in range(2):  # a second run replaces the first one's tables
        got = batch.quarantine_kpi_batch(spark, base, out).collect()
    chain = KpiChain(spark, base)
    held_back, kept = Counter(), {}
    for d in DATASETS:
        names = {r.query_name: r.rule_name for r in quality.rules_for(d)}
        rows = chain.flagged(d).collect()
        bad = [r for r in rows if any(r[n] for n in names)]
        held_back.update((r["department"], r["business_unit"], r["quarter"]) for r in bad)
        good = [tuple(r)[: -len(names)] for r in rows if not any(r[n] for n in names)]
        kept[d] = spark.createDataFrame(good, chain.enriched(d).schema)
        written = spark.read.parquet(out.location(f"{d}_quarantined")).collect()
        expected = Counter((*tuple(r)[: -len(names)], tuple(names[n] for n in names if r[n])) for r in bad)
        assert Counter((*tuple(r)[:-1], tuple(r["broken_rules"])) for r in written) == expected
        assert Counter(map(tuple, spark.read.parquet(out.location(f"{d}_trusted")).collect())) == Counter(good)
    trusted = reports.risk_prioritisation(kpi.kpi_summary(*[kept[d] for d in DATASETS])).collect()
    score = {tuple(r)[:3]: r["risk_priority_score"] for r in trusted}
    expected = {}
    for r in q.risk_prioritisation(spark, base).collect():
        group, reported = tuple(r)[:3], r["risk_priority_score"]
        on_trusted = score.get(group)
        expected[group] = (held_back[group], reported, on_trusted, None if on_trusted is None else reported - on_trusted)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected) > 100
    assert all(r["reported_score"] == r["trusted_score"] for r in got if not r["quarantined_rows"])
