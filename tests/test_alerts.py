"""Alerts on unanswered incidents against plain Python, with stops in between."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from kpiloom.plans import queries as q
from kpiloom.plans.chain import KpiChain
from kpiloom.sources.raw import RAW_SCHEMAS
from kpiloom.streaming import alerts, streams
from tests.conftest import data_dir
from tests.exports import TABLES, ts, write_exports

DAY = dt.timedelta(hours=24)


def _expected(incidents):
    """From cleaned rows, as dictionaries."""
    versions, latest = defaultdict(list), max((r["exported_at"] for r in incidents), default=None)
    for r in incidents:
        versions[r["incident_id"]].append(r)
    out = set()
    for key, rows in versions.items():
        def order(r):
            return r["exported_at"], [(v is not None, v) for c, v in r.items() if c not in ("incident_id", "exported_at")]

        first = min(rows, key=order)
        due = first["exported_at"] + DAY
        answered = any(r["exported_at"] <= due and (r["response_hours"] is not None or (r["status"] or "").strip().lower() == "resolved") for r in rows)
        if not answered and latest > due:
            out.add((key, first["department"], first["severity"], first["exported_at"], due))
    return out


def test_alerts_of_sample_exports(spark):
    base = data_dir("sf0.001")
    rows = [r.asDict() for r in KpiChain(spark, base).clean("incidents").collect()]
    expected = _expected(rows)
    for _ in range(2):  # a rerun raises nothing again
        got = [tuple(r) for r in q.sla_breach_alerts_stream(spark, base).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    assert expected


def test_alerts_across_stops(spark, scratch):
    """Made-up incidents: A stays silent, B is answered late, C in time, D ties with itself, E is too young."""
    def row(key, hours, response=None, status="Open", department="Finance", severity="Low"):
        return (key, "01.07.2026", None, department, severity, status, "Spam", response, ts(hours))

    landings = [
        [row("A", 0), row("B", 0), row("C", 1), row("D", 2, severity="Low"), row("D", 2, severity="High")],
        [row("C", 25, status=" RESOLVED "), row("X", 25, "1")],
        [row("B", 26, "30"), row("A", 60), row("E", 60)],
    ]
    base = write_exports(spark, f"{scratch}/tables", TABLES | {"incidents": []})
    paths, landing = streams.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/result"), f"{scratch}/landing"
    received, aliases = [], KpiChain(spark, base).aliases
    names = RAW_SCHEMAS["incidents"].names
    for rows in landings:
        received += rows
        write_exports(spark, f"{scratch}/new", {"incidents": rows})
        spark.read.parquet(f"{scratch}/new/incidents.parquet").coalesce(1).write.mode("append").parquet(landing)
        got = alerts.sla_breach_alerts(streams.read_export_stream(spark, landing, "incidents"), aliases, paths).collect()
        expected = sorted((r[0], r[2]) for r in _expected([dict(zip(names, x, strict=True)) for x in received]))
        assert sorted((r.incident_id, r.severity) for r in got) == expected
    assert expected == [("A", "Low"), ("B", "Low"), ("D", "High")]


def test_streams_read_folders_of_part_files_with_untidy_headers(spark, scratch):
    base = data_dir("odd")
    for table in TABLES:
        raw = spark.read.parquet(f"{base}/{table}.parquet")
        if table == "incidents":
            raw = raw.toDF(*[f" {c.replace('_', ' ').title()}" for c in raw.columns]).repartition(3)
        raw.write.parquet(f"{scratch}/{table}.parquet")
    for stream, batch in (("open_incidents_stream", "kpi_open_incidents"), ("findings_kpi_stream", "kpi_findings")):
        got, expected = (sorted(map(tuple, getattr(q, name)(spark, folder).collect()), key=str) for name, folder in ((stream, scratch), (batch, base)))
        assert got == expected and got
    counts = {r.rule_name: r.affected_rows for r in q.incident_quality_stream(spark, scratch).collect()}
    assert counts == {r.rule_name: r.affected_rows for r in q.quality_summary(spark, base).where(F.col("dataset") == "incidents").collect()}


def test_due_times_count_to_the_microsecond_and_in_bulk(spark, scratch):
    """Made-up incidents: the last export lies one microsecond after the first thousand are due."""
    micro = dt.timedelta(microseconds=1)
    rows = [(f"S{k}", "01.07.2026", None, "Finance", "Low", "Open", "Spam", None, ts(0) + (k % 2) * micro) for k in range(2000)]
    rows.append(("X", "02.07.2026", None, "Finance", "Low", "Open", "Spam", "1", ts(24) + micro))
    base = write_exports(spark, f"{scratch}/tables", TABLES | {"incidents": rows})
    exports = streams.read_export_stream(spark, f"{base}/incidents.parquet", "incidents")
    got = alerts.sla_breach_alerts(exports, KpiChain(spark, base).aliases, streams.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/result"))
    assert {r.incident_id for r in got.collect()} == {f"S{k}" for k in range(0, 2000, 2)}
