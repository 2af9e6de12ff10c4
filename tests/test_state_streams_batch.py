"""Current-state upserts, streaming jobs with restarts, and batch jobs with reruns."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from kpiloom.operators.state import latest_versions, merge_latest, read_state, upsert_latest
from kpiloom.plans import batch
from kpiloom.plans import queries as q
from kpiloom.plans.chain import KpiChain
from kpiloom.plans.locations import job_root
from kpiloom.sources.raw import RAW_SCHEMAS, SCAN_SETTING
from kpiloom.streaming import streams
from tests.conftest import data_dir
from tests.exports import MASTER, write_exports


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _brute_force_latest(rows, key_index, version_index):
    """Per key: the rows with the greatest version, then the smallest by the other
    columns in order, nulls first."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[key_index], []).append(r)

    def rest(r):
        return tuple((0,) if x is None else (1, x) for i, x in enumerate(r) if i not in (key_index, version_index))

    latest = []
    for versions in by_key.values():
        newest = max(r[version_index] for r in versions)
        latest.append(min((r for r in versions if r[version_index] == newest), key=rest))
    return latest


def test_latest_versions_matches_brute_force(spark):
    clean = q.clean_incidents(spark, data_dir("odd"))
    got = latest_versions(clean, "incident_id").collect()
    expected = _brute_force_latest(clean.collect(), 0, 8)
    assert _sorted(got) == _sorted(expected)


def test_upsert_in_any_order_and_replays_equals_one_shot(spark, scratch):
    clean = q.clean_findings(spark, data_dir("sf0.001"))
    expected = _sorted(latest_versions(clean, "finding_id").collect())
    parts = clean.randomSplit([1.0, 1.0, 1.0], seed=7)
    order = [0, 1, 2, 1, 0]
    random.Random(3).shuffle(order)
    path = f"{scratch}/findings_state"
    current = None
    for i in order:
        current = upsert_latest(spark, path, parts[i], "finding_id")
    assert _sorted(current.collect()) == expected
    again = upsert_latest(spark, path, clean, "finding_id")
    assert _sorted(again.collect()) == expected


def test_older_version_never_replaces_newer(spark):
    schema = "id string, status string, exported_at timestamp"
    state = spark.createDataFrame([("A", "Closed", None)], schema).select(
        "id", "status", F.to_timestamp(F.lit("2026-05-01 00:00:00")).alias("exported_at")
    )
    late = spark.createDataFrame([("A", "Open", None)], schema).select(
        "id", "status", F.to_timestamp(F.lit("2026-01-01 00:00:00")).alias("exported_at")
    )
    merged = merge_latest(state, late, "id").collect()
    assert [r["status"] for r in merged] == ["Closed"]


def _batch_rows(df):
    return _sorted(df.collect())


def test_stream_resumes_without_loss_or_double_counting(spark, scratch):
    base = data_dir("sf0.001")
    raw = spark.read.schema(RAW_SCHEMAS["incidents"]).parquet(f"{base}/incidents.parquet")
    cutoff = raw.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    landing = f"{scratch}/landing"
    raw.where(F.col("exported_at") <= cutoff).write.parquet(f"{landing}/part=1")
    paths = streams.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/result")
    streams.open_incidents_stream(spark, f"{landing}/part=1", base, paths)
    # The second export file arrives in the same landing folder, including repeats of the first.
    raw.where(F.col("exported_at") >= cutoff).write.mode("append").parquet(f"{landing}/part=1")
    result = streams.open_incidents_stream(spark, f"{landing}/part=1", base, paths)
    assert _batch_rows(result) == _batch_rows(q.kpi_open_incidents(spark, base))
    rerun = streams.open_incidents_stream(spark, f"{landing}/part=1", base, paths)
    assert _batch_rows(rerun) == _batch_rows(q.kpi_open_incidents(spark, base))


def test_stream_counts_rows_that_arrive_late_once(spark, scratch):
    """The newer half lands first, then the older half with repeats; a batch is replayed after a stop."""
    base = data_dir("sf0.001")
    raw = spark.read.parquet(f"{base}/incidents.parquet")
    cutoff = raw.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    landing, paths = f"{scratch}/landing", streams.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/result")
    raw.where(F.col("exported_at") > cutoff).coalesce(1).write.parquet(landing)
    streams.open_incidents_stream(spark, landing, base, paths)
    raw.where(F.col("exported_at") <= cutoff).union(raw.limit(200)).coalesce(1).write.mode("append").parquet(landing)
    expected = _batch_rows(q.kpi_open_incidents(spark, base))
    assert _batch_rows(streams.open_incidents_stream(spark, landing, base, paths)) == expected
    commits = sorted((x for x in os.listdir(f"{paths.checkpoint}/commits") if x.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):
        if os.path.exists(f"{paths.checkpoint}/commits/{name}"):
            os.remove(f"{paths.checkpoint}/commits/{name}")
    assert _batch_rows(streams.open_incidents_stream(spark, landing, base, paths)) == expected


def test_half_written_snapshot_is_not_read(spark, scratch):
    schema = "id string, status string, exported_at timestamp"
    first = spark.sql("SELECT 'A' AS id, 'Open' AS status, timestamp'2026-01-01' AS exported_at")
    upsert_latest(spark, f"{scratch}/state", first, "id")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/state/snapshot-2")
    assert read_state(spark, f"{scratch}/state")[0].count() == 1


def test_published_folders_stay_apart(spark, scratch):
    a, b = data_dir("sf0.001"), data_dir("odd")
    out_a, out_b = batch.Outputs(f"{scratch}/a", csv_exports=False), batch.Outputs(f"{scratch}/b", csv_exports=False)
    batch.security_kpi_batch(spark, a, out_a)
    batch.security_kpi_batch(spark, b, out_b)
    batch.published_table_sql(spark, a, out_a).collect()
    assert _batch_rows(batch.management_reports_batch(spark, a, out_a)) == _batch_rows(q.risk_prioritisation(spark, a))
    assert not spark.catalog.listTables(pattern="kpi_summary")[0].isTemporary


def test_sql_reads_tables_of_the_current_exports(spark, scratch):
    def regions():
        return {r["region"] for r in q.published_table_sql(spark, scratch).collect()}

    write_exports(spark, scratch)
    assert "EMEA" in regions()
    write_exports(spark, scratch, {"department_master": [(k, name, unit, "LATAM") for k, name, unit, _ in MASTER]})
    assert regions() == {"LATAM", None}


@pytest.mark.parametrize("job", ["incident_quality_stream", "findings_kpi_stream"])
def test_streams_equal_batch(spark, scratch, job):
    base = data_dir("sf0.001")
    table = "findings" if job == "findings_kpi_stream" else "incidents"
    paths = streams.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/result")
    got = getattr(streams, job)(spark, base, base, paths, file_glob=f"{table}.parquet")
    if job == "findings_kpi_stream":
        expected = q.kpi_findings(spark, base)
    else:
        expected = q.quality_summary(spark, base).where("dataset = 'incidents'").select(
            "dataset", "rule_name", "affected_rows"
        )
    assert _batch_rows(got) == _batch_rows(expected)


def test_batch_jobs_publish_and_rerun_identically(spark, scratch):
    base = data_dir("sf0.001")
    out = batch.Outputs(f"{scratch}/published")
    first = batch.security_kpi_batch(spark, base, out).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in q.kpi_summary(spark, base).collect()]
    enriched = spark.table("incidents_clean")
    assert enriched.count() == q.clean_incidents(spark, base).count()
    assert spark.read.option("header", True).csv(out.file("kpi_summary")).count() == len(first)
    second = batch.security_kpi_batch(spark, base, out).collect()
    assert [tuple(r) for r in second] == [tuple(r) for r in first]
    ranked = batch.management_reports_batch(spark, base, out).collect()
    assert [tuple(r) for r in ranked] == [tuple(r) for r in q.risk_prioritisation(spark, base).collect()]
    for name in batch.REPORTS:
        assert spark.table(f"report_{name}").count() >= 0
    answer = batch.published_table_sql(spark, base, out)
    assert answer.count() > 0


def test_data_quality_batch_returns_summary_counts(spark, scratch):
    base = data_dir("sf0.001")
    out = batch.Outputs(f"{scratch}/quality", csv_exports=False)
    got = [tuple(r) for r in batch.data_quality_batch(spark, base, out).collect()]
    expected = [tuple(r)[:3] for r in q.quality_summary(spark, base).collect()]
    assert got == expected
    details = spark.read.parquet(out.location("data_quality_details"))
    assert details.count() == sum(r[2] for r in got)


def test_csv_exports_give_the_same_kpis(spark, scratch):
    base = data_dir("odd")
    for table, schema in RAW_SCHEMAS.items():
        raw = spark.read.parquet(f"{base}/{table}.parquet").select(*schema.names)
        keep_blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        raw.write.options(header=True, sep=";", escape='"', **keep_blanks).csv(f"{scratch}/raw/{table}.csv")
    out = batch.Outputs(f"{scratch}/out", csv_exports=False)
    from_csv = batch.security_kpi_batch(spark, f"{scratch}/raw", out, file_format="csv")
    assert [tuple(r) for r in from_csv.collect()] == [tuple(r) for r in KpiChain(spark, base).kpi_summary.collect()]


@pytest.mark.parametrize(
    ("query", "table", "has_file"),
    [
        ("clean_awareness", None, False),
        ("department_dim", "department_dim", False),
        ("enriched_patch", "patch_clean", True),
        ("kpi_summary", "kpi_summary", True),
        ("quality_summary", "data_quality_summary", True),
        ("quality_details", "data_quality_details", True),
    ],
)
def test_queries_write_their_tables_and_replace_them(spark, query, table, has_file):
    base = data_dir("odd")
    root = f"{job_root(spark, 'tables', base)}"
    for _ in range(2):
        expected = _batch_rows(getattr(q, query)(spark, base))
        written = spark.table(table) if table else spark.read.parquet(f"{root}/data/{query}")
        assert _batch_rows(written) == expected
        if has_file:
            lines = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{root}/files/{table}.csv")
            assert lines.count() == len(expected)


def test_result_files_are_compressed_and_complete(spark, scratch):
    out = batch.Outputs(f"{scratch}/quality")
    counts = batch.data_quality_batch(spark, data_dir("sf0.001"), out)
    for name in ("clean_incidents", "data_quality_summary"):
        parts = [f for f in os.listdir(out.file(name)) if f.startswith("part-")]
        assert parts and all(f.endswith(".csv.gz") for f in parts)
    assert spark.read.option("header", True).csv(out.file("data_quality_summary")).count() == counts.count() == 18


@pytest.mark.parametrize(("setting", "tasks"), [(None, 2), ("128MB", 2), ("1k", 4)])
def test_cleaned_stage_reads_exports_in_small_parts(spark, scratch, monkeypatch, setting, tasks):
    """Four files that fit into one usual read are shared by tasks that hold half of them each."""
    for _ in range(4):
        spark.range(1000).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
    files = [os.path.getsize(f"{scratch}/raw/{f}") for f in os.listdir(f"{scratch}/raw") if f.endswith(".parquet")]
    monkeypatch.setattr("kpiloom.sources.raw.SCAN_BYTES", 2 * max(files) + 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    if setting:
        session.conf.set(SCAN_SETTING, setting)
    before = session.conf.get(SCAN_SETTING)
    read = session.read.parquet(f"{scratch}/raw").select("id", F.spark_partition_id().alias("task"))
    written = batch.write_stage(read, batch.Outputs(scratch), "numbers", as_file=False)
    assert written.count() == 4000
    assert written.select("task").distinct().count() >= tasks
    assert read.select("task").distinct().count() == (1 if setting != "1k" else written.select("task").distinct().count())
    published = batch.publish(read, batch.Outputs(scratch), "published_numbers")
    assert published.select("task").distinct().count() >= tasks
    assert session.conf.get(SCAN_SETTING) == before
