"""Profiles against brute-force counts over the same exports."""

from __future__ import annotations

import pytest

from kpiloom.operators import profile
from kpiloom.functions import NULL_TOKENS
from kpiloom.plans import queries as q
from kpiloom.sources.raw import RAW_SCHEMAS
from tests.conftest import data_dir

RAW = ("incidents", "findings", "awareness_campaigns", "patch_scans", "department_master")


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


@pytest.fixture(scope="module")
def raw_rows(spark, base):
    return {t: spark.read.schema(RAW_SCHEMAS[t]).parquet(f"{base}/{t}.parquet").collect() for t in RAW}


def _missing(v):
    return v is None or (isinstance(v, str) and v in NULL_TOKENS)


def test_approx_distinct_within_five_percent(spark, base, raw_rows):
    got = {(r["dataset"], r["column_name"]): r["approx_distinct"] for r in q.approx_distinct_profile(spark, base).collect()}
    for t, rows in raw_rows.items():
        for c in RAW_SCHEMAS[t].fieldNames():
            exact = len({r[c] for r in rows if not _missing(r[c])})
            assert abs(got[(t, c)] - exact) <= 0.05 * exact, (t, c, got[(t, c)], exact)


def test_profile_shape(spark, base, raw_rows):
    shape = {(r["stage"], r["dataset"]): r for r in q.profile_shape(spark, base).collect()}
    assert len(shape) == 15
    for t, rows in raw_rows.items():
        assert shape[("raw", t)]["row_count"] == len(rows)
        assert shape[("raw", t)]["column_names"] == RAW_SCHEMAS[t].fieldNames()
    assert shape[("clean", "clean_incidents")]["row_count"] == shape[("enriched", "enriched_incidents")]["row_count"]
    assert shape[("enriched", "enriched_incidents")]["column_count"] == 18


def test_cleaning_summary_counts(spark, base, raw_rows):
    summary = [r.asDict() for r in q.cleaning_summary(spark, base).collect()]
    inc = [r for r in summary if r["dataset"] == "clean_incidents"]
    clean = q.clean_incidents(spark, base).collect()
    assert {r["rows_after"] for r in inc} == {len(clean)}
    assert {r["duplicates_removed"] for r in inc} == {len(raw_rows["incidents"]) - len(clean)}
    dept = [r for r in inc if r["column_name"] == "department"][0]
    assert dept["null_count"] == sum(1 for r in clean if r["department"] is None)


def test_coercion_failures_counts(spark, base, raw_rows):
    got = {(r["dataset"], r["column_name"]): r for r in q.coercion_failures(spark, base).collect()}
    assert len(got) == 14
    created = got[("incidents", "created_date")]
    assert created["raw_values"] == sum(1 for r in raw_rows["incidents"] if not _missing(r["created_date"]))
    assert created["failed_values"] == created["raw_values"] - created["parsed_values"]
    assert created["failed_values"] > 0


def test_profile_nulls_duplicates_and_categories(spark, base, raw_rows):
    nulls = {(r["dataset"], r["column_name"]): r["null_count"] for r in q.profile_nulls(spark, base).collect()}
    for t, rows in raw_rows.items():
        for c in RAW_SCHEMAS[t].fieldNames():
            assert nulls[(t, c)] == sum(1 for r in rows if _missing(r[c]))
    dups = {r["dataset"]: r["duplicate_rows"] for r in q.profile_duplicates(spark, base).collect()}
    for t, rows in raw_rows.items():
        distinct = {tuple(None if _missing(v) else v for v in r) for r in rows}
        assert dups[t] == len(rows) - len(distinct)
    cats = [r.asDict() for r in q.profile_categories(spark, base).collect()]
    sev = {r["label"]: r for r in cats if r["dataset"] == "incidents" and r["column_name"] == "severity"}
    raw_sev = [r["severity"] for r in raw_rows["incidents"]]
    assert sev["critical"]["rows"] == sum(1 for v in raw_sev if not _missing(v) and v.strip().lower() == "critical")
    assert sev[None]["spellings"] == 0


def test_header_normalization_and_sample(spark, base):
    headers = q.header_normalization(spark, base).collect()
    assert len(headers) == sum(len(RAW_SCHEMAS[t].fieldNames()) for t in RAW)
    assert all(r["clean_name"] == r["raw_name"] for r in headers)
    sample = q.profile_sample(spark, base).collect()
    assert len(sample) == 25
    assert sorted({r["position"] for r in sample}) == [1, 2, 3, 4, 5]


def test_approx_distinct_of_an_empty_table_has_a_row_per_column(spark):
    empty = spark.createDataFrame([], "a string, b string")
    got = profile.approx_distinct_profile({"none": empty, "one": spark.createDataFrame([("x", None)], "a string, b string")}).collect()
    assert {tuple(r) for r in got} == {("none", "a", 0), ("none", "b", 0), ("one", "a", 1), ("one", "b", 0)}


def test_duplicate_rows_are_grouped_by_narrow_keys(spark):
    rows = [("x", None), (None, "x"), ("N/A", "x"), ("x" * 500, "y"), ("x" * 500, "y"), ("x" * 500, "y")]
    result = profile.profile_duplicates({"wide": spark.createDataFrame(rows, "a string, b string")})
    assert [tuple(r) for r in result.collect()] == [("wide", 3)]
    keys = [line for line in result._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate(keys=[hash_1" in line]
    assert keys
