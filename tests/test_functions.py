"""Parsers, stripping, null tokens and rounding, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from kpiloom.functions import (
    NULL_TOKENS,
    is_missing,
    norm,
    null_if_token,
    parse_day_first_date,
    parse_decimal,
    parse_whole,
    quarter_of,
    rnd,
    strip_ws,
)
from kpiloom.functions.parse import parse_columns
from kpiloom.sources.raw import read_raw_table
from kpiloom.functions.parse import DECIMAL_PATTERN, parse_columns

ODD_TEXT = [
    None, "", " ", "N/A", " N/A", "n/a", "NULL", "NaN", "nan", "-nan", "1.#IND", "tbd", "12h", "87%", "1e3", "1E-2",
    "1,250", "1.250", "120,0", "1.234,5", "6,7", " 6,7\t", " 7 ", "　-3.5", "+4", "-0", ".5", "5.",
    "1e999", "-1e999", "Infinity", "12d", "0x10", "1_000", "٣", "31.02.2025", "29.02.2024", "29.02.2023",
    "00.00.0000", "5.1.2026", "05.01.2026", "2024-01-19", " 7.3.2025 ", "7.3.25", "1.1.2024x", "32.1.2024",
    "1.13.2024", "\t15.06.2025\n", " 15.06.2025", "15.06.2025​",
]



def py_strip(s):
    """Python's own strip: every character for which str.isspace() holds."""
    return None if s is None else s.strip()


def py_date(s):
    if s is None or s in NULL_TOKENS:
        return None
    m = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", py_strip(s))
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def py_decimal(s):
    if s is None or s in NULL_TOKENS:
        return None
    t = py_strip(s).replace(",", ".")
    if not re.fullmatch(DECIMAL_PATTERN.strip("^$"), t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_whole(s):
    v = py_decimal(s)
    return int(v) if v is not None and v.is_integer() and abs(v) < 9.2e18 else None


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(s,) for s in ODD_TEXT], "s string")


def test_parsers_match_plain_python(odd):
    rows = odd.select(
        "s",
        parse_day_first_date(null_if_token("s")).alias("d"),
        parse_decimal(null_if_token("s")).alias("x"),
        parse_whole(null_if_token("s")).alias("w"),
    ).collect()
    for r in rows:
        assert r["d"] == py_date(r["s"]), r["s"]
        assert r["x"] == py_decimal(r["s"]), r["s"]
        assert r["w"] == py_whole(r["s"]), r["s"]


def test_staged_parsing_equals_column_functions(odd):
    df = odd.select("s", F.col("s").alias("d"), F.col("s").alias("x"), F.col("s").alias("w"))
    staged = parse_columns(df, dates=["d"], decimals=["x"], wholes=["w"]).collect()
    for r in staged:
        assert (r["d"], r["x"], r["w"]) == (py_date(r["s"]), py_decimal(r["s"]), py_whole(r["s"])), r["s"]


def test_null_tokens_are_exact(odd):
    rows = odd.select("s", null_if_token("s").alias("n"), is_missing("s").alias("m")).collect()
    for r in rows:
        missing = r["s"] is None or r["s"] in NULL_TOKENS
        assert r["m"] is missing
        assert r["n"] == (None if missing else r["s"])


def test_strip_and_norm_handle_unicode_whitespace(spark):
    values = ["\tOpen ", "　In Progress ", " RESOLVED\n", "Closed​", None, "  "]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", strip_ws("v").alias("s"), norm("v").alias("n")
    ).collect()
    for r in rows:
        assert r["s"] == py_strip(r["v"])
        assert r["n"] == (None if r["v"] is None else py_strip(r["v"]).lower())


@pytest.mark.parametrize(
    "value,places,expected",
    [
        (1.005, 2, 1.01),
        (2.675, 2, 2.68),
        (-2.5, 0, -3.0),
        (0.15, 1, 0.2),
        (19.5, 0, 20.0),
        (1.95, 1, 2.0),
        (0.123449999, 4, 0.1234),
        (3e12, 1, 3e12),
        (None, 2, None),
    ],
)
def test_rounding_goes_through_nine_decimals_then_half_away_from_zero(spark, value, places, expected):
    got = spark.createDataFrame([(value,)], "x double").select(rnd("x", places).alias("r")).first()["r"]
    assert got == expected


def test_quarter_label(spark):
    rows = spark.createDataFrame(
        [(dt.date(2025, 9, 30),), (dt.date(2026, 1, 1),), (None,)], "d date"
    ).select(quarter_of("d").alias("q")).collect()
    assert [r["q"] for r in rows] == ["2025Q3", "2026Q1", None]


def test_large_whole_counts_keep_all_digits(spark):
    texts = ["9007199254740993", "9223372036854775807", "9223372036854775808", "1,250", "1e-19", "1e3", "120,0", "-7"]
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    expected = [9007199254740993, 9223372036854775807, None, None, None, 1000, 120, -7]
    assert [r[0] for r in df.select(parse_whole("n")).collect()] == expected
    assert [r[0] for r in parse_columns(df, wholes=["n"]).collect()] == expected


def test_headers_are_matched_as_they_stand_in_the_file(spark, tmp_path):
    raw = spark.createDataFrame([("K1", " Ops ", "IT", None)], "department_key string, ` Department Name` string, `Business Unit ` string, REGION string")
    raw.write.parquet(f"{tmp_path}/m")
    read = read_raw_table(spark, f"{tmp_path}/m", "department_master")
    assert read.columns == ["department_key", "department_name", "business_unit", "region"]
    assert tuple(read.first()) == ("K1", " Ops ", "IT", None)
    with pytest.raises(ValueError, match="created_date"):
        read_raw_table(spark, f"{tmp_path}/m", "incidents")
