"""Derived columns of each fact and the enriched tables built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from kpiloom.functions import flag, norm, quarter_of, safe_div
from kpiloom.operators.departments import DIMENSION_COLUMNS, enrich_with_dimension

# Thresholds used by the row flags (the risk score has its own, see reports).
SLA_HOURS = 24.0
HIGH_FAIL_RATE = 0.15
LOW_COMPLIANCE = 0.90
# Day that open findings are aged to; fixed so results never depend on the clock.
DEFAULT_AS_OF = dt.date(2026, 7, 12)

QUARTER_SOURCE = {
    "incidents": "created_date",
    "findings": "open_date",
    "awareness": "campaign_date",
    "patch": "scan_date",
}


def add_quarter(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Add `quarter` (or `<prefix>_quarter`) from a date column; no-op if absent or untyped."""
    if date_col not in df.columns or not isinstance(df.schema[date_col].dataType, DateType):
        return df
    name = f"{prefix}_quarter" if prefix else "quarter"
    return df.withColumn(name, quarter_of(date_col))


def incident_features(df: DataFrame, sla_hours: float = SLA_HOURS) -> DataFrame:
    """quarter, resolution_days, is_critical, is_open (open or in progress), sla_breach_flag."""
    return add_quarter(df, "created_date").select(
        "*",
        F.datediff("resolved_date", "created_date").alias("resolution_days"),
        flag(norm("severity") == "critical").alias("is_critical"),
        flag(norm("status").isin("open", "in progress")).alias("is_open"),
        flag(F.col("response_hours") > F.lit(sla_hours)).alias("sla_breach_flag"),
    )


def finding_features(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """quarter, finding_age_days (to close_date or as_of), is_critical, is_open (open only), risk_flag."""
    return add_quarter(df, "open_date").select(
        "*",
        F.datediff(F.coalesce(F.col("close_date"), F.lit(as_of)), F.col("open_date")).alias("finding_age_days"),
        flag(norm("severity") == "critical").alias("is_critical"),
        flag(norm("status") == "open").alias("is_open"),
        flag(norm("severity").isin("high", "critical")).alias("risk_flag"),
    )


def awareness_features(df: DataFrame, high_fail_rate: float = HIGH_FAIL_RATE) -> DataFrame:
    """quarter, fail_rate, click_rate (null on a zero or missing denominator), high_fail_rate_flag."""
    fail_rate = safe_div("failures", "emails_sent")
    return add_quarter(df, "campaign_date").select(
        "*",
        fail_rate.alias("fail_rate"),
        safe_div("clicks", "emails_sent").alias("click_rate"),
        flag(fail_rate > F.lit(high_fail_rate)).alias("high_fail_rate_flag"),
    )


def patch_features(df: DataFrame, low_compliance: float = LOW_COMPLIANCE) -> DataFrame:
    """quarter, calculated_compliance_rate (uncapped), compliance_gap, low_compliance_flag."""
    rate = safe_div("assets_compliant", "assets_total")
    return add_quarter(df, "scan_date").select(
        "*",
        rate.alias("calculated_compliance_rate"),
        (F.lit(1.0) - rate).alias("compliance_gap"),
        flag(rate < F.lit(low_compliance)).alias("low_compliance_flag"),
    )


FEATURES = {
    "incidents": incident_features,
    "findings": finding_features,
    "awareness": awareness_features,
    "patch": patch_features,
}


def enrich(clean: DataFrame, dataset: str, dim: DataFrame, **params) -> DataFrame:
    """Clean fact -> derived columns -> dimension columns, one row per cleaned row."""
    featured = FEATURES[dataset](clean, **params)
    out = enrich_with_dimension(featured, dim)
    return out.select(*featured.columns, *[out[c] for c in DIMENSION_COLUMNS])
