"""Department-by-quarter KPIs and their consolidation into one KPI table.

Every aggregate groups on G = (department, business_unit, quarter); a null in any key is a
group of its own. Aggregates are partial on the map side, so a hot department costs one
pre-aggregated row per partition, not a skewed shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions import rnd

GROUP = ("department", "business_unit", "quarter")

KPI_MEASURES = (
    "open_incidents",
    "open_critical_findings",
    "high_risk_findings",
    "avg_fail_rate",
    "avg_click_rate",
    "avg_completion_rate",
    "avg_compliance_rate",
    "avg_compliance_gap",
    "avg_resolution_days",
)
KPI_COLUMNS = GROUP + KPI_MEASURES


def kpi_open_incidents(incidents: DataFrame) -> DataFrame:
    """Open (or in-progress) incidents per group; a group with none has no row."""
    return incidents.where(F.col("is_open")).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("open_incidents"))


def kpi_findings(findings: DataFrame, keys: tuple[str, ...] = GROUP) -> DataFrame:
    """Open critical and high-risk (closed included) findings per group, zeros kept."""
    return findings.groupBy(*keys).agg(
        F.count_if(F.col("is_critical") & F.col("is_open")).alias("open_critical_findings"),
        F.count_if(F.col("risk_flag")).alias("high_risk_findings"),
    )


def kpi_awareness(awareness: DataFrame, keys: tuple[str, ...] = GROUP) -> DataFrame:
    """Unweighted mean fail, click and completion rates per group, 4 places."""
    return awareness.groupBy(*keys).agg(
        rnd(F.avg("fail_rate"), 4).alias("avg_fail_rate"),
        rnd(F.avg("click_rate"), 4).alias("avg_click_rate"),
        rnd(F.avg("completion_rate"), 4).alias("avg_completion_rate"),
    )


def kpi_patch(patch: DataFrame, keys: tuple[str, ...] = GROUP) -> DataFrame:
    """Unweighted mean computed compliance and gap per group, 4 places."""
    return patch.groupBy(*keys).agg(
        rnd(F.avg("calculated_compliance_rate"), 4).alias("avg_compliance_rate"),
        rnd(F.avg("compliance_gap"), 4).alias("avg_compliance_gap"),
    )


def kpi_resolution(incidents: DataFrame) -> DataFrame:
    """Mean resolution days per creation-quarter group, 2 places; groups without any have no row."""
    return (
        incidents.where(F.col("resolution_days").isNotNull())
        .groupBy(*GROUP)
        .agg(rnd(F.avg("resolution_days"), 2).alias("avg_resolution_days"))
    )


def kpi_incidents_combined(incidents: DataFrame, keys: tuple[str, ...] = GROUP) -> DataFrame:
    """open_incidents and avg_resolution_days in one pass over the incidents.

    Equal to kpi_open_incidents merged with kpi_resolution: a zero count becomes null and
    groups with neither measure are dropped, so both keep their "no row" meaning.
    """
    open_count = F.count_if(F.col("is_open"))
    return (
        incidents.groupBy(*keys)
        .agg(
            F.when(open_count > 0, open_count).alias("open_incidents"),
            rnd(F.avg("resolution_days"), 2).alias("avg_resolution_days"),
        )
        .where(F.col("open_incidents").isNotNull() | F.col("avg_resolution_days").isNotNull())
    )


def merge_kpis(frames: list[DataFrame], keys: tuple[str, ...] = GROUP) -> DataFrame:
    """Full outer merge of per-group aggregates on `keys`, null keys matching null.

    Each input is unique on `keys`, so a union followed by a regroup taking the single
    non-null value per measure equals a chain of null-safe full outer joins, with one
    shuffle of already-aggregated rows instead of four joins.
    """
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    measures = [c for c in unioned.columns if c not in keys]
    return unioned.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measures])


def kpi_order() -> list[Column]:
    """Order of the published KPI table: business unit, department, quarter; nulls last."""
    return [F.col(c).asc_nulls_last() for c in ("business_unit", "department", "quarter")]


def kpi_summary(
    incidents: DataFrame, findings: DataFrame, awareness: DataFrame, patch: DataFrame, keys: tuple[str, ...] = GROUP
) -> DataFrame:
    """The consolidated KPI table from the four enriched facts, in publication order.

    `keys` may name more grouping columns, which all four facts must carry.
    """
    merged = merge_kpis(
        [
            kpi_incidents_combined(incidents, keys),
            kpi_findings(findings, keys),
            kpi_awareness(awareness, keys),
            kpi_patch(patch, keys),
        ],
        keys,
    )
    typed = merged.select(
        *keys,
        *[
            F.col(c).cast("bigint" if c in ("open_incidents", "open_critical_findings", "high_risk_findings") else "double").alias(c)
            for c in KPI_MEASURES
        ],
    )
    return typed.orderBy(*kpi_order())
