"""Management reports over the KPI table and the enriched facts, and the risk score.

The KPI table has one row per department and quarter, so it stays small whatever the
size of the facts; reports over it are cheap. Reports over the enriched facts
(sla_performance, awareness_risk, patch_risk) are partial aggregations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions import flag, norm, quarter_of, rnd, safe_div
from kpiloom.operators.features import DEFAULT_AS_OF, QUARTER_SOURCE
from kpiloom.operators.kpi import GROUP, kpi_summary
from kpiloom.operators.quality import RULES_BY_QUERY


@dataclass(frozen=True)
class ScoreWeights:
    """Points of the integer risk priority score."""

    per_open_critical: int = 4
    per_high_risk: int = 2
    fail_rate_points: int = 2
    fail_rate_at_least: float = 0.15
    compliance_points: int = 2
    compliance_below: float = 0.85
    # Compliance counts as this value when a group has no patch data.
    compliance_when_missing: float = 1.0
    open_incident_points: int = 1


DEFAULT_WEIGHTS = ScoreWeights()


def risk_priority_score(w: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """Integer score of a KPI row; an open critical finding is also high-risk, so earns 6."""
    fail = F.coalesce(F.col("avg_fail_rate"), F.lit(0.0))
    compliance = F.coalesce(F.col("avg_compliance_rate"), F.lit(w.compliance_when_missing))
    score = (
        F.lit(w.per_open_critical) * F.coalesce(F.col("open_critical_findings"), F.lit(0))
        + F.lit(w.per_high_risk) * F.coalesce(F.col("high_risk_findings"), F.lit(0))
        + F.when(fail >= F.lit(w.fail_rate_at_least), F.lit(w.fail_rate_points)).otherwise(F.lit(0))
        + F.when(compliance < F.lit(w.compliance_below), F.lit(w.compliance_points)).otherwise(F.lit(0))
        + F.when(F.coalesce(F.col("open_incidents"), F.lit(0)) > 0, F.lit(w.open_incident_points)).otherwise(F.lit(0))
    )
    return score.cast("int")


def _asc_first(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def _desc_last(*names: str) -> list[Column]:
    return [F.col(n).desc_nulls_last() for n in names]


def kpi_overview(kpi: DataFrame) -> DataFrame:
    """Report 1: the whole KPI table by business unit, department, quarter (nulls first)."""
    return kpi.orderBy(*_asc_first("business_unit", "department", "quarter"))


def findings_exposure(kpi: DataFrame) -> DataFrame:
    """Report 2: groups with open critical or high-risk findings (closed high-risk included)."""
    return (
        kpi.where((F.col("open_critical_findings") > 0) | (F.col("high_risk_findings") > 0))
        .select(*GROUP, "open_critical_findings", "high_risk_findings")
        .orderBy(
            *_desc_last("open_critical_findings", "high_risk_findings"),
            *_asc_first("department", "quarter", "business_unit"),
        )
    )


def sla_performance(incidents: DataFrame) -> DataFrame:
    """Report 3: volume, SLA breaches, breach rate and resolution time per group."""
    total = F.count(F.lit(1))
    breaches = F.count_if(F.col("sla_breach_flag"))
    return (
        incidents.groupBy(*GROUP)
        .agg(
            total.alias("total_incidents"),
            breaches.alias("sla_breaches"),
            rnd(F.lit(100.0) * breaches / total, 1).alias("sla_breach_rate_pct"),
            rnd(F.avg("resolution_days"), 2).alias("avg_resolution_days"),
        )
        .orderBy(
            *_desc_last("sla_breach_rate_pct", "avg_resolution_days", "total_incidents"),
            *[F.col(c).asc_nulls_first() for c in ("department", "business_unit", "quarter")],
        )
    )


def awareness_risk(awareness: DataFrame) -> DataFrame:
    """Report 4: phishing exposure per group; rates are ratios of summed counts."""
    emails, clicks, failures = F.sum("emails_sent"), F.sum("clicks"), F.sum("failures")
    return (
        awareness.groupBy(*GROUP)
        .agg(
            emails.alias("emails_sent"),
            clicks.alias("clicks"),
            failures.alias("failures"),
            rnd(F.lit(100.0) * safe_div(failures, emails), 1).alias("fail_rate_pct"),
            rnd(F.lit(100.0) * safe_div(clicks, emails), 1).alias("click_rate_pct"),
            rnd(F.lit(100.0) * F.avg("completion_rate"), 1).alias("avg_completion_rate_pct"),
        )
        .orderBy(
            *_desc_last("fail_rate_pct", "click_rate_pct"),
            *_asc_first("department", "quarter", "business_unit"),
        )
    )


def patch_risk(patch: DataFrame) -> DataFrame:
    """Report 5: asset sums, non-compliant assets (row differences) and compliance from sums."""
    total, compliant = F.sum("assets_total"), F.sum("assets_compliant")
    return (
        patch.groupBy(*GROUP)
        .agg(
            total.alias("assets_total"),
            compliant.alias("assets_compliant"),
            F.sum(F.col("assets_total") - F.col("assets_compliant")).alias("non_compliant_assets"),
            rnd(F.lit(100.0) * safe_div(compliant, total), 1).alias("calculated_compliance_rate_pct"),
        )
        .orderBy(
            F.col("calculated_compliance_rate_pct").asc_nulls_first(),
            F.col("non_compliant_assets").desc_nulls_last(),
            *_asc_first("department", "quarter", "business_unit"),
        )
    )


def quality_issues(summary: DataFrame) -> DataFrame:
    """Report 6: the rules that fired, in the quality summary's order."""
    return summary.where(F.col("affected_rows") > 0).orderBy(
        F.col("dataset").asc(), F.col("affected_rows").desc(), F.col("rule_name").asc()
    )


RISK_ORDER = ("risk_priority_score", "open_critical_findings", "high_risk_findings")


def risk_prioritisation(kpi: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Report 7: every KPI row with display percentages and its risk priority score, ranked."""
    return kpi.select(
        *GROUP,
        "open_critical_findings",
        "high_risk_findings",
        "open_incidents",
        rnd(F.col("avg_fail_rate") * F.lit(100.0), 1).alias("fail_rate_pct"),
        rnd(F.col("avg_compliance_rate") * F.lit(100.0), 1).alias("compliance_rate_pct"),
        rnd(F.col("avg_resolution_days"), 2).alias("avg_resolution_days"),
        risk_priority_score(weights).alias("risk_priority_score"),
    ).orderBy(*_desc_last(*RISK_ORDER), *_asc_first("department", "quarter", "business_unit"))


def _unit_rollup(kpi: DataFrame, keys: tuple[str, ...], weights: ScoreWeights) -> DataFrame:
    scored = kpi.withColumn("risk_priority_score", risk_priority_score(weights))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)).cast("bigint").alias(c)

    return scored.groupBy(*keys).agg(
        total("open_incidents"),
        total("open_critical_findings"),
        total("high_risk_findings"),
        rnd(F.lit(100.0) * F.avg("avg_fail_rate"), 1).alias("avg_awareness_fail_rate_pct"),
        rnd(F.lit(100.0) * F.avg("avg_compliance_rate"), 1).alias("avg_patch_compliance_rate_pct"),
        rnd(F.avg("avg_resolution_days"), 2).alias("avg_resolution_days"),
        F.max("risk_priority_score").alias("highest_risk_priority_score"),
    )


def business_unit_summary(kpi: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Report 8: one line per business unit with sums, averaged KPIs and the highest score."""
    return _unit_rollup(kpi, ("business_unit",), weights).orderBy(
        *_desc_last("highest_risk_priority_score", "open_critical_findings", "high_risk_findings"),
        F.col("business_unit").asc_nulls_first(),
    )


def business_unit_quarter_summary(kpi: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Report 8 per quarter: one line per (business unit, quarter)."""
    return _unit_rollup(kpi, ("business_unit", "quarter"), weights).orderBy(
        *_asc_first("business_unit", "quarter")
    )


def top_risk_departments_per_quarter(
    kpi: DataFrame, top_n: int = 10, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """The top_n highest-priority rows of every quarter with their 1-based rank.

    A per-quarter row_number filtered to top_n; Spark plans it with a group limit
    before the shuffle, so each partition forwards at most top_n rows per quarter.
    """
    scored = kpi.where(F.col("quarter").isNotNull()).withColumn("risk_priority_score", risk_priority_score(weights))
    order = Window.partitionBy("quarter").orderBy(
        *_desc_last(*RISK_ORDER), *_asc_first("department", "business_unit")
    )
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select(
            "quarter",
            F.col("rank").cast("int").alias("rank"),
            "department",
            "business_unit",
            "risk_priority_score",
            "open_critical_findings",
            "high_risk_findings",
        )
        .orderBy("quarter", "rank")
    )


def _quarter_index(q: Column) -> Column:
    """'2026Q1' -> 2026 * 4 + 0, so consecutive calendar quarters differ by one."""
    return F.substring(q, 1, 4).cast("int") * F.lit(4) + F.substring(q, 6, 1).cast("int") - F.lit(1)


def kpi_quarter_over_quarter(kpi: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Each department's score next to its score in the calendar quarter just before.

    A lag over (department, business_unit) ordered by quarter; the lagged row only counts
    when it is exactly one quarter earlier, so a gap gives a null previous score.
    """
    scored = (
        kpi.where(F.col("quarter").isNotNull())
        .select("department", "business_unit", "quarter", risk_priority_score(weights).alias("risk_priority_score"))
        .withColumn("q_index", _quarter_index(F.col("quarter")))
    )
    by_department = Window.partitionBy("department", "business_unit").orderBy("q_index")
    previous = (
        scored.withColumn("prev_index", F.lag("q_index").over(by_department))
        .withColumn("prev_score", F.lag("risk_priority_score").over(by_department))
    )
    prev_score = F.when(F.col("prev_index") == F.col("q_index") - 1, F.col("prev_score"))
    return previous.select(
        "department",
        "business_unit",
        "quarter",
        "risk_priority_score",
        prev_score.cast("int").alias("previous_score"),
        (F.col("risk_priority_score") - prev_score).cast("int").alias("score_change"),
    ).orderBy(*_asc_first("department", "business_unit", "quarter"))


def open_findings_aging(findings: DataFrame) -> DataFrame:
    """Backlog of open findings per group: count, mean age (2 places) and oldest age."""
    return (
        findings.where(F.col("is_open"))
        .groupBy(*GROUP)
        .agg(
            F.count(F.lit(1)).alias("open_findings"),
            rnd(F.avg("finding_age_days"), 2).alias("avg_age_days"),
            F.max("finding_age_days").cast("int").alias("max_age_days"),
        )
        .orderBy(*_asc_first(*GROUP))
    )


def incident_backlog_by_age_band(incidents: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open incidents per department and business unit, by days from creation to `as_of`.

    An incident without a creation date, or created after `as_of`, has no known age.
    """
    age = F.datediff(F.lit(as_of), F.col("created_date"))
    return (
        incidents.where(F.col("is_open"))
        .groupBy("department", "business_unit")
        .agg(
            F.count(F.lit(1)).alias("open_incidents"),
            F.count_if(age.between(0, 7)).alias("age_0_7"),
            F.count_if(age.between(8, 30)).alias("age_8_30"),
            F.count_if(age.between(31, 90)).alias("age_31_90"),
            F.count_if(age > 90).alias("age_over_90"),
            F.count_if(age.isNull() | (age < 0)).alias("age_unknown"),
        )
    )


def sla_breaches_by_severity(incidents: DataFrame) -> DataFrame:
    """SLA breaches and breach rate per creation quarter and normalised severity."""
    total = F.count(F.lit(1))
    breaches = F.count_if(F.col("sla_breach_flag"))
    return (
        incidents.withColumn("severity_label", norm("severity"))
        .groupBy("quarter", "severity_label")
        .agg(
            total.alias("incidents"),
            breaches.alias("sla_breaches"),
            rnd(F.lit(100.0) * breaches / total, 1).alias("breach_rate_pct"),
        )
        .orderBy(*_asc_first("quarter", "severity_label"))
    )


# Rules that an incident breaks when its dates do not tell from when to when it was open.
CONTRADICTORY_DATES = (
    "resolved_date_before_created_date",
    "resolved_status_missing_resolved_date",
    "open_status_with_resolved_date",
)


def tells_when_open() -> Column:
    """Whether an incident's dates and status say from when to when it was open."""
    unclear = reduce(Column.__or__, [RULES_BY_QUERY[name].hit() for name in CONTRADICTORY_DATES])
    return F.col("created_date").isNotNull() & ~unclear


def incident_flow_by_quarter(incidents: DataFrame) -> DataFrame:
    """Incidents opened, resolved and still open at the end of each quarter, per department.

    `incidents` holds one enriched row per incident. Those without a creation date or with
    contradictory dates are left out. A group has a row for each quarter in which something was
    opened or resolved; the running total sees these counts only, never the incidents.
    """
    opened = F.struct(quarter_of("created_date").alias("quarter"), F.lit(1).alias("opened"), F.lit(0).alias("resolved"))
    resolved = F.struct(quarter_of("resolved_date").alias("quarter"), F.lit(0).alias("opened"), F.lit(1).alias("resolved"))
    so_far = Window.partitionBy("department", "business_unit").orderBy("quarter")
    return (
        incidents.where(tells_when_open())
        .select("department", "business_unit", F.inline(F.array_compact(F.array(opened, F.when(F.col("resolved_date").isNotNull(), resolved)))))
        .groupBy(*GROUP)
        .agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"))
        .withColumn("open_at_end", F.sum(F.col("opened") - F.col("resolved")).over(so_far))
    )


def quarter_close_restatement(facts: Mapping[str, DataFrame], weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Each group's risk score now and as it stood when its quarter closed, with the late rows.

    `facts` are the four enriched facts by name. A row is late if it was exported after the end of
    its quarter (UTC). Punctual rows count in both scores, so both come from one KPI table with the
    point of view as a further key. closing_score is null where all of a group came late.
    """
    seen = {}
    for name, df in facts.items():
        next_quarter = F.add_months(F.trunc(QUARTER_SOURCE[name], "quarter"), 3)
        late = flag(F.unix_seconds("exported_at") >= F.unix_date(next_quarter).cast("bigint") * 86400)
        seen[name] = df.withColumn("late", late)
    views = F.explode(F.when(F.col("late"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    table = kpi_summary(**{name: df.withColumn("at_close", views) for name, df in seen.items()}, keys=(*GROUP, "at_close"))
    score = risk_priority_score(weights)
    scores = table.select(*GROUP, F.lit(0).cast("bigint").alias("late_rows"), F.when(F.col("at_close"), score).alias("closing_score"), F.when(~F.col("at_close"), score).alias("current_score"))
    parts = [df.where("late").groupBy(*GROUP).agg(F.count(F.lit(1)).alias("late_rows")) for df in seen.values()]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [scores, *parts])
        .where(F.col("quarter").isNotNull())
        .groupBy(*GROUP)
        .agg(F.sum("late_rows").alias("late_rows"), F.max("closing_score").alias("closing_score"), F.max("current_score").alias("current_score"))
        .where(F.col("current_score").isNotNull())
        .withColumn("score_change", F.col("current_score") - F.col("closing_score"))
    )


def resolution_time_survival(incidents: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Median days to resolve an incident per group, with those still open counted as open so far.

    `incidents` holds one enriched row per incident. The Kaplan-Meier estimator multiplies, day by
    day, the share of the incidents observed that long which stay open on that day. A group where half
    never get resolved has no median. Rows are first counted per duration, so the running totals see
    at most one row for each day, however many incidents a department has.
    """
    resolved = F.col("resolved_date").isNotNull()
    observed = incidents.where(tells_when_open() & (resolved | (F.col("created_date") <= F.lit(as_of))))
    days = observed.groupBy(*GROUP, F.datediff(F.coalesce("resolved_date", F.lit(as_of)), "created_date").alias("days")).agg(
        F.count(F.lit(1)).alias("ending"), F.count_if(resolved).alias("resolved")
    )
    group = Window.partitionBy(*GROUP)
    observed_as_long = F.sum("ending").over(group.orderBy(F.col("days").desc()))
    still_open = F.product(1 - F.col("resolved") / F.col("observed")).over(group.orderBy("days"))
    return (
        days.withColumn("observed", observed_as_long)
        .withColumn("still_open", still_open)
        .groupBy(*GROUP)
        .agg(
            F.sum("ending").alias("incidents"),
            F.sum(F.col("ending") - F.col("resolved")).alias("unresolved"),
            F.min(F.when(F.col("still_open") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
        )
    )


#: Levels of the roll-up with the columns that each adds to the one above.
LEVELS = {"all": None, "region": "region", "business_unit": "business_unit", "department": "department"}


def kpi_rollup(incidents: DataFrame, awareness: DataFrame, patch: DataFrame) -> DataFrame:
    """Incident, phishing and patch figures by region, business unit and department, per quarter and overall.

    Each fact is summed to its finest groups once; all levels are then totals of these few rows, so
    every level agrees with the one above. Percentages come from a group's own sums.
    """
    columns = [c for c in LEVELS.values() if c]
    finest = [*columns, "quarter"]
    sums = [
        incidents.groupBy(*finest).agg(F.count(F.lit(1)).alias("total_incidents"), F.count_if("sla_breach_flag").alias("sla_breaches")),
        awareness.groupBy(*finest).agg(F.sum("emails_sent").alias("emails_sent"), F.sum("failures").alias("failures")),
        patch.groupBy(*finest).agg(F.sum("assets_total").alias("assets_total"), F.sum("assets_compliant").alias("assets_compliant")),
    ]
    counted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sums)
    sets = [[*columns[:k], *quarter] for k in range(len(LEVELS)) for quarter in ([], ["quarter"])]
    total = counted.groupingSets(sets, *finest).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in finest],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_incidents", "sla_breaches")],
        *[F.sum(c).alias(c) for c in ("emails_sent", "failures", "assets_total", "assets_compliant")],
    )
    level = F.lit("all")
    for name, column in LEVELS.items():
        level = F.when(F.col(f"by_{column}"), F.lit(name)).otherwise(level) if column else level

    def percent(part: str, whole: str) -> Column:
        return rnd(F.lit(100.0) * safe_div(part, whole), 1)

    return total.select(
        level.alias("level"), (~F.col("by_quarter")).alias("all_quarters"), *finest,
        "total_incidents", "sla_breaches", percent("sla_breaches", "total_incidents").alias("sla_breach_rate_pct"),
        "emails_sent", "failures", percent("failures", "emails_sent").alias("fail_rate_pct"),
        "assets_total", "assets_compliant", percent("assets_compliant", "assets_total").alias("calculated_compliance_rate_pct"),
    )


def critical_exposure_days(findings: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """On how many days of each quarter a department had a critical finding open, and how many at most at once.

    `findings` holds one enriched row per finding. Those whose dates do not tell when they were open are
    left out; one without a closing day is open to `as_of`, the last day that counts. Openings and
    closings are summed per day first, so long-open findings are never spread over their days.
    """
    unclear = reduce(Column.__or__, [RULES_BY_QUERY[n].hit() for n in ("close_date_before_open_date", "closed_status_missing_close_date", "open_status_with_close_date")])
    end = F.date_add(F.lit(as_of), 1)
    spans = findings.where(F.col("is_critical") & F.col("open_date").isNotNull() & ~unclear).select(
        "department", "business_unit", F.col("open_date").alias("first"), F.least("close_date", end).alias("last")  # least skips nulls
    )
    moves = F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("move")), F.struct(F.col("last").alias("day"), F.lit(-1).alias("move"))))
    daily = spans.where("first < last").select("department", "business_unit", moves).groupBy("department", "business_unit", "day").agg(F.sum("move").alias("move"))
    by_day = Window.partitionBy("department", "business_unit").orderBy("day")
    steady = daily.withColumns({"open": F.sum("move").over(by_day), "until": F.lead("day").over(by_day)}).where("open > 0")
    quarters = steady.withColumn("start", F.explode(F.expr("sequence(trunc(day, 'quarter'), date_sub(until, 1), interval 3 months)")))
    days = F.datediff(F.least("until", F.add_months("start", 3)), F.greatest("day", "start"))
    return quarters.groupBy("department", "business_unit", quarter_of("start").alias("quarter")).agg(
        F.sum(days).cast("int").alias("exposed_days"), F.max("open").alias("peak_open")
    )


def incidents_around_campaigns(incidents: DataFrame, awareness: DataFrame, days: int = 30, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Incidents in the `days` before and after phishing campaigns, by business unit and category.

    `incidents` holds one enriched row per incident, `awareness` cleaned campaign results. Several results
    of a department on one day are one campaign; campaigns whose time after is not over by `as_of` are left
    out. For each department and day it is first counted how many campaigns lie ahead or behind, so
    incidents are joined to one row each, however many campaigns are near.
    """
    campaigns = awareness.select("department", "campaign_date").where(F.col("department").isNotNull() & (F.col("campaign_date") <= F.lit(as_of - dt.timedelta(days)))).distinct()
    near = campaigns.withColumn("offset", F.explode(F.array(*[F.lit(d) for d in range(-days, days + 1) if d])))
    near = near.groupBy(F.col("department").alias("__department"), F.date_add("campaign_date", F.col("offset")).alias("__day")).agg(
        F.count_if(F.col("offset") < 0).alias("ahead"), F.count_if(F.col("offset") > 0).alias("behind")
    )
    counted = incidents.groupBy("department", "business_unit", "created_date", norm("category").alias("category")).agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(near, (F.col("department") == F.col("__department")) & (F.col("created_date") == F.col("__day")))
    return joined.groupBy("business_unit", "category").agg(
        F.sum(F.col("n") * F.col("ahead")).alias("incidents_before"), F.sum(F.col("n") * F.col("behind")).alias("incidents_after")
    )
