"""Declarative business rules over the cleaned facts, evaluated in one pass per table.

A rule is a predicate that is true for a violating row. Violations are reported; the
rows stay in the data. All rules of a table become boolean columns of one projection,
so the number of scans does not grow with the number of rules; the summary is one
aggregate per table and the details an explode of the rules each row breaks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

from kpiloom.functions import flag, norm

# Rows whose department matched no dimension name carry a null here after enrichment.
IN_MASTER_MARKER = "department_name"


@dataclass(frozen=True)
class Rule:
    """One quality rule: where it applies, what breaks it and which columns show why."""

    dataset: str
    query_name: str
    rule_name: str
    predicate: Callable[[], Column]
    evidence: tuple[str, ...]
    description: str

    def hit(self) -> Column:
        """The rule's never-null violation flag."""
        return flag(self.predicate())


def _lt(a: str, b: str) -> Callable[[], Column]:
    return lambda: F.col(a) < F.col(b)


def _gt(a: str, b: str) -> Callable[[], Column]:
    return lambda: F.col(a) > F.col(b)


def _not_in_master() -> Column:
    return F.col(IN_MASTER_MARKER).isNull()


def _out_of_unit_range(c: str) -> Callable[[], Column]:
    return lambda: (F.col(c) < 0) | (F.col(c) > 1)


RULES: tuple[Rule, ...] = (
    Rule("incidents", "resolved_date_before_created_date", "resolved_date_before_created_date",
         _lt("resolved_date", "created_date"),
         ("incident_id", "department", "status", "created_date", "resolved_date", "response_hours"),
         "Incident resolved before it was created."),
    Rule("incidents", "resolved_status_missing_resolved_date", "resolved_status_missing_resolved_date",
         lambda: (norm("status") == "resolved") & F.col("resolved_date").isNull(),
         ("incident_id", "department", "status", "created_date", "resolved_date"),
         "Incident marked resolved without a resolution date."),
    Rule("incidents", "open_status_with_resolved_date", "open_status_with_resolved_date",
         lambda: norm("status").isin("open", "in progress") & F.col("resolved_date").isNotNull(),
         ("incident_id", "department", "status", "created_date", "resolved_date"),
         "Incident still open or in progress but carrying a resolution date."),
    Rule("incidents", "negative_response_hours", "negative_response_hours",
         lambda: F.col("response_hours") < 0,
         ("incident_id", "department", "response_hours"),
         "Incident with a negative response time."),
    Rule("incidents", "incidents_not_in_master", "department_not_in_master",
         _not_in_master, ("incident_id", "department", "created_date"),
         "Incident department missing or unknown to the department master."),
    Rule("findings", "close_date_before_open_date", "close_date_before_open_date",
         _lt("close_date", "open_date"),
         ("finding_id", "department", "status", "open_date", "close_date", "owner_team"),
         "Finding closed before it was opened."),
    Rule("findings", "closed_status_missing_close_date", "closed_status_missing_close_date",
         lambda: (norm("status") == "closed") & F.col("close_date").isNull(),
         ("finding_id", "department", "status", "open_date", "close_date"),
         "Finding marked closed without a close date."),
    Rule("findings", "open_status_with_close_date", "open_status_with_close_date",
         lambda: (norm("status") == "open") & F.col("close_date").isNotNull(),
         ("finding_id", "department", "status", "open_date", "close_date"),
         "Finding marked open but carrying a close date."),
    Rule("findings", "missing_owner_team", "missing_owner_team",
         lambda: F.col("owner_team").isNull(),
         ("finding_id", "department", "severity", "owner_team"),
         "Finding without an owner team."),
    Rule("findings", "findings_not_in_master", "department_not_in_master",
         _not_in_master, ("finding_id", "department", "open_date"),
         "Finding department missing or unknown to the department master."),
    Rule("awareness", "clicks_greater_than_emails_sent", "clicks_greater_than_emails_sent",
         _gt("clicks", "emails_sent"),
         ("department", "campaign_date", "emails_sent", "clicks"),
         "Campaign reporting more clicks than emails sent."),
    Rule("awareness", "failures_greater_than_emails_sent", "failures_greater_than_emails_sent",
         _gt("failures", "emails_sent"),
         ("department", "campaign_date", "emails_sent", "failures"),
         "Campaign reporting more failures than emails sent."),
    Rule("awareness", "completion_rate_out_of_range", "completion_rate_out_of_range",
         _out_of_unit_range("completion_rate"),
         ("department", "campaign_date", "completion_rate"),
         "Campaign completion rate outside zero to one."),
    Rule("awareness", "awareness_not_in_master", "department_not_in_master",
         _not_in_master, ("department", "campaign_date"),
         "Campaign department missing or unknown to the department master."),
    Rule("patch", "assets_compliant_greater_than_assets_total", "assets_compliant_greater_than_assets_total",
         _gt("assets_compliant", "assets_total"),
         ("department", "scan_date", "assets_total", "assets_compliant"),
         "Scan reporting more compliant assets than assets."),
    Rule("patch", "compliance_rate_out_of_range", "compliance_rate_out_of_range",
         _out_of_unit_range("compliance_rate"),
         ("department", "scan_date", "compliance_rate"),
         "Reported compliance rate outside zero to one."),
    Rule("patch", "missing_compliance_rate", "missing_compliance_rate",
         lambda: F.col("compliance_rate").isNull(),
         ("department", "scan_date", "compliance_rate"),
         "Scan without a reported compliance rate."),
    Rule("patch", "patch_not_in_master", "department_not_in_master",
         _not_in_master, ("department", "scan_date"),
         "Scan department missing or unknown to the department master."),
)

RULES_BY_QUERY: dict[str, Rule] = {r.query_name: r for r in RULES}

# The fixed wide schema of the violation details: every evidence column of every rule.
DETAIL_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("incident_id", StringType()),
    ("department", StringType()),
    ("status", StringType()),
    ("created_date", DateType()),
    ("resolved_date", DateType()),
    ("response_hours", DoubleType()),
    ("finding_id", StringType()),
    ("open_date", DateType()),
    ("close_date", DateType()),
    ("owner_team", StringType()),
    ("severity", StringType()),
    ("campaign_date", DateType()),
    ("emails_sent", LongType()),
    ("clicks", LongType()),
    ("failures", LongType()),
    ("completion_rate", DoubleType()),
    ("scan_date", DateType()),
    ("assets_total", LongType()),
    ("assets_compliant", LongType()),
    ("compliance_rate", DoubleType()),
)


def rules_for(dataset: str, rules: Sequence[Rule] = RULES) -> list[Rule]:
    return [r for r in rules if r.dataset == dataset]


def with_rule_flags(enriched: DataFrame, dataset: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add one never-null boolean per rule of `dataset`, named after the rule's query.

    `enriched` is the cleaned fact joined to the dimension (its department_name is null
    exactly when the department is missing or unknown to the master).
    """
    return enriched.select("*", *[r.hit().alias(r.query_name) for r in rules_for(dataset, rules)])


def breaks_any_rule(dataset: str, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a flagged row breaks at least one rule of `dataset`."""
    return reduce(Column.__or__, [F.col(r.query_name) for r in rules_for(dataset, rules)])


def broken_rules(dataset: str, rules: Sequence[Rule] = RULES) -> Column:
    """The names of all rules of `dataset` that a flagged row breaks."""
    return F.array_compact(F.array(*[F.when(F.col(r.query_name), F.lit(r.rule_name)) for r in rules_for(dataset, rules)]))


def rule_violations(flagged: DataFrame, rule: Rule) -> DataFrame:
    """The violating rows of one rule with its evidence columns."""
    return flagged.where(F.col(rule.query_name)).select(*rule.evidence)


def summary_counts(flagged: DataFrame, dataset: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per rule of `dataset` with its violation count, zeros included (one aggregate)."""
    selected = rules_for(dataset, rules)
    counts = flagged.agg(*[F.count_if(F.col(r.query_name)).alias(r.query_name) for r in selected])
    entries = F.array(
        *[
            F.struct(
                F.lit(r.dataset).alias("dataset"),
                F.lit(r.rule_name).alias("rule_name"),
                F.col(r.query_name).cast("bigint").alias("affected_rows"),
                F.lit(r.description).alias("description"),
            )
            for r in selected
        ]
    )
    return counts.select(F.inline(entries))


def summary_order() -> list[Column]:
    return [F.col("dataset").asc(), F.col("affected_rows").desc(), F.col("rule_name").asc()]


def quality_summary(flagged_by_dataset: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES) -> DataFrame:
    """All rules of all datasets: dataset, rule_name, affected_rows, description; sorted for review."""
    parts = [summary_counts(df, ds, rules) for ds, df in flagged_by_dataset.items()]
    return reduce(DataFrame.unionByName, parts).orderBy(*summary_order())


def detail_rows(flagged: DataFrame, dataset: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per (rule, violating row) of `dataset` in the fixed wide detail schema.

    Only the rule's evidence columns carry values. Each row is expanded into the rules it
    breaks with a filtered array, so no extra scan or shuffle is needed.
    """
    entries = []
    for r in rules_for(dataset, rules):
        fields = [F.lit(r.dataset).alias("dataset"), F.lit(r.rule_name).alias("rule_name")]
        for name, dtype in DETAIL_COLUMNS:
            value = F.col(name) if name in r.evidence else F.lit(None)
            fields.append(value.cast(dtype).alias(name))
        entries.append(F.when(F.col(r.query_name), F.struct(*fields)))
    hits = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return flagged.select(F.inline(hits))


def quality_details(flagged_by_dataset: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every violation of every dataset with its evidence, 22 fixed columns."""
    parts = [detail_rows(df, ds, rules) for ds, df in flagged_by_dataset.items()]
    return reduce(DataFrame.unionByName, parts)


def violations_by_department(flagged: DataFrame, dataset: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Violating rows per (rule, department, business unit) of `dataset`.

    Aggregates first (one count per rule and department, pre-aggregated on the map
    side), then unpivots the small result, rather than exploding every violating row.
    """
    selected = rules_for(dataset, rules)
    counts = flagged.groupBy("department", "business_unit").agg(
        *[F.count_if(F.col(r.query_name)).alias(r.query_name) for r in selected]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.dataset).alias("dataset"),
                F.lit(r.rule_name).alias("rule_name"),
                F.col(r.query_name).cast("bigint").alias("violating_rows"),
            )
            for r in selected
        ]
    )
    return (
        counts.select("department", "business_unit", F.inline(entries))
        .where(F.col("violating_rows") > 0)
        .select("dataset", "rule_name", "department", "business_unit", "violating_rows")
    )


def department_data_quality_score(flagged_by_dataset: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Share of rows that break no rule per (department, business unit, quarter), ranked within the quarter.

    Each fact is counted on its own first, so only group counts are shuffled together and ranked.
    """
    group = ("department", "business_unit", "quarter")
    parts = [
        df.groupBy(*group).agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_if(~breaks_any_rule(ds, rules)).alias("clean_rows")
        )
        for ds, df in flagged_by_dataset.items()
    ]
    totals = reduce(DataFrame.unionByName, parts).groupBy(*group).agg(
        F.sum("total_rows").alias("total_rows"), F.sum("clean_rows").alias("clean_rows")
    )
    best_first = Window.partitionBy("quarter").orderBy(F.col("quality_score").desc())
    return totals.withColumn("quality_score", F.col("clean_rows") / F.col("total_rows")).withColumn(
        "quality_rank", F.rank().over(best_first)
    )
