"""Finds the combinations of attributes under which a quality rule is broken unusually often.

A combination only matters if it holds a good share of a rule's violations, and then so does each
of its single conditions. Values that are too rare alone are therefore dropped first, which leaves
at most a few per attribute; rows that agree on what is left are counted together, and only these
counts are combined in every way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions import norm
from kpiloom.operators.quality import rules_for

#: Attributes in the order of the result; those of LABELS are compared regardless of case and outer white space.
ATTRIBUTES = ("business_unit", "region", "quarter", "severity", "status", "category", "owner_team")
LABELS = ("severity", "status", "category", "owner_team")
#: A subgroup holds at least so many of a rule's violating rows, and this share of them.
LEAST_ROWS, LEAST_PERCENT = 10, 5
#: Its violation rate is at least so many halves of the rate without any one of its conditions.
LEAST_HALVES = 3


def _counted(flagged: DataFrame, dataset: str) -> DataFrame:
    """Rows and violations per rule and combination of attribute values."""
    present = [a for a in ATTRIBUTES if a in flagged.columns]
    rules = rules_for(dataset)
    values = [(norm(a) if a in LABELS else F.col(a)).alias(a) for a in present]
    cells = flagged.select(*values, *[r.query_name for r in rules]).groupBy(*present).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(r.query_name).alias(r.query_name) for r in rules]
    )
    by_rule = F.explode(F.array(*[
        F.struct(F.lit(r.rule_name).alias("rule_name"), F.col(r.query_name).alias("v"), F.lit("status" in r.rule_name).alias("tests_status")) for r in rules
    ]))
    rows = cells.select("*", by_rule.alias("r")).select(F.lit(dataset).alias("dataset"), "r.*", "n", *present)
    # A rule that tests the status is not explained by it.
    usable = {a: F.when(~F.col("tests_status"), F.col(a)) if a == "status" else F.col(a) for a in present}
    return rows.select("dataset", "rule_name", "n", "v", *[usable.get(a, F.lit(None)).cast("string").alias(a) for a in ATTRIBUTES])


def _enough(violating: Column, all_violating: Column) -> Column:
    return (violating >= LEAST_ROWS) & (100 * violating >= LEAST_PERCENT * all_violating)


def violation_subgroups(flagged_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """One row per rule and combination of conditions under which it is broken unusually often.

    The inputs are enriched facts with a flag per rule. Attribute columns hold the conditions' values,
    null where there is none; null attributes meet no condition.
    """
    rule = ["dataset", "rule_name"]
    cells = reduce(DataFrame.unionByName, [_counted(df, d) for d, df in flagged_by_dataset.items()])
    totals = cells.groupBy(*rule).agg(F.sum("n").alias("all_rows"), F.sum("v").alias("all_violating"))

    # Single conditions with enough violations: at most 100 / LEAST_PERCENT per rule and attribute.
    conditions = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES]))
    single = cells.where("v > 0").select(*rule, "v", conditions.alias("c")).select(*rule, "v", "c.*").where("value IS NOT NULL")
    frequent = single.groupBy(*rule, "attribute", "value").agg(F.sum("v").alias("v")).join(totals, rule).where(_enough(F.col("v"), F.col("all_violating")))
    kept = frequent.groupBy(*rule).agg(*[F.collect_set(F.when(F.col("attribute") == a, F.col("value"))).alias(f"__{a}") for a in ATTRIBUTES])
    common = cells.join(kept, rule).select(*rule, "n", "v", *[F.when(F.array_contains(f"__{a}", F.col(a)), F.col(a)).alias(a) for a in ATTRIBUTES])
    common = common.groupBy(*rule, *ATTRIBUTES).agg(F.sum("n").alias("n"), F.sum("v").alias("v"))

    # Every combination of the conditions that a row of counts meets; none at all stands for all rows.
    met = reduce(Column.__add__, [F.col(a).isNotNull().cast("int") * (1 << k) for k, a in enumerate(ATTRIBUTES)])
    chosen = F.explode(F.filter(F.sequence(F.lit(0), F.lit((1 << len(ATTRIBUTES)) - 1)), lambda m: m.bitwiseAND(F.col("met")) == m))
    combined = common.withColumn("met", met).withColumn("chosen", chosen)
    values = [F.when(F.col("chosen").bitwiseAND(1 << k) != 0, F.col(a)).alias(a) for k, a in enumerate(ATTRIBUTES)]
    groups = combined.select(*rule, "n", "v", *values).groupBy(*rule, *ATTRIBUTES).agg(F.sum("n").alias("n"), F.sum("v").alias("v"))

    def name(without: str | None = None) -> Column:
        """The group's conditions, or those left when one is dropped, as JSON."""
        return F.to_json(F.struct(*[(F.lit(None).cast("string") if a == without else F.col(a)).alias(a) for a in ATTRIBUTES]))

    larger = groups.select(*rule, name().alias("larger"), F.col("n").alias("larger_n"), F.col("v").alias("larger_v"))
    found = groups.join(totals, rule).where(_enough(F.col("v"), F.col("all_violating")))
    found = found.select(*rule, *ATTRIBUTES, "n", "v", F.explode(F.array_compact(F.array(*[F.when(F.col(a).isNotNull(), name(a)) for a in ATTRIBUTES]))).alias("larger"))
    stands_out = F.expr(f"CAST(2 * v AS DECIMAL(19, 0)) * larger_n >= CAST({LEAST_HALVES} * larger_v AS DECIMAL(19, 0)) * n")
    return (
        found.join(larger, [*rule, "larger"])
        .groupBy(*rule, *ATTRIBUTES, "n", "v")
        .agg(F.bool_and(stands_out).alias("stands_out"))
        .where("stands_out")
        .select(*rule, *ATTRIBUTES, F.col("n").alias("group_rows"), F.col("v").alias("violating_rows"), (F.col("v") / F.col("n")).alias("violation_rate"))
    )
