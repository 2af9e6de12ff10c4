"""The department-quarter KPI table, kept current from stored sums instead of from all exports.

Each batch of exports is compared with the rows that count so far. What it changes (rows that now
count, and rows that no longer do because a newer version replaced them) is stored, and so are the
signed changes of the sums and counts per department and quarter. The KPI table is the total of
those changes; no earlier export is read again for it.

A store is a folder: `changes/<dataset>/<n>` and `sums/<n>` hold what batch n changed, and `complete`
names each batch after all of it is written. A batch that was stopped half-way is never read, and
the next one takes its number. Once there are many parts, they are merged into one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions import rnd
from kpiloom.operators.features import FEATURES
from kpiloom.operators.kpi import GROUP, KPI_COLUMNS
from kpiloom.operators.state import latest_versions

#: What identifies an incident or finding; campaign results and scans have no id, so each distinct row counts.
KEYS = {"incidents": "incident_id", "findings": "finding_id", "awareness": None, "patch": None}

#: The stored sums and counts, as SQL over the derived columns of a fact.
SUMS = {
    "incidents": {
        "open_incidents": "int(is_open)",
        "resolved_incidents": "int(resolution_days IS NOT NULL)",
        "resolution_days": "coalesce(resolution_days, 0)",
    },
    "findings": {
        "findings": "1",
        "open_critical_findings": "int(is_critical AND is_open)",
        "high_risk_findings": "int(risk_flag)",
    },
    "awareness": {
        "campaigns": "1",
        **{f"{c}_{k}": v for c in ("fail_rate", "click_rate", "completion_rate")
           for k, v in {"n": f"int({c} IS NOT NULL)", "sum": f"coalesce({c}, 0D)"}.items()},
    },
    "patch": {
        "scans": "1",
        "compliance_n": "int(calculated_compliance_rate IS NOT NULL)",
        "compliance_sum": "coalesce(calculated_compliance_rate, 0D)",
        "gap_sum": "coalesce(compliance_gap, 0D)",
    },
}
SUM_COLUMNS = {name: "double" if sql.endswith("0D)") else "bigint" for sums in SUMS.values() for name, sql in sums.items()}
#: Parts that a store holds before they are merged.
MOST_PARTS = 24


def _live_parts(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the parts that make up the store."""
    try:
        done = spark.read.schema("number bigint, first bigint").parquet(f"{path}/complete").orderBy(F.col("number").desc()).first()
    except AnalysisException:
        return []
    return list(range(done["first"], done["number"] + 1))


def _complete(spark: SparkSession, path: str, number: int, first: int) -> None:
    done = spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(first).cast("bigint").alias("first"))
    done.write.mode("append").parquet(f"{path}/complete")


def counted_rows(spark: SparkSession, path: str, dataset: str, like: DataFrame, parts: list[int] | None = None) -> DataFrame:
    """Every row of a dataset that the store has counted at some time, also those replaced since.

    `like` gives the columns; the latest version of each key is what counts now.
    """
    parts = _live_parts(spark, path) if parts is None else parts
    if not parts:
        return like.where("false")
    changes = spark.read.schema(like.withColumn("sign", F.lit(1)).schema).parquet(*[f"{path}/changes/{dataset}/{n}" for n in parts])
    return changes.where("sign = 1").drop("sign")


def changes(counted: DataFrame, updates: DataFrame, key: str | None) -> DataFrame:
    """What `updates` change about the rows that count: the rows with `sign` 1 if they now count, -1 if no longer.

    With a key, the latest version of each counts; replayed and outdated versions change nothing.
    Without one, each distinct row counts once. Only stored rows in the updates' range of keys (or
    export times) are read, which spares most files where these grow with time.
    """
    within = key or "exported_at"
    low, high, gaps = updates.agg(F.min(within), F.max(within), F.count_if(F.col(within).isNull())).first()
    inside = F.col(within).between(low, high) if low is not None else F.lit(False)
    counted = counted.where(inside | F.col(within).isNull() if gaps else inside)
    if key is None:
        both = counted.withColumn("sign", F.lit(-1)).unionByName(updates.withColumn("sign", F.lit(1)))
        return both.groupBy(*updates.columns).agg(F.min("sign").alias("sign")).where("sign = 1")
    new = latest_versions(updates, key)
    # The keys alone are read anew, which spares cleaning and ranking all updates a second time.
    old = latest_versions(counted.join(updates.select(F.col(key).alias("__key")), F.col(key).eqNullSafe(F.col("__key")), "left_semi"), key)
    both = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    # The order of latest_versions; of two equal rows the stored one wins, so that a replay changes nothing.
    rest = [F.col(c).asc_nulls_first() for c in both.columns if c not in (key, "exported_at")]
    order = Window.partitionBy(key).orderBy(F.col("exported_at").desc_nulls_last(), *rest)
    return both.withColumn("__winner", F.first("sign").over(order)).where("__winner = 1").drop("__winner")


def signed_sums(changed: DataFrame, dataset: str) -> DataFrame:
    """By how much the changes move each stored sum: department, quarter and the sums of the dataset."""
    derived = FEATURES[dataset](changed)
    return derived.groupBy("department", "quarter").agg(
        *[F.sum(F.expr(f"sign * {sql}")).cast(SUM_COLUMNS[name]).alias(name) for name, sql in SUMS[dataset].items()]
    )


def _added_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy("department", "quarter").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in SUM_COLUMNS.items()])


def _all_sums(parts: list[DataFrame]) -> DataFrame:
    return _added_up(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))


def apply_exports(spark: SparkSession, path: str, facts: Mapping[str, DataFrame]) -> None:
    """Counts a batch of cleaned exports, given by dataset name, into the store at `path`.

    Batches may come in any order and repeat; the stored figures depend only on the set of all rows.
    One batch at a time may be applied to a store.
    """
    parts = _live_parts(spark, path)
    number = parts[-1] + 1 if parts else 1
    moved = []
    for dataset, key in KEYS.items():
        updates = facts[dataset]
        changed = changes(counted_rows(spark, path, dataset, updates, parts), updates, key)
        place = f"{path}/changes/{dataset}/{number}"
        changed.write.mode("overwrite").parquet(place)
        moved.append(signed_sums(spark.read.schema(changed.schema).parquet(place), dataset))
    _all_sums(moved).write.mode("overwrite").parquet(f"{path}/sums/{number}")
    _complete(spark, path, number, parts[0] if parts else number)
    if len(parts) + 1 > MOST_PARTS:
        merge_parts(spark, path, facts)


def merge_parts(spark: SparkSession, path: str, like: Mapping[str, DataFrame]) -> None:
    """Writes the store's current rows and sums as one part; the earlier parts are not read any more."""
    parts = _live_parts(spark, path)
    number = parts[-1] + 1
    for dataset, key in KEYS.items():
        rows = counted_rows(spark, path, dataset, like[dataset], parts)
        rows = latest_versions(rows, key).repartitionByRange(key) if key else rows
        rows.withColumn("sign", F.lit(1)).write.mode("overwrite").parquet(f"{path}/changes/{dataset}/{number}")
    _added_up(stored_sums(spark, path)).write.mode("overwrite").parquet(f"{path}/sums/{number}")
    _complete(spark, path, number, number)


def stored_sums(spark: SparkSession, path: str) -> DataFrame:
    """The signed changes of all batches: department, quarter and every sum."""
    schema = ", ".join(["department string", "quarter string", *[f"{c} {t}" for c, t in SUM_COLUMNS.items()]])
    parts = _live_parts(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/sums/{n}" for n in parts])


def current_kpis(sums: DataFrame, dim: DataFrame) -> DataFrame:
    """The KPI table from the stored sums, with the columns, nulls and rounding of kpi_summary.

    The business unit is looked up here, so a changed department master needs no recount.
    """
    def mean(total: str, n: str, places: int):
        return rnd(F.try_divide(F.col(total).cast("double"), F.col(n)), places)

    total = _added_up(sums).where("open_incidents + resolved_incidents + findings + campaigns + scans > 0")
    units = dim.select("department_name", "business_unit")
    table = total.join(units, F.col("department") == F.col("department_name"), "left").select(
        *GROUP,
        F.expr("nullif(open_incidents, 0)").alias("open_incidents"),
        *[F.when(F.col("findings") > 0, F.col(c)).alias(c) for c in ("open_critical_findings", "high_risk_findings")],
        *[mean(f"{c}_sum", f"{c}_n", 4).alias(f"avg_{c}") for c in ("fail_rate", "click_rate", "completion_rate")],
        mean("compliance_sum", "compliance_n", 4).alias("avg_compliance_rate"),
        mean("gap_sum", "compliance_n", 4).alias("avg_compliance_gap"),
        mean("resolution_days", "resolved_incidents", 2).alias("avg_resolution_days"),
    )
    return table.select(*KPI_COLUMNS)
