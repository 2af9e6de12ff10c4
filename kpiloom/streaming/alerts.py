"""Alerts on incidents that nobody answers in time, raised by the passing of event time.

Each micro-batch keeps, under its own number, what its exports tell about every incident: the first
version, the first answer and the latest export time. Time is the latest export time seen in any
incident, so the other incidents' exports let the allowance of one that stays silent run out. A batch
that is replayed after a stop ignores and replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions import norm
from kpiloom.operators.clean import CLEAN_COLUMNS, clean_values
from kpiloom.streaming.streams import StreamPaths, _earlier

ALLOWANCE_HOURS = 24
ALERTS = "incident_id string, department string, severity string, first_seen_at timestamp, due_at timestamp"
#: The columns by which `latest_versions` chooses among several versions of the same time, in its order.
VERSION = tuple(c for c in CLEAN_COLUMNS["incidents"] if c not in ("incident_id", "exported_at"))


def _followed(incidents: DataFrame) -> DataFrame:
    """Per incident its first version, the time of its first answer and that of its latest export."""
    answers = F.col("response_hours").isNotNull() | F.coalesce(norm("status") == "resolved", F.lit(False))
    return incidents.groupBy("incident_id").agg(
        F.min(F.struct("exported_at", *VERSION)).alias("first"),
        F.min(F.when(answers, F.col("exported_at"))).alias("answered_at"),
        F.max("exported_at").alias("last_seen_at"),
    )


def _overdue(followed: DataFrame, hours: int) -> DataFrame:
    """The incidents without an answer by their due time, if any incident was exported after it."""
    now = followed.agg(F.unix_micros(F.max("last_seen_at"))).first()[0]
    due = F.timestamp_micros(F.unix_micros("first.exported_at") + hours * 3_600_000_000)
    known = followed.groupBy("incident_id").agg(F.min("first").alias("first"), F.min("answered_at").alias("answered_at"))
    late = known.withColumn("due_at", due).where((F.unix_micros("due_at") < F.lit(now)) & (F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at"))))
    return late.select("incident_id", "first.department", "first.severity", F.col("first.exported_at").alias("first_seen_at"), "due_at")


def sla_breach_alerts(exports: DataFrame, aliases: DataFrame, paths: StreamPaths, hours: int = ALLOWANCE_HOURS) -> DataFrame:
    """Runs the stream over all incident exports that have landed and returns every alert raised so far.

    An incident is due `hours` after it was first exported. It is answered by a version that has
    response hours or is resolved; if none was exported by then, one alert is raised as soon as any
    incident is exported later, and never again. Exports should land in the order of their export
    times: an answer that lands after the alert does not withdraw it.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        followed = _followed(batch)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in followed.schema.fields)
        followed.write.mode("overwrite").parquet(f"{paths.result}/followed/batch={number}")
        overdue = _overdue(_earlier(spark, f"{paths.result}/followed", schema, number + 1), hours)
        raised = _earlier(spark, f"{paths.result}/alerts", ALERTS, number)
        if raised is not None:
            overdue = overdue.join(raised.select("incident_id"), "incident_id", "left_anti")
        overdue.write.mode("overwrite").parquet(f"{paths.result}/alerts/batch={number}")

    incidents = clean_values(exports, "incidents", aliases)
    query = incidents.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint).queryName("sla_breach_alerts").trigger(availableNow=True).start()
    query.awaitTermination()
    every = _earlier(exports.sparkSession, f"{paths.result}/alerts", ALERTS, 1 << 62)
    return exports.sparkSession.createDataFrame([], ALERTS) if every is None else every
