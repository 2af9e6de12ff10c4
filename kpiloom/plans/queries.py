"""One function per query: (spark, base_dir) -> DataFrame over the raw exports in base_dir.

`base_dir` holds the raw tables as <table>.parquet. Every function builds its own lazy
chain, so each query reads the exports it needs and nothing else. The cleaned tables, the
dimension, the enriched facts, the KPI table and the two quality tables are products of their
own: their queries write them and return a reader of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators import change_points, column_profiles, departments, features, incremental, kpi, profile, quality, reports, state, subgroups
from kpiloom.operators.clean import DATE_COLUMNS, DECIMAL_COLUMNS, RAW_TABLE, WHOLE_COLUMNS
from kpiloom.plans import batch
from kpiloom.plans.chain import DATASETS, KpiChain
from kpiloom.plans.locations import job_root

PROFILED_RAW = ("incidents", "findings", "awareness_campaigns", "patch_scans", "department_master")


def _chain(spark: SparkSession, base_dir: str) -> KpiChain:
    return KpiChain(spark, base_dir)


def _outputs(spark: SparkSession, job: str, base_dir: str) -> batch.Outputs:
    return batch.Outputs(job_root(spark, job, base_dir))


def _written(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    return batch.write_stage(df, _outputs(df.sparkSession, "tables", base_dir), name, as_file=False)


def _published(df: DataFrame, base_dir: str, name: str, as_file: bool = True) -> DataFrame:
    return batch.publish(df, _outputs(df.sparkSession, "tables", base_dir), name, as_file)


# cleaning ---------------------------------------------------------------------------
def clean_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, canonicalised, whole-row-deduplicated incidents."""
    return _written(_chain(spark, base_dir).clean("incidents"), base_dir, "clean_incidents")


def clean_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, canonicalised, whole-row-deduplicated findings."""
    return _written(_chain(spark, base_dir).clean("findings"), base_dir, "clean_findings")


def clean_awareness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, canonicalised, whole-row-deduplicated phishing-campaign results."""
    return _written(_chain(spark, base_dir).clean("awareness"), base_dir, "clean_awareness")


def clean_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, canonicalised, whole-row-deduplicated patch scans."""
    return _written(_chain(spark, base_dir).clean("patch"), base_dir, "clean_patch")


def clean_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department master with null tokens, stripped alias-mapped names, duplicates removed."""
    return _written(_chain(spark, base_dir).clean_departments, base_dir, "clean_departments")


def department_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per canonical department name: the master row with the lowest key."""
    return _published(_chain(spark, base_dir).dim, base_dir, "department_dim", as_file=False)


def department_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that several cleaned master rows claim, with the key the dimension keeps."""
    return departments.department_name_conflicts(_chain(spark, base_dir).clean_departments)


def canonical_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw department text in the facts, its canonical value and whether it is known."""
    chain = _chain(spark, base_dir)
    raw = None
    for dataset in DATASETS:
        part = chain.raw_fact(dataset).select("department")
        raw = part if raw is None else raw.unionByName(part)
    return departments.canonical_departments(raw, chain.aliases, chain.dim)


def _raw_tables(chain: KpiChain, tables=PROFILED_RAW) -> dict[str, DataFrame]:
    return {t: chain.raw(t) for t in tables}


def coercion_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per typed column, raw values that are present but fail to parse."""
    chain = _chain(spark, base_dir)
    typed = {
        RAW_TABLE[d]: {"dates": DATE_COLUMNS[d], "decimals": DECIMAL_COLUMNS[d], "wholes": WHOLE_COLUMNS[d]}
        for d in DATASETS
    }
    return profile.coercion_failures(_raw_tables(chain, tuple(typed)), typed)


def header_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and normalised header of every column of the five raw tables."""
    chain = _chain(spark, base_dir)
    return profile.header_normalization(spark, {t: chain.as_exported(t) for t in PROFILED_RAW})


# enrichment -------------------------------------------------------------------------
def enriched_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents with quarter, resolution days, critical/open/SLA flags and the dimension."""
    return _published(_chain(spark, base_dir).enriched("incidents"), base_dir, batch.ENRICHED_TABLE["incidents"])


def enriched_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings with quarter, age, critical/open/risk flags and the dimension."""
    return _published(_chain(spark, base_dir).enriched("findings"), base_dir, batch.ENRICHED_TABLE["findings"])


def enriched_awareness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaigns with fail and click rates, the high-failure flag and the dimension."""
    return _published(_chain(spark, base_dir).enriched("awareness"), base_dir, batch.ENRICHED_TABLE["awareness"])


def enriched_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scans with computed compliance, gap, the low-compliance flag and the dimension."""
    return _published(_chain(spark, base_dir).enriched("patch"), base_dir, batch.ENRICHED_TABLE["patch"])


# KPIs -------------------------------------------------------------------------------
def kpi_open_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open incidents per department, business unit and creation quarter."""
    return kpi.kpi_open_incidents(_chain(spark, base_dir).enriched("incidents"))


def kpi_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open critical and high-risk findings per department, business unit and quarter."""
    return kpi.kpi_findings(_chain(spark, base_dir).enriched("findings"))


def kpi_awareness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean phishing fail, click and completion rates per group."""
    return kpi.kpi_awareness(_chain(spark, base_dir).enriched("awareness"))


def kpi_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean computed compliance and gap per group."""
    return kpi.kpi_patch(_chain(spark, base_dir).enriched("patch"))


def kpi_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days to resolve per creation-quarter group."""
    return kpi.kpi_resolution(_chain(spark, base_dir).enriched("incidents"))


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consolidated department-by-quarter KPI table."""
    return _published(_chain(spark, base_dir).kpi_summary, base_dir, "kpi_summary").orderBy(*kpi.kpi_order())


# reports ----------------------------------------------------------------------------
def kpi_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 1: the KPI table for management."""
    return reports.kpi_overview(_chain(spark, base_dir).kpi_summary)


def findings_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 2: groups exposed by open critical or high-risk findings."""
    return reports.findings_exposure(_chain(spark, base_dir).kpi_summary)


def sla_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3: incident volume, SLA breaches and resolution time per group."""
    return reports.sla_performance(_chain(spark, base_dir).enriched("incidents"))


def awareness_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 4: phishing exposure per group from summed counts."""
    return reports.awareness_risk(_chain(spark, base_dir).enriched("awareness"))


def patch_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 5: patch exposure per group from summed counts."""
    return reports.patch_risk(_chain(spark, base_dir).enriched("patch"))


def risk_prioritisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 7: department-quarters ranked by the risk priority score."""
    return reports.risk_prioritisation(_chain(spark, base_dir).kpi_summary)


def business_unit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 8: one line per business unit with its highest risk score."""
    return reports.business_unit_summary(_chain(spark, base_dir).kpi_summary)


def business_unit_quarter_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 8 per quarter."""
    return reports.business_unit_quarter_summary(_chain(spark, base_dir).kpi_summary)


def top_risk_departments_per_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-priority departments of each quarter with their rank."""
    return reports.top_risk_departments_per_quarter(_chain(spark, base_dir).kpi_summary)


def kpi_quarter_over_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each department's risk score against the previous calendar quarter."""
    return reports.kpi_quarter_over_quarter(_chain(spark, base_dir).kpi_summary)


def open_findings_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open findings backlog age per group."""
    return reports.open_findings_aging(_chain(spark, base_dir).enriched("findings"))


def incident_flow_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents opened, resolved and left open per department and quarter, each in its latest version."""
    chain = _chain(spark, base_dir)
    latest = state.latest_versions(chain.clean_values("incidents"), "incident_id")
    return reports.incident_flow_by_quarter(features.enrich(latest, "incidents", chain.dim))


def resolution_time_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median days to resolve per department and quarter, without the bias of leaving out open incidents."""
    chain = _chain(spark, base_dir)
    latest = state.latest_versions(chain.clean_values("incidents"), "incident_id")
    return reports.resolution_time_survival(features.enrich(latest, "incidents", chain.dim))


def kpi_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals for every management level, from the whole company down to a department, per quarter and overall."""
    chain = _chain(spark, base_dir)
    return reports.kpi_rollup(*[chain.enriched(d) for d in ("incidents", "awareness", "patch")])


def kpi_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weeks in which a department's phishing, patch or resolution figures shifted for good."""
    chain = _chain(spark, base_dir)
    return change_points.kpi_change_points({d: chain.enriched(d) for d in ("incidents", "awareness", "patch")})


def critical_exposure_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of each quarter on which a department had a critical finding open, each finding in its latest version."""
    chain = _chain(spark, base_dir)
    latest = state.latest_versions(chain.clean_values("findings"), "finding_id")
    return reports.critical_exposure_days(features.enrich(latest, "findings", chain.dim))


def incidents_around_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents in the 30 days before and after phishing campaigns, by business unit and category."""
    chain = _chain(spark, base_dir)
    latest = state.latest_versions(chain.clean_values("incidents"), "incident_id")
    return reports.incidents_around_campaigns(features.enrich(latest, "incidents", chain.dim), chain.clean_values("awareness"))


def quarter_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far late exports moved each department's risk score after its quarter had closed."""
    chain = _chain(spark, base_dir)
    return reports.quarter_close_restatement({d: chain.enriched(d) for d in DATASETS})


def incident_backlog_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open incidents per department and business unit, counted in bands of age."""
    return reports.incident_backlog_by_age_band(_chain(spark, base_dir).enriched("incidents"))


def sla_breaches_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """SLA breach volume and rate per creation quarter and normalised severity."""
    return reports.sla_breaches_by_severity(_chain(spark, base_dir).enriched("incidents"))


# quality ----------------------------------------------------------------------------
def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affected rows of each of the 18 rules, zeros included, sorted for review."""
    summary = _published(_chain(spark, base_dir).quality_summary, base_dir, "data_quality_summary")
    return summary.orderBy(*quality.summary_order())


def quality_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation with its evidence columns in one fixed wide schema."""
    return _published(_chain(spark, base_dir).quality_details, base_dir, "data_quality_details")


def quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 6: the rules that fired."""
    return reports.quality_issues(_chain(spark, base_dir).quality_summary)


def _rule_flags(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    chain = _chain(spark, base_dir)
    clean_cols = chain.clean(dataset).columns
    names = [r.query_name for r in quality.rules_for(dataset)]
    return chain.flagged(dataset).select(*clean_cols, *names)


def incident_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned incident with one boolean per incidents rule."""
    return _rule_flags(spark, base_dir, "incidents")


def findings_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned finding with one boolean per findings rule."""
    return _rule_flags(spark, base_dir, "findings")


def awareness_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned campaign result with one boolean per awareness rule."""
    return _rule_flags(spark, base_dir, "awareness")


def patch_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned scan with one boolean per patch rule."""
    return _rule_flags(spark, base_dir, "patch")


def violations_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows per rule, department and business unit."""
    chain = _chain(spark, base_dir)
    parts = [quality.violations_by_department(chain.violating(d), d) for d in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def department_data_quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments ranked per quarter by the share of their rows that break no rule."""
    chain = _chain(spark, base_dir)
    return quality.department_data_quality_score({d: chain.flagged(d) for d in DATASETS})


def violation_subgroups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The combinations of attributes under which a rule is broken unusually often."""
    chain = _chain(spark, base_dir)
    return subgroups.violation_subgroups({d: chain.flagged(d) for d in DATASETS})


def orphan_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department values the dimension does not know, with their cleaned row counts."""
    chain = _chain(spark, base_dir)
    orphans = {
        d: quality.rule_violations(chain.violating(d), quality.RULES_BY_QUERY[f"{d}_not_in_master"])
        for d in DATASETS
    }
    return departments.orphan_departments(orphans)


def department_spelling_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest known name for every department the master does not know, to extend the aliases."""
    return departments.department_spelling_suggestions(orphan_departments(spark, base_dir), _chain(spark, base_dir).dim)


def _rule_query(rule_name: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        rule = quality.RULES_BY_QUERY[rule_name]
        return quality.rule_violations(_chain(spark, base_dir).violating(rule.dataset), rule)

    run.__name__ = rule_name
    run.__doc__ = f"Violating rows of the rule {rule_name} with its evidence columns."
    return run


resolved_date_before_created_date = _rule_query("resolved_date_before_created_date")
resolved_status_missing_resolved_date = _rule_query("resolved_status_missing_resolved_date")
open_status_with_resolved_date = _rule_query("open_status_with_resolved_date")
negative_response_hours = _rule_query("negative_response_hours")
close_date_before_open_date = _rule_query("close_date_before_open_date")
closed_status_missing_close_date = _rule_query("closed_status_missing_close_date")
open_status_with_close_date = _rule_query("open_status_with_close_date")
missing_owner_team = _rule_query("missing_owner_team")
clicks_greater_than_emails_sent = _rule_query("clicks_greater_than_emails_sent")
failures_greater_than_emails_sent = _rule_query("failures_greater_than_emails_sent")
completion_rate_out_of_range = _rule_query("completion_rate_out_of_range")
assets_compliant_greater_than_assets_total = _rule_query("assets_compliant_greater_than_assets_total")
compliance_rate_out_of_range = _rule_query("compliance_rate_out_of_range")
missing_compliance_rate = _rule_query("missing_compliance_rate")
incidents_not_in_master = _rule_query("incidents_not_in_master")
findings_not_in_master = _rule_query("findings_not_in_master")
awareness_not_in_master = _rule_query("awareness_not_in_master")
patch_not_in_master = _rule_query("patch_not_in_master")


# profiling --------------------------------------------------------------------------
def profile_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, column count and names of every dataset at each stage."""
    chain = _chain(spark, base_dir)
    stages = [("raw", t, chain.raw(t)) for t in PROFILED_RAW]
    stages += [("clean", f"clean_{d}", chain.clean(d)) for d in DATASETS]
    stages.append(("clean", "clean_departments", chain.clean_departments))
    stages += [("enriched", f"enriched_{d}", chain.enriched(d)) for d in DATASETS]
    stages.append(("kpi", "kpi_summary", chain.kpi_summary))
    return profile.profile_shape(stages)


def profile_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of each raw input."""
    return profile.profile_nulls(_raw_tables(_chain(spark, base_dir)))


def profile_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus whole-row copies in each raw input."""
    return profile.profile_duplicates(_raw_tables(_chain(spark, base_dir)))


SAMPLE_ORDER = {
    "incidents": ("exported_at", "incident_id"),
    "findings": ("exported_at", "finding_id"),
    "awareness_campaigns": ("exported_at", "department", "campaign_date"),
    "patch_scans": ("exported_at", "department", "scan_date"),
    "department_master": ("department_key",),
}


def profile_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five rows of each raw input, by export time (the master by key)."""
    return profile.profile_sample(_raw_tables(_chain(spark, base_dir)), SAMPLE_ORDER)


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept, duplicates removed and nulls per column of each cleaned dataset."""
    from kpiloom.operators.clean import clean_departments_values

    chain = _chain(spark, base_dir)
    before = {f"clean_{d}": chain.clean_values(d) for d in DATASETS}
    before["clean_departments"] = clean_departments_values(chain.raw("department_master"), chain.aliases)
    return profile.cleaning_summary(before)


def profile_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and severity vocabularies of incidents and findings."""
    chain = _chain(spark, base_dir)
    return profile.profile_categories({"incidents": chain.raw("incidents"), "findings": chain.raw("findings")})


def approx_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of every raw column."""
    return profile.approx_distinct_profile(_raw_tables(_chain(spark, base_dir)))


def mergeable_column_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's rows, filled rows and distinct values per column, alone and with all months before."""
    chain, store = _chain(spark, base_dir), job_root(spark, "column_profiles", base_dir)
    column_profiles.store_profiles({d: chain.raw_fact(d) for d in DATASETS}, store)
    return column_profiles.running_profiles(spark, store)


def export_latency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from event to export per fact and event month, to size the late-row allowance of streams."""
    chain = _chain(spark, base_dir)
    return profile.export_latency_profile({d: (chain.clean(d), features.QUARTER_SOURCE[d]) for d in DATASETS})


# batch jobs, state and streams ----------------------------------------------------
def security_kpi_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end batch run; publishes every table and returns the KPI table."""
    return batch.security_kpi_batch(spark, base_dir, _outputs(spark, "published", base_dir))


def data_quality_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaning and rule evaluation with written outputs; returns the rule counts."""
    return batch.data_quality_batch(spark, base_dir, _outputs(spark, "quality", base_dir))


def quarantine_kpi_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trusted and quarantined rows as tables; returns how far each risk score rests on quarantined rows."""
    return batch.quarantine_kpi_batch(spark, base_dir, _outputs(spark, "quarantine", base_dir))


def management_reports_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight management reports over the published tables; returns the risk ranking."""
    return batch.management_reports_batch(spark, base_dir, _outputs(spark, "published", base_dir))


def published_table_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-hoc SQL over the published tables: exposure per region and quarter.

    The tables are published anew from the exports as they are now, without the CSV files that SQL never reads.
    """
    out = batch.Outputs(job_root(spark, "sql_tables", base_dir), csv_exports=False)
    batch.security_kpi_batch(spark, base_dir, out)
    return batch.published_table_sql(spark, base_dir, out)


def _state_query(dataset: str, key: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        from kpiloom.operators.state import upsert_latest

        path = f"{job_root(spark, 'state', base_dir)}/{dataset}"
        return upsert_latest(spark, path, _chain(spark, base_dir).clean_values(dataset), key)

    return run


def incident_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the cleaned incident export into the current-state table keyed by incident_id."""
    return _state_query("incidents", "incident_id")(spark, base_dir)


def finding_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the cleaned findings export into the current-state table keyed by finding_id."""
    return _state_query("findings", "finding_id")(spark, base_dir)


def incident_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the incident export into the history table: every exported state and when it was valid.

    All versions are kept beside the history, because a late one can turn its successor into a change.
    """
    root = job_root(spark, "history", base_dir)
    versions = state.upsert_latest(spark, f"{root}/incident_versions", _chain(spark, base_dir).clean_values("incidents"), ["incident_id", "exported_at"])
    return _written(state.version_history(versions, "incident_id"), base_dir, "incident_version_history")


def incremental_kpi_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI table from stored sums, after counting in the exports year by year, as they arrived.

    Each incident and finding counts once, in its latest version. Exports counted before change nothing.
    """
    chain, store = _chain(spark, base_dir), job_root(spark, "kpi_sums", base_dir)
    facts = {d: chain.clean_values(d).withColumn("__year", F.year("exported_at")) for d in DATASETS}
    years = {r[0] for df in facts.values() for r in df.select("__year").distinct().collect()}
    for year in sorted(years, key=str):
        arrived = {d: df.where(F.col("__year").eqNullSafe(F.lit(year))).drop("__year") for d, df in facts.items()}
        incremental.apply_exports(spark, store, arrived)
    return _published(incremental.current_kpis(incremental.stored_sums(spark, store), chain.dim), base_dir, "current_kpis", as_file=False)


def _stream_query(job: str, raw_table: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        from kpiloom.streaming import streams

        root = job_root(spark, f"stream_{job}", base_dir)
        paths = streams.StreamPaths(checkpoint=f"{root}/checkpoint", result=f"{root}/result")
        landing_dir, file_glob = streams.landing_place(spark, base_dir, raw_table)
        return getattr(streams, job)(spark, landing_dir, base_dir, paths, file_glob)

    return run


def incident_quality_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-rule incident violation counts kept current by a streaming query."""
    return _stream_query("incident_quality_stream", "incidents")(spark, base_dir)


def open_incidents_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open-incident counts per group kept current by a streaming query."""
    return _stream_query("open_incidents_stream", "incidents")(spark, base_dir)


def findings_kpi_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open-critical and high-risk finding counts per group kept current by a streaming query."""
    return _stream_query("findings_kpi_stream", "findings")(spark, base_dir)


def sla_breach_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert for each incident that went 24 hours without a response, raised while incidents stream in."""
    from kpiloom.streaming import alerts, streams

    root = job_root(spark, "stream_sla_breach_alerts", base_dir)
    landing_dir, file_glob = streams.landing_place(spark, base_dir, "incidents")
    exports = streams.read_export_stream(spark, landing_dir, "incidents", file_glob)
    return alerts.sla_breach_alerts(exports, _chain(spark, base_dir).aliases, streams.StreamPaths(f"{root}/checkpoint", f"{root}/result"))
