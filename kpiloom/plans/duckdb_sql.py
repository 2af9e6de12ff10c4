"""The queries stated a second time, as DuckDB SQL over the raw tables.

Each constant is one self-contained statement over views named like the raw tables
(incidents, findings, awareness_campaigns, patch_scans, department_master,
department_aliases). They restate what a query returns, independently of the Spark
plans, so tests can compare the two engines on the same exports. The statements share
their cleaning and KPI steps through the common table expressions assembled below.
"""

from __future__ import annotations

from kpiloom.functions.parse import DECIMAL_PATTERN
from kpiloom.functions.text import NULL_TOKENS, WHITESPACE_CLASS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"
_DATE_FULL = r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"
_DECIMAL_FULL = DECIMAL_PATTERN.strip("^$")


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN {_TOKENS} THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"lower({_strip(x)})"


def _date(s: str) -> str:
    parts = f"CAST(split_part({s}, '.', 3) AS INTEGER), CAST(split_part({s}, '.', 2) AS INTEGER), CAST(split_part({s}, '.', 1) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_DATE_FULL}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', {parts}) AS DATE) END)"
    )


def _dec(s: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_DECIMAL_FULL}') "
        f"AND isfinite(try_cast({s} AS DOUBLE)) THEN try_cast({s} AS DOUBLE) END)"
    )


def _whole(s: str) -> str:
    d = _dec(s)
    return f"(CASE WHEN {d} = round({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END)"


def _rnd(x: str, n: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(18,9)), {n}) AS DOUBLE)"


def _flag(p: str) -> str:
    return f"coalesce({p}, false)"


def _quarter(d: str) -> str:
    return f"(strftime({d}, '%Y') || 'Q' || CAST(quarter({d}) AS VARCHAR))"


def _num_text(c: str) -> str:
    return f"replace({_strip(_tok(c))}, ',', '.')"


def _canonical(s_alias: str, col: str) -> str:
    return f"CASE WHEN a.alias_name IS NOT NULL THEN a.canonical_name ELSE {s_alias}.{col} END"


CLEANING_CTES = f"""
alias_map AS (
  SELECT alias_name, min(canonical_name) AS canonical_name
  FROM department_aliases WHERE alias_name IS NOT NULL GROUP BY alias_name
),
inc_s AS (
  SELECT {_tok('incident_id')} AS incident_id, {_strip(_tok('created_date'))} AS created_date,
         {_strip(_tok('resolved_date'))} AS resolved_date, {_strip(_tok('department'))} AS department,
         {_tok('severity')} AS severity, {_tok('status')} AS status, {_tok('category')} AS category,
         {_num_text('response_hours')} AS response_hours, exported_at
  FROM incidents
),
clean_incidents_all AS (
  SELECT s.incident_id, {_date('s.created_date')} AS created_date, {_date('s.resolved_date')} AS resolved_date,
         {_canonical('s', 'department')} AS department, s.severity, s.status, s.category,
         {_dec('s.response_hours')} AS response_hours, s.exported_at
  FROM inc_s s LEFT JOIN alias_map a ON s.department = a.alias_name
),
clean_incidents AS (SELECT DISTINCT * FROM clean_incidents_all),
fnd_s AS (
  SELECT {_tok('finding_id')} AS finding_id, {_strip(_tok('department'))} AS department,
         {_tok('severity')} AS severity, {_strip(_tok('open_date'))} AS open_date,
         {_strip(_tok('close_date'))} AS close_date, {_tok('status')} AS status,
         {_tok('owner_team')} AS owner_team, exported_at
  FROM findings
),
clean_findings_all AS (
  SELECT s.finding_id, {_canonical('s', 'department')} AS department, s.severity,
         {_date('s.open_date')} AS open_date, {_date('s.close_date')} AS close_date, s.status, s.owner_team,
         s.exported_at
  FROM fnd_s s LEFT JOIN alias_map a ON s.department = a.alias_name
),
clean_findings AS (SELECT DISTINCT * FROM clean_findings_all),
awr_s AS (
  SELECT {_strip(_tok('department'))} AS department, {_strip(_tok('campaign_date'))} AS campaign_date,
         {_num_text('emails_sent')} AS emails_sent, {_num_text('clicks')} AS clicks,
         {_num_text('failures')} AS failures, {_num_text('completion_rate')} AS completion_rate, exported_at
  FROM awareness_campaigns
),
clean_awareness_all AS (
  SELECT {_canonical('s', 'department')} AS department, {_date('s.campaign_date')} AS campaign_date,
         {_whole('s.emails_sent')} AS emails_sent, {_whole('s.clicks')} AS clicks, {_whole('s.failures')} AS failures,
         {_dec('s.completion_rate')} AS completion_rate, s.exported_at
  FROM awr_s s LEFT JOIN alias_map a ON s.department = a.alias_name
),
clean_awareness AS (SELECT DISTINCT * FROM clean_awareness_all),
pat_s AS (
  SELECT {_strip(_tok('department'))} AS department, {_strip(_tok('scan_date'))} AS scan_date,
         {_num_text('assets_total')} AS assets_total, {_num_text('assets_compliant')} AS assets_compliant,
         {_num_text('compliance_rate')} AS compliance_rate, exported_at
  FROM patch_scans
),
clean_patch_all AS (
  SELECT {_canonical('s', 'department')} AS department, {_date('s.scan_date')} AS scan_date,
         {_whole('s.assets_total')} AS assets_total, {_whole('s.assets_compliant')} AS assets_compliant,
         {_dec('s.compliance_rate')} AS compliance_rate, s.exported_at
  FROM pat_s s LEFT JOIN alias_map a ON s.department = a.alias_name
),
clean_patch AS (SELECT DISTINCT * FROM clean_patch_all),
dep_s AS (
  SELECT {_tok('department_key')} AS department_key, {_strip(_tok('department_name'))} AS department_name,
         {_tok('business_unit')} AS business_unit, {_tok('region')} AS region
  FROM department_master
),
clean_departments_all AS (
  SELECT s.department_key, {_canonical('s', 'department_name')} AS department_name, s.business_unit, s.region
  FROM dep_s s LEFT JOIN alias_map a ON s.department_name = a.alias_name
),
clean_departments AS (SELECT DISTINCT * FROM clean_departments_all),
department_dim AS (
  SELECT department_key, department_name, business_unit, region FROM (
    SELECT *, row_number() OVER (
      PARTITION BY department_name
      ORDER BY department_key ASC NULLS LAST, business_unit ASC NULLS FIRST, region ASC NULLS FIRST) AS rn
    FROM clean_departments)
  WHERE rn = 1
)"""

ENRICHED_CTES = f"""
enriched_incidents AS (
  SELECT c.*, {_quarter('c.created_date')} AS quarter,
         CAST(c.resolved_date - c.created_date AS INTEGER) AS resolution_days,
         {_flag(_norm('c.severity') + " = 'critical'")} AS is_critical,
         {_flag(_norm('c.status') + " IN ('open', 'in progress')")} AS is_open,
         {_flag('c.response_hours > 24')} AS sla_breach_flag,
         d.department_key, d.department_name, d.business_unit, d.region
  FROM clean_incidents c LEFT JOIN department_dim d ON c.department = d.department_name
),
enriched_findings AS (
  SELECT c.*, {_quarter('c.open_date')} AS quarter,
         CAST(coalesce(c.close_date, DATE '2026-07-12') - c.open_date AS INTEGER) AS finding_age_days,
         {_flag(_norm('c.severity') + " = 'critical'")} AS is_critical,
         {_flag(_norm('c.status') + " = 'open'")} AS is_open,
         {_flag(_norm('c.severity') + " IN ('high', 'critical')")} AS risk_flag,
         d.department_key, d.department_name, d.business_unit, d.region
  FROM clean_findings c LEFT JOIN department_dim d ON c.department = d.department_name
),
enriched_awareness AS (
  SELECT c.*, {_quarter('c.campaign_date')} AS quarter,
         CAST(c.failures AS DOUBLE) / NULLIF(c.emails_sent, 0) AS fail_rate,
         CAST(c.clicks AS DOUBLE) / NULLIF(c.emails_sent, 0) AS click_rate,
         {_flag('CAST(c.failures AS DOUBLE) / NULLIF(c.emails_sent, 0) > 0.15')} AS high_fail_rate_flag,
         d.department_key, d.department_name, d.business_unit, d.region
  FROM clean_awareness c LEFT JOIN department_dim d ON c.department = d.department_name
),
enriched_patch AS (
  SELECT c.*, {_quarter('c.scan_date')} AS quarter,
         CAST(c.assets_compliant AS DOUBLE) / NULLIF(c.assets_total, 0) AS calculated_compliance_rate,
         1.0 - CAST(c.assets_compliant AS DOUBLE) / NULLIF(c.assets_total, 0) AS compliance_gap,
         {_flag('CAST(c.assets_compliant AS DOUBLE) / NULLIF(c.assets_total, 0) < 0.90')} AS low_compliance_flag,
         d.department_key, d.department_name, d.business_unit, d.region
  FROM clean_patch c LEFT JOIN department_dim d ON c.department = d.department_name
)"""

_G = "department, business_unit, quarter"
_G_MATCH = "{a}.department IS NOT DISTINCT FROM {b}.department AND {a}.business_unit IS NOT DISTINCT FROM {b}.business_unit AND {a}.quarter IS NOT DISTINCT FROM {b}.quarter"

KPI_CTES = f"""
kpi_open_incidents AS (
  SELECT {_G}, count(*) AS open_incidents FROM enriched_incidents WHERE is_open GROUP BY {_G}
),
kpi_findings AS (
  SELECT {_G}, count(*) FILTER (WHERE is_critical AND is_open) AS open_critical_findings,
         count(*) FILTER (WHERE risk_flag) AS high_risk_findings
  FROM enriched_findings GROUP BY {_G}
),
kpi_awareness AS (
  SELECT {_G}, {_rnd('avg(fail_rate)', 4)} AS avg_fail_rate, {_rnd('avg(click_rate)', 4)} AS avg_click_rate,
         {_rnd('avg(completion_rate)', 4)} AS avg_completion_rate
  FROM enriched_awareness GROUP BY {_G}
),
kpi_patch AS (
  SELECT {_G}, {_rnd('avg(calculated_compliance_rate)', 4)} AS avg_compliance_rate,
         {_rnd('avg(compliance_gap)', 4)} AS avg_compliance_gap
  FROM enriched_patch GROUP BY {_G}
),
kpi_resolution AS (
  SELECT {_G}, {_rnd('avg(resolution_days)', 2)} AS avg_resolution_days
  FROM enriched_incidents WHERE resolution_days IS NOT NULL GROUP BY {_G}
),
kpi_keys AS (
  SELECT {_G} FROM kpi_open_incidents UNION SELECT {_G} FROM kpi_findings
  UNION SELECT {_G} FROM kpi_awareness UNION SELECT {_G} FROM kpi_patch UNION SELECT {_G} FROM kpi_resolution
),
kpi_summary AS (
  SELECT k.department, k.business_unit, k.quarter, o.open_incidents, f.open_critical_findings, f.high_risk_findings,
         a.avg_fail_rate, a.avg_click_rate, a.avg_completion_rate, p.avg_compliance_rate, p.avg_compliance_gap,
         r.avg_resolution_days
  FROM kpi_keys k
  LEFT JOIN kpi_open_incidents o ON {_G_MATCH.format(a='k', b='o')}
  LEFT JOIN kpi_findings f ON {_G_MATCH.format(a='k', b='f')}
  LEFT JOIN kpi_awareness a ON {_G_MATCH.format(a='k', b='a')}
  LEFT JOIN kpi_patch p ON {_G_MATCH.format(a='k', b='p')}
  LEFT JOIN kpi_resolution r ON {_G_MATCH.format(a='k', b='r')}
),
scored_kpi AS (
  SELECT *, CAST(4 * coalesce(open_critical_findings, 0) + 2 * coalesce(high_risk_findings, 0)
         + CASE WHEN coalesce(avg_fail_rate, 0) >= 0.15 THEN 2 ELSE 0 END
         + CASE WHEN coalesce(avg_compliance_rate, 1) < 0.85 THEN 2 ELSE 0 END
         + CASE WHEN coalesce(open_incidents, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS risk_priority_score
  FROM kpi_summary
)"""

_RULE_FLAG_SQL = {
    "incidents": (
        ("resolved_date_before_created_date", "resolved_date < created_date"),
        ("resolved_status_missing_resolved_date", f"{_norm('status')} = 'resolved' AND resolved_date IS NULL"),
        ("open_status_with_resolved_date", f"{_norm('status')} IN ('open', 'in progress') AND resolved_date IS NOT NULL"),
        ("negative_response_hours", "response_hours < 0"),
        ("incidents_not_in_master", "department_name IS NULL"),
    ),
    "findings": (
        ("close_date_before_open_date", "close_date < open_date"),
        ("closed_status_missing_close_date", f"{_norm('status')} = 'closed' AND close_date IS NULL"),
        ("open_status_with_close_date", f"{_norm('status')} = 'open' AND close_date IS NOT NULL"),
        ("missing_owner_team", "owner_team IS NULL"),
        ("findings_not_in_master", "department_name IS NULL"),
    ),
    "awareness": (
        ("clicks_greater_than_emails_sent", "clicks > emails_sent"),
        ("failures_greater_than_emails_sent", "failures > emails_sent"),
        ("completion_rate_out_of_range", "completion_rate < 0 OR completion_rate > 1"),
        ("awareness_not_in_master", "department_name IS NULL"),
    ),
    "patch": (
        ("assets_compliant_greater_than_assets_total", "assets_compliant > assets_total"),
        ("compliance_rate_out_of_range", "compliance_rate < 0 OR compliance_rate > 1"),
        ("missing_compliance_rate", "compliance_rate IS NULL"),
        ("patch_not_in_master", "department_name IS NULL"),
    ),
}
_CLEAN_COLUMNS = {
    "incidents": "incident_id, created_date, resolved_date, department, severity, status, category, response_hours, exported_at",
    "findings": "finding_id, department, severity, open_date, close_date, status, owner_team, exported_at",
    "awareness": "department, campaign_date, emails_sent, clicks, failures, completion_rate, exported_at",
    "patch": "department, scan_date, assets_total, assets_compliant, compliance_rate, exported_at",
}
_EVIDENCE = {
    "resolved_date_before_created_date": "incident_id, department, status, created_date, resolved_date, response_hours",
    "resolved_status_missing_resolved_date": "incident_id, department, status, created_date, resolved_date",
    "open_status_with_resolved_date": "incident_id, department, status, created_date, resolved_date",
    "negative_response_hours": "incident_id, department, response_hours",
    "incidents_not_in_master": "incident_id, department, created_date",
    "close_date_before_open_date": "finding_id, department, status, open_date, close_date, owner_team",
    "closed_status_missing_close_date": "finding_id, department, status, open_date, close_date",
    "open_status_with_close_date": "finding_id, department, status, open_date, close_date",
    "missing_owner_team": "finding_id, department, severity, owner_team",
    "findings_not_in_master": "finding_id, department, open_date",
    "clicks_greater_than_emails_sent": "department, campaign_date, emails_sent, clicks",
    "failures_greater_than_emails_sent": "department, campaign_date, emails_sent, failures",
    "completion_rate_out_of_range": "department, campaign_date, completion_rate",
    "awareness_not_in_master": "department, campaign_date",
    "assets_compliant_greater_than_assets_total": "department, scan_date, assets_total, assets_compliant",
    "compliance_rate_out_of_range": "department, scan_date, compliance_rate",
    "missing_compliance_rate": "department, scan_date, compliance_rate",
    "patch_not_in_master": "department, scan_date",
}


def _rule_name(query_name: str) -> str:
    return "department_not_in_master" if query_name.endswith("_not_in_master") else query_name


FLAG_CTES = ",\n".join(
    f"""{ds}_flags AS (
  SELECT *, {", ".join(f"{_flag('(' + cond + ')')} AS {name}" for name, cond in rules)}
  FROM enriched_{ds}
)"""
    for ds, rules in _RULE_FLAG_SQL.items()
)

ALL_CTES = ",".join([CLEANING_CTES, ENRICHED_CTES, KPI_CTES]) + ",\n" + FLAG_CTES


def _with(body: str) -> str:
    return f"WITH {ALL_CTES}\n{body}"


CLEAN_INCIDENTS_SQL = _with("SELECT * FROM clean_incidents")
CLEAN_FINDINGS_SQL = _with("SELECT * FROM clean_findings")
CLEAN_AWARENESS_SQL = _with("SELECT * FROM clean_awareness")
CLEAN_PATCH_SQL = _with("SELECT * FROM clean_patch")
CLEAN_DEPARTMENTS_SQL = _with("SELECT * FROM clean_departments")
DEPARTMENT_DIM_SQL = _with("SELECT * FROM department_dim")
DEPARTMENT_NAME_CONFLICTS_SQL = _with(
    """SELECT department_name, count(*) AS master_rows, count(DISTINCT business_unit) AS business_units,
       min(department_key) AS kept_key
FROM clean_departments GROUP BY department_name HAVING count(*) > 1"""
)
ENRICHED_INCIDENTS_SQL = _with("SELECT * FROM enriched_incidents")
ENRICHED_FINDINGS_SQL = _with("SELECT * FROM enriched_findings")
ENRICHED_AWARENESS_SQL = _with("SELECT * FROM enriched_awareness")
ENRICHED_PATCH_SQL = _with("SELECT * FROM enriched_patch")
KPI_OPEN_INCIDENTS_SQL = _with("SELECT * FROM kpi_open_incidents")
KPI_FINDINGS_SQL = _with("SELECT * FROM kpi_findings")
KPI_AWARENESS_SQL = _with("SELECT * FROM kpi_awareness")
KPI_PATCH_SQL = _with("SELECT * FROM kpi_patch")
KPI_RESOLUTION_SQL = _with("SELECT * FROM kpi_resolution")
KPI_SUMMARY_SQL = _with(
    "SELECT * FROM kpi_summary ORDER BY business_unit ASC NULLS LAST, department ASC NULLS LAST, quarter ASC NULLS LAST"
)
KPI_OVERVIEW_SQL = _with(
    "SELECT * FROM kpi_summary ORDER BY business_unit ASC NULLS FIRST, department ASC NULLS FIRST, quarter ASC NULLS FIRST"
)
FINDINGS_EXPOSURE_SQL = _with(
    f"""SELECT {_G}, open_critical_findings, high_risk_findings FROM kpi_summary
WHERE open_critical_findings > 0 OR high_risk_findings > 0
ORDER BY open_critical_findings DESC NULLS LAST, high_risk_findings DESC NULLS LAST,
         department ASC NULLS FIRST, quarter ASC NULLS FIRST, business_unit ASC NULLS FIRST"""
)
SLA_PERFORMANCE_SQL = _with(
    f"""SELECT {_G}, count(*) AS total_incidents, count(*) FILTER (WHERE sla_breach_flag) AS sla_breaches,
       {_rnd('100.0 * count(*) FILTER (WHERE sla_breach_flag) / count(*)', 1)} AS sla_breach_rate_pct,
       {_rnd('avg(resolution_days)', 2)} AS avg_resolution_days
FROM enriched_incidents GROUP BY {_G}
ORDER BY sla_breach_rate_pct DESC NULLS LAST, avg_resolution_days DESC NULLS LAST, total_incidents DESC NULLS LAST,
         department ASC NULLS FIRST, business_unit ASC NULLS FIRST, quarter ASC NULLS FIRST"""
)
AWARENESS_RISK_SQL = _with(
    f"""SELECT {_G}, CAST(sum(emails_sent) AS BIGINT) AS emails_sent, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(failures) AS BIGINT) AS failures,
       {_rnd('100.0 * sum(failures) / NULLIF(sum(emails_sent), 0)', 1)} AS fail_rate_pct,
       {_rnd('100.0 * sum(clicks) / NULLIF(sum(emails_sent), 0)', 1)} AS click_rate_pct,
       {_rnd('100.0 * avg(completion_rate)', 1)} AS avg_completion_rate_pct
FROM enriched_awareness GROUP BY {_G}
ORDER BY fail_rate_pct DESC NULLS LAST, click_rate_pct DESC NULLS LAST,
         department ASC NULLS FIRST, quarter ASC NULLS FIRST, business_unit ASC NULLS FIRST"""
)
PATCH_RISK_SQL = _with(
    f"""SELECT {_G}, CAST(sum(assets_total) AS BIGINT) AS assets_total,
       CAST(sum(assets_compliant) AS BIGINT) AS assets_compliant,
       CAST(sum(assets_total - assets_compliant) AS BIGINT) AS non_compliant_assets,
       {_rnd('100.0 * sum(assets_compliant) / NULLIF(sum(assets_total), 0)', 1)} AS calculated_compliance_rate_pct
FROM enriched_patch GROUP BY {_G}
ORDER BY calculated_compliance_rate_pct ASC NULLS FIRST, non_compliant_assets DESC NULLS LAST,
         department ASC NULLS FIRST, quarter ASC NULLS FIRST, business_unit ASC NULLS FIRST"""
)
RISK_PRIORITISATION_SQL = _with(
    f"""SELECT {_G}, open_critical_findings, high_risk_findings, open_incidents,
       {_rnd('avg_fail_rate * 100.0', 1)} AS fail_rate_pct, {_rnd('avg_compliance_rate * 100.0', 1)} AS compliance_rate_pct,
       {_rnd('avg_resolution_days', 2)} AS avg_resolution_days, risk_priority_score
FROM scored_kpi
ORDER BY risk_priority_score DESC NULLS LAST, open_critical_findings DESC NULLS LAST, high_risk_findings DESC NULLS LAST,
         department ASC NULLS FIRST, quarter ASC NULLS FIRST, business_unit ASC NULLS FIRST"""
)
_UNIT_MEASURES = f"""CAST(sum(coalesce(open_incidents, 0)) AS BIGINT) AS open_incidents,
       CAST(sum(coalesce(open_critical_findings, 0)) AS BIGINT) AS open_critical_findings,
       CAST(sum(coalesce(high_risk_findings, 0)) AS BIGINT) AS high_risk_findings,
       {_rnd('100.0 * avg(avg_fail_rate)', 1)} AS avg_awareness_fail_rate_pct,
       {_rnd('100.0 * avg(avg_compliance_rate)', 1)} AS avg_patch_compliance_rate_pct,
       {_rnd('avg(avg_resolution_days)', 2)} AS avg_resolution_days,
       max(risk_priority_score) AS highest_risk_priority_score"""
BUSINESS_UNIT_SUMMARY_SQL = _with(
    f"""SELECT business_unit, {_UNIT_MEASURES}
FROM scored_kpi GROUP BY business_unit
ORDER BY highest_risk_priority_score DESC NULLS LAST, open_critical_findings DESC NULLS LAST,
         high_risk_findings DESC NULLS LAST, business_unit ASC NULLS FIRST"""
)
BUSINESS_UNIT_QUARTER_SUMMARY_SQL = _with(
    f"""SELECT business_unit, quarter, {_UNIT_MEASURES}
FROM scored_kpi GROUP BY business_unit, quarter
ORDER BY business_unit ASC NULLS FIRST, quarter ASC NULLS FIRST"""
)
TOP_RISK_DEPARTMENTS_PER_QUARTER_SQL = _with(
    """SELECT quarter, CAST(rank AS INTEGER) AS rank, department, business_unit, risk_priority_score,
       open_critical_findings, high_risk_findings
FROM (SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY risk_priority_score DESC NULLS LAST,
        open_critical_findings DESC NULLS LAST, high_risk_findings DESC NULLS LAST,
        department ASC NULLS FIRST, business_unit ASC NULLS FIRST) AS rank
      FROM scored_kpi WHERE quarter IS NOT NULL)
WHERE rank <= 10 ORDER BY quarter, rank"""
)
KPI_QUARTER_OVER_QUARTER_SQL = _with(
    """SELECT c.department, c.business_unit, c.quarter, c.risk_priority_score,
       p.risk_priority_score AS previous_score, c.risk_priority_score - p.risk_priority_score AS score_change
FROM scored_kpi c
LEFT JOIN scored_kpi p
  ON c.department IS NOT DISTINCT FROM p.department AND c.business_unit IS NOT DISTINCT FROM p.business_unit
 AND p.quarter IS NOT NULL
 AND CAST(substr(p.quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(p.quarter, 6, 1) AS INTEGER)
     = CAST(substr(c.quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(c.quarter, 6, 1) AS INTEGER) - 1
WHERE c.quarter IS NOT NULL"""
)
OPEN_FINDINGS_AGING_SQL = _with(
    f"""SELECT {_G}, count(*) AS open_findings, {_rnd('avg(finding_age_days)', 2)} AS avg_age_days,
       max(finding_age_days) AS max_age_days
FROM enriched_findings WHERE is_open GROUP BY {_G}"""
)
INCIDENT_BACKLOG_BY_AGE_BAND_SQL = _with(
    """SELECT department, business_unit, count(*) AS open_incidents,
       count(*) FILTER (WHERE age BETWEEN 0 AND 7) AS age_0_7, count(*) FILTER (WHERE age BETWEEN 8 AND 30) AS age_8_30,
       count(*) FILTER (WHERE age BETWEEN 31 AND 90) AS age_31_90, count(*) FILTER (WHERE age > 90) AS age_over_90,
       count(*) FILTER (WHERE age IS NULL OR age < 0) AS age_unknown
FROM (SELECT *, DATE '2026-07-12' - created_date AS age FROM enriched_incidents WHERE is_open)
GROUP BY department, business_unit"""
)
SLA_BREACHES_BY_SEVERITY_SQL = _with(
    f"""SELECT quarter, {_norm('severity')} AS severity_label, count(*) AS incidents,
       count(*) FILTER (WHERE sla_breach_flag) AS sla_breaches,
       {_rnd('100.0 * count(*) FILTER (WHERE sla_breach_flag) / count(*)', 1)} AS breach_rate_pct
FROM enriched_incidents GROUP BY quarter, severity_label"""
)
_JUDGED_ROWS = " UNION ALL ".join(
    f"SELECT {_G}, {' OR '.join(name for name, _ in rules)} AS bad FROM {ds}_flags" for ds, rules in _RULE_FLAG_SQL.items()
)
DEPARTMENT_DATA_QUALITY_SCORE_SQL = _with(
    f"""SELECT *, CAST(rank() OVER (PARTITION BY quarter ORDER BY quality_score DESC) AS INTEGER) AS quality_rank
FROM (SELECT {_G}, count(*) AS total_rows, count(*) FILTER (WHERE NOT bad) AS clean_rows,
             count(*) FILTER (WHERE NOT bad) / count(*) AS quality_score
      FROM ({_JUDGED_ROWS}) GROUP BY {_G})"""
)
_EVENT_DATE = {"incidents": "created_date", "findings": "open_date", "awareness": "campaign_date", "patch": "scan_date"}
_LATENCIES = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, strftime({day}, '%Y-%m') AS month, CAST(exported_at AS DATE) - {day} AS days FROM clean_{ds}"
    for ds, day in _EVENT_DATE.items()
)
EXPORT_LATENCY_PROFILE_SQL = _with(
    f"""SELECT dataset, month, count(*) AS row_count, min(days) AS min_days, quantile_disc(days, 0.5) AS p50_days,
       quantile_disc(days, 0.9) AS p90_days, quantile_disc(days, 0.99) AS p99_days, max(days) AS max_days
FROM ({_LATENCIES}) GROUP BY dataset, month"""
)

_SUMMARY_PARTS = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, '{_rule_name(name)}' AS rule_name, count(*) FILTER (WHERE {name}) AS affected_rows FROM {ds}_flags"
    for ds, rules in _RULE_FLAG_SQL.items()
    for name, _ in rules
)
QUALITY_SUMMARY_COUNTS_SQL = _with(f"SELECT * FROM ({_SUMMARY_PARTS}) ORDER BY dataset, affected_rows DESC, rule_name")
QUALITY_ISSUES_COUNTS_SQL = _with(
    f"SELECT * FROM ({_SUMMARY_PARTS}) WHERE affected_rows > 0 ORDER BY dataset, affected_rows DESC, rule_name"
)

_DETAIL_COLUMNS = (
    ("incident_id", "VARCHAR"), ("department", "VARCHAR"), ("status", "VARCHAR"), ("created_date", "DATE"),
    ("resolved_date", "DATE"), ("response_hours", "DOUBLE"), ("finding_id", "VARCHAR"), ("open_date", "DATE"),
    ("close_date", "DATE"), ("owner_team", "VARCHAR"), ("severity", "VARCHAR"), ("campaign_date", "DATE"),
    ("emails_sent", "BIGINT"), ("clicks", "BIGINT"), ("failures", "BIGINT"), ("completion_rate", "DOUBLE"),
    ("scan_date", "DATE"), ("assets_total", "BIGINT"), ("assets_compliant", "BIGINT"), ("compliance_rate", "DOUBLE"),
)


def _detail_select(ds: str, name: str) -> str:
    evidence = [c.strip() for c in _EVIDENCE[name].split(",")]
    cols = ", ".join(
        f"{c if c in evidence else 'NULL'}::{t} AS {c}" for c, t in _DETAIL_COLUMNS
    )
    return f"SELECT '{ds}' AS dataset, '{_rule_name(name)}' AS rule_name, {cols} FROM {ds}_flags WHERE {name}"


QUALITY_DETAILS_SQL = _with(
    " UNION ALL ".join(_detail_select(ds, name) for ds, rules in _RULE_FLAG_SQL.items() for name, _ in rules)
)

RULE_VIOLATIONS_SQL: dict[str, str] = {
    name: _with(f"SELECT {_EVIDENCE[name]} FROM {ds}_flags WHERE {name}")
    for ds, rules in _RULE_FLAG_SQL.items()
    for name, _ in rules
}
RULE_FLAGS_SQL: dict[str, str] = {
    ds: _with(f"SELECT {_CLEAN_COLUMNS[ds]}, {', '.join(n for n, _ in rules)} FROM {ds}_flags")
    for ds, rules in _RULE_FLAG_SQL.items()
}
VIOLATIONS_BY_DEPARTMENT_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{ds}' AS dataset, '{_rule_name(name)}' AS rule_name, department, business_unit, "
        f"count(*) AS violating_rows FROM {ds}_flags WHERE {name} GROUP BY department, business_unit"
        for ds, rules in _RULE_FLAG_SQL.items()
        for name, _ in rules
    )
)
ORPHAN_DEPARTMENTS_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{ds}' AS dataset, department, count(*) AS orphan_rows FROM {ds}_flags WHERE {ds}_not_in_master GROUP BY department"
        for ds in _RULE_FLAG_SQL
    )
)
CANONICAL_DEPARTMENTS_SQL = _with(
    f"""SELECT r.raw_department,
       CASE WHEN a.alias_name IS NOT NULL THEN a.canonical_name ELSE {_strip('r.raw_department')} END AS canonical_department,
       r.fact_rows,
       EXISTS (SELECT 1 FROM department_dim d
               WHERE d.department_name = CASE WHEN a.alias_name IS NOT NULL THEN a.canonical_name
                                               ELSE {_strip('r.raw_department')} END) AS in_master
FROM (SELECT department AS raw_department, count(*) AS fact_rows FROM (
        SELECT department FROM incidents UNION ALL SELECT department FROM findings
        UNION ALL SELECT department FROM awareness_campaigns UNION ALL SELECT department FROM patch_scans)
      WHERE department IS NOT NULL AND department NOT IN {_TOKENS}
      GROUP BY department) r
LEFT JOIN alias_map a ON {_strip('r.raw_department')} = a.alias_name"""
)

_RAW_PROFILED = {
    "incidents": ("incident_id", "created_date", "resolved_date", "department", "severity", "status", "category",
                  "response_hours", "exported_at"),
    "findings": ("finding_id", "department", "severity", "open_date", "close_date", "status", "owner_team",
                 "exported_at"),
    "awareness_campaigns": ("department", "campaign_date", "emails_sent", "clicks", "failures", "completion_rate",
                            "exported_at"),
    "patch_scans": ("department", "scan_date", "assets_total", "assets_compliant", "compliance_rate", "exported_at"),
    "department_master": ("department_key", "department_name", "business_unit", "region"),
}


def _missing(c: str) -> str:
    return f"({c} IS NULL)" if c == "exported_at" else f"({c} IS NULL OR {c} IN {_TOKENS})"


PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS null_count FROM {t}"
    for t, cols in _RAW_PROFILED.items()
    for c in cols
)
PROFILE_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT "
    + ", ".join(c if c == "exported_at" else f"{_tok(c)} AS {c}" for c in cols)
    + f" FROM {t})) AS BIGINT) AS duplicate_rows"
    for t, cols in _RAW_PROFILED.items()
)
PROFILE_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS dataset, '{c}' AS column_name, label, CAST(sum(n) AS BIGINT) AS rows,
       count(raw) FILTER (WHERE label IS NOT NULL) AS spellings
FROM (SELECT {c} AS raw, CASE WHEN {c} IS NULL OR {c} IN {_TOKENS} THEN NULL ELSE {_norm(c)} END AS label,
             count(*) AS n FROM {t} GROUP BY {c}) GROUP BY label"""
    for t in ("incidents", "findings")
    for c in ("severity", "status")
)


def _summary_with_descriptions() -> str:
    from kpiloom.operators.quality import RULES

    described = " UNION ALL ".join(
        f"SELECT '{r.dataset}' AS dataset, '{r.rule_name}' AS rule_name, "
        f"count(*) FILTER (WHERE {r.query_name}) AS affected_rows, "
        f"'{r.description.replace(chr(39), chr(39) * 2)}' AS description FROM {r.dataset}_flags"
        for r in RULES
    )
    return f"SELECT * FROM ({described})"


QUALITY_SUMMARY_SQL = _with(_summary_with_descriptions() + " ORDER BY dataset, affected_rows DESC, rule_name")
QUALITY_ISSUES_SQL = _with(
    _summary_with_descriptions() + " WHERE affected_rows > 0 ORDER BY dataset, affected_rows DESC, rule_name"
)

INCIDENT_QUALITY_COUNTS_SQL = _with(
    " UNION ALL ".join(
        f"SELECT 'incidents' AS dataset, '{_rule_name(name)}' AS rule_name, "
        f"count(*) FILTER (WHERE {name}) AS affected_rows FROM incidents_flags"
        for name, _ in _RULE_FLAG_SQL["incidents"]
    )
    + " ORDER BY dataset, affected_rows DESC, rule_name"
)


def _latest_sql(table: str, key: str, columns: str) -> str:
    rest = [c.strip() for c in columns.split(",") if c.strip() not in (key, "exported_at")]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in rest)
    return _with(
        f"""SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY exported_at DESC NULLS LAST, {order}) AS rn
  FROM {table}) WHERE rn = 1"""
    )


INCIDENT_LATEST_STATE_SQL = _latest_sql("clean_incidents", "incident_id", _CLEAN_COLUMNS["incidents"])
FINDING_LATEST_STATE_SQL = _latest_sql("clean_findings", "finding_id", _CLEAN_COLUMNS["findings"])
