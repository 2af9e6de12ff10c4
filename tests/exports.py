"""A small hand-built set of raw exports covering the edge cases of every rule.

All rows are made up for the tests. Each fact row carries a comment-free, readable
shape: the ids say which case a row exercises.
"""

from __future__ import annotations

import datetime as dt

from kpiloom.sources.raw import RAW_SCHEMAS

T0 = dt.datetime(2026, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def ts(hours: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


MASTER = [
    ("DPT-0001", "Information Technology", "Technology", "EMEA"),
    ("DP-001", " Information Technology\t", "Legacy", "EMEA"),
    ("DPT-0002", "Operations", "Core Services", None),
    ("DPT-0003", "OPS", "Core Services", "APAC"),
    ("DPT-0004", "Finance", "Corporate", "N/A"),
    ("DPT-0005", "Legal", "Governance", "EMEA"),
]
ALIASES = [
    ("IT", "Information Technology"),
    ("OPS", "Operations"),
    ("Legal", "Legal"),
]
INCIDENTS = [
    # id, created, resolved, department, severity, status, category, response_hours, exported_at
    ("INC-1", "05.01.2026", "04.01.2026", "Information Technology", "High", "Resolved", "Malware", "12", ts(1)),
    ("INC-2", "5.1.2026", "N/A", "IT", "critical", " resolved ", "Phishing", "24", ts(2)),
    ("INC-2", "5.1.2026", "N/A", " IT ", "critical", " resolved ", "Phishing", "24,0", ts(2)),
    ("INC-3", "10.02.2026", "11.02.2026", "it", "Low", "Open", "Spam", "-1,5", ts(3)),
    ("INC-4", "31.02.2026", None, None, "Medium", "In Progress", "DDoS", "25", ts(4)),
    ("INC-5", "2026-03-01", "01.03.2026", "Unknown Dept", " Critical", "OPEN", None, "12h", ts(5)),
    ("INC-6", "15.04.2026", "15.04.2026", "Operations", "high", "in progress", "Outage", "24.5", ts(6)),
    ("INC-6", "15.04.2026", "15.04.2026", "Operations", "high", "in progress", "Outage", "24.5", ts(6)),
    ("INC-6", "15.04.2026", "20.04.2026", "Operations", "high", "Resolved", "Outage", "24.5", ts(7)),
    ("INC-7", "20.05.2026", None, "Unknown Dept", "Low", "Open", "Spam", "NaN", ts(8)),
]
FINDINGS = [
    # id, department, severity, open, close, status, owner_team, exported_at
    ("FND-1", "Information Technology", "Critical", "06.01.2026", None, "Open", "Blue Team", ts(1)),
    ("FND-2", "IT", "High", "10.01.2026", "09.01.2026", "Closed", "Red Cell", ts(2)),
    ("FND-3", "Operations", "critical", "01.02.2026", None, " closed ", None, ts(3)),
    ("FND-4", "Operations", "Low", "01.02.2026", "05.02.2026", "open", "   ", ts(4)),
    ("FND-5", "Finance", "Medium", "01.04.2026", None, "In Progress", "N/A", ts(5)),
    ("FND-6", None, "High", "tbd", "01.05.2026", "Closed", "Vuln Mgmt", ts(6)),
]
AWARENESS = [
    # department, campaign_date, emails_sent, clicks, failures, completion_rate, exported_at
    ("Information Technology", "15.01.2026", "100", "15", "15", "0,9", ts(1)),
    ("Information Technology", "15.02.2026", "100", "120", "10", "1,02", ts(2)),
    ("Operations", "15.01.2026", "0", "1", "3", "87", ts(3)),
    ("Operations", "15.01.2026", "50", "10", "60", "N/A", ts(4)),
    ("Finance", "15.03.2026", "1,250", "5", "5", "-0.1", ts(5)),
    ("Unknown Dept", "15.03.2026", "120,0", "12", None, "1", ts(6)),
]
PATCH = [
    # department, scan_date, assets_total, assets_compliant, compliance_rate, exported_at
    ("Information Technology", "01.01.2026", "100", "90", "0.90", ts(1)),
    ("Information Technology", "01.02.2026", "98", "101", "1,03", ts(2)),
    ("Operations", "01.01.2026", "0", "0", None, ts(3)),
    ("Operations", "01.01.2026", "200", None, "0.85", ts(4)),
    ("Legal", "01.03.2026", "1e3", "850", "93%", ts(5)),
    (None, "01.03.2026", "10", "5", "0.5", ts(6)),
]

TABLES = {
    "incidents": INCIDENTS,
    "findings": FINDINGS,
    "awareness_campaigns": AWARENESS,
    "patch_scans": PATCH,
    "department_master": MASTER,
    "department_aliases": ALIASES,
}


def write_exports(spark, folder: str, tables: dict | None = None) -> str:
    """Write the raw tables as <folder>/<table>.parquet and return the folder."""
    for name, rows in (tables or TABLES).items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
