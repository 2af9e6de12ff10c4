"""Cleaning of the four fact exports: headers, null tokens, departments, dates, numbers, dedup.

Each cleaner is one projection followed by one whole-row deduplication. The alias map is
applied with a broadcast join of the (small, size-checked) alias table, so the only
shuffle is the deduplication itself, which pre-aggregates on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.text import null_if_token_sql, quote, strip_sql
from kpiloom.functions.parse import parse_columns

# How each fact column is typed; columns not listed keep their exported text.
DATE_COLUMNS = {
    "incidents": ("created_date", "resolved_date"),
    "findings": ("open_date", "close_date"),
    "awareness": ("campaign_date",),
    "patch": ("scan_date",),
}
DECIMAL_COLUMNS = {
    "incidents": ("response_hours",),
    "findings": (),
    "awareness": ("completion_rate",),
    "patch": ("compliance_rate",),
}
WHOLE_COLUMNS = {
    "incidents": (),
    "findings": (),
    "awareness": ("emails_sent", "clicks", "failures"),
    "patch": ("assets_total", "assets_compliant"),
}
# Cleaned column order of each fact.
CLEAN_COLUMNS = {
    "incidents": (
        "incident_id", "created_date", "resolved_date", "department", "severity", "status",
        "category", "response_hours", "exported_at",
    ),
    "findings": (
        "finding_id", "department", "severity", "open_date", "close_date", "status",
        "owner_team", "exported_at",
    ),
    "awareness": (
        "department", "campaign_date", "emails_sent", "clicks", "failures", "completion_rate",
        "exported_at",
    ),
    "patch": (
        "department", "scan_date", "assets_total", "assets_compliant", "compliance_rate",
        "exported_at",
    ),
}
# Raw table behind each dataset name.
RAW_TABLE = {
    "incidents": "incidents",
    "findings": "findings",
    "awareness": "awareness_campaigns",
    "patch": "patch_scans",
}


def clean_header(name: str) -> str:
    """' Created Date' -> 'created_date': strip, lower-case, each single space to '_'."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its clean header; runs of spaces are not collapsed."""
    return df.toDF(*[clean_header(c) for c in df.columns])


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """The alias table as a lookup keyed by alias_name, one row per alias.

    Aliases are matched exactly and case-sensitively. Should an alias appear twice, the
    smallest canonical name wins, so the mapping stays a function.
    """
    return (
        aliases.where(F.col("alias_name").isNotNull())
        .groupBy("alias_name")
        .agg(F.min("canonical_name").alias("canonical_name"))
    )


def _alias_side(aliases: DataFrame) -> DataFrame:
    return aliases.selectExpr("alias_name AS __alias", "canonical_name AS __canonical")


_CANONICAL_SQL = "CASE WHEN __alias IS NOT NULL THEN __canonical ELSE __stripped END"


def canonicalize_department(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace `column` by its canonical department: strip, then map an exact alias.

    `aliases` is the result of alias_lookup, ideally broadcast. Unknown values pass
    unchanged; null stays null.
    """
    staged = df.selectExpr("*", f"{strip_sql(null_if_token_sql(quote(column)))} AS __stripped")
    joined = staged.join(_alias_side(aliases), F.col("__stripped") == F.col("__alias"), "left")
    return joined.selectExpr(
        *[f"{_CANONICAL_SQL} AS {quote(c)}" if c == column else quote(c) for c in df.columns]
    )


def clean_values(raw: DataFrame, dataset: str, aliases: DataFrame) -> DataFrame:
    """Every value cleaned and typed, before the final deduplication (one row per raw row).

    Null tokens and the stripped department, the alias join, then token nulling,
    stripping and parsing of the typed columns: projections and a broadcast join, all
    inside one generated-code stage.
    """
    df = normalize_headers(raw)
    columns = CLEAN_COLUMNS[dataset]
    typed = DATE_COLUMNS[dataset] + DECIMAL_COLUMNS[dataset] + WHOLE_COLUMNS[dataset]

    def first(c: str) -> str:
        q = quote(c)
        if c == "exported_at":
            return q
        if c == "department":
            return f"{strip_sql(null_if_token_sql(q))} AS __stripped"
        if c in typed:
            return q
        return f"{null_if_token_sql(q)} AS {q}"

    staged = df.selectExpr(*[first(c) for c in columns])
    joined = staged.join(_alias_side(aliases), F.col("__stripped") == F.col("__alias"), "left")
    canonical = joined.selectExpr(
        *[f"{_CANONICAL_SQL} AS department" if c == "department" else quote(c) for c in columns]
    )
    return parse_columns(
        canonical,
        dates=DATE_COLUMNS[dataset],
        decimals=DECIMAL_COLUMNS[dataset],
        wholes=WHOLE_COLUMNS[dataset],
    )


def clean_fact(raw: DataFrame, dataset: str, aliases: DataFrame) -> DataFrame:
    """Typed, canonicalised fact with fully equal rows kept once (nulls compare equal).

    Deduplication comes last, so rows that differ only by padding, alias spelling or
    decimal mark collapse; rows sharing only an id all stay.
    """
    return clean_values(raw, dataset, aliases).dropDuplicates()


def clean_departments_values(master: DataFrame, aliases: DataFrame) -> DataFrame:
    """Department master with null tokens nulled and names stripped and alias-mapped."""
    df = normalize_headers(master).selectExpr(
        *[f"{null_if_token_sql(quote(c))} AS {quote(c)}" for c in ("department_key", "department_name", "business_unit", "region")]
    )
    return canonicalize_department(df, "department_name", aliases).select(
        "department_key", "department_name", "business_unit", "region"
    )


def clean_departments(master: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleaned master, fully equal rows kept once; several rows may share a name."""
    return clean_departments_values(master, aliases).dropDuplicates()

