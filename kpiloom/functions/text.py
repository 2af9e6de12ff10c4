"""Text cleaning expressions: null tokens, Unicode-aware stripping and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that exports use for "no value"; a field exactly equal to one of them is null.
NULL_TOKENS: tuple[str, ...] = (
    "", "N/A", "n/a", "NA", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters treated as whitespace when stripping: the Unicode White_Space set plus the
# four ASCII separators (0x1c-0x1f) that Python's str.strip also removes. Written as an
# explicit class so Spark's Java regex and DuckDB's RE2 strip exactly the same characters.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_TOKENS_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"
_EDGE_WS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same characters one by one, for a cheap test of the first and last character that
# lets values without padding skip the regular expression.
WHITESPACE_CHARS: tuple[str, ...] = tuple(chr(i) for i in range(0x3001) if chr(i).isspace())
_WS_CHARS_SQL = "(" + ", ".join(f"'\\u{ord(ch):04x}'" for ch in WHITESPACE_CHARS) + ")"


def quote(name: str) -> str:
    """A column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_if_token_sql(expr: str) -> str:
    """SQL form of null_if_token for a SQL expression."""
    return f"CASE WHEN {expr} IN {_TOKENS_SQL} THEN NULL ELSE {expr} END"


def strip_sql(expr: str) -> str:
    """SQL form of strip_ws (a raw string literal keeps the regex's backslashes)."""
    padded = f"substring({expr}, 1, 1) IN {_WS_CHARS_SQL} OR substring({expr}, -1, 1) IN {_WS_CHARS_SQL}"
    return f"CASE WHEN {padded} THEN regexp_replace({expr}, r'{_EDGE_WS}', '') ELSE {expr} END"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c




def _is_token(c: Column | str) -> Column:
    """c IN (null tokens). A column name becomes one SQL expression, which is much cheaper
    to build than nineteen literal columns."""
    if isinstance(c, str):
        quoted = "`" + c.replace("`", "``") + "`"
        return F.expr(f"{quoted} IN {_TOKENS_SQL}")
    return c.isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """Null when the value is null or exactly one of NULL_TOKENS; otherwise the value unchanged."""
    return F.when(~_is_token(c), _col(c))


def is_missing(c: Column | str) -> Column:
    """True when the raw value is null or a null token (no stripping first); never null."""
    return _col(c).isNull() | _is_token(c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's trim only removes spaces).

    Values whose first and last characters are not whitespace skip the regular expression.
    A column name becomes one SQL expression, which is much cheaper to build.
    """
    if isinstance(c, str):
        return F.expr(strip_sql(quote(c)))
    padded = F.substring(c, 1, 1).isin(*WHITESPACE_CHARS) | F.substring(c, -1, 1).isin(*WHITESPACE_CHARS)
    return F.when(padded, F.regexp_replace(c, _EDGE_WS, "")).otherwise(c)


def norm(c: Column | str) -> Column:
    """Comparison form of a label: stripped and lower-cased. The stored value keeps its case."""
    return F.lower(strip_ws(c))
