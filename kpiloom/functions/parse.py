"""Lenient parsers for exported text: day-first dates, decimal-comma numbers, whole counts.

Every parser returns null for a value it cannot read exactly, never raises, and stays a
built-in expression so it runs inside whole-stage code generation.

Parsing is split in steps (strip, read, validate) that refer to the previous step's
result. The Column functions below nest the steps; `parse_columns` applies them as
chained projections instead, so that the optimizer keeps each regular expression
evaluated once per value rather than once per reference.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.text import _col, null_if_token_sql, quote, strip_sql, strip_ws

# day.month.year with one- or two-digit day and month and a four-digit year.
DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
DAY_FIRST_DATE_FORMAT = "d.M.yyyy"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INF = float("inf")


def _read_date(stripped: Column) -> Column:
    return F.when(stripped.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(stripped, DAY_FIRST_DATE_FORMAT))


def _read_number(stripped: Column) -> Column:
    dotted = F.translate(stripped, ",", ".")
    return F.when(dotted.rlike(DECIMAL_PATTERN), dotted.try_cast("double"))


def _finite(number: Column) -> Column:
    return F.when(F.abs(number) < F.lit(_INF), number)


def _whole(text: Column) -> Column:
    """The double tells tiny fractions from none, the decimal keeps all digits of large counts."""
    number, exact = text.try_cast("double"), text.try_cast("decimal(38,18)")
    return F.when((number == F.round(number, 0)) & (exact == F.floor(exact)), exact.try_cast("bigint"))


def parse_day_first_date(c: Column | str) -> Column:
    """Strip, then read day.month.year; a shape mismatch or an impossible day gives null."""
    return _read_date(strip_ws(_col(c)))


def parse_decimal(c: Column | str) -> Column:
    """Strip, turn every comma into a dot and read a finite decimal number, else null.

    '6,7' is 6.7, '1.234,5' is null, '12h' and '87%' are null, '1e3' is 1000.0. The regex
    guard rejects what a bare cast would accept ('NaN', 'Infinity', '12d').
    """
    return _finite(_read_number(strip_ws(_col(c))))


def parse_whole(c: Column | str) -> Column:
    """parse_decimal, and the number must be whole: '120,0' is 120, '1,250' is null."""
    dotted = F.translate(strip_ws(_col(c)), ",", ".")
    return _whole(F.when(dotted.rlike(DECIMAL_PATTERN), dotted))


def _date_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} RLIKE r'{DAY_FIRST_DATE_PATTERN}' "
        f"THEN try_to_date({expr}, '{DAY_FIRST_DATE_FORMAT}') END"
    )


def _number_text_sql(expr: str) -> str:
    dotted = f"translate({expr}, ',', '.')"
    return f"CASE WHEN {dotted} RLIKE r'{DECIMAL_PATTERN}' THEN {dotted} END"


def _number_sql(expr: str) -> str:
    return f"try_cast({_number_text_sql(expr)} AS DOUBLE)"


def _finite_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def _whole_sql(expr: str) -> str:
    number, exact = f"try_cast({expr} AS DOUBLE)", f"try_cast({expr} AS DECIMAL(38,18))"
    return f"CASE WHEN {number} = round({number}, 0) AND {exact} = floor({exact}) THEN try_cast({exact} AS BIGINT) END"


def parse_columns(
    df: DataFrame,
    dates: Iterable[str] = (),
    decimals: Iterable[str] = (),
    wholes: Iterable[str] = (),
    null_tokens: bool = True,
) -> DataFrame:
    """Parse text columns in place: null tokens, strip, then date / decimal / whole number.

    Same results as the Column functions, written as three chained projections of SQL
    expressions: each strip and each regular expression runs once per value, and the
    plan is built with one call per column instead of one per sub-expression.
    """
    dates, decimals, wholes = list(dates), list(decimals), list(wholes)
    typed = set(dates) | set(decimals) | set(wholes)
    cols = df.columns

    def step(expr_for) -> list[str]:
        return [f"{expr_for(quote(c), c)} AS {quote(c)}" if c in typed else quote(c) for c in cols]

    def stripped(q: str, c: str) -> str:
        return strip_sql(null_if_token_sql(q) if null_tokens else q)

    def read(q: str, c: str) -> str:
        if c in wholes:
            return _number_text_sql(q)
        return _date_sql(q) if c in dates else _number_sql(q)

    def validate(q: str, c: str) -> str:
        if c in dates:
            return q
        return _whole_sql(q) if c in wholes else _finite_sql(q)

    return df.selectExpr(*step(stripped)).selectExpr(*step(read)).selectExpr(*step(validate))


def quarter_of(c: Column | str) -> Column:
    """Calendar-quarter label such as '2025Q3'; null for a null date."""
    return F.date_format(_col(c), "yyyy'Q'Q")
