"""Column expressions shared by every job: null tokens, stripping, parsing, rounding."""

from kpiloom.functions.text import NULL_TOKENS, is_missing, norm, null_if_token, strip_ws
from kpiloom.functions.parse import parse_day_first_date, parse_decimal, parse_whole, quarter_of
from kpiloom.functions.numeric import flag, rnd, safe_div

__all__ = [
    "NULL_TOKENS",
    "flag",
    "is_missing",
    "norm",
    "null_if_token",
    "parse_day_first_date",
    "parse_decimal",
    "parse_whole",
    "quarter_of",
    "rnd",
    "safe_div",
    "strip_ws",
]
