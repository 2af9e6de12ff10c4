"""Numeric helpers: two-valued flags, null-safe division and reproducible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.functions.text import _col

# Values below this magnitude are rounded through DECIMAL(18,9); larger ones directly.
_DECIMAL_SAFE = 1e9


def flag(predicate: Column) -> Column:
    """A boolean that is false, never null, when the predicate is unknown."""
    return F.coalesce(predicate, F.lit(False))


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; null when either is null or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rnd(c: Column | str, places: int) -> Column:
    """Round to `places` decimals, halves away from zero, after first fixing 9 decimals.

    Rounding the binary double directly makes near-ties such as 1.005 depend on the
    engine; going through DECIMAL(18,9) first makes every engine agree.
    """
    c = _col(c)
    via_decimal = F.round(c.cast("decimal(18,9)"), places).cast("double")
    return F.when(F.abs(c) < F.lit(_DECIMAL_SAFE), via_decimal).otherwise(F.round(c, places))
