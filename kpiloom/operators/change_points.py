"""Dates when a department's weekly figures shifted for good, by penalised segmentation.

A series is cut where the values on both sides keep to different levels. Each cut must pay for
itself: it has to bring the values closer to their stretch's mean by more than weekly noise would.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values in a stretch at least, and the price of a cut in units of noise times the logarithm of the length.
LEAST_WEEKS = 4
PENALTY = 3.0

#: The weekly figures: the date that tells the week and the column that is averaged.
FIGURES = {
    "fail_rate": ("awareness", "campaign_date", "fail_rate"),
    "compliance_rate": ("patch", "scan_date", "calculated_compliance_rate"),
    "resolution_days": ("incidents", "created_date", "resolution_days"),
}
SHIFTS = "department string, business_unit string, kpi string, week_start date, mean_before double, mean_after double"


def best_cuts(values: np.ndarray, shortest: int = LEAST_WEEKS, penalty: float = PENALTY) -> list[int]:
    """Where to cut a series so that squared distances from the stretches' means plus penalties are least.

    Among equal totals the fewest cuts win, then the earliest. Every cut is tried against the best
    way to cut what lies before it, so the answer is exact.
    """
    n = len(values)
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n) if n > 1 else 0.0
    if n < 2 * shortest or price == 0:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    close = 1e-12 * squares[-1]
    # For each end: the least total up to it, and the cuts that give it, as their number and places.
    least, ways = np.full(n + 1, np.inf), {0: (-1, [])}
    least[0] = -price
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = least[starts] + price + spread
        equal = np.flatnonzero(totals <= totals.min() + close).tolist()
        *ways[end], start = min((ways[k][0] + 1, [*ways[k][1], k] if k else [], k) for k in equal)
        least[end] = totals[start]
    return ways[n][1]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.dropna(subset="week").sort_values("week")
    values = series["value"].to_numpy()
    cuts = best_cuts(values)
    means = [part.mean() for part in np.split(values, cuts) if len(part)]
    out = series.iloc[cuts][["department", "business_unit", "kpi", "week"]].rename(columns={"week": "week_start"})
    return out.assign(mean_before=means[:-1], mean_after=means[1:])


def kpi_change_points(facts: dict[str, DataFrame]) -> DataFrame:
    """One row per lasting shift: department, business_unit, kpi, week_start, mean_before, mean_after.

    `facts` are the enriched facts by name. Weeks run from Monday; those without a value are skipped.
    Spark averages the rows to one value per week first, so a series has at most as many rows as weeks.
    Missing values and dates are dropped after that: a filter on the rows would parse each of them again.
    """
    weekly = [
        facts[fact].groupBy("department", "business_unit", F.trunc(day, "week").alias("week"))
        .agg(F.avg(value).alias("value"))
        .where(F.col("value").isNotNull())
        .withColumn("kpi", F.lit(kpi))
        for kpi, (fact, day, value) in FIGURES.items()
    ]
    return reduce(DataFrame.unionByName, weekly).groupBy("department", "business_unit", "kpi").applyInPandas(_shifts, SHIFTS)
