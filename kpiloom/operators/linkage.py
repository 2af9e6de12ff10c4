"""Finds records that probably describe one event under two ids, with weights learned from the data.

Records are compared within blocks (say, one department and day) on some fields, each of which
agrees or not. Duplicates agree on nearly all fields, strangers only by chance; how often each
happens is learned by expectation-maximisation, without labelled examples.

The number of pairs grows with the square of a block, so pairs are never listed to learn from. Only
how many pairs show each pattern of agreement matters, and that follows from how many records share
each combination of values. Pairs are formed only where their pattern makes them duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions import norm

#: Where learning starts, and the change of all probabilities below which it ends.
FIRST_SHARE, FIRST_MATCH, FIRST_CHANCE = 0.1, 0.9, 0.1
PRECISION = 1e-9
#: Records whose pairs a task counts together.
RECORDS_AT_ONCE = 200_000


@dataclass(frozen=True)
class MatchModel:
    """The share of duplicates among the pairs, and how often each field agrees in duplicates and by chance."""

    share: float
    match: tuple[float, ...]
    chance: tuple[float, ...]

    def probability(self, pattern: int) -> float:
        """That a pair is a duplicate if the fields whose bits are set agree and the others do not."""
        def likelihood(rates: tuple[float, ...]) -> float:
            return math.prod(p if pattern >> k & 1 else 1 - p for k, p in enumerate(rates))

        duplicate, stranger = self.share * likelihood(self.match), (1 - self.share) * likelihood(self.chance)
        return duplicate / (duplicate + stranger) if duplicate + stranger else 0.0


def agreeing_pairs(records: pd.DataFrame, block: Sequence[str], fields: Sequence[str]) -> list[int]:
    """For each set of fields, given by its bits: the pairs in a common block that agree on these fields at least."""
    group = records.groupby(list(block), sort=False).ngroup().to_numpy()
    values = [pd.factorize(records[f])[0] for f in fields]  # -1 stands for null
    pairs, alike = [], {}
    for p in range(1 << len(fields)):
        rows = np.arange(len(records))
        if p:
            k = p.bit_length() - 1
            rows, group = alike[p ^ (1 << k)]
            value = values[k][rows]
            rows, group = rows[value >= 0], (group * (values[k].max() + 1) + value)[value >= 0]
        _, group, n = np.unique(group, return_inverse=True, return_counts=True)
        pairs.append(int((n * (n - 1) // 2).sum()))
        # A record that is alone with its values is in no pair that agrees on more.
        alike[p] = rows[n[group] > 1], group[n[group] > 1]
    return pairs


def pattern_counts(records: DataFrame, block: Sequence[str], fields: Sequence[str]) -> dict[int, int]:
    """How many pairs of records in a common block agree on exactly the fields whose bits are set.

    Nulls agree with nothing, and a record with a null in `block` is in no block. Whole blocks are dealt
    into parts of about RECORDS_AT_ONCE records, so a task's memory does not grow with the table.
    """
    kinds = dict(records.dtypes)

    def text(c: str) -> Column:
        # Adding zero makes -0.0 and 0.0, which are equal, the same text.
        return (F.col(c) + F.lit(0.0) if kinds[c] in ("float", "double") else F.col(c)).cast("string").alias(c)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [b for b in batches if len(b)]:
            yield pd.DataFrame(enumerate(agreeing_pairs(pd.concat(parts, ignore_index=True), block, fields)), columns=["fields", "pairs"])

    known = records.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in block])).select(*[text(c) for c in (*block, *fields)])
    dealt = known.repartition(known.count() // RECORDS_AT_ONCE + 1, *block)
    counted = dealt.mapInPandas(run, "fields int, pairs long").groupBy("fields").agg(F.sum(F.col("pairs").cast("decimal(38,0)")).alias("pairs"))
    at_least = {r["fields"]: int(r["pairs"]) for r in counted.collect()}
    full = (1 << len(fields)) - 1
    # Pairs that agree on some fields at least, less those that agree on more.
    return {
        p: sum((-1) ** (q ^ p).bit_count() * at_least.get(q, 0) for q in range(full + 1) if q & p == p) for p in range(full + 1)
    }


def learn_matches(counts: Mapping[int, int], fields: int) -> MatchModel | None:
    """Fits the model to the patterns of all pairs by expectation-maximisation; None without pairs."""
    total = sum(counts.values())
    if not total:
        return None
    model = MatchModel(FIRST_SHARE, (FIRST_MATCH,) * fields, (FIRST_CHANCE,) * fields)
    while True:
        weight = {p: n * model.probability(p) for p, n in counts.items()}
        duplicates = sum(weight.values())
        strangers = total - duplicates

        def agreeing(of: Mapping[int, float], all_of: float, before: tuple[float, ...]) -> tuple[float, ...]:
            return tuple(sum(n for p, n in of.items() if p >> k & 1) / all_of if all_of > 0 else before[k] for k in range(fields))

        new = MatchModel(
            duplicates / total, agreeing(weight, duplicates, model.match),
            agreeing({p: n - weight[p] for p, n in counts.items()}, strangers, model.chance),
        )
        moved = max(abs(a - b) for a, b in zip((new.share, *new.match, *new.chance), (model.share, *model.match, *model.chance), strict=True))
        model = new
        if moved < PRECISION:
            return model


def likely_duplicates(
    records: DataFrame, key: str, block: Sequence[str], fields: Sequence[str], least: float = 0.9
) -> DataFrame:
    """Pairs of records that are duplicates with a probability of at least `least`.

    Returns `key` and other_`key`, the smaller first, and match_probability.
    """
    schema = f"{key} string, other_{key} string, match_probability double"
    model = learn_matches(pattern_counts(records, block, fields), len(fields))
    likely = {} if model is None else {p: q for p in range(1 << len(fields)) if (q := model.probability(p)) >= least}
    if not likely:
        return records.sparkSession.createDataFrame([], schema)

    one = records.select(*[F.col(c).alias(f"{c}_1") for c in (key, *block, *fields)])
    other = records.select(*[F.col(c).alias(f"{c}_2") for c in (key, *block, *fields)])
    agrees = [F.coalesce(F.col(f"{f}_1") == F.col(f"{f}_2"), F.lit(False)) for f in fields]
    pattern = reduce(Column.__add__, [a.cast("int") * (1 << k) for k, a in enumerate(agrees)])
    chances = F.create_map(*[F.lit(x) for item in likely.items() for x in item])

    # Each pair comes from the first of the smallest likely patterns that its own one contains.
    smallest = [p for p in likely if not any(q != p and q & p == q for q in likely)]
    found = []
    for k, p in enumerate(smallest):
        equal = [f"{c}_1 = {c}_2" for c in (*block, *[f for j, f in enumerate(fields) if p >> j & 1])]
        pairs = one.join(other, F.expr(" AND ".join([*equal, f"{key}_1 < {key}_2"]))).withColumn("__pattern", pattern)
        for q in smallest[:k]:
            pairs = pairs.where(F.col("__pattern").bitwiseAND(q) != q)
        found.append(pairs.select(F.col(f"{key}_1").alias(key), F.col(f"{key}_2").alias(f"other_{key}"), chances[F.col("__pattern")].alias("match_probability")))
    return reduce(DataFrame.unionByName, found).where("match_probability IS NOT NULL")


def duplicate_incidents(incidents: DataFrame, least: float = 0.9) -> DataFrame:
    """Incidents of one department and day that were probably reported twice, for a person to merge.

    `incidents` has one cleaned row per incident. Compared are severity and category (regardless of
    case and outer white space), hours to the first response and the day of resolution.
    """
    compared = incidents.select(
        "incident_id", "department", "created_date", norm("severity").alias("severity"), norm("category").alias("category"), "response_hours", "resolved_date"
    )
    return likely_duplicates(compared, "incident_id", ["department", "created_date"], ["severity", "category", "response_hours", "resolved_date"], least)
