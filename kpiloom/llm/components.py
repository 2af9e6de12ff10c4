"""Connected components of a graph given as links, by passes over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): one row (node, root) per node that has a link; root is the smallest node it reaches.

    Each pass ties a node's larger neighbours to its smallest one, then its smaller neighbours
    likewise, until every component is a star. Nodes meet only their minimum, never as a list, so
    a node with very many links needs no more memory than others.
    """
    edges = stored(_downward(links.where("a != b")), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        edges = _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(least, "a")
        edges = stored(_downward(tied.select("a", "m").union(tied.where("b != m").select("b", "m")).toDF("a", "b")), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
