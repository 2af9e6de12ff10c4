"""Quality rules: counts over each text, and an isolation forest on them for what fixed limits miss.

Junk differs from prose in several counts at once and in ways nobody listed. Random splits
separate such documents from the rest after few steps, so a short average path over many random
trees marks them. How short is too short is set on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.storage import documents, first_by_hash, stored, text_key

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: Base rules: fewer words fail, as does a larger percentage of words in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: The forest: trees, and documents that each tree is grown on (the method's own subsample).
TREES = 200
TREE_ROWS = 256
#: Steps into which scores are rounded when the threshold is chosen.
SCORE_STEPS = 1000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the forest splits on. Repeats are left to the base rules: in short clean texts one repeated line stands out too.
SHARES = ("chars_per_word", "symbols_per_char", "upper_share", "mark_share", "variety")


def _repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside 3-word windows that occur twice or more, and the number of distinct words."""
    seen: dict[bytes, int] = {}
    codes = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    if len(codes) < 3:
        return 0, len(seen)
    pairs = codes[:-1] * len(seen) + codes[1:]
    if len(seen) > 2_000_000:  # else three codes fit into 63 bits as they are
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, at, times = np.unique(pairs[:-1] * len(seen) + codes[2:], return_inverse=True, return_counts=True)
    again = times[at] > 1
    covered = np.zeros(len(codes), dtype=bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum()), len(seen)


def text_counts(text: bytes | None) -> tuple:
    """The base counts of a whole text and its shares for the forest, in the order of COUNTS and SHARES."""
    text = text or b""
    words = text.split()
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(SHARES)
    letters = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    chars = len(text) - int(letters[0x80:0xC0].sum()) - int(letters[list(SPACES)].sum())
    symbols = int(letters[list(SYMBOLS)].sum())
    lines = [x for x in text.split(b"\n") if x.strip()]
    doubled = len(lines) - len(set(lines))
    repeated, distinct = _repeated_words(words)
    upper, lower = int(letters[65:91].sum()), int(letters[97:123].sum())
    marks = int(letters[33:48].sum() + letters[58:65].sum())
    return (
        n, chars, symbols, doubled, repeated,
        chars / n, symbols / chars, upper / max(1, upper + lower), marks / chars,
        np.log1p(distinct) / np.log1p(n),
    )


def count_texts(docs: DataFrame) -> DataFrame:
    """doc_id with the counts and shares of its whole text, and text_key, the text's MD5; null counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [text_counts(t) for t in batch["text"]]
            out = pd.DataFrame(rows, columns=[*COUNTS, *SHARES])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.assign(text_key=batch["text_key"].to_numpy())

    schema = "doc_id long, " + ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES]) + ", text_key string"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), text_key(F.col("text")).alias("text_key")).mapInPandas(run, schema)


class IsolationForest:
    """Random trees as arrays; grown on rows of a float matrix."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.size = min(tree_rows, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(2, self.size)))))
        nodes = 2 ** (self.depth + 1)
        self.feature = np.zeros((trees, nodes), dtype=np.int64)
        self.split = np.full((trees, nodes), np.inf)
        self.length = np.zeros((trees, nodes))
        for k in range(trees):
            self._grow(k, 1, rows[rng.choice(len(rows), self.size, replace=False)], 0, rng)

    def _grow(self, k: int, node: int, rows: np.ndarray, depth: int, rng: np.random.Generator) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == self.depth or not len(varied):
            # A leaf passes its length down to where depth ends, so that all rows take equally many steps.
            first, last = node << (self.depth - depth), (node + 1) << (self.depth - depth)
            self.length[k, first:last] = depth + self.usual_path(len(rows))
            return
        f = rng.choice(varied)
        at = rng.uniform(low[f], high[f])
        self.feature[k, node], self.split[k, node] = f, at
        left = rows[:, f] <= at
        self._grow(k, 2 * node, rows[left], depth + 1, rng)
        self._grow(k, 2 * node + 1, rows[~left], depth + 1, rng)

    @staticmethod
    def usual_path(n: int) -> float:
        """Average path of an unsuccessful search in a binary tree of n rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the shorter the average path, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.ones(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[every, feature[node]] > split[node])
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / max(1.0, self.usual_path(self.size)))


def anomaly_scores(counted: DataFrame, forest: IsolationForest) -> DataFrame:
    """Adds `anomaly`, the forest's score."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(anomaly=forest.scores(batch[list(SHARES)].to_numpy()))

    return counted.mapInPandas(run, counted.schema.simpleString()[7:-1].replace(":", " ") + ", anomaly double")


def fitted_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score above which documents are junk: best mean of both classes' accuracy on labelled rows.

    Without labelled rows of both classes nothing is rejected.
    """
    labelled = scored.join(labels.select("doc_id", "quality").dropna(), "doc_id")
    bins = labelled.groupBy(F.floor(F.col("anomaly") * SCORE_STEPS).cast("int").alias("bin"), "quality").count().collect()
    good, bad = np.zeros(SCORE_STEPS + 2), np.zeros(SCORE_STEPS + 2)
    for row in bins:
        (good if row["quality"] else bad)[row["bin"]] += row["count"]
    if not good.sum() or not bad.sum():
        return 1.0
    accuracy = np.cumsum(good) / good.sum() + 1 - np.cumsum(bad) / bad.sum()
    best = np.flatnonzero(accuracy >= accuracy.max() - 1e-12)
    return float(best[len(best) // 2] + 1) / SCORE_STEPS


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept, anomaly and text_key.

    A document stays if it passes the base rules and the forest does not single it out. The
    forest grows on documents that pass the base rules. Null and empty texts have no words and
    fail. Repeated rows are judged alike; repeated labels count as often as they occur.
    """
    failed = f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"
    counted = stored(count_texts(docs).withColumn("base_failed", F.expr(failed)), "text-counts")
    passing = counted.where("NOT base_failed")
    sample = first_by_hash(passing, "doc_id", TREES * TREE_ROWS // 4).select(*SHARES).toPandas()
    columns = ["doc_id", *COUNTS, "base_failed"]
    if sample.empty:
        return counted.select(*columns, F.lit(False).alias("kept"), F.lit(0.0).alias("anomaly"), "text_key")
    scored = anomaly_scores(counted, IsolationForest(sample.to_numpy()))
    threshold = fitted_threshold(scored.where("NOT base_failed"), labels)
    return scored.select(*columns, (~F.col("base_failed") & (F.col("anomaly") < threshold)).alias("kept"), "anomaly", "text_key")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its counts and the verdict of rules and forest."""
    return judge_quality(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
