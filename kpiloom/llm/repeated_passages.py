"""Removes passages of running words that an earlier document holds already.

Comparing every run of 13 words with every other would send each word's run through the cluster.
Instead, shorter runs (anchors) are hashed at chosen places only: those whose number modulo a
period lies in a difference cover, a set in which every difference modulo the period occurs. However
two equal long runs are placed in their documents, some anchor lies at the same place in both and
is hashed in both. So only documents that share an anchor are looked at again, and only there are
anchors extended to whole runs, which a 95-bit hash tells apart.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kpiloom.llm.storage import documents, stored

#: Periods with their difference covers.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Bytes of text that a task works on at once.
SLICE_BYTES = 1 << 23
#: Multipliers of the two hashes of a run of words.
STEPS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def run_hashes(words: np.ndarray, size: int, step: int = STEPS[0]) -> np.ndarray:
    """A hash of each run of `size` neighbouring words; the last size - 1 words start none."""
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size if len(runs) else 0):
        runs = (runs + words[k : k + len(runs)]) * np.uint64(step)
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(STEPS[1])
    return runs ^ (runs >> np.uint64(29))


def anchor_shape(size: int) -> tuple[int, tuple[int, ...], int]:
    """The period, its cover and the words in an anchor, so that runs of `size` words share one."""
    period = max(p for p in COVERS if 2 * p <= size + 1)
    return period, COVERS[period], size - period + 1


class Slice:
    """Some documents whose words stand in one row, so that numpy works on all of them at once."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows
        self.split = [text.split() for text in rows["text"]]
        lengths = np.array([len(words) for words in self.split])
        every = itertools.chain.from_iterable(self.split)
        self.words = np.fromiter(map(xxh3_64_intdigest, every), np.uint64, lengths.sum())
        self.ends = np.cumsum(lengths)
        #: For each word, the document in the slice, its number there, and how many follow it, itself included.
        self.owner = np.repeat(np.arange(len(rows)), lengths)
        self.place = np.arange(len(self.words)) - (self.ends - lengths)[self.owner]
        self.left = lengths[self.owner] - self.place

    @classmethod
    def cut(cls, batches: Iterator[pd.DataFrame]) -> Iterator[Slice]:
        for batch in batches:
            at = np.cumsum(batch["text"].str.len().to_numpy(dtype=np.int64)) // SLICE_BYTES
            for _, rows in batch.groupby(at, sort=False):
                yield cls(rows)

    def runs(self, size: int, step: int = STEPS[0]) -> tuple[np.ndarray, np.ndarray]:
        """The words that start a run of `size` words in their document, and the hashes of these runs."""
        starts = np.flatnonzero(self.left >= size)
        return starts, run_hashes(self.words, size, step)[starts]

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        period, cover, length = anchor_shape(size)
        starts, runs = self.runs(length)
        chosen = np.isin(np.arange(period), cover)[self.place[starts] % period]
        return starts[chosen], runs[chosen]

    def among(self, starts: np.ndarray, runs: np.ndarray, column: str) -> np.ndarray:
        """Which runs stand in their document's own list (null: none) in a column."""
        lists = [np.empty(0, dtype=np.int64) if x is None else x for x in self.rows[column]]
        owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        return np.isin(_of_owner(runs, self.owner[starts]), _of_owner(np.concatenate(lists).astype(np.int64).view(np.uint64), owners))

    def covered(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether each word lies in one of the spans from `first` up to, but without, `last`."""
        n = len(self.words) + 1
        return np.cumsum(np.bincount(first, minlength=n) - np.bincount(last, minlength=n))[:-1] > 0

    def summed(self, starts: np.ndarray, runs: np.ndarray, told_by: int, checks: np.ndarray | None = None) -> pd.DataFrame:
        """Each run once per document that holds it: gram, doc, decided and, if given, check.

        If many documents of the slice hold a run, only the `told_by` smallest need to meet those of
        other slices; for the others the slice decides already. So no run sends more rows than slices.
        """
        doc = self.rows["doc"].to_numpy()[self.owner[starts]]
        check = np.zeros(len(runs), dtype=np.int32) if checks is None else (checks >> np.uint64(33)).astype(np.int32)
        order = np.argsort(runs)
        again = runs[order][1:] == runs[order][:-1]
        often = np.append(again, False) | np.append(False, again)
        once, order = order[~often], order[often]
        order = order[np.lexsort((doc[order], check[order], runs[order]))]
        runs_again = (runs[order][1:] == runs[order][:-1]) & (check[order][1:] == check[order][:-1])
        first = np.append(True, ~runs_again)[: len(order)]
        distinct = first | np.append(True, doc[order][1:] != doc[order][:-1])[: len(order)]
        order, first = order[distinct], np.flatnonzero(first[distinct])
        rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        order = np.append(once, order)
        out = pd.DataFrame({"gram": runs[order].view(np.int64), "doc": doc[order], "decided": np.append(np.zeros(len(once), dtype=bool), rank >= told_by)})
        return out if checks is None else out.assign(check=check[order])


def _of_owner(runs: np.ndarray, owners: np.ndarray) -> np.ndarray:
    return runs ^ (owners.astype(np.uint64) * np.uint64(STEPS[1]))


def _shared_anchors(docs: DataFrame, size: int) -> DataFrame:
    """The anchors that each document shares with another: doc, anchors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in Slice.cut(batches):
            yield part.summed(*part.anchors(size), told_by=2)

    same = Window.partitionBy("gram", F.expr("IF(decided, doc, NULL)"))
    found = docs.mapInPandas(run, "gram long, doc long, decided boolean")
    shared = found.withColumn("shared", F.col("decided") | (F.min("doc").over(same) < F.max("doc").over(same))).where("shared")
    return shared.groupBy("doc").agg(F.collect_list("gram").alias("anchors"))


def _earlier_runs(docs: DataFrame, size: int) -> DataFrame:
    """The runs of each document that one with a smaller id holds too: doc, runs.

    `docs` has the documents that share anchors; runs without a shared anchor are not looked at.
    """
    period = anchor_shape(size)[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in Slice.cut(batches):
            at, anchors = part.anchors(size)
            at = at[part.among(at, anchors, "anchors")]
            starts, runs = part.runs(size)
            _, checks = part.runs(size, STEPS[1])
            # A run is extended from an anchor if it starts less than a period before it.
            near = part.covered(at - np.minimum(part.place[at], period - 1), at + 1)[starts]
            yield part.summed(starts[near], runs[near], 1, checks[near])

    same = Window.partitionBy("gram", "check", F.expr("IF(decided, doc, NULL)"))
    found = docs.mapInPandas(run, "gram long, doc long, decided boolean, check int")
    earlier = found.withColumn("earlier", F.col("decided") | (F.min("doc").over(same) < F.col("doc"))).where("earlier")
    return earlier.groupBy("doc").agg(F.collect_list("gram").alias("runs"))


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept (the words left, joined by one space, in UTF-8).

    A word goes if it lies in a run of `size` words that also occurs in a document with a smaller
    doc_id; what that document loses itself does not matter. Words are separated by ASCII white space
    and compared exactly. Null texts have no words. A null doc_id counts as larger than all others;
    rows that repeat a doc_id are one document, which removes nothing from itself. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    anchors = stored(_shared_anchors(texts.select("doc", "text"), size), "shared-anchors", keep_shuffles=False)
    runs = stored(_earlier_runs(texts.join(anchors, "doc").select("doc", "text", "anchors"), size), "earlier-runs", keep_shuffles=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in Slice.cut(batches):
            starts, grams = part.runs(size)
            starts = starts[part.among(starts, grams, "runs")]
            gone = np.split(part.covered(starts, starts + size), part.ends[:-1])
            yield pd.DataFrame({
                "doc_id": part.rows["doc_id"], "n_words": [len(x) for x in gone], "n_removed": [int(x.sum()) for x in gone],
                "kept": [b" ".join(itertools.compress(words, ~x)) for words, x in zip(part.split, gone, strict=True)],
            })

    # Ids pass as text: pandas would turn a column of numbers with nulls into floats.
    found = texts.join(runs, "doc", "left").select(F.col("doc_id").cast("string").alias("doc_id"), "text", "runs")
    done = found.mapInPandas(run, "doc_id string, n_words long, n_removed long, kept binary")
    return done.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words it loses to earlier documents, and a digest of those it keeps."""
    done = remove_repeated_passages(documents(spark, sf_dir))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
