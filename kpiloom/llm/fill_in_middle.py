"""Cuts documents into prefix, middle and suffix and reorders them, so that a model learns to fill gaps.

Cuts fall between words, never inside one. The places where a text may be cut are kept as a
compressed set of byte offsets: one container for every 65,536 bytes, in the smallest of three
forms, with the number of offsets before it. A cut is the offset of a given rank, found by a
search over these numbers and a look into one container.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from kpiloom.llm.storage import documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Offsets that a container spans, and the most it lists one by one: a bitmap takes as much room as 4,096 of them.
SPAN = 1 << 16
LISTED = SPAN // 16

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class BoundarySet:
    """A sorted set of offsets that answers which one has a given rank."""

    def __init__(self, offsets: np.ndarray):
        edges = np.searchsorted(offsets, np.arange(0, int(offsets[-1]) + SPAN + 1, SPAN))
        #: Offsets in all containers before each one, and at the end in all of them.
        self.before = edges
        self.containers = [self._container((offsets[a:b] % SPAN).astype(np.uint16)) for a, b in zip(edges, edges[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    @staticmethod
    def _container(low: np.ndarray) -> tuple[str, np.ndarray, np.ndarray | None]:
        """The kind, its values and, where ranks are not places in the values, the ranks at which they start."""
        firsts = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
        if 4 * len(firsts) < min(2 * len(low), SPAN // 8):
            return "run", low[firsts], firsts
        if len(low) <= LISTED:
            return "array", low, None
        bits = np.zeros(SPAN, dtype=bool)
        bits[low] = True
        packed = np.packbits(bits)
        return "bitmap", packed, np.cumsum(np.bitwise_count(packed.view(np.uint64)), dtype=np.int64)

    def select(self, rank: int) -> int:
        """The offset that has `rank` smaller ones in the set."""
        at = int(np.searchsorted(self.before, rank, side="right")) - 1
        kind, values, ranks = self.containers[at]
        rank -= int(self.before[at])
        if kind == "array":
            low = int(values[rank])
        elif kind == "run":
            run = int(np.searchsorted(ranks, rank, side="right")) - 1
            low = int(values[run]) + rank - int(ranks[run])
        else:
            word = int(np.searchsorted(ranks, rank, side="right"))
            rank -= int(ranks[word - 1]) if word else 0
            low = 64 * word + int(np.flatnonzero(np.unpackbits(values[8 * word : 8 * word + 8]))[rank])
        return at * SPAN + low


def boundaries(text: bytes) -> BoundarySet:
    """The start of each token of a UTF-8 text, and its end; tokens are runs of A-Z and a-z, and single other characters."""
    data = np.frombuffer(text, dtype=np.uint8)
    letter = _LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return BoundarySet(np.append(np.flatnonzero(starts), len(data)))


def _characters(text: bytes) -> int:
    data = np.frombuffer(text, dtype=np.uint8)
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def rearrange(text: bytes, key: str, plain_percent: int = 90, spm_percent: int = 20) -> tuple[int, str, int | None, int | None, bytes]:
    """The number of tokens, the form, the characters in prefix and middle, and the text in that form.

    All choices come from the SHA-256 of `key`, so the same row always gives the same result.
    """
    cuts = boundaries(text)
    n = len(cuts) - 1
    digest = sha256(key.encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= plain_percent:
        return n, "plain", None, None, text
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b = cuts.select(first), cuts.select(last)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < spm_percent:
        form, out = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, out = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return n, form, _characters(prefix), _characters(middle), out


def restore(form: str, output: bytes) -> bytes:
    """The text that `rearrange` gave this output for."""
    if form == "plain":
        return output
    ends, middle = output[len(PREFIX) :].split(MIDDLE, 1)
    one, other = ends.split(SUFFIX if form == "psm" else PREFIX, 1)
    return one + middle + other if form == "psm" else other + middle + one


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output (UTF-8 bytes).

    `plain_percent` is where plain texts begin: 90 leaves about 10 of 100 as they are; `spm_percent`
    of the others put the suffix first. Null counts as an empty text; empty texts and those that
    hold a marker stay plain. A null doc_id chooses like the empty string; rows that repeat a doc_id
    and its text come out alike. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, *rearrange(text or b"", f"{seed}:{doc_id or ''}", plain_percent, spm_percent))
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
            ]
            out = pd.DataFrame(rows, columns=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    done = rows.mapInPandas(run, "doc_id string, n long, form string, prefix_chars long, middle_chars long, output binary")
    return done.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


@F.pandas_udf(BinaryType())
def restored_text(form: pd.Series, output: pd.Series) -> pd.Series:
    """The original text (UTF-8), from the columns `form` and `output` alone."""
    return pd.Series([restore(f, o) for f, o in zip(form, output, strict=True)], dtype=object)


def document_fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's form and cut, with digests of the rearranged and of the rebuilt text."""
    done = fill_in_middle(documents(spark, sf_dir)).withColumn("restored", restored_text("form", "output"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
