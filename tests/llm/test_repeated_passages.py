"""Removal of repeated passages against plain comparison of all runs, on rows made up here."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from kpiloom.llm import repeated_passages
from tests.conftest import data_dir


def expected(rows, size):
    """(doc_id, n_words, n_removed, kept) of each row."""
    first = {}
    split = [(d, (t or "").encode().split()) for d, t in rows]
    order = {d: float("inf") if d is None else d for d, _ in rows}
    for d, words in split:
        for k in range(len(words) - size + 1):
            run = tuple(words[k : k + size])
            first[run] = min(first.get(run, float("inf")), order[d])
    out = []
    for d, words in split:
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < order[d] for j in range(size)}
        out.append((d, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=3)) for _ in range(500)]
    passages = [rng.choices(words, k=n) for n in (12, 13, 14, 30, 80, 13, 13, 19)]
    texts = [None, "", " \n", "one", "Tie tie", " ".join(["same"] * 40), " ".join(["same"] * 13), " ".join(["Same"] * 13)]
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else rng.choices(words, k=rng.randint(0, 30)) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [texts[20]] * 30 + [" ".join(rng.choices(words, k=40_000)) + " " + " ".join(passages[1])]
    ids = rng.sample(range(1000), len(texts))
    ids[30] = ids[31]  # a repeated id
    ids[40] = ids[41] = None
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("size", "slice_bytes"), [(13, 1 << 24), (13, 2000), (1, 2000), (4, 2000), (26, 1 << 24)])
def test_removed_words_equal_plain_comparison(spark, monkeypatch, rows, size, slice_bytes):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", slice_bytes)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, runs string, doc long").repartition(4)
    got = [(*r[:3], bytes(r[3])) for r in repeated_passages.remove_repeated_passages(docs, size).collect()]
    assert sorted(got, key=str) == expected(rows, size)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_sample_documents(spark):
    base = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    want = {(d, n, gone, sha256(kept).hexdigest()) for d, n, gone, kept in expected(rows, 13)}
    assert {tuple(r) for r in repeated_passages.document_passages(spark, base).collect()} == want
    assert any(gone for _, _, gone, _ in want)
