"""Fill-in-middle cuts against a plain regular expression, on rows made up here."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from kpiloom.llm.fill_in_middle import BoundarySet, boundaries, fill_in_middle, restored_text

TOKENS = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)
TEXTS = [
    None, "", " ", "word", "two words", "É l'été 日本語 🙂🙂 done.\n\n", "a<S>b", "ends in <", "<S", "12345 " * 3000,
    "x" * 70000 + "é" * 40000 + "1" * 200000, "a1b " * 50000,
]


def expected(doc_id, text, plain=90, spm=20):
    text = text or ""
    tokens = TOKENS.findall(text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= plain:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < spm:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_plain_matching_and_texts_come_back(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("ab <>SPM1é\n", k=rng.randint(1, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (5, TEXTS[5])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("restored", restored_text("form", "output")).collect()
    got = [(r[0], r[1], r[2], r[3], r[4], bytes(r[5]).decode(), bytes(r[6]).decode()) for r in found]
    assert sorted(got, key=str) == sorted(((k, *expected(k, t), t or "") for k, t in rows), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("share", [0.01, 0.3, 0.9, 1.0])
def test_boundary_sets_select_in_every_container(share):
    rng = np.random.default_rng(2)
    offsets = np.append(np.flatnonzero(rng.random(200_000) < share), 300_000)
    chosen = BoundarySet(offsets)
    kinds = {c[0] for c in chosen.containers if len(c[1])}
    assert {0.01: "array", 0.3: "bitmap", 0.9: "bitmap", 1.0: "run"}[share] in kinds
    assert len(chosen) == len(offsets)
    for rank in [0, len(offsets) - 1, *rng.integers(0, len(offsets), 300)]:
        assert chosen.select(int(rank)) == offsets[rank]


def test_boundaries_of_short_texts():
    assert [boundaries(b"ab, c").select(k) for k in range(5)] == [0, 2, 3, 4, 5]
    assert len(boundaries(b"")) == 1
