"""The source audit against plain Python, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from kpiloom.llm import source_divergence
from tests.conftest import data_dir

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall((text or "").translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(found)
        holding[lang].update(set(found))
    out = set()
    for lang, names in sources.items():
        kept = sorted(t for t, n in holding[lang].items() if n >= 30)

        def shares(groups, kept=kept, lang=lang):
            n = [sum(counts[lang, g][t] for g in groups) for t in kept]
            return [1 + 10**9 * (c + 5) // (sum(n) + 5 * len(kept)) for c in n], n

        q, _ = shares(names)
        p = {g: shares([g]) for g in names}
        for g in names:
            pairs = [(h, sum(abs(a - b) for a, b in zip(p[g][0], p[h][0], strict=True))) for h in names - {g}]
            above = [(t, a - b) for t, a, b, n in zip(kept, p[g][0], q, p[g][1], strict=True) if n and a > b]
            for part, items, most in (("pair", pairs, None), ("term", above, 50)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out.update((lang, g, part, item, value, k + 1) for k, (item, value) in enumerate(items[:most]))
    return out


@pytest.mark.parametrize("shard", [1 << 20, 50])
def test_audit_equals_plain_counts(spark, monkeypatch, shard):
    monkeypatch.setattr(source_divergence, "SHARD_SHARES", shard)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 5000)
    rng = random.Random(4)
    words = ["Alpha", "beta", "GÉANT", "géant", "日本", "x1y", "it's", "É", *("w" + chr(97 + k) for k in range(26))]
    rows = [
        (rng.choice(["en", "en", "fr", None, ""]), rng.choice(["a", "a", "b", "c", "é", None]), " ".join(rng.choices(words[k % 7 :], k=rng.randint(0, 40))))
        for k in range(600)
    ] + [("xx", "a", None), ("xx", "b", "alone"), ("yy", None, "\x00 \n"), ("en", "only here", "alpha " * 90_000)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, n long, term string").repartition(3)
    got = source_divergence.audit_sources(docs).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == expected(rows)
    assert source_divergence.audit_sources(docs.where("false")).count() == 0


def test_audit_of_sample_documents(spark):
    base = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("lang", "source", "text").collect()]
    assert {tuple(r) for r in source_divergence.source_differences(spark, base).collect()} == expected(rows)
