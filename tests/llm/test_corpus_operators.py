"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import itertools
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiloom.llm import context_tree, document_quality, exact_dedup, huffman, language_labels, license_scan, shingle_join, source_mixing, token_file, trie_bpe, url_filter
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
# Made-up texts: odd white space, letters outside ASCII, special tokens, one long word, repeats.
ODD = [None, "", " \n\t", "a", "Don't  stop\x0bnow or later", "É İstanbul ΟΔΟΣ 日本語 🙂", "x<|endoftext|>y <|ENDOFTEXT|>", "z" * 5000, "tie tie tie", "tie tie  tie", "\x1c 12³ ½"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    near = [b.replace(" ", "\n", 3) + " more" * (k % 3) for k, b in enumerate(base * 3)]
    rows = [(k, t, rng.choice(["en", None]), rng.choice(["web", "web", "web", "book", None]), 1, "clash") for k, t in enumerate(ODD + base + near)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return trie_bpe.read_vocabulary("word_bpe_49k.json")


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def _words(text):
    return text.encode().lower().split()


def test_trie_encodes_and_decodes_as_the_library(docs, vocabulary):
    library, texts = Tokenizer.from_str(vocabulary), _texts(docs)
    for row in trie_bpe.encode_and_decode(docs, vocabulary).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert bytes(row["ids"]).decode() == " ".join(map(str, ids)) and row["n_tokens"] == len(ids)
        assert bytes(row["decoded"]).decode() == library.decode(ids, skip_special_tokens=False)


def test_token_file_round_trip(spark, docs, vocabulary, tmp_path):
    library, texts = Tokenizer.from_str(vocabulary), _texts(docs)
    token_file.write_token_file(docs, f"{tmp_path}/t", vocabulary, end_id=2)
    start = 0
    for row in sorted(token_file.read_token_file(spark, f"{tmp_path}/t").collect(), key=lambda r: r["doc_id"]):
        ids = np.array([*library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(ids), ids.tobytes())
        assert row["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_code_lengths_are_best_under_the_limit():
    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = rng.integers(1, 60, rng.integers(2, 6))
        lengths = huffman.code_lengths(counts, 4)
        fits = [c for c in itertools.product(range(1, 5), repeat=len(counts)) if sum(2.0**-i for i in c) <= 1]
        assert (lengths * counts).sum() == min(sum(a * b for a, b in zip(c, counts, strict=True)) for c in fits)


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text).cast("string")])
def test_exact_copies_even_when_hashes_collide(docs, content_hash):
    rows = exact_dedup.find_exact_copies(docs, content_hash).collect()
    assert len(rows) == docs.count()
    kept = {r["doc_id"]: r["keep_id"] for r in rows}
    assert kept[8] == kept[9] == 8 and kept[0] == kept[1] == 0 and kept[2] == 2
    assert len({r["text_sha256"] for r in rows}) == sum(r["kept"] for r in rows)
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns


def test_a_table_loaded_twice_loses_its_second_copy(docs):
    once = exact_dedup.drop_exact_copies(docs)
    assert sorted(exact_dedup.drop_exact_copies(docs.union(docs)).collect(), key=str) == sorted(once.collect(), key=str)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(docs, size, percent):
    sets = {}
    for k, t in _texts(docs).items():
        w = _words(t)
        sets[k] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_copies(docs, size, percent).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}


def test_mixing_keeps_every_source_within_a_block_of_its_share(docs):
    rows = source_mixing.mix_sources(docs, block_documents=2).select("doc_id", "source", "mix.*").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(_texts(docs))
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    assert len({(r["source"], r["block"]) for r in rows}) == len({r["slot"] for r in rows})


@pytest.mark.parametrize("others", [19, 1000])
def test_mixing_does_not_drift_from_the_wanted_weights(others):
    weights = [(others / 2) ** 0.5] + [1.0] * others
    blocks = [math.ceil(40 * w) for w in weights]
    placed, total = [0] * len(weights), sum(weights)
    for i, block, slot, release, deadline in source_mixing.plan_slots(weights, blocks):
        assert block == placed[i] and release <= slot < deadline
        placed[i] += 1
        if slot < 39 * total:
            assert abs(placed[0] - (slot + 1) * weights[0] / total) < 1
    assert placed == blocks


def test_url_rules_equal_plain_matching(spark):
    urls = [None, "", "no scheme", "http://EXAMPLE.com/en/1", "https://www.example.com/en/a?x", "http://a.example.com/fr/", "http://x.net/es/", "http://x.net/es", "http://net/fr/#a", "http://notexample.com/en/", "ftp://example.com", "http://x.org/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.judge_urls(pages).collect():
        fits = [r for r in url_filter.URL_RULES if f".{row['host']}".endswith("." + r.split("/")[0]) and row["path"].startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert (row["rule"], row["verdict"]) == (rule, url_filter.URL_RULES.get(rule, "allow"))


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 50 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def _model(spark, rows):
    """The model of these transitions (key to count), dealt over three chunks, as key to log10 probability."""
    chunks = []
    for chunk in range(3):
        keys = np.array(sorted(rows), dtype=np.int64)
        counts = np.array([rows[int(k)] // 3 + (chunk < rows[int(k)] % 3) for k in keys], dtype=np.int64)
        chunks.append(context_tree.blocks_by_part(keys, counts).assign(chunk=chunk))
    blocks = spark.createDataFrame(pd.concat(chunks), f"{context_tree.BLOCK}, chunk long")
    found = context_tree.weigh_contexts(context_tree.merge_blocks(blocks, 3)).collect()
    return {int(k): float(p) for r in found for k, p in zip(context_tree.unpack(r["keys"], np.int64), context_tree.unpack(r["log10p"], np.float32), strict=True)}


def test_bytes_of_any_context_sum_to_one(spark):
    seen, _ = context_tree._transitions([b"the then", b"a"])
    rows = {int(k): 0 for c in set(seen >> 8) for k in (int(c) << 8) + np.arange(256)}
    for k in seen:
        rows[int(k)] += 1
    sums = Counter()
    for key, p in _model(spark, rows).items():
        sums[key >> 8] += 10.0**p
    assert len(sums) == len(set(seen >> 8)) and np.allclose(list(sums.values()), 1.0)


def test_scores_equal_the_recursive_definition(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "CHUNKS_AT_ONCE", 2)
    held = [r["id"] for r in spark.range(2000).where(context_tree.held_out(F.col("id"))).limit(2).collect()]
    taught = [r["id"] for r in spark.range(2000).where(~context_tree.held_out(F.col("id"))).limit(4).collect()]
    texts = dict(zip(taught + held, ["the cat and the hat", "The  then\tthere", None, "é that cat", "that hat", "zebra the"], strict=True))
    deepest = context_tree.CONTEXT_BYTES

    def steps(text):
        """The bytes before each byte, the nearest first, and the byte itself in bits."""
        letters = b"\n" * deepest + b" ".join((text or "").encode().lower().split()) + b"\n"
        return [(letters[i - deepest : i][::-1], f"{letters[i]:08b}") for i in range(deepest, len(letters))]

    seen, longer = Counter(), defaultdict(set)
    for before, bits in (s for k in taught for s in steps(texts[k])):
        for k in range(8):
            for d in range(deepest + 1):
                seen[before[:d], bits[: k + 1]] += 1
                longer[before[:d], bits[:k]].add(before[: d + 1])

    def own(context, start):
        p, counts = 1.0, [0, 0]
        for bit in (0, 1):
            for _ in range(seen[context, start + str(bit)]):
                p *= (counts[bit] + 0.5) / (sum(counts) + 1)
                counts[bit] += 1
        return p

    def weighted(context, start):
        if len(context) == deepest:
            return own(context, start)
        return (own(context, start) + math.prod(weighted(c, start) for c in longer[context, start])) / 2

    def next_bit(before, d, start, bit):
        context = before[:d]
        n = seen[context, start + "0"] + seen[context, start + "1"]
        estimate = (seen[context, start + bit] + 0.5) / (n + 1)
        if d == deepest or not seen[before[: d + 1], start + "0"] + seen[before[: d + 1], start + "1"]:
            return estimate
        share = own(context, start) / weighted(context, start) / 2
        return share * estimate + (1 - share) * next_bit(before, d + 1, start, bit)

    def known(start):
        return seen[b"", start + "0"] + seen[b"", start + "1"]

    expected = {i: sum(math.log10(next_bit(b, 0, bits[:k], bits[k]) if known(bits[:k]) else 0.5) for b, bits in steps(t) for k in range(8)) for i, t in texts.items()}
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", 20)
    rows = context_tree.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: round(r["score"], 3) for r in rows} == {i: round(s, 3) for i, s in expected.items()}


def test_counting_transitions_holds_them_about_twice():
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinsh", k=5)) for _ in range(100)]
    texts = [" ".join(rng.choices(words, k=100)).encode() for _ in range(6000)]
    chunk = pd.DataFrame({"chunk": 0, "text": texts, "held_out": False})
    tracemalloc.start()
    blocks = context_tree._count_chunk(chunk)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    n = sum(len(t) + 1 for t in texts)
    assert sum(context_tree.unpack(c, np.int64).sum() for c in blocks["counts"]) == n
    assert peak < 20 * n  # eight bytes each


def test_word_order_counts_in_scores(spark):
    # Phrases made up for this test; the last two documents are held out.
    held = spark.range(2000).where(context_tree.held_out(F.col("id"))).limit(2).collect()
    phrase = "red fox ran off to see old sea "
    rows = [(5000 + k, phrase * 5) for k in range(30)] + [(held[0]["id"], phrase), (held[1]["id"], " ".join(sorted(phrase.split())))]
    scores = {r["doc_id"]: r for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    right, shuffled = (scores[h["id"]] for h in held)
    assert np.isclose(right["base_score"], shuffled["base_score"]) and right["score"] > shuffled["score"] + 1


def test_scores_of_odd_and_empty_tables(spark, docs):
    rows = context_tree.score_texts(docs).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {k: len(_words(t)) + 1 for k, t in _texts(docs).items()}
    assert all(r["score"] < 0 for r in rows)


def test_quality_and_language_and_licence_separate_labelled_rows(spark):
    base = data_dir("sf0.01")
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    judged = document_quality.judge_quality(docs, labels).where("NOT base_failed").join(labels, "doc_id")
    good, bad = judged.agg(F.avg(F.when(F.col("quality") == 1, F.col("kept").cast("int"))), F.avg(F.when(F.col("quality") == 0, F.col("kept").cast("int")))).first()
    assert good > 0.95 and bad < 0.1
    languages = language_labels.document_languages(spark, base).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    # Made-up notices for this test.
    notices = spark.createDataFrame([(1, "Words.\nReleased under the MIT License."), (2, "No licence here."), (3, None)], "doc_id long, text string")
    found = license_scan.find_licences(notices.union(docs.select("doc_id", "text").where("doc_id > 3")))
    assert {r["doc_id"]: r["licence"] for r in found.where("doc_id < 4").collect()} == {1: "MIT", 2: None, 3: None}


def test_empty_tables(spark, docs, vocabulary, tmp_path):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    token_file.write_token_file(none, f"{tmp_path}/e", vocabulary, end_id=2)
    model = language_labels.fit_languages(none)
    for result in (
        trie_bpe.token_digests(none, vocabulary), token_file.read_token_file(spark, f"{tmp_path}/e"), exact_dedup.find_exact_copies(none),
        shingle_join.near_copies(none), source_mixing.mix_sources(none), url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        context_tree.score_texts(none), document_quality.judge_quality(none, labels), language_labels.label_languages(none, model), license_scan.find_licences(none),
    ):
        assert result.count() == 0


def test_pipeline_judges_rows_that_share_an_id_by_their_texts(spark):
    import corpus_pipeline

    base = data_dir("odd")
    good = [r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").join(spark.read.parquet(f"{base}/labels.parquet").where("quality = 1"), "doc_id").where("length(text) > 2000").orderBy("doc_id").limit(3).collect()]
    # Made-up rows: junk under the id of a good text and without an id, and near copies of one text.
    rows = [(1, good[0]), (1, "# junk"), (None, "# junk"), (None, good[1]), (2, good[2] + " a"), (2, good[2] + " b"), (None, good[2] + " c"), (None, good[2] + " d")]
    docs = spark.createDataFrame([(*r, "en", "web", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "stage")
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert len(left) == 3 and {(1, good[0]), (None, good[1])} < set(left) and sum(t.startswith(good[2]) and k == 2 for k, t in left) == 1
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, base).count() == 0


def test_links_through_a_document_without_id(spark):
    words = [f"w{k}" for k in range(40)]  # neighbours share 90 % of their shingles, the outer two do not
    rows = [(1, " ".join(words)), (None, " ".join(words[:39] + ["x"] )), (2, " ".join(["y"] + words[1:39] + ["x"]))]
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()}
    assert found == {1: 1, None: 1, 2: 1}


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "hello there my friend"), (2, "½ ²"), (3, None), (4, "12 _ !"), (5, "é")]
    docs = spark.createDataFrame([(k, t, "en" if k == 1 else None) for k, t in rows], "doc_id long, text string, lang string")
    labelled = {r["doc_id"]: r["lang_pred"] for r in language_labels.label_languages(docs, language_labels.fit_languages(docs)).collect()}
    assert labelled == {1: "en", 2: "und", 3: "und", 4: "und", 5: "en"}


def test_related_licences_stay_unknown(spark, docs):
    # Made-up documents that carry notices of licences the scanner has no template for, and of two it knows.
    notices = ["GNU General Public License, version 2", "Mozilla Public License 2.0", "GNU Lesser General Public License, version 3", "ISC License",
               "This work is licensed under the GNU General Public License, version 3.", "Licensed under the Apache License, Version 2.0."]
    rows = spark.createDataFrame([(k, f"Some words.\n{n}") for k, n in enumerate(notices)], "doc_id long, text string")
    found = license_scan.find_licences(rows.union(docs.select(F.col("doc_id") + 100, "text")))
    assert [r["licence"] for r in found.where("doc_id < 100").orderBy("doc_id").collect()] == ["unknown"] * 4 + ["GPL-3.0", "Apache-2.0"]


def test_pipeline_keeps_columns_and_one_copy(spark):
    import corpus_pipeline

    base = data_dir("odd")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "stage")
    assert exact_dedup.find_exact_copies(docs).where("NOT kept").count() == 0
    encoded = corpus_pipeline.encode(spark, docs, base).collect()
    slots = {}
    for r in source_mixing.mix_sources(docs).select("doc_id", "mix.slot").collect():
        slots[r["doc_id"]] = min(r["slot"], slots.get(r["doc_id"], r["slot"]))
    assert len(encoded) == docs.count() and all(r["slot"] == slots[r["doc_id"]] for r in encoded)
