"""BPE encoding through a trie of distinct words, and decoding, of whole texts.

A BPE encoding is fixed by its last token and the encoding of what stands before that token.
So one state per prefix is enough: the token that ends there. The distinct words of a batch go
into a trie; a depth-first walk hands the states down, and words that share a prefix share its
encoding. Two neighbouring tokens are a valid cut when no merge rule would have joined across
it before its parts were merged away, which is looked up once per pair of tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.storage import documents
from kpiloom.llm.word_pieces import WordCutter

#: Words that one task remembers with their encodings, and words that go into one trie.
REMEMBERED_WORDS = 500_000
TRIE_WORDS = 50_000
NEVER = 1 << 60


class TrieEncoder:
    """Encodes sets of pieces; built from the vocabulary and the merge rules of a tokenizers JSON file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.end = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        rules = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): k for k, (a, b) in enumerate(rules)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], k) for k, (a, b) in enumerate(rules)}
        self._right: dict[int, list] = {}
        self._left: dict[int, list] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        reachable = {t for t in vocab.values() if t not in self.parts}
        for token, (a, b, k) in self.parts.items():
            if a in reachable and b in reachable and self._cut_holds(a, b, k):
                reachable.add(token)
        self.vocab = {text: t for text, t in vocab.items() if t in reachable}
        self.longest = max(map(len, self.vocab))

    def _edge(self, token: int, side: int, known: dict[int, list]) -> list[tuple[int, int]]:
        """The tokens that stand at one edge while `token` is merged, each with the rule that ends it."""
        if token not in known:
            steps, until, at = [], NEVER, token
            while True:
                steps.append((at, until))
                if at not in self.parts:
                    break
                until = self.parts[at][2]
                at = self.parts[at][side]
            known[token] = steps
        return known[token]

    def _cut_holds(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether no rule under `before` joins a part of a with a part of b. Equal pairs merge from the left."""
        for x, x_until in self._edge(a, 1, self._right):
            for y, y_until in self._edge(b, 0, self._left):
                k = self.rank.get((x, y))
                if k is not None and k < before and k < x_until and k <= y_until:
                    return False
        return True

    def _fit(self, a: int, b: int) -> bool:
        key = (a, b)
        if key not in self._fits:
            if len(self._fits) > 2_000_000:
                self._fits.clear()
            self._fits[key] = self._cut_holds(a, b)
        return self._fits[key]

    def _last(self, text: str, suffix: str, states: list) -> tuple[int, int]:
        """The last token of text + suffix and where it starts; states[j] is that of text[:j].

        Only one token fits, so the likely ones are tried first: the token before with one more
        letter, and the letter alone.
        """
        vocab, fits, n = self.vocab, self._fits, len(text)
        for places in ((states[-1][1], n - 1), range(max(0, n - self.longest), n - 1)):
            for j in places:
                token = vocab.get(text[j:] + suffix)
                if token is not None:
                    if j == 0:
                        return token, j
                    pair = (states[j][0], token)
                    if fits[pair] if pair in fits else self._fit(*pair):
                        return token, j
        raise ValueError(f"the vocabulary lacks the letters of {text!r}")

    def encode(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The ids of each piece."""
        trie: dict = {}
        for piece in pieces:
            node = trie
            for letter in piece[:-1]:
                below = node.get(letter)
                if below is None:
                    below = node[letter] = {}
                node = below
            node[piece[-1] + "\n"] = None  # the last letter, which carries the word end
        found, states, path = {}, [(0, 0)], ""
        stack: list[tuple[int, str, dict | None]] = [(0, k, v) for k, v in trie.items()]
        while stack:
            depth, letter, below = stack.pop()
            path = path[:depth] + letter[0]
            del states[depth + 1 :]
            if below is None:
                token, j = self._last(path, self.end, states)
                ids = [token]
                while j:
                    token, j = states[j]
                    ids.append(token)
                found[path] = tuple(reversed(ids))
            else:
                states.append(self._last(path, "", states))
                stack += [(depth + 1, k, v) for k, v in below.items()]
        return found


def encode_and_decode(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encodes `text` of (doc_id, text) and decodes the ids again.

    Returns doc_id, n_tokens, ids (decimal, joined by spaces) and decoded text, both as bytes.
    A null text counts as empty and gives no ids. Texts are read whole; memory is bounded by
    the longest text and the words remembered, whatever the partition holds.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, coded in _coded_batches(batches, tokenizer_json):
            yield pd.DataFrame([(k, *x) for k, x in zip(doc_ids, coded, strict=True)], columns=["doc_id", "n_tokens", "ids", "decoded"])

    schema = "doc_id long, n_tokens long, ids binary, decoded binary"
    return texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(run, schema)


def token_digests(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """Like encode_and_decode, with the SHA-256 of ids and decoded text in their place."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, coded in _coded_batches(batches, tokenizer_json):
            rows = [(k, n, sha256(ids).hexdigest(), sha256(text).hexdigest()) for k, (n, ids, text) in zip(doc_ids, coded, strict=True)]
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(run, schema)


def _coded_batches(batches: Iterator[pd.DataFrame], tokenizer_json: str) -> Iterator[tuple[pd.Series, Iterator[tuple]]]:
    """For each batch its doc_id column and, text by text, the number of ids, the ids and the decoded text."""
    cutter, encoder = WordCutter(tokenizer_json), TrieEncoder(tokenizer_json)
    written = {t: text.encode() for text, t in encoder.vocab.items()} | {t: s.encode() for s, t in cutter.special.items()}
    special = {s: (t,) for s, t in cutter.special.items()}
    known = dict(special)
    ids_of: dict[bytes, bytes] = {}
    text_of: dict[bytes, bytes] = {}

    def learn(words: list[bytes]) -> None:
        pieces = {w: cutter.pieces(w) for w in words}
        known.update(encoder.encode({p for ps in pieces.values() for p in ps if p not in known}))
        for w, ps in pieces.items():
            ids = [t for p in ps for t in known[p]]
            ids_of[w] = b" ".join([b"%d" % t for t in ids])
            text_of[w] = b" ".join([written[t] for t in ids])

    def coded(texts: Iterable[bytes | None]) -> Iterator[tuple]:
        for text in texts:
            words = cutter.words(text or b"")
            ids = b" ".join(filter(None, map(ids_of.__getitem__, words)))
            yield ids.count(b" ") + 1 if ids else 0, ids, b" ".join(filter(None, map(text_of.__getitem__, words)))

    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start : start + 1000]
            if len(ids_of) > REMEMBERED_WORDS:
                ids_of.clear(), text_of.clear(), known.clear()
                known.update(special)
            new: set[bytes] = set()
            for text in part["text"]:
                new.update(cutter.words(text or b""))
            fresh = sorted(w for w in new if w not in ids_of)
            for k in range(0, len(fresh), TRIE_WORDS):
                learn(fresh[k : k + TRIE_WORDS])
            yield part["doc_id"], coded(part["text"])


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's JSON, from `folder` or the folder in TOKENIZER_DIR, read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of ids and digests of ids and decoded text, under the 49k word vocabulary."""
    return token_digests(documents(spark, sf_dir), read_vocabulary("word_bpe_49k.json"))
