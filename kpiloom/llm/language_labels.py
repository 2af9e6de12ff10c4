"""Labels each word of a text with its language by a linear-chain conditional random field.

A word speaks for a language through its prefixes and suffixes, its letter n-grams and itself as
a lexicon entry; learned transitions make neighbours agree unless the words insist. Forward and
backward passes over the whole text give each word's probabilities, also where a text switches
between languages, and their mean over the words with letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.storage import documents

#: Documents per language and words of each, from the middle of its text, that the model is fitted on.
TRAINING_DOCUMENTS = 600
TRAINING_WORDS = 60
#: Words of a training sequence. Every other sequence is spliced from two languages to teach switches.
SEQUENCE = 20
#: Weights per language; features share them by hash.
FEATURES = 1 << 18
EPOCHS = 25
#: Distinct words that a task remembers, and words that pass through the chain at a time.
REMEMBERED_WORDS = 300_000
CHAIN_WORDS = 1_000_000

NO_LANGUAGE = "und"
LETTER = regex.compile(r"\p{L}")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of the id's digits; null ids are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, and the word that each belongs to.

    N-grams of 1 to 4 bytes run over the word and a mark on either side, so those at its ends are
    its prefixes and suffixes. The whole word is one more feature.
    """
    texts = [b"\x02" + w.lower().encode() + b"\x03" for w in words]
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    letters = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    depth = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, owners, gram = [], [], np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, 5):
        gram[n - 1 :] += letters[: len(letters) - n + 1] << np.uint64(8 * (n - 1))
        whole = depth >= n - 1
        found.append(gram[whole] + np.uint64(n << 40))
        owners.append(owner[whole])
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
    if len(words):
        found.append(np.add.reduceat((letters + np.uint64(1)) * powers[depth], np.cumsum(sizes) - sizes))
        owners.append(np.arange(len(words)))
    mixed = np.concatenate(found) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(46)).astype(np.int64) % FEATURES, np.concatenate(owners)


class ChainModel:
    """Weights of features and transitions for a list of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        k = len(languages)
        self.weights = np.zeros((FEATURES, k))
        self.moves = np.eye(k) * 2.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's log score for each language; words without letters say nothing."""
        at, owner = word_features(words)
        scores = np.stack([np.bincount(owner, column, len(words)) for column in self.weights[at].T], axis=1) if len(words) else np.zeros((0, len(self.languages)))
        scores[[not LETTER.search(w) for w in words]] = 0
        return scores

    def posteriors(self, scores: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over sequences that lie one after another; sizes are positive.

        Returns each word's probabilities and, for its step into the next word, the forward part and
        the backward part. All sequences advance together, the longest first in the arrays.
        """
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(self.moves)
        order = np.argsort(-sizes, kind="stable")
        first, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
        live = np.searchsorted(-left, -np.arange(int(left[0])), side="left")
        forward, backward = likely.copy(), np.ones_like(likely)
        for t in range(int(left[0])):
            at = first[: live[t]] + t
            a = forward[at]
            if t:
                a = a * (forward[at - 1] @ move)
            forward[at] = a / a.sum(axis=1, keepdims=True)
        for t in range(int(left[0]) - 2, -1, -1):
            at = first[: live[t + 1]] + t
            b = (backward[at + 1] * likely[at + 1]) @ move.T
            backward[at] = b / b.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), forward, backward * likely

    def fit(self, sequences: list[tuple[list[str], list[int]]], epochs: int = EPOCHS) -> None:
        """Raises the log likelihood of (words, language numbers) by adaptive gradient steps."""
        words = [w for seq, _ in sequences for w in seq]
        truth = np.array([k for _, tags in sequences for k in tags])
        sizes = np.array([len(seq) for seq, _ in sequences])
        distinct, back = np.unique(np.array(words, dtype=object), return_inverse=True)
        at, owner = word_features(list(distinct))
        silent = np.array([not LETTER.search(w) for w in distinct])
        inner = np.ones(len(words), dtype=bool)
        inner[np.cumsum(sizes) - 1] = False  # words with a next one
        step = np.flatnonzero(inner)
        k = len(self.languages)
        seen_moves = np.bincount(truth[step] * k + truth[step + 1], minlength=k * k).reshape(k, k)
        past, past_moves = np.full_like(self.weights, 1e-8), np.full((k, k), 1e-8)
        for _ in range(epochs):
            scores = self.word_scores(list(distinct))[back]
            p, ahead, behind = self.posteriors(scores, sizes)
            error = np.eye(k)[truth] - p
            per_word = np.stack([np.bincount(back, e, len(distinct)) for e in error.T], axis=1)
            per_word[silent] = 0
            slope = np.stack([np.bincount(at, e, FEATURES) for e in per_word[owner].T], axis=1) - 0.01 * self.weights
            pairs = ahead[step][:, :, None] * np.exp(self.moves) * behind[step + 1][:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            past += slope**2
            past_moves += (seen_moves - expected) ** 2
            self.weights += 0.2 * slope / np.sqrt(past)
            self.moves += 0.2 * (seen_moves - expected) / np.sqrt(past_moves)


def _training_sequences(sample: pd.DataFrame, languages: list[str]) -> list[tuple[list[str], list[int]]]:
    number = {x: k for k, x in enumerate(languages)}
    pieces = [(ws[i : i + SEQUENCE], number[lang]) for lang, ws in zip(sample["lang"], sample["words"], strict=True) for i in range(0, len(ws), SEQUENCE)]
    np.random.default_rng(3).shuffle(pieces)
    out = []
    for k, (words, tag) in enumerate(pieces):
        other, other_tag = pieces[k - 1]
        if k % 2 and other_tag != tag:
            half = len(words) // 2
            words, tags = [*words[:half], *other[half:]], [tag] * half + [other_tag] * len(other[half:])
            out.append((list(words), tags))
        else:
            out.append((list(words), [tag] * len(words)))
    return [x for x in out if x[0]]


def fit_languages(docs: DataFrame, most_documents: int = TRAINING_DOCUMENTS, most_words: int = TRAINING_WORDS) -> ChainModel | None:
    """Fits the model on a bounded sample of (doc_id, text, lang); None without any labelled word.

    The sample has up to `most_documents` documents of each language and, of each, the `most_words` words in
    the middle of its text. The documents are chosen by their ids, before any text is read.
    """
    words = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("lang", "doc_id").withColumn("place", place).where(F.col("place") <= most_documents)
    chosen = F.broadcast(chosen.select(F.col("lang").alias("__lang"), F.col("doc_id").alias("__id")))  # most_documents rows per language
    same = (F.col("lang") == F.col("__lang")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    sample = labelled.join(chosen, same, "left_semi").select("lang", words.alias("all"))
    middle = F.expr(f"slice(all, greatest(1, cast((size(all) - {most_words}) / 2 AS int)), {most_words})")
    rows = sample.select("lang", F.filter(middle, lambda x: x != "").alias("words")).toPandas()
    languages = sorted(rows["lang"].unique())
    sequences = _training_sequences(rows.sort_values("lang", kind="stable"), languages)
    if not sequences:
        return None
    model = ChainModel(languages)
    model.fit(sequences)
    return model


def label_languages(docs: DataFrame, model: ChainModel | None) -> DataFrame:
    """One row per (doc_id, text): doc_id, lang_pred, score and word_share, the share of words of each language.

    Texts that are null or have no letter get `und` with score 0. `score` is the mean probability of
    the predicted language over the words with letters.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages) if model else 1))
        spoken = np.zeros(0, dtype=bool)

        def label(part: list[tuple]) -> pd.DataFrame:
            nonlocal scores, spoken
            new = list({w for _, words in part for w in words if w not in place})
            if new:
                place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
                scores = np.concatenate([scores, model.word_scores(new)])
                spoken = np.concatenate([spoken, [bool(LETTER.search(w)) for w in new]])
            sizes = np.array([len(words) for _, words in part], dtype=np.int64)
            full = np.flatnonzero(sizes)
            at = np.array([place[w] for _, words in part for w in words], dtype=np.int64)
            mean = np.zeros((len(part), len(model.languages)))
            if len(at):
                p = model.posteriors(scores[at], sizes[full])[0] * spoken[at][:, None]
                owner = np.repeat(np.arange(len(part)), sizes)
                voices = np.maximum(np.bincount(owner, spoken[at], len(part)), 1)
                mean = np.stack([np.bincount(owner, x, len(part)) for x in p.T], axis=1) / voices[:, None]
            best, top = mean.argmax(axis=1), mean.max(axis=1)
            if len(place) > REMEMBERED_WORDS:
                place.clear()
                scores, spoken = scores[:0], spoken[:0]
            return pd.DataFrame({
                "doc_id": [k for k, _ in part], "score": np.minimum(top, 1.0),
                "lang_pred": [model.languages[b] if t > 0 else NO_LANGUAGE for b, t in zip(best, top, strict=True)],
                "word_share": [dict(zip(model.languages, m, strict=True)) for m in mean.tolist()],
            })

        for batch in batches:
            part, held = [], 0
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                words = [w.decode() for w in (text or b"").split()] if model else []
                part.append((doc_id, words))
                held += len(words)
                if held > CHAIN_WORDS:
                    yield label(part)
                    part, held = [], 0
            if part and model:
                yield label(part)
            elif part:
                yield pd.DataFrame({"doc_id": [k for k, _ in part], "score": 0.0, "lang_pred": NO_LANGUAGE, "word_share": [{}] * len(part)})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(run, "doc_id long, score double, lang_pred string, word_share map<string,double>")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return label_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "word_share")
