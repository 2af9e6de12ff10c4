"""Scores texts with context-tree weighting over the bytes of running text.

Each byte is eight binary decisions. For each of them, every context of up to CONTEXT_BYTES
preceding bytes keeps how often 0 and 1 followed, with the Krichevsky-Trofimov estimate of the
next bit. A context's weight against the longer ones below it is the ratio of the probabilities
that they gave to the training texts, so all depths are mixed by how well they predict. Contexts
reach across spaces into the words before, and end only where the text starts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.storage import documents, stored

CONTEXT_BYTES = 6
#: The end of a text, which is scored like a word. No word contains a line feed.
END = b"\n"
#: The commonest words are looked up in memory; all others are joined.
COMMON_WORDS = 1 << 17
#: Bytes of text whose transitions are counted and looked up together.
CHUNK_BYTES = 8 << 20
#: Texts whose bytes are laid out together; an index among them fits into a byte.
TEXTS_AT_ONCE = 256
#: Transitions are dealt into parts by their nearest bytes; a prime number of parts spreads them evenly.
PART_BYTES = 3
PARTS = 509
#: Bits of a transition below its nearest PART_BYTES bytes.
SHALLOW_BITS = 8 * (CONTEXT_BYTES + 1 - PART_BYTES)
#: Chunks whose blocks of one part are held together, and transitions that are weighed together.
CHUNKS_AT_ONCE = 1024
ROWS_AT_ONCE = 1 << 16
BLOCK = "part long, keys binary, counts binary"
MODEL = "part long, keys binary, log10p binary"
#: Added to each word's count in the base score.
SMOOTHING = 0.1
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by the checksum of the id's digits; null ids are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """All distinct words (A-Z lower-cased) of (text, held_out) with their count `n` in documents not held out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bytes, int] = Counter()
        only_held: set[bytes] = set()

        def rows() -> pd.DataFrame:
            unseen = list(only_held - counts.keys())
            return pd.DataFrame({"word": [*counts, *unseen], "n": [*counts.values(), *[0] * len(unseen)]})

        for batch in batches:
            for text, held in zip(batch["text"], batch["held_out"], strict=True):
                words = (text or b"").lower().split()
                words.append(END)
                (only_held if held else counts).update(words)
                if len(counts) + len(only_held) > COUNTED_WORDS:
                    yield rows()
                    counts.clear(), only_held.clear()
        yield rows()

    return docs.select(F.col("text").cast("binary").alias("text"), "held_out").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _transitions(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and their ends: the CONTEXT_BYTES bytes before it and itself, and its text's index.

    The nearest of the bytes before stands highest in the number, so that sorting puts contexts with the
    same ending side by side. Texts are their words (A-Z lower-cased) with a space between; what stands
    before a text counts as ends.
    """
    plain = [b" ".join((t or b"").lower().split()) for t in texts]
    gap = END * CONTEXT_BYTES
    letters = np.frombuffer(gap + gap.join(plain) + gap, dtype=np.uint8)
    key = letters[CONTEXT_BYTES:].astype(np.int64)
    for back in range(1, CONTEXT_BYTES + 1):
        key |= letters[CONTEXT_BYTES - back : -back].astype(np.int64) << (8 * (CONTEXT_BYTES + 1 - back))
    sizes = np.array([len(t) for t in plain], dtype=np.int64)
    scored = np.tile([True, False], len(plain))
    return key[np.repeat(scored, np.stack([sizes + 1, np.full_like(sizes, CONTEXT_BYTES - 1)], axis=1).ravel())], np.repeat(np.arange(len(plain)), sizes + 1)


def pack(numbers: np.ndarray) -> bytes:
    """All highest bytes together, then the next ones: sorted numbers compress well this way."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T[::-1].tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(packed, np.uint8).reshape(size, len(packed) // size)[::-1].T.copy().view(kind).ravel()


def _starts(numbers: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts; takes one byte a number besides the result."""
    new = np.ones(len(numbers), dtype=bool)
    np.not_equal(numbers[1:], numbers[:-1], out=new[1:])
    return np.flatnonzero(new)


def blocks_by_part(key: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """Deals sorted transitions by their nearest PART_BYTES bytes into rows of part, keys and counts."""
    part = ((key >> SHALLOW_BITS) % PARTS).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = _starts(part)
    ends = [*first[1:], len(key)]
    key, n = key[order], n[order]
    return pd.DataFrame({
        "part": part[first].astype(np.int64),
        "keys": [pack(key[i:j]) for i, j in zip(first, ends, strict=True)],
        "counts": [pack(n[i:j]) for i, j in zip(first, ends, strict=True)],
    })


def _count_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
    """How often each byte follows each context in the training texts of one chunk: part, keys, counts, chunk.

    All transitions are held once and changed in place: copies of them would be most of a task's memory.
    """
    texts, held = list(chunk["text"]), chunk["held_out"].to_numpy(dtype=np.int64)
    key, size = np.empty(sum(len(t or b"") + 1 for t in texts), dtype=np.int64), 0
    for k in range(0, len(texts), TEXTS_AT_ONCE):
        some, owner = _transitions(texts[k : k + TEXTS_AT_ONCE])
        key[size : size + len(some)] = some << 1 | held[k + owner]
        size += len(some)
    key = key[:size]
    key.sort()
    trained = (key & 1).astype(np.uint8) ^ 1
    key >>= 1
    first = _starts(key)
    key = key[first]
    return blocks_by_part(key, np.add.reduceat(trained, first, dtype=np.int64)).assign(chunk=chunk["chunk"].iloc[0])


def count_transitions(chunks: DataFrame) -> DataFrame:
    """How often each byte follows each context in a chunk's training texts: chunk, part, keys, counts."""
    return chunks.groupBy("chunk").applyInPandas(_count_chunk, f"{BLOCK}, chunk long")


def merge_blocks(blocks: DataFrame, n_chunks: int) -> DataFrame:
    """One block for each part. Those of CHUNKS_AT_ONCE chunks are merged at a time, as often as it takes."""

    def run(some: pd.DataFrame) -> pd.DataFrame:
        key, n = (np.concatenate([unpack(b, np.int64) for b in some[c]]) for c in ("keys", "counts"))
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        row = {"part": some["part"].iloc[0], "keys": pack(key[first]), "counts": pack(np.add.reduceat(n[order], first)), "chunk": some["chunk"].iloc[0]}
        return pd.DataFrame([row])

    while True:
        blocks = blocks.withColumn("chunk", F.floor(F.col("chunk") / CHUNKS_AT_ONCE)).groupBy("part", "chunk").applyInPandas(run, f"{BLOCK}, chunk long")
        n_chunks = -(-n_chunks // CHUNKS_AT_ONCE)
        if n_chunks <= 1:
            return blocks


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after seven steps up, for x > 0."""
    low = np.zeros_like(x)
    for k in range(7):
        low += np.log(x + k)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - low


#: The logarithms of the gamma function that small counts need, at n + 0.5 and n + 1.
SMALL = {add: _log_gamma(np.arange(4096) + add) for add in (0.5, 1.0)}


def _log_gamma_of(n: np.ndarray, add: float) -> np.ndarray:
    found = SMALL[add][np.minimum(n, len(SMALL[add]) - 1)]
    large = n >= len(SMALL[add])
    found[large] = _log_gamma(n[large] + add)
    return found


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma_of(zeros, 0.5) + _log_gamma_of(ones, 0.5) - _log_gamma_of(zeros + ones, 1.0) - np.log(np.pi)


def _weigh(key: np.ndarray, n: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Weighs the contexts of one length against the longer ones, whose log weights for each bit are in `below`.

    Returns for each bit and row the estimate, this length's share against the longer ones and whether
    training saw the context; and the log weights of these contexts, each on the first row that
    shares it, so that sums count it once.
    """
    told, weights = np.empty((3, 8, len(key))), np.zeros((8, len(key)))
    for k in range(8):
        bit = (key >> (7 - k)) & 1
        new = np.diff(key >> (8 - k), prepend=-1) != 0  # another context, or another start of the last byte
        first, at = np.flatnonzero(new), np.cumsum(new) - 1
        every, ones = np.add.reduceat(n, first), np.add.reduceat(n * bit, first)
        weighted = own = _log_estimate(every - ones, ones)
        share = np.ones(len(first))
        if below is not None:
            longer = np.add.reduceat(below[k], first)
            share = 1 / (1 + np.exp(np.clip(longer - own, -700, 700)))
            weighted = np.logaddexp(own, longer) - np.log(2)
        weights[k, first] = weighted
        told[:, k] = (np.where(bit, ones[at], (every - ones)[at]) + 0.5) / (every[at] + 1), share[at], every[at] > 0
    return told, weights


def _climb(key: np.ndarray, n: np.ndarray, weights: np.ndarray | None, lengths: int) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Weighs so many context lengths, the longest first; returns what they told and the rows of the next shorter one."""
    told = []
    for _ in range(lengths):
        here, weights = _weigh(key, n, weights)
        shorter = (key >> 16 << 8) | (key & 255)
        order = np.argsort(shorter, kind="stable")
        new = np.diff(shorter[order], prepend=-1) != 0
        first, at = np.flatnonzero(new), np.empty(len(key), dtype=np.int64)
        at[order] = np.cumsum(new) - 1
        told.append((here, at))
        key, n, weights = shorter[order][first], np.add.reduceat(n[order], first), np.add.reduceat(weights[:, order], first, axis=1)
    return told, key, n, weights


def _descend(told: list, rows: int, unknown: float) -> np.ndarray:
    """Mixes the lengths that _climb weighed, the shortest first, for each bit of each of the longest contexts' rows.

    Returns the probability if no longer context is known (`unknown` if none of these is), the part of
    it that is settled, and the share that is left to longer contexts.
    """
    state = np.stack([np.full((8, rows), unknown), np.zeros((8, rows)), np.ones((8, rows))])
    for (estimate, share, seen), at in reversed(told):
        so_far, settled, left = state[:, :, at]
        state = np.where(seen > 0, np.stack([settled + left * estimate, settled + left * share * estimate, left * (1 - share)]), np.stack([so_far, so_far, np.zeros_like(left)]))
    return state


def _subtrees(key: np.ndarray) -> Iterator[slice]:
    """Stretches of sorted transitions of about ROWS_AT_ONCE rows that share no context of PART_BYTES bytes."""
    borders = np.flatnonzero(np.diff(key >> SHALLOW_BITS, prepend=-1))
    start = 0
    while start < len(key):
        k = np.searchsorted(borders, start + ROWS_AT_ONCE)
        end = int(borders[k]) if k < len(borders) else len(key)
        yield slice(start, end)
        start = end


def weigh_contexts(blocks: DataFrame) -> DataFrame:
    """The model: part, keys and log10p (32-bit) of all transitions, from one block of each part.

    All transitions whose nearest PART_BYTES bytes agree are in one part, which weighs the contexts of
    that length and longer ones by itself. Only sums for shorter contexts leave it, at most one row for each
    string of PART_BYTES bytes; one task mixes those and hands the results back to the parts.
    """
    deep_lengths = CONTEXT_BYTES - PART_BYTES + 1

    def deep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, keys, counts in zip(batch["part"], batch["keys"], batch["counts"], strict=True):
                keys, counts = unpack(keys, np.int64), unpack(counts, np.int64)
                for cut in _subtrees(keys):
                    told, short, n, weights = _climb(keys[cut], counts[cut], None, deep_lengths)
                    mixed = _descend(told, len(short), 0.0)[0].astype(np.float32)
                    yield pd.DataFrame([(part, pack(keys[cut]), mixed.tobytes(), pack(short), pack(n), weights.tobytes())], columns=["part", "keys", "mixed", "short", "n", "weights"])

    def open_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, short, n, weights in zip(batch["part"], batch["short"], batch["n"], batch["weights"], strict=True):
                columns = np.frombuffer(weights).reshape(8, -1)
                yield pd.DataFrame({"part": part, "key": unpack(short, np.int64), "n": unpack(n, np.int64)} | {f"w{k}": columns[k] for k in range(8)})

    def shallow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        told, short, _, _ = _climb(rows["key"].to_numpy(), rows["n"].to_numpy(), rows[[f"w{k}" for k in range(8)]].to_numpy().T, PART_BYTES)
        state = _descend(told, len(short), 0.5).transpose(2, 0, 1)
        return pd.DataFrame({"key": rows["key"], "state": [s.tobytes() for s in state]})

    def finish(mine: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
        states = states.sort_values("key")
        known, state = states["key"].to_numpy(), np.frombuffer(b"".join(states["state"])).reshape(-1, 3, 8)
        values = []
        for keys, mixed in zip(mine["keys"], mine["mixed"], strict=True):
            key, mixed = unpack(keys, np.int64), np.frombuffer(mixed, np.float32).reshape(8, -1).T
            so_far, settled, left = state[np.searchsorted(known, (key >> SHALLOW_BITS + 8 << 8) | (key & 255))].transpose(1, 0, 2)
            values.append(pack(np.log10(np.where(mixed > 0, settled + left * mixed, so_far)).sum(axis=1).astype(np.float32)))
        return mine[["part", "keys"]].assign(log10p=values)

    weighed = stored(blocks.mapInPandas(deep, "part long, keys binary, mixed binary, short binary, n binary, weights binary"), "contexts", keep_shuffles=False)
    sums = weighed.select("part", "short", "n", "weights").mapInPandas(open_sums, "part long, key long, n long, " + ", ".join(f"w{k} double" for k in range(8)))
    whole = sums.groupBy("key").agg(F.sum("n").alias("n"), *[F.sum(f"w{k}").alias(f"w{k}") for k in range(8)])
    states = stored(whole.groupBy(F.lit("all")).applyInPandas(shallow, "key long, state binary"), "short-contexts", keep_shuffles=False)
    asked = sums.select("part", "key").distinct().join(states, "key")
    return weighed.select("part", "keys", "mixed").groupBy("part").cogroup(asked.groupBy("part")).applyInPandas(finish, MODEL)


def look_up(blocks: DataFrame, model: DataFrame, n_chunks: int) -> DataFrame:
    """chunk, keys, log10p: the model's values for the transitions of every chunk, CHUNKS_AT_ONCE chunks at a time."""

    def run(asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        key, value = (np.concatenate([unpack(b, kind) for b in model[c]]) for c, kind in (("keys", np.int64), ("log10p", np.float32)))
        order = np.argsort(key, kind="stable")
        key, value = key[order], value[order]
        return asked[["chunk", "keys"]].assign(log10p=[pack(value[np.searchsorted(key, unpack(b, np.int64))]) for b in asked["keys"]])

    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((n_chunks - 1) // CHUNKS_AT_ONCE).cast("long")))
    asked = blocks.select("part", "chunk", "keys", F.floor(F.col("chunk") / CHUNKS_AT_ONCE).alias("slice"))
    return asked.groupBy("part", "slice").cogroup(model.select("*", slices.alias("slice")).groupBy("part", "slice")).applyInPandas(run, "chunk long, keys binary, log10p binary")


def add_scores(chunks: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, text, held_out, score: the sum over each text's transitions, from `known` (chunk, keys, log10p)."""

    def run(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys, values = (np.concatenate([unpack(b, kind) for b in known[c]]) for c, kind in (("keys", np.uint64), ("log10p", np.float32)))
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        texts, scores = list(chunk["text"]), []
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            key, owner = _transitions(texts[k : k + TEXTS_AT_ONCE])
            # Sorted with the text's index in the low byte, neighbours are found next to each other.
            packed = np.sort(key.astype(np.uint64) << np.uint64(8) | owner.astype(np.uint64))
            found = values[np.searchsorted(keys, packed >> np.uint64(8))]
            scores.append(np.bincount((packed & np.uint64(255)).astype(np.int64), found, len(texts[k : k + TEXTS_AT_ONCE])))
        return chunk[["doc_id", "text", "held_out"]].assign(score=np.concatenate(scores))

    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(run, "doc_id long, text binary, held_out boolean, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Learns from all documents that are not held out and scores all. `score` is the model's log10
    probability of the text's words in their order and its end, `base_score` that of smoothed word counts.
    Null texts count as empty and consist of their end alone. Each repeated row is scored.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    counted = stored(count_words(docs), "word-counts", keep_shuffles=False)
    n_train, n_distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n_chunks = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    chunks = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)))
    transitions = stored(count_transitions(chunks), "transitions", keep_shuffles=False)
    model = stored(weigh_contexts(merge_blocks(transitions, n_chunks)), "context-tree", keep_shuffles=False)
    scored = add_scores(chunks, look_up(transitions, model, n_chunks))
    base = F.log10((F.col("n") + SMOOTHING) / (n_train + SMOOTHING * (n_distinct + 1)))
    words = stored(counted.withColumn("base", base), "word-scores")
    top = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    common = docs.sparkSession.sparkContext.broadcast((
        {w: k for k, w in enumerate(top["word"].to_pylist())},
        np.stack([top["base"].to_numpy(), top["n"].to_numpy() > 0], axis=1),
    ))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, values = common.value
        for batch in batches:
            rows = []
            for doc_id, text, held, score in zip(batch["doc_id"], batch["text"], batch["held_out"], batch["score"], strict=True):
                words = (text or b"").lower().split()
                words.append(END)
                at = np.array([place.get(w, -1) for w in words])
                base, known = values[at[at >= 0]].sum(axis=0)
                rare = [words[k] for k in np.flatnonzero(at < 0)]
                rows.append((doc_id, held, len(words), len(text or b""), int(known), base, score, rare))
            yield pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "n_bytes", "n_known", "base", "score", "rare"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, base double, score double, rare array<binary>"
    # Written with their numbers, so that a repeated task cannot number the rows anew.
    first = stored(scored.mapInPandas(run, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores", keep_shuffles=False)
    whole = ["row", "doc_id", "held_out", "n_tokens", "n_bytes", "n_known", "base", "score"]
    rare = first.select(*whole, F.explode_outer("rare").alias("word"))
    found = rare.join(words.select("word", "n", F.col("base").alias("word_base")), "word", "left")
    summed = found.groupBy(*whole).agg(F.count_if(F.col("n") > 0).alias("more_known"), F.coalesce(F.sum("word_base"), F.lit(0.0)).alias("more_base"))
    return summed.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base")).alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability under the context tree and under smoothed word counts."""
    return score_texts(documents(spark, sf_dir))
