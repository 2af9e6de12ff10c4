"""Token ids of a corpus in a compressed file format that is read in independent blocks.

A token file is a folder of two Parquet tables. `code` has the bit length of each id, which is
all that a canonical Huffman code needs. `blocks` has runs of whole documents in ascending
doc_id order: their ids as one bit stream, and the bit at which every 128th id of a document
starts, so that a reader can begin anywhere and decode many stretches at once. Spark writes
both, so they can lie in any store and a lost task is written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiloom.llm.huffman import STRETCH, Decoder, canonical_codes, code_lengths, encode
from kpiloom.llm.storage import documents, new_folder, stored
from kpiloom.llm.trie_bpe import read_vocabulary
from kpiloom.llm.word_pieces import WordCutter

#: Ids in a block and in a file, both up to one document more.
BLOCK_IDS = 1 << 17
FILE_IDS = 16_000_000
#: Distinct words that a task remembers with their ids.
REMEMBERED_WORDS = 400_000

BLOCK_SCHEMA = "part int, first long, doc_ids array<long>, n_tokens array<long>, checkpoints binary, stream binary"


def _vocabulary_size(tokenizer: Tokenizer) -> int:
    return max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1


class WordIds:
    """The ids of words as little-endian bytes, found with the tokenizers library once per piece."""

    def __init__(self, tokenizer_json: str, kind: str):
        self.cutter = WordCutter(tokenizer_json)
        self.tokenize = self.cutter.tokenizer.model.tokenize
        self.written = [np.array(k, dtype=kind).tobytes() for k in range(_vocabulary_size(self.cutter.tokenizer))]
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        words = self.cutter.words(text)
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            known = self.pieces
            for w in set(words).difference(self.words):
                pieces = self.cutter.pieces(w)
                self.words[w] = b"".join([known[p] if p in known else self._piece(p) for p in pieces])
            return b"".join(map(self.words.__getitem__, words))

    def _piece(self, piece: str) -> bytes:
        special = self.cutter.special.get(piece)
        found = [t.id for t in self.tokenize(piece)] if special is None else [special]
        ids = self.pieces[piece] = b"".join([self.written[t] for t in found])
        return ids

    def forget(self) -> None:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.pieces.clear()


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, kind: str) -> DataFrame:
    """doc_id and the ids of its whole text plus `end_id`, as numbers of the numpy type `kind`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = WordIds(tokenizer_json, kind), np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [ids_of(t or b"") + end for t in part["text"]]})
                ids_of.forget()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(run, "doc_id long, ids binary")


def _id_counts(tokens: DataFrame, n_ids: int, kind: str) -> np.ndarray:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_ids, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype=kind), minlength=n_ids)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = np.zeros(n_ids, dtype=np.int64)  # one number for each id of the vocabulary
    for row in tokens.select("ids").mapInPandas(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["id"]] = row["n"]
    return counts


def write_token_file(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Writes the ids of all documents, each followed by `end_id`, in ascending doc_id order.

    Null texts count as empty; a null doc_id comes first; rows that repeat a doc_id stand side by
    side. The code is built from the counts of all ids in the corpus.
    """
    n_ids = _vocabulary_size(Tokenizer.from_str(tokenizer_json))
    kind = "<u2" if n_ids <= 1 << 16 else "<u4"
    tokens = stored(tokenize(docs, tokenizer_json, end_id, kind), "token-ids")
    counts = _id_counts(tokens, n_ids, kind)
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark = docs.sparkSession
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"id": used, "bits": lengths[used].astype(np.int64)}), "id long, bits long").coalesce(1).write.parquet(f"{path}/code")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, here = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, streams, marks, bits = [], [], [], [], 0

        def block() -> pd.DataFrame:
            row = (part, first, doc_ids, sizes, np.concatenate(marks).astype("<u4").tobytes(), b"".join(streams))
            return pd.DataFrame([row], columns=["part", "first", "doc_ids", "n_tokens", "checkpoints", "stream"])

        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].astype(object), batch["ids"], strict=True):
                ids = np.frombuffer(raw, dtype=kind)
                stream, at = encode(ids, lengths, codes)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                sizes.append(len(ids))
                streams.append(stream)
                marks.append(at.astype(np.int64) + bits)
                bits += 8 * len(stream)
                here += len(ids)
                if here >= BLOCK_IDS:
                    yield block()
                    first, here, bits = first + here, 0, 0
                    doc_ids, sizes, streams, marks = [], [], [], []
        if doc_ids:
            yield block()

    files = int(counts.sum()) // FILE_IDS + 1
    files = max(files, min(spark.sparkContext.defaultParallelism, int(counts.sum()) // BLOCK_IDS + 1))
    ordered = tokens.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInPandas(run, BLOCK_SCHEMA).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and, unless digest_only, ids.

    `start` counts the ids of all documents before it. The ids are little-endian unsigned 32-bit
    integers, and the checksum is taken over these bytes.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, dtype=np.uint8)
    lengths[code["id"]] = code["bits"]
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)")).alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *(r["n"] for r in sizes)]).tolist(), strict=False))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = Decoder(lengths)
        for batch in batches:
            for row in batch.itertuples():
                n = np.asarray(row.n_tokens, dtype=np.int64)
                stretches = -(-n // STRETCH)
                counts = np.full(int(stretches.sum()), STRETCH, dtype=np.int64)
                counts[np.cumsum(stretches) - 1] = n - (stretches - 1) * STRETCH
                ids = decoder.decode(row.stream, np.frombuffer(row.checkpoints, dtype="<u4"), counts).astype("<u4")
                ends = np.cumsum(n)
                raw = [ids[e - k : e].tobytes() for e, k in zip(ends, n, strict=True)]
                out = pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": before[row.part] + row.first + ends - n, "n_tokens": n, "ids_crc32": [zlib.crc32(x) for x in raw]})
                yield out if digest_only else out.assign(ids=raw)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ("" if digest_only else ", ids binary")
    return blocks.mapInPandas(run, schema)


def document_token_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as a token file and returns place, length and checksum of each, as read back."""
    path = new_folder(spark, "token-file")
    write_token_file(documents(spark, sf_dir), path, read_vocabulary("word_bpe_49k.json"), end_id=2)
    return read_token_file(spark, path, digest_only=True)
