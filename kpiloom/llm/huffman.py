"""Canonical Huffman codes of limited length, with vectorised coding and table-driven decoding."""

from __future__ import annotations

import numpy as np

#: Longest code, up to 25; the decoding table has 2 to this power entries.
MAX_BITS = 18
#: Tokens between two checkpoints. All stretches between checkpoints decode side by side.
STRETCH = 128


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Best code lengths up to `most` bits by package-merge; 0 for symbols that don't occur."""
    used = np.flatnonzero(counts)
    if len(used) > 2**most:
        raise ValueError(f"{len(used)} symbols don't fit into codes of {most} bits")
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    # Of each level's list, single symbols and pairs from the level below merged by weight, only
    # the kind of each entry is kept: a chosen prefix then says how many symbols it took.
    kinds, merged = [], weights
    singles = np.ones(len(weights), dtype=bool)
    kinds.append(singles)
    for _ in range(most - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        kinds.append(rank < len(weights))
    take = 2 * len(weights) - 2
    for kind in reversed(kinds):
        n = int(kind[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in the order of length and symbol, so that the lengths alone describe them."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        n = lengths[order].astype(np.uint64)
        widest = np.uint64(n.max())
        room = np.uint64(1) << (widest - n)
        codes[order] = (np.cumsum(room) - room) >> (widest - n)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of the ids, padded to 8 bytes, and the bit offset of every STRETCH-th id."""
    if not len(ids):
        return b"", np.zeros(0, dtype=np.uint32)
    n = lengths[ids].astype(np.int64)
    ends = np.cumsum(n)
    starts = ends - n
    word, shift = starts >> 6, 64 - (starts & 63) - n  # a negative shift: the code runs on into the next word
    code = codes[ids]
    here = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64), code >> np.maximum(-shift, 0).astype(np.uint64))
    out = np.zeros((int(ends[-1]) + 63) // 64 + 1, dtype=np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.bitwise_or.reduceat(here, first)
    over = np.flatnonzero(shift < 0)
    out[word[over] + 1] |= code[over] << (64 + shift[over]).astype(np.uint64)
    return out[: (int(ends[-1]) + 63) // 64].astype(">u8").tobytes(), starts[::STRETCH].astype(np.uint32)


class Decoder:
    """Looks MAX_BITS bits up at once: the table gives the id and how many bits it took."""

    def __init__(self, lengths: np.ndarray, most: int = MAX_BITS):
        self.most = most
        self.symbol = np.zeros(2**most, dtype=np.uint32)
        self.taken = np.ones(2**most, dtype=np.uint8)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = 1 << (most - lengths[order].astype(np.int64))
        self.symbol[: room.sum()] = np.repeat(order, room)
        self.taken[: room.sum()] = np.repeat(lengths[order], room)

    def decode(self, stream: bytes, checkpoints: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all stretches, which start at the bits in `checkpoints` and hold `counts` ids each."""
        if not len(counts):
            return np.zeros(0, dtype=np.uint32)
        padded = np.frombuffer(stream + bytes(8), dtype=np.uint8)
        # Any 25 bits from bit p lie within the 4 bytes from byte p // 8 on.
        fours = np.zeros(len(padded) - 3, dtype=np.uint32)
        for k in range(4):
            fours = (fours << 8) | padded[k : len(padded) - 3 + k]
        longest_first = np.argsort(-counts, kind="stable")
        at = checkpoints[longest_first].astype(np.int64)
        left = counts[longest_first]
        out = np.zeros((int(left[0]), len(left)), dtype=np.uint32)
        for step in range(int(left[0])):
            live = int(np.searchsorted(-left, -step, side="left"))
            p = at[:live]
            seen = (fours[p >> 3] >> (32 - self.most - (p & 7)).astype(np.uint32)) & (2**self.most - 1)
            out[step, :live] = self.symbol[seen]
            p += self.taken[seen]
        back = np.empty_like(longest_first)
        back[longest_first] = np.arange(len(back))
        columns = out.T[back]
        return columns[np.arange(out.shape[0]) < counts[:, None]]
