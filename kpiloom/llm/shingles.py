"""Sets of word shingles as arrays of 64-bit hashes, the same in every process."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20240229)
_LETTERS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Cuts texts into words at ASCII white space, with A-Z lower-cased, and hashes runs of `size` words."""

    def __init__(self, size: int):
        self.size = size
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, text: bytes | None) -> np.ndarray:
        """The distinct shingles, sorted. A text of fewer words is one shingle; without words there is none."""
        words = self.words(text or b"")
        if not len(words):
            return words
        if len(words) < self.size:
            runs = self._mix(words * _powers(_STEP, len(words))).sum(keepdims=True) + np.uint64(len(words))
        else:
            runs = np.zeros(len(words) - self.size + 1, dtype=np.uint64)
            for k in range(self.size):
                runs = (runs + words[k : k + len(runs)]) * _STEP
        return np.unique(self._mix(runs))

    def words(self, text: bytes) -> np.ndarray:
        """One hash per word: the letters weighted by powers of one number, relative to the word's start."""
        letters = np.frombuffer(text.lower(), dtype=np.uint8)
        if len(letters) >= len(self.up):
            self.up, self.down = _powers(_STEP, 2 * len(letters) + 1), _powers(_UNSTEP, 2 * len(letters) + 1)
        solid = np.zeros(len(letters) + 2, dtype=np.int8)
        solid[1:-1] = ~_SPACE[letters]
        edges = np.flatnonzero(np.diff(solid))
        starts, ends = edges[::2], edges[1::2]
        total = np.zeros(len(letters) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[letters] * self.up[: len(letters)], out=total[1:])
        return self._mix((total[ends] - total[starts]) * self.down[starts])

    @staticmethod
    def _mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * _SPREAD
        x = (x ^ (x >> np.uint64(32))) * _SPREAD
        return x ^ (x >> np.uint64(32))
