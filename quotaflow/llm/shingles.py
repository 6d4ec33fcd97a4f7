"""Word shingles of texts as sets of 64-bit hashes.

Words are what lies between white space, with A to Z in lower case. A text's
set holds each of its runs of ``words`` words once; a text with fewer words
has its whole sequence as its one shingle; a text without words has none.
"""

from __future__ import annotations

import numpy as np

from quotaflow.functions._workers import ship_by_value

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit values that spreads every bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# White space is what separates words; every other byte has a random value.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class Shingler:
    """Shingles of many texts; keeps the powers that hashing needs."""

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def word_hashes(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode().lower(), dtype=np.uint8)
        if len(data) >= len(self.powers):
            size = 2 * len(data) + 1
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _IS_SPACE[data], [True]])))
        starts, ends = edges[::2], edges[1::2]
        # A word's hash is a polynomial in its bytes, taken from running sums.
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def shingles(self, text: str) -> np.ndarray:
        """The distinct shingles in ascending order."""
        words = self.word_hashes(text)
        size = min(self.words, len(words))
        if not size:
            return words
        hashes = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            hashes = mixed(hashes + words[i:len(words) - size + 1 + i])
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


ship_by_value(__name__)
