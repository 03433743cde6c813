"""Words and word n-grams of many texts at once, as numpy arrays.

Words are runs of bytes other than space and 0x09 to 0x0D, in UTF-8. Hashes
have 64 bits.
"""

from __future__ import annotations

import numpy as np

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 250_000
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(n + n // 4, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    low, reach = values, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    return np.minimum(low[:len(values) - width + 1], low[width - reach:])


class Words:
    """The words of a list of UTF-8 texts: bounds, document and hash of each."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        self.text_starts = np.concatenate([[0], np.cumsum(sizes)])
        self.data = b"\n".join([*texts, b""])  # a line feed closes each text
        raw = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(_GAP[raw], prepend=True, append=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text = np.searchsorted(self.text_starts, self.starts, side="right") - 1
        self.hashes = np.zeros(len(self.starts), np.uint64)
        first = 0
        while first < len(self.starts):  # in blocks, which bounds the memory
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, begin + _BLOCK)))
            starts, ends = self.starts[first:last] - begin, self.ends[first:last] - begin
            block = raw[begin:begin + ends[-1]].astype(np.uint64) + np.uint64(1)
            powers, inverse = _powers_to(len(block) + 1)
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * powers[:len(block)], out=sums[1:])
            self.hashes[first:last] = mix((sums[ends] - sums[starts]) * inverse[starts])
            first = last

    def first_words(self) -> np.ndarray:
        """The number of the first word of each text, and the number of words."""
        return np.searchsorted(self.text, np.arange(len(self.text_starts)))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the ``n`` words from each word on, and which stay in one text."""
        count = max(0, len(self.hashes) - n + 1)
        total = np.zeros(count, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.hashes[k:k + count]
        return mix(total), self.text[:count] == self.text[n - 1:]
