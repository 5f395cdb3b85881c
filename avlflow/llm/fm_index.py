"""A full-text index over word numbers: suffix order, Burrows-Wheeler transform, wavelet matrix.

Phrases are searched backwards, all at once: each word narrows the range of
suffixes that start with what has been read, by two ranks in the transform.
Places are read from a sample of suffix positions, walking back from the others.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order; its last symbol must be its only zero.

    The first sort reads as many symbols as fit in 63 bits.  Each later round
    sorts only suffixes still tied, by the rank of what follows, which doubles
    the length compared.
    """
    n = len(text)
    bits = max(1, int(text.max()).bit_length())
    depth = 63 // bits
    padded = np.concatenate([text.astype(np.int64), np.zeros(depth, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(depth):
        key = (key << bits) | padded[i : i + n]
    order = np.argsort(key)
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    rank = np.zeros(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    while True:
        alone = new & np.append(new[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            return order
        rows = order[tied]
        group = rank[rows]
        key = (group << 32) | (rank[np.minimum(rows + depth, n)] + 1)
        by = np.argsort(key)
        rows, key = rows[by], key[by]
        order[tied] = rows
        new[tied] = np.concatenate([[True], np.diff(key) != 0])
        rank[rows] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        depth *= 2


class FMIndex:
    """Index of one text of symbols 1 and up."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        self.size = len(text)
        order = suffix_order(text)
        last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (last >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros, int(zeros[-1])))
            last = np.concatenate([last[~ones], last[ones]])
        sampled = order % SAMPLE == 0
        self.sampled = sampled
        self.before = np.cumsum(sampled) - sampled
        self.places = order[sampled]

    def _ranks(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a place of the transform."""
        start = np.zeros(len(at), np.int64)
        for bit, zeros, total in self.levels:
            one = (symbol >> bit) & 1 == 1
            at, start = (np.where(one, total + x - zeros[x], zeros[x]) for x in (at, start))
        return at - start

    def _symbols(self, at: np.ndarray) -> np.ndarray:
        """The symbols of the transform at some places."""
        out = np.zeros(len(at), np.int64)
        for bit, zeros, total in self.levels:
            one = zeros[at + 1] == zeros[at]
            out |= one.astype(np.int64) << bit
            at = np.where(one, total + at - zeros[at], zeros[at])
        return out

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges (start, end) of phrases, a row of equally many symbols each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        rows = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), rows)] = 0
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[rows, column]
            low[rows] = self.smaller[symbol] + self._ranks(symbol, low[rows])
            high[rows] = self.smaller[symbol] + self._ranks(symbol, high[rows])
            rows = rows[low[rows] < high[rows]]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their rank."""
        out, steps, at = np.zeros(len(suffixes), np.int64), np.zeros(len(suffixes), np.int64), suffixes.copy()
        open_ = np.arange(len(suffixes))
        while len(open_):
            done = self.sampled[at[open_]]
            hit = open_[done]
            out[hit] = self.places[self.before[at[hit]]] + steps[hit]
            open_ = open_[~done]
            symbol = self._symbols(at[open_])
            at[open_] = self.smaller[symbol] + self._ranks(symbol, at[open_])
            steps[open_] += 1
        return out
