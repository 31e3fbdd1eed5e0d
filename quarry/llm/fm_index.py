"""A compressed full-text index (FM-index) over sequences of whole numbers, searched backward.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet tree: one bit vector for
every bit of the symbols, with counts in front of every 64 bits. A search starts with all suffixes
and puts one symbol after another in front; each step maps an interval of suffixes to that of the
longer pattern by counting the symbol before both of its ends. Many queries are searched at once.

Suffixes are sorted by their first ``depth`` symbols only, which is all that patterns up to this
length need.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Symbols stored bit by bit, from the highest; each level is parted by the bits of the last."""

    def __init__(self, symbols: np.ndarray, different: int):
        self.levels = []
        for level in reversed(range(max(1, (different - 1).bit_length()))):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(128 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, len(bits) - int(before[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where the first occurrence of each symbol from its position on stands on the last level,
        which holds equal symbols together. Differences between positions are counts."""
        for level, packed, before, zeros in self.levels:
            word = positions >> 6
            below = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            positions = np.where(symbols >> level & 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Index of ``text``, whole numbers from 0; 0 parts its pieces and is never searched."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, self.size, self.different = depth, len(text), int(text.max()) + 1
        rank, span, ranks = text.astype(np.int64), 1, {1: text}
        while span < depth:  # suffixes sorted by twice as many symbols each time
            step = min(span, depth - span)
            follows = np.zeros(self.size, np.int64)
            follows[: self.size - step] = rank[step:] + 1
            key = rank * (int(rank.max()) + 2) + follows
            order = np.argsort(key, kind="stable")
            rank = np.empty(self.size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            span += step
            ranks[span] = rank
        self.order, self.group = order, rank[order]  # suffixes, and which share all their symbols
        self.first = np.flatnonzero(np.diff(self.group, prepend=-1))

        # Suffixes that share all symbols but the last: two overlapping runs of them are equal.
        half = max(s for s in ranks if s < depth)
        other = np.minimum(order + depth - 1 - half, self.size - 1)
        new = (np.diff(ranks[half][order], prepend=-1) != 0) | (np.diff(ranks[half][other], prepend=-1) != 0)
        starts = np.append(np.flatnonzero(new), self.size)
        shorter = np.cumsum(new) - 1
        self.wide_from, self.wide_to = starts[shorter], starts[shorter + 1]

        self.tree = WaveletTree(text[order - 1], self.different)
        every = np.arange(self.different)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.different))[:-1]])
        self.shift = smaller - self.tree.place(every, np.zeros(self.different, np.int64))

    def put_in_front(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of patterns after one more symbol in front; empty if it never stands there."""
        both = np.concatenate([symbols, symbols])
        low, high = np.split(self.tree.place(both, np.concatenate([low, high])) + self.shift[both], 2)
        return low, high

    def windows(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For every position of ``text``, the group of suffixes that begin with the ``depth`` symbols
        there, or -1 if the index doesn't hold them. Queries are stretches of the text and are read from
        their ends. A match that has reached the full length loses its last symbol before the next step;
        after a failed step the search begins again, one symbol further in front."""
        found = np.full(len(text), -1, np.int64)
        starts, match_end = starts.copy(), ends.copy()
        at, low, high = ends.copy(), np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        while True:
            going = match_end - starts >= self.depth
            if not going.all():
                starts, match_end, at, low, high = (x[going] for x in (starts, match_end, at, low, high))
            if not len(starts):
                return found
            at = at - 1
            symbols = text[at]
            known = (symbols > 0) & (symbols < self.different)
            low, high = self.put_in_front(np.where(known, symbols, 0), low, high)
            held = known & (low < high)
            whole = held & (match_end - at == self.depth)
            found[at[whole]] = self.group[low[whole]]
            back = whole | ~held
            row = np.where(whole, low, 0)
            low, high = np.where(whole, self.wide_from[row], low), np.where(whole, self.wide_to[row], high)
            match_end = match_end - back
            at, low, high = np.where(held, at, match_end), np.where(held, low, 0), np.where(held, high, self.size)
