"""An FM-index over a sequence of numbers, searched for many phrases at once.

The index holds the Burrows-Wheeler transform of the sequence in a wavelet matrix, which counts how
often a symbol occurs before any place, and some of the suffixes' positions. A phrase is found from
its last symbol back to its first, whatever the length of the sequence; the positions of its
occurrences follow by walking back to the nearest sampled suffix. All steps run on arrays.
"""

from __future__ import annotations

import numpy as np

#: Symbol 0 separates: no phrase holds it, and each one counts as different from all others.
SEPARATOR = 0
SAMPLED_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by doubling the length that decides."""
    n = len(symbols)
    apart = symbols == SEPARATOR
    rank = np.where(apart, np.cumsum(apart) - 1, symbols + int(apart.sum())).astype(np.int64)
    length = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - length] = rank[length:] + 1
        key = rank * (int(following.max(initial=0)) + 1) + following
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order], prepend=key[order[:1]]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(steps)
        if not n or rank[order[-1]] == n - 1:
            return order
        length *= 2


class WaveletMatrix:
    """Symbols by their bits, highest first; each level holds the order that the level above leaves."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for shift in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> shift) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(self.size // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((shift, words, before, self.size - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(1 << len(self.levels))
        self.first = self._follow(every, np.zeros(len(every), np.int64))

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[block] + np.bitwise_count(words[block] & below)

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self.levels:
            ones = self._ones(words, before, at)
            at = np.where((symbols >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the place beside it."""
        return self._follow(symbols, at) - self.first[symbols]

    def symbols_at(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros(len(at), np.int64)
        for shift, words, before, zeros in self.levels:
            one = (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            found |= one.astype(np.int64) << shift
            ones = self._ones(words, before, at)
            at = np.where(one, zeros + ones, at - ones)
        return found


class FMIndex:
    """symbols: numbers from 0 (the separator) to top."""

    def __init__(self, symbols: np.ndarray, top: int):
        symbols = np.append(symbols, SEPARATOR).astype(np.int64)
        order = suffix_order(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.last = WaveletMatrix(symbols[order - 1])
        # a walk back must not cross a separator, so what follows one is sampled too
        self.sampled = (order % SAMPLED_EVERY == 0) | (symbols[order - 1] == SEPARATOR)
        self.sample = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence; a row of `phrases` holds its symbols from the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.last.size)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            on = np.flatnonzero((lengths >= back) & (low < high))
            symbols = phrases[on, lengths[on] - back]
            known = symbols < len(self.last.first)
            low[on[~known]] = high[on[~known]] = 0
            on, symbols = on[known], symbols[known]
            low[on] = self.before[symbols] + self.last.count(symbols, low[on])
            high[on] = self.before[symbols] + self.last.count(symbols, high[on])
        sizes = np.where(lengths > 0, high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), sizes)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        row, position = row.copy(), np.zeros(len(row), np.int64)
        walking = np.arange(len(row))
        steps = 0
        while len(walking):
            there = self.sampled[row[walking]]
            done = walking[there]
            position[done] = self.sample[self.sample_at[row[done]]] + steps
            walking = walking[~there]
            symbols = self.last.symbols_at(row[walking])
            row[walking] = self.before[symbols] + self.last.count(symbols, row[walking])
            steps += 1
        return position
