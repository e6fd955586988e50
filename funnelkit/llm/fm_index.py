"""An FM-index over word numbers: backward search through wavelet ranks, places from sampled suffixes."""

from __future__ import annotations

import numpy as np

SAMPLE = 32


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order, by doubling the sorted length."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] if step < n else 0
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        step *= 2
        if step >= n or rank[order[-1]] == n:
            return order


class FMIndex:
    """Finds phrases in a sequence of numbers from 0 to ``symbols`` - 1."""

    def __init__(self, text: np.ndarray, symbols: int):
        text, symbols = np.append(text + 1, 0), symbols + 1  # an end that nothing equals
        order = suffix_array(text)
        last = text[order - 1]
        self.size = len(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for shift in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            bits = last >> shift & 1
            ones = np.concatenate([[0], np.cumsum(bits)]).astype(np.int32)
            self.levels.append((shift, ones, self.size - int(ones[-1])))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        sampled = order % SAMPLE == 0
        self.marked = sampled
        self.samples = order[sampled]
        self.sample_at = np.cumsum(sampled) - 1

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row reached by putting ``symbol`` before the suffixes above ``row``: its rank in the wavelet levels."""
        zero = np.zeros(len(row), np.int64)
        row = row.copy()
        for shift, ones, zeros in self.levels:
            one = symbol >> shift & 1 == 1
            row = np.where(one, zeros + ones[row], row - ones[row])
            zero = np.where(one, zeros + ones[zero], zero - ones[zero])
        return self.before[symbol] + row - zero

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol before the suffix of each row."""
        symbol = np.zeros(len(row), np.int64)
        for shift, ones, zeros in self.levels:
            one = ones[row + 1] > ones[row]
            symbol |= one.astype(np.int64) << shift
            row = np.where(one, zeros + ones[row], row - ones[row])
        return symbol

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of all phrases: (phrase number, start). Phrases are rows, filled up at the end."""
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            on = column < lengths[live]
            symbol = phrases[live[on], column] + 1
            low[on], high[on] = self._step(symbol, low[on]), self._step(symbol, high[on])
            found = low < high
            live, low, high = live[found], low[found], high[found]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        start, steps, open_ = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):  # walk back to the next sampled suffix
            at = self.marked[row]
            start[open_[at]] = self.samples[self.sample_at[row[at]]] + steps
            open_, row = open_[~at], row[~at]
            row = self._step(self._symbol(row), row)
            steps += 1
        return np.repeat(live, count), start
