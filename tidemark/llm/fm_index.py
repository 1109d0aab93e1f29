"""Full-text index of one block of word ids: find where phrases occur by backward search.

The index keeps the text in the order of its sorted suffixes (the Burrows-Wheeler order).
Reading a phrase backwards narrows a range of suffixes word by word; each step needs only
the number of times a word occurs before a row, which a wavelet tree answers from bit
counts.  Positions are kept for some rows; from any other row the index walks back through
the text to the nearest one of those.  All steps work on many phrases at once.
"""

from __future__ import annotations

import numpy as np

POSITION_SAMPLE = 16


class BitRanks:
    """How many bits are set before a place, from packed words and their running counts."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((bits.size // 64 + 1) * 64, dtype=np.uint8)
        padded[: bits.size] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def __call__(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """Occurrences of a symbol before a place, one level of bits per binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for digit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> digit) & 1
            self.levels.append((digit, BitRanks(bits), int(bits.size - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        every = np.arange(n_symbols)
        self.start = self._descend(every, np.zeros(n_symbols, dtype=np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for digit, ranks, zeros in self.levels:
            ones = ranks(place)
            place = np.where((symbol >> digit) & 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._descend(symbol, place) - self.start[symbol]


class PhraseIndex:
    """Index of ``text``, whose symbols are 1 to ``n_symbols - 1``; 0 ends every passage.

    Phrases never contain 0, so none is found across the end of a passage.  The text must
    end with 0.
    """

    def __init__(self, text: np.ndarray, n_symbols: int) -> None:
        order = suffix_order(text)
        self.previous = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.tree = WaveletTree(self.previous, n_symbols)
        known = (self.previous == 0) | (order % POSITION_SAMPLE == 0)
        self.is_known, self.known_before, self.known = known, BitRanks(known), order[known]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and positions of all occurrences; ``phrases`` has one phrase per row."""
        number = np.arange(len(phrases))
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in reversed(range(phrases.shape[1] - 1)):
            alive = low < high
            number, low, high = number[alive], low[alive], high[alive]
            symbol = phrases[number, column]
            low, high = (self.first[symbol] + self.tree.rank(symbol, end) for end in (low, high))
        count = np.maximum(high - low, 0)
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(number, count), self._positions(rows)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        found, waiting, steps = np.empty(rows.size, dtype=np.int64), np.arange(rows.size), 0
        while waiting.size:
            known = self.is_known[rows]
            found[waiting[known]] = self.known[self.known_before(rows[known])] + steps
            waiting, rows = waiting[~known], rows[~known]
            symbol = self.previous[rows]
            rows = self.first[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return found


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; equal passages are told apart by their ends.

    Ranks of suffixes by their first 1, 2, 4, ... symbols are refined until all differ, which
    takes as many rounds as the binary logarithm of the longest repeated passage.
    """
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() - 1 + text).astype(np.int64)
    reach = 1
    while True:
        following = np.zeros_like(rank)
        following[:-reach] = rank[reach:] + 1
        pair = rank * (rank.max() + following.max() + 2) + following
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        rank[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        if rank[order[-1]] == text.size - 1:
            return order
        reach *= 2
