"""A compressed full-text index over sequences of words.

The Burrows-Wheeler transform of the text lies in a wavelet matrix of packed
bits, about log2(distinct words) bits a word. Searches run for many patterns
at once, one numpy step per word.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class WaveletMatrix:
    """Packed bits of a number sequence, one level per binary digit, with rank queries."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(values.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each ``value`` occurs among the first ``upto`` numbers."""
        first, last = np.zeros_like(upto), upto
        for bit, packed, before, zeros in self.levels:
            one = (value >> bit & 1).astype(bool)
            ends = []
            for at in (first, last):
                word, rest = at >> 6, (at & 63).astype(np.uint64)
                ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
                ends.append(np.where(one, zeros + ones, at - ones))
            first, last = ends
        return last - first


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    rank, size = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-size or None] = rank[size:] + 1 if size < len(rank) else 0
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        steps = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank = np.empty_like(steps)
        rank[order] = steps
        size *= 2
        if steps[-1] == len(text) - 1 or size >= 2 * len(text):
            return order


class WordIndex:
    """FM-index of several word sequences, each standing for ``copies`` equal ones.

    The sequences are taken one at a time; only their numbered words are kept.
    """

    def __init__(self, sequences: Iterable[list[bytes]], copies: list[int]):
        numbers: dict[bytes, int] = {}
        parts = [np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in s), np.int32, len(s)) for s in sequences]
        self.lengths = np.array([len(part) for part in parts], dtype=np.int64)
        self.begins = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.text = np.zeros(int(self.lengths.sum()) + len(parts), dtype=np.int64)  # 0 ends a sequence
        for begin, part in zip(self.begins.tolist(), parts):
            self.text[begin:begin + len(part)] = part
        del numbers, parts
        order = suffix_order(self.text)
        self.tree = WaveletMatrix(self.text[order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text))])
        of = np.repeat(np.array(copies, dtype=np.int64), self.lengths + 1)
        self.held = np.concatenate([[0], np.cumsum(of[order])])

    def repeated(self, least: int, which: np.ndarray) -> list[tuple[int, int, int]]:
        """``(sequence, start, end)`` of matches of ``least`` words or more that occur twice or more.

        For the sequences ``which``. A match grows to the left by backward
        search while at least two occurrences are left. Once it stops at a
        word, only runs that hold this word and end earlier are open: the
        search starts again from the last end they can have. Together the
        matches cover every run of ``least`` words that occurs elsewhere.
        """
        found = []
        seq = which[self.lengths[which] >= least]
        end = self.lengths[seq].copy()
        start, lo, hi = end.copy(), np.zeros_like(end), np.full_like(end, len(self.text))
        while len(seq):
            word = self.text[self.begins[seq] + np.maximum(start - 1, 0)]
            new_lo = self.smaller[word] + self.tree.rank(word, lo)
            new_hi = self.smaller[word] + self.tree.rank(word, hi)
            grows = (start > 0) & (self.held[new_hi] - self.held[new_lo] >= 2)
            start, lo, hi = np.where(grows, start - 1, start), np.where(grows, new_lo, lo), np.where(grows, new_hi, hi)
            stop = ~grows
            hit = stop & (end - start >= least)
            found += zip(seq[hit].tolist(), start[hit].tolist(), end[hit].tolist())
            end = np.where(stop, np.minimum(end - 1, start + least - 1), end)
            lo, hi = np.where(stop, 0, lo), np.where(stop, len(self.text), hi)
            go = ~stop | ((start > 0) & (end >= least))
            start = np.where(stop, end, start)
            seq, start, end, lo, hi = (x[go] for x in (seq, start, end, lo, hi))
        return found
