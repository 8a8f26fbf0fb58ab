"""Benchmark decontamination: find test items inside training documents.

The test items form a BM25 inverted index and every passage of every document
is a query. Scores are bounded before they are computed, in the manner of
block-max WAND: items lie in blocks, a term's largest weight in a block bounds
what it can add there, and only blocks whose bound reaches the threshold are
scored item by item. Retrieved pairs are then verified by word shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cased texts as bytes: ASCII characters but letters, digits and _ part words.
_PARTS = bytes(c if c > 127 or chr(c).isalnum() or c == 95 else 32 for c in range(256))
BATCH_CHARS = 1_000_000
LEAK = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8: runs of ASCII letters, digits, ``_`` and any non-ASCII characters."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PARTS).split()


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Runs of ``size`` words; a shorter text is one run, none without words."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class ItemIndex:
    """BM25 index over test items ``(id, question, answer)`` with block maxima.

    Weights are divided by the least score that an item can have in a passage
    that passes verification (it may lack ``1 - overlap`` of the shingles, and
    so at most as many words, at worst the heaviest), so 1 is the threshold of
    every item and nothing that would verify is missed.
    """

    def __init__(self, items: Iterable[tuple[int, str | None, str | None]], overlap: float = 0.8, shingle_words: int = 5,
                 block_items: int = 16, k1: float = 1.2, b: float = 0.75):
        self.overlap, self.size, self.block_items = overlap, shingle_words, block_items
        self.items = []
        for item_id, question, answer in items:
            q, a = map(words_of, (question, answer))
            if q or a:
                self.items.append((item_id, Counter(q + a), shingles(q, shingle_words), shingles(a, shingle_words)))
        lengths = [sum(words.values()) for _, words, _, _ in self.items]
        self.longest = max(lengths, default=1) * 5 // 4 + 1  # with room for words put into a copy
        mean = sum(lengths) / max(1, len(lengths))
        held = Counter(w for _, words, _, _ in self.items for w in words)
        self.terms = {w: i for i, w in enumerate(held)}
        self.weights: list[dict[int, float]] = []
        blocks = -(-len(self.items) // block_items)
        self.rest = np.zeros(blocks)  # most that the common terms of a block's item can add
        highest: dict[tuple[int, int], float] = {}
        for n, (_, words, q, a) in enumerate(self.items):
            long = k1 * (1 - b + b * lengths[n] / mean)
            w = {t: np.log1p((len(self.items) - held[t] + 0.5) / (held[t] + 0.5)) * f * (k1 + 1) / (f + long) for t, f in words.items()}
            lacking = int((1 - overlap) * len(q) + 1e-9) + int((1 - overlap) * len(a) + 1e-9)
            least = sum(sorted(w.values())[:max(1, len(w) - lacking)])
            w = {t: x / least for t, x in w.items()}
            self.weights.append({self.terms[t]: x for t, x in w.items()})
            common = 0.0
            for t in sorted(w, key=lambda t: (-held[t], w[t], t)):
                if common + w[t] <= 0.5:
                    common += w[t]
                else:  # from here on terms have postings; an item needs some of them to reach 1
                    key = (self.terms[t], n // block_items)
                    highest[key] = max(highest.get(key, 0.0), w[t])
            self.rest[n // block_items] = max(self.rest[n // block_items], common)
        posted = sorted(highest)
        self.first = np.searchsorted([t for t, _ in posted], np.arange(len(self.terms) + 1))
        self.block = np.array([block for _, block in posted], dtype=np.int64)
        self.high = np.array([highest[key] for key in posted])

    def _blocks(self, terms: np.ndarray, starts: np.ndarray) -> Iterable[tuple[int, int]]:
        """(passage, block) pairs whose bound reaches the threshold, for texts that begin at ``starts``.

        Passage ``k`` of a text covers the words from ``k`` to ``k + 2`` times
        ``longest``, so every item that a text holds lies within one of them.
        Passages are numbered through: that of a word at ``p`` is ``p // longest``
        plus the number of its text.
        """
        at = np.flatnonzero(terms >= 0)
        at = at[self.first[terms[at] + 1] > self.first[terms[at]]]
        text = np.searchsorted(starts, at, "right") - 1
        passage = (at - starts[text]) // self.longest
        before = np.flatnonzero(passage)  # words that also lie in the passage before
        passage += starts[text] // self.longest + text
        keys = np.concatenate([passage, passage[before] - 1]) * len(self.terms) + terms[np.concatenate([at, at[before]])]
        passage, term = np.divmod(np.unique(keys), max(1, len(self.terms)))
        sizes = self.first[term + 1] - self.first[term]
        post = np.repeat(self.first[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs, where = np.unique(np.repeat(passage, sizes) * len(self.rest) + self.block[post], return_inverse=True)
        bound = np.bincount(where, self.high[post], len(pairs)) + self.rest[pairs % max(1, len(self.rest))]
        return [divmod(p, len(self.rest)) for p in pairs[bound >= 1 - 1e-9].tolist()]

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items whose question and answer it holds, with their best passage, by item order."""
        words: list[bytes] = []
        starts = []
        for text in texts:
            starts.append(len(words))
            words += words_of(text)
        best: list[dict[int, tuple]] = [{} for _ in texts]
        if words and self.items:
            begins, get = np.array(starts), self.terms.get
            numbers = begins // self.longest + np.arange(len(begins))  # of each text's first passage
            terms = np.array(list(map(get, words, repeat(-1))), dtype=np.int64)
            for passage, block in self._blocks(terms, begins):
                text = int(np.searchsorted(numbers, passage, "right")) - 1
                start = starts[text] + (passage - int(numbers[text])) * self.longest
                end = min(start + 2 * self.longest, *starts[text + 1:text + 2], len(words))
                self._verify(words[start:end], block, best[text])
        return [[{"item_id": i, "score": s, "question_overlap": q, "answer_overlap": a} for _, (s, q, a, i) in sorted(b.items())]
                for b in best]

    def _verify(self, part: list[bytes], block: int, best: dict[int, tuple]) -> None:
        """Score a block's items in full and keep those that the passage holds."""
        there = {self.terms.get(w, -1) for w in part}
        for n in range(block * self.block_items, min(len(self.items), (block + 1) * self.block_items)):
            score = sum(x for t, x in self.weights[n].items() if t in there)
            if score >= 1 - 1e-9:
                item_id, _, question, answer = self.items[n]
                shares = [self._share(side, part) for side in (question, answer)]
                if min(shares) >= self.overlap:
                    best[n] = max(best.get(n, (0,)), (score, *shares, item_id))

    def _share(self, side: set[tuple[bytes, ...]], part: list[bytes]) -> float:
        """Share of a side's shingles that occur in the passage; 1 for an item without that side."""
        found = 0
        for size in {len(s) for s in side}:
            found += len(side & {tuple(part[i:i + size]) for i in range(len(part) - size + 1)})
        return found / len(side) if side else 1.0


def build_index(items: DataFrame, id_col: str = "item_id", question_col: str | None = None, answer_col: str | None = None,
                text_col: str = "text", max_bytes: int = 16 << 20, **options) -> ItemIndex:
    """Index a table of test items; without question and answer columns, ``text_col`` is matched as a whole.

    Such an item counts as a question without an answer: a document may lack
    ``1 - overlap`` of its shingles, wherever they stand.

    The index travels to every task and takes some 13 times the bytes of its
    texts, so a table with more than ``max_bytes`` of text is refused before
    it is read. Items without words or id are left out, repeated rows count once.
    """
    columns = [id_col, question_col, answer_col] if question_col and answer_col else [id_col, text_col, F.lit("").alias("answer")]
    rows = items.select(*columns).where(F.col(id_col).isNotNull()).distinct().toDF("id", "question", "answer")
    size = lambda c: F.coalesce(F.octet_length(c), F.lit(0))
    held = rows.agg(F.sum(size("question") + size("answer") + 8)).first()[0] or 0
    if held > max_bytes:
        raise ValueError(f"test items of {held} bytes, more than {max_bytes}; index them in parts")
    return ItemIndex(sorted((i, question or "", answer or "") for i, question, answer in rows.collect()), **options)


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """Array of the test items that a text column leaks, with their scores; empty for null texts."""

    def batch(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                   ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
        found, some, size = [], [], 0
        for text in texts:
            some.append(text.as_py())
            size += len(some[-1] or "")
            if size >= BATCH_CHARS:
                found += index.leaks(some)
                some, size = [], 0
        return pa.array(found + index.leaks(some), kind)

    return F.arrow_udf(batch, LEAK)(text)
