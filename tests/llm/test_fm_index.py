"""The index of word sequences finds repeats while it holds one sequence's words at a time."""

import weakref

import numpy as np

from docframe.llm.fm_index import WordIndex


class Words(list):
    """A list that can be watched."""


def test_sequences_are_taken_one_at_a_time():
    most = 0

    def sequences():
        nonlocal most
        for text in (b"a b c d", b"x b c d", b"q", b"c d a b"):
            words = Words(text.split())
            watched.append(weakref.ref(words))
            most = max(most, sum(ref() is not None for ref in watched))
            yield words

    watched = []
    index = WordIndex(sequences(), [1, 1, 1, 1])
    assert index.lengths.tolist() == [4, 4, 1, 4] and most <= 2
    assert sorted(index.repeated(3, np.arange(4))) == [(0, 1, 4), (1, 1, 4)]
