"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter

import pytest

from docframe.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts)


def found(df):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in df.collect())


@pytest.fixture(scope="module")
def counts():
    """Made-up words with chains of slips, doubled letters and letters beyond ASCII."""
    rng = random.Random(4)
    out = {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 600, "baaaaaaa": 600, "éaaaaaaa": 7, "aaaaaaaé": 8}
    for _ in range(120):
        word = "".join(rng.choices("abé", k=rng.randint(7, 12)))
        for n in (100_000, 5000, 300, 12, 2):
            out.setdefault(word, n)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice("abÿ"), word[at] * 2]) + word[at + 1:]
            word = word if len(word) >= 7 else word + "b"
    return out


@pytest.mark.parametrize("crowd", [300, 2])
def test_near_words_equal_all_comparisons(spark, counts, crowd):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = sorted(map(tuple, spelling.near_words(words, crowd).collect()))
    assert got == sorted((a, b, counts[b]) for a in counts for b in counts if one_edit(a, b))


def test_forms_and_roots(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    want = plain(counts)
    assert found(spelling.variants(words)) == want
    assert any(form and root != form for _, form, root, *_ in want)
    assert spelling.variants(words.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straßen straßen STRASSEN short", "Über-Straßen überall ÜBERALL überall1überall", None, "", "x" * 5000, "x" * 5000, "once-only"]
    docs = spark.createDataFrame([(t, "a") for t in texts], "text string, word string").repartition(3)
    upper = str.maketrans(spelling.UPPER, spelling.UPPER.lower())
    runs = Counter(r.translate(upper) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(spelling.word_counts(docs).collect()) == {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
