"""Spelling variants: rare words one edit away from a far more common word.

A word is cut into two disjoint chunks. A single edit spares one of them and
moves it by one place at most, so two words an edit apart share a chunk: one
word's chunks meet the other's grams of that length where an edit can have
moved a chunk to, and each pair that meets is verified. A chunk that very many
words share is looked up together with a chunk of the rest of the word: the
edit lies in that rest, and again spares one half of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docframe.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: runs of Latin letters with only A-Z lower-cased, of that length and that often in all texts."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{least_length},}}+"), 0)).alias("run"))
    spelt = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))  # first as written: far fewer to lower-case
    return (spelt.groupBy(F.translate("run", UPPER, UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _chunks(words: DataFrame, longer_by: int) -> DataFrame:
    """Two rows a word: a chunk, and that chunk with each half of the rest.

    With ``longer_by`` 1, they are the grams that equal a chunk of a word one
    letter shorter, wherever the letter was put in.
    """
    length = F.length("word") - longer_by
    first = F.floor(length / 2).cast("int")
    sides = [(F.substring("word", F.lit(1), first), F.substring("word", first + 1, F.length("word")), length - first),
             (F.substring("word", first + 1 + longer_by, F.length("word")), F.substring("word", F.lit(1), first + longer_by), first)]
    rows = []
    for part, (chunk, rest, size) in enumerate(sides):
        half = F.floor(size / 2).cast("int")
        halves = [F.substring(rest, F.lit(1), half), F.substring(rest, half + 1 + longer_by, size)]
        place = (length, F.lit(part), chunk)
        rows.append(F.struct(F.xxhash64(*place).alias("key"),
                             F.array(*[F.xxhash64(*place, F.lit(k), h) for k, h in enumerate(halves)]).alias("closer")))
    return words.select("word", "n", F.lit(longer_by).alias("longer_by"), F.inline(F.array(*rows)))


def near_words(words: DataFrame, crowd: int = 300) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``words(word, n)`` one letter put in, left out or replaced apart.

    Both directions of a pair have a row. Words must be unique and have four
    letters or more. Chunks of more than ``crowd`` words are told apart further.
    """
    chunks = materialize(_chunks(words, 0).unionByName(_chunks(words, 1)))
    crowded = chunks.groupBy("key").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > crowd).select("key", F.lit(True).alias("crowded"))
    keyed = chunks.join(crowded, "key", "left").select(
        "word", "n", "longer_by", F.explode(F.when(F.col("crowded"), F.col("closer")).otherwise(F.array("key"))).alias("key"))
    one, other = keyed.where("longer_by = 0").alias("one"), keyed.alias("other")
    met = one.join(other, (F.col("one.key") == F.col("other.key")) & (F.levenshtein("one.word", "other.word", 1) == 1))
    pair = lambda word, near: F.struct(F.col(f"{word}.word").alias("word"), F.col(f"{near}.word").alias("near"), F.col(f"{near}.n").alias("near_n"))
    pairs = F.array(pair("one", "other"), F.when(F.col("other.longer_by") == 1, pair("other", "one")))
    return met.select(F.explode(pairs).alias("p")).where("p is not null").select("p.*").distinct()


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of ``words(word, n)``.

    ``form`` is the most common near word (ties: the first in code-point
    order) if it is at least ``times`` as common, else null; ``root`` is where
    the forms lead in the end, or the word itself. ``n_near`` counts near
    words. Counts grow with every step, so forms never go in circles.
    """
    words = materialize(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("fits", -F.col("best.less") >= times * F.col("n"))
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(F.col("fits"), F.col("best.near")).alias("form"), F.when(F.col("fits"), -F.col("best.less")).alias("form_n")))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
