"""Quality rules: counts and ratios of whole texts against a table of thresholds.

Everything is one chain of built-in column expressions, so the rules run in
the scan's own tasks without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
TEXT_WORDS = r"[\p{L}\p{N}][^\x20\x09-\x0D]*+"  # from a word's first letter or digit to its end
WINDOW = 8

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with be by at this or from an not have "
    "der die das und ist in den von zu mit sich des auf für nicht ein eine als auch es an dem "
    "le la les de des et un une est dans que pour sur par avec au aux du qui pas en "
    "el los las del y que se con por una como más su al lo no es"
).split()


class Threshold(NamedTuple):
    """A document passes if ``ratio`` lies between ``least`` and ``most`` (either may be None)."""

    ratio: str
    least: float | None
    most: float | None


# Wide enough for lists and code; only texts far from prose fail, such as menus of words between bars.
THRESHOLDS = (
    Threshold("mean_word_chars", 1.5, 25.0),
    Threshold("symbols_per_word", None, 0.5),
    Threshold("stop_word_share", 0.02, None),
    Threshold("duplicate_line_share", None, 0.5),
)


def _repeated_window_words(pairs: Column) -> Column:
    """Words covered by windows that occur twice or more; ``pairs`` is sorted (hash, start)."""
    last = F.size(pairs) - 1
    twice = F.filter(pairs, lambda p, i: ((i > 0) & (F.get(pairs, i - 1)["h"] == p["h"]))
                     | ((i < last) & (F.get(pairs, i + 1)["h"] == p["h"])))
    starts = F.sort_array(F.transform(twice, lambda p: p["i"]))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        starts, zero,
        lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(i, s["upto"])).alias("n"), (i + WINDOW).alias("upto")),
        lambda s: s["n"])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Counts per document row: ``id_col, n_words, n_text_words, word_chars, n_symbols, n_lines, n_dup_lines, n_stop_words, n_repeat_words``.

    Words are runs without ASCII blanks, lines end at line feeds and count if
    they hold a word. ``n_text_words`` counts the words with a letter or digit,
    so not the signs that part others. ``n_repeat_words`` counts the words inside 8-word windows
    that occur at least twice in the text; windows are compared by 64-bit hash.
    A null or empty text has zero everywhere. Repeated rows keep a row each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), text.alias("t"), F.array_remove(F.split(text, BLANKS), "").alias("w"))
    lines = F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - WINDOW, F.lit(0)))
    hashes = F.when(F.size("w") >= WINDOW, F.transform(
        starts, lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(WINDOW)])))
    counted = split.select(
        "id", F.size("w").cast("long").alias("n_words"),
        F.regexp_count("t", F.lit(TEXT_WORDS)).cast("long").alias("n_text_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.size(F.filter("w", lambda x: F.lower(x).isin(*stop_words))).cast("long").alias("n_stop_words"),
        hashes.alias("hashes"))
    repeats = F.size("hashes") > F.size(F.array_distinct("hashes"))
    pairs = F.when(repeats, F.sort_array(F.transform(
        "hashes", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))))
    sorted_ = counted.select(
        "id", "n_words", "n_text_words", "word_chars", "n_symbols", "n_stop_words", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), pairs.alias("pairs"))
    return sorted_.select(
        F.col("id").alias(id_col), "n_words", "n_text_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
        F.when(F.col("pairs").isNotNull(), _repeated_window_words(F.col("pairs"))).otherwise(F.lit(0)).cast("long")
        .alias("n_repeat_words"))


def ratios() -> dict[str, Column]:
    """The ratios a threshold may name, over the columns of ``measure``; 0 where there is nothing to divide by."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": F.col("n_symbols") / F.greatest("n_text_words", F.lit(1)),  # signs alone are all symbols
        "stop_word_share": share("n_stop_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def passes(thresholds: Sequence[Threshold] = THRESHOLDS) -> Column:
    """Compile a threshold table into one condition over the columns of ``measure``."""
    known, verdict = ratios(), F.lit(True)
    for ratio, least, most in thresholds:
        if least is not None:
            verdict &= known[ratio] >= least
        if most is not None:
            verdict &= known[ratio] <= most
    return verdict


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20,
          max_repeat_percent: int = 30, thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """``measure`` plus ``base_failed`` (too short or too repetitive) and ``kept``.

    A document is kept if it does not fail the base limits and every ratio
    lies within its threshold.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measure(docs, id_col, text_col).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & passes(thresholds)))
