"""Removal of passages that occur more than once in the corpus.

Equal windows of words hold equal word groups, so the group with the smallest
hash (the window's anchor) brings all copies of a window into one shard. Each
shard indexes its distinct stretches of text and matches them against the
index. Text whose anchors occur once cannot repeat and never leaves its scan.
An anchor with too many stretches for one index, as of a short phrase in many
texts, is split: its windows are anchored anew by several of their word groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.llm.fm_index import WordIndex
from docframe.operators.joins import bounded_broadcast
from docframe.session import materialize

GROUP = 8  # words whose hash can be an anchor
LONGEST_RUN = 64  # windows in one stretch at most
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _groups(hashes: np.ndarray, window: int) -> np.ndarray:
    """One number per group of neighbouring words, from one number per word."""
    group = min(GROUP, window)
    mixed = np.zeros(len(hashes) - group + 1, dtype=np.uint64)
    for k in range(group):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed


def anchored_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: (anchor, first window, last window, again).

    ``hashes`` has one 64-bit number per word; there must be a whole window.
    ``again`` tells that the anchor's words occur more than once within the
    run, as in stuttering text: only then can a run repeat itself.
    """
    low = _groups(hashes, window)
    groups = window - min(GROUP, window) + 1  # in a window
    width, place = 1, np.arange(len(low))
    while width < groups:  # smallest of 1, 2, 4, ... neighbours
        step = min(width, groups - width)
        right = low[step:] < low[:-step]
        low, place, width = np.where(right, low[step:], low[:-step]), np.where(right, place[step:], place[:-step]), width + step
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(low)]]))
    again = place[first] != place[first + sizes - 1]
    parts = -(-sizes // LONGEST_RUN)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first, parts) + inner * LONGEST_RUN
    last = np.minimum(begin + LONGEST_RUN, np.repeat(first + sizes, parts)) - 1
    return low[begin].view(np.int64), begin, last, np.repeat(again, parts)


def _runs(text: Column, window: int) -> Column:
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("again", pa.bool_())]))

    def task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = lru_cache(1 << 17)(xxhash.xxh64_intdigest)
        for texts in batches:
            anchors, firsts, lasts, repeats, ends = [], [], [], [], [0]
            for text in texts:
                words = (text.as_py() or b"").split()
                if len(words) >= window:
                    a, f, z, r = anchored_runs(np.fromiter(map(number, words), np.uint64, len(words)), window)
                    for column, part in zip((anchors, firsts, lasts, repeats), (a, f, z, r)):
                        column.append(part)
                    ends.append(ends[-1] + len(a))
                else:
                    ends.append(ends[-1])
            join = lambda parts, to: pa.array(np.concatenate([np.zeros(0, to), *parts]).astype(to))
            runs = pa.StructArray.from_arrays([join(anchors, np.int64), join(firsts, np.int32), join(lasts, np.int32),
                                               join(repeats, np.bool_)],
                                              fields=list(kind.value_type))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)

    return F.arrow_udf(task, "array<struct<anchor:long,first:int,last:int,again:boolean>>")(text.cast("binary"))


def _cut(text: Column, runs: Column, window: int) -> Column:
    """The stretch of words of every run, joined by blanks."""

    def batch(texts: pa.Array, all_runs: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts, all_runs):
            words = (text.as_py() or b"").split()
            out.append([b" ".join(words[r["first"]:r["last"] + window]) for r in runs.as_py()])
        return pa.array(out, pa.list_(pa.binary()))

    return F.arrow_udf(batch, "array<binary>")(text.cast("binary"), runs)


def _match(stretches: DataFrame, window: int, shards: int) -> DataFrame:
    """Repeated intervals ``(anchor, digest, start, end)`` of distinct stretches, one index per shard."""

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        index = WordIndex((s.split(b" ") for s in rows["stretch"]), rows["copies"].tolist())
        copies = rows["copies"].to_numpy()
        whole = [(i, 0, int(index.lengths[i])) for i in np.flatnonzero(copies > 1)]  # repeated from end to end
        found = np.array(whole + index.repeated(window, np.flatnonzero(copies == 1)), dtype=np.int64).reshape(-1, 3)
        return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[found[:, 0]], "digest": rows["digest"].to_numpy()[found[:, 0]],
                             "start": found[:, 1].astype("int32"), "end": found[:, 2].astype("int32")})

    return (stretches.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
            .groupBy("shard").applyInPandas(shard, "anchor long, digest long, start int, end int"))


def finer_runs(hashes: np.ndarray, window: int, smallest: int) -> list[tuple[int, int, int, bool]]:
    """Runs of neighbouring windows whose ``smallest`` lowest word groups are the same ones.

    ``(anchor, first window, last window, again)`` as of ``anchored_runs``;
    the anchor stands for all of these groups.
    """
    groups, width = _groups(hashes, window), window - min(GROUP, window) + 1
    low = np.sort(np.lib.stride_tricks.sliding_window_view(groups, width), axis=1)
    fresh = np.concatenate([np.ones((len(low), 1), bool), low[:, 1:] != low[:, :-1]], axis=1)
    anchors = np.where(fresh & (np.cumsum(fresh, axis=1) <= smallest), low, np.uint64(0)).sum(axis=1, dtype=np.uint64).view(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])).tolist()
    return [(int(anchors[a]), a, z - 1, z - a > 1 and len(np.unique(groups[a:z + width - 1])) < z - a + width - 1)
            for a, z in zip(first, [*first[1:], len(anchors)])]


def _parts(stretch: Column, window: int, smallest: int) -> Column:
    """A stretch's finer runs with their words."""
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("at", pa.int32()), ("again", pa.bool_()), ("stretch", pa.binary())]))

    def batch(stretches: pa.Array) -> pa.Array:
        number, out = lru_cache(1 << 17)(xxhash.xxh64_intdigest), []
        for stretch in stretches:
            words = stretch.as_py().split(b" ")
            runs = finer_runs(np.fromiter(map(number, words), np.uint64, len(words)), window, smallest)
            out.append([{"anchor": anchor, "at": first, "again": again, "stretch": b" ".join(words[first:last + window])}
                        for anchor, first, last, again in runs])
        return pa.array(out, kind)

    return F.arrow_udf(batch, "array<struct<anchor:long,at:int,again:boolean,stretch:binary>>")(stretch)


def _repeats(stretches: DataFrame, window: int, shard_stretches: int, smallest: int = 1) -> DataFrame:
    """Repeated intervals ``(anchor, digest, start, end)`` of distinct stretches, anchored by their ``smallest`` groups.

    Stretches of anchors with more than ``shard_stretches`` are cut into parts
    anchored by four times as many groups. Equal windows still meet there,
    others part at the latest once all groups of a window count.
    """
    sizes = stretches.groupBy("anchor").count()
    large = F.col("count") > shard_stretches
    total, small, crowded = sizes.agg(F.sum("count"), F.sum(F.when(~large, F.col("count"))), F.count_if(large)).first()
    if not crowded or smallest > window - GROUP:
        return _match(stretches, window, max(1, -(-(total or 0) // shard_stretches)))
    anchors = bounded_broadcast(materialize(sizes.where(large).select("anchor")))
    parts = materialize(stretches.join(anchors, "anchor", "left_semi")
                        .select(F.struct("anchor", "digest").alias("whole"), "copies", F.inline(_parts(F.col("stretch"), window, 4 * smallest)))
                        .withColumn("digest", F.xxhash64("stretch")))
    often = parts.groupBy("anchor").agg(F.sum("copies").alias("n"), F.max("again").alias("self")).where("n > 1 or self").select("anchor")
    distinct = materialize(parts.join(often.hint("merge"), "anchor").groupBy("anchor", "digest", "stretch").agg(F.sum("copies").alias("copies")))
    found = parts.join(_repeats(distinct, window, shard_stretches, 4 * smallest).hint("merge"), ["anchor", "digest"]).select(
        "whole.*", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    rest = stretches.join(anchors, "anchor", "left_anti")
    return _match(rest, window, max(1, -(-(small or 0) // shard_stretches))).unionByName(found)


def repeated_intervals(texts: DataFrame, window: int = 35, shard_stretches: int = 20_000) -> DataFrame:
    """``(key, intervals)``: word intervals of each text in which every word lies in a repeated window.

    ``texts(key, text)``; rows with equal texts must have equal keys. Texts
    without repeats have no row. An index holds about ``shard_stretches``
    stretches; anchors with more are split.
    """
    runs = materialize(texts.select("key", F.inline(_runs(F.col("text"), window))))
    often = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("self")).where("n > 1 or self").select("anchor")
    shared = runs.join(often.hint("merge"), "anchor").select("key", "anchor", "first", "last").distinct()  # equal texts have equal runs
    by_text = materialize(shared.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs")))
    cut = texts.join(bounded_broadcast(by_text), "key").withColumn("stretches", _cut(F.col("text"), F.col("runs"), window))
    each = cut.select("key", F.explode(F.arrays_zip("runs", "stretches")).alias("x")).select(
        "key", "x.runs.anchor", "x.runs.first", F.col("x.stretches").alias("stretch"), F.xxhash64("x.stretches").alias("digest"))
    distinct = materialize(each.groupBy("anchor", "digest", "stretch").agg(F.count(F.lit(1)).alias("copies")))
    matches = materialize(_repeats(distinct, window, shard_stretches))
    places = each.select("key", "anchor", "digest", "first").distinct()
    return (places.join(matches.hint("merge"), ["anchor", "digest"])
            .groupBy("key").agg(F.sort_array(F.collect_set(F.struct(
                (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end")))).alias("intervals")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """One row per document row: ``(id_col, n_words, n_removed, kept)``.

    Every word inside a run of ``window`` words that also starts anywhere else
    in the corpus is removed, all copies alike; ``kept`` has the other words,
    joined by blanks, as UTF-8. Words are runs without ASCII blanks. Null and
    short texts lose nothing, repeated rows count as occurrences.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.struct(F.xxhash64(text_col), F.coalesce(F.length(text_col), F.lit(-1))).alias("key"))
    found = materialize(repeated_intervals(texts.select("key", "text"), window))

    def clean(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, intervals):
            words, at, kept = (text.as_py() or b"").split(), 0, []
            for span in spans.as_py() or ():
                kept += words[at:span["start"]]
                at = max(at, span["end"])
            kept += words[at:]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]))

    cleaned = F.arrow_udf(clean, "n_words long, n_removed long, kept binary")(F.col("text").cast("binary"), F.col("intervals"))
    return (texts.join(bounded_broadcast(found), "key", "left").select("id", cleaned.alias("c"))
            .select(F.col("id").alias(id_col), "c.*"))
