"""SimHash fingerprints and near-duplicate groups by multi-index hashing."""

from __future__ import annotations

from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.operators.components import connected_components, spanning_links
from docframe.operators.joins import bounded_broadcast
from docframe.session import materialize

HASH_SEED = 42
BITS = 64


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text``; 0 for a null text or one without words."""
    words = (text or b"").lower().split()  # on bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, HASH_SEED)]
    else:
        starts = [0, *accumulate(len(w) + 1 for w in words)]
        hashes = [xxhash.xxh64_intdigest(line[a:b - 1], HASH_SEED) for a, b in zip(starts, starts[shingle_words:])]
    table = np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for part in np.array_split(table, len(table) // 65536 + 1))
    return int(np.packbits(2 * ones > len(table), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a long.

    Words are runs without ASCII blanks, A-Z lower-cased; every shingle of
    ``shingle_words`` words counts as often as it occurs, shorter texts are
    one shingle. A bit is set when over half of the shingle hashes have it.
    """

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(batch, "long")(text.cast("binary"))


def segments(max_distance: int, count: int = 3) -> list[tuple[int, int, int]]:
    """Split the 64 bits into ``count`` segments: (lowest bit, width, search radius).

    If two fingerprints differ in at most ``max_distance`` bits, then some
    segment differs in at most its radius: were every segment over its radius,
    the differences would add up to more than ``max_distance``.
    """
    whole, extra = divmod(max_distance, count)
    edges = [BITS * i // count for i in range(count + 1)]
    return [(lo, hi - lo, whole if i <= extra else whole - 1) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]


def cheapest_split(prints: int, max_distance: int) -> list[tuple[int, int, int]]:
    """The segments that need the fewest look-ups and false matches for so many fingerprints.

    Short segments have small balls but fill up: each look-up also meets every
    other fingerprint that happens to share the segment.
    """
    def cost(parts: list[tuple[int, int, int]]) -> float:
        return sum(comb(width, bits) * (1 + prints / 2 ** width) for _, width, radius in parts for bits in range(radius + 1))

    return min((segments(max_distance, count) for count in range(2, max_distance + 2)), key=cost) if max_distance else segments(0, 1)


def flips(width: int, radius: int) -> list[int]:
    """Every pattern of at most ``radius`` set bits out of ``width``: the Hamming ball around 0."""
    ball = {0} if radius >= 0 else set()
    for _ in range(radius):
        ball |= {x | 1 << b for x in ball for b in range(width)}
    return sorted(ball)


def near_pairs(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(u, v)``, u > v, between distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one column ``fp`` without repeats. Each fingerprint is
    stored once per segment and looks up the small Hamming ball around its own
    segment; the join keeps a match only if the complete distance holds.
    """
    parts = cheapest_split(prints.count(), max_distance)
    keys = [F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << width) - 1)) for lo, width, _ in parts]
    stored = prints.select("fp", F.posexplode(F.array(*keys)).alias("segment", "key"))
    balls = F.array(*[F.array(*[F.lit(x).cast("long") for x in flips(width, radius)]) for _, width, radius in parts])
    probes = (stored.withColumn("flip", F.explode(F.get(balls, F.col("segment"))))
              .select(F.col("fp").alias("probe"), "segment", F.col("key").bitwiseXOR(F.col("flip")).alias("key")))
    s, p = stored.alias("s"), probes.alias("p")
    match = ((F.col("s.segment") == F.col("p.segment")) & (F.col("s.key") == F.col("p.key"))
             & (F.col("probe") > F.col("fp")) & (F.bit_count(F.col("probe").bitwiseXOR(F.col("fp"))) <= max_distance))
    return p.join(s.hint("merge"), match).select(F.col("probe").alias("u"), F.col("fp").alias("v"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document row: ``(id_col, fingerprint, component_id, group_key)``.

    Fingerprints at most ``max_distance`` bits apart are linked, and
    ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are one node, so a huge group of copies costs one look-up.
    Texts without words share fingerprint 0 and link like any other. Repeated
    rows keep a row each; a null id is kept and never chosen as the smallest
    unless its group has no other id. ``group_key`` is a number for each group,
    told apart even where the ids are null. Columns besides the two are not read.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    prints = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    grouped = connected_components(spanning_links(near_pairs(prints.select("fp"), max_distance)))
    named = materialize(prints.join(grouped, prints.fp == grouped.node, "left").select("fp", "first_id", "component"))
    smallest = materialize(named.where("component is not null").groupBy("component").agg(F.min("first_id").alias("component_id")))
    labels = named.join(bounded_broadcast(smallest), "component", "left").select(  # a large group stays spread
        "fp", F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component", "fp").alias("group_key"))
    return rows.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group_key")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` with one row left of each near-duplicate group, all columns as they are.

    The row with the group's smallest id stays (a null id counts as largest);
    of rows that repeat an id, the one with the smallest text hash, and of
    equal rows one. Only rows that go, or that repeat, are looked up, so the
    texts themselves are not shuffled while those are few enough to broadcast.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keys = [F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")]
    groups = near_duplicate_groups(docs.select(F.struct(*keys).alias("key"), F.col(text_col).alias("text")), "key", "text", shingle_words, max_distance)
    decided = materialize(groups.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("first"))
                          .where("n > 1 or key <> first").select("key.id", "key.hash", F.expr("key = first").alias("stays")))
    found = bounded_broadcast(decided).alias("d")
    keyed = docs.select(row, *keys[1:]).alias("k")
    marked = keyed.join(found, F.col("k.id").eqNullSafe(F.col("d.id")) & (F.col("k.hash") == F.col("d.hash")), "left")
    left = marked.where("stays is null").select("row.*")
    if decided.where("stays").isEmpty():
        return left
    return left.unionByName(marked.where("stays").select("row", "k.id", "k.hash").dropDuplicates(["id", "hash"]).select("row.*"))
