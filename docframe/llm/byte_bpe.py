"""Byte-level BPE encoding and decoding with Spark's own array functions.

A text is split into pieces by a pattern. A piece starts as its single bytes;
the neighbouring pair of the lowest rank is merged until no pair has a rank.
Array functions fold the merges once over every frequent distinct piece of the
corpus; the tasks look those up and merge the rare rest by the same rule.
Decoding joins the bytes of the tokens. Bytes are written as pairs of hex
digits, so that joining strings joins bytes.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.session import materialize

# Splits a text into contractions, words, numbers, other characters and blanks.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_BUCKETS = 1 << 13
LONG_PIECE = 1000  # bytes
MOST_RARE = 24 << 20  # bytes of rare pieces that a task remembers, about


def read_ranks(path: str | None = None) -> dict[str, int]:
    """Merge ranks by hex bytes from a rank file: base64 bytes and a rank on each line.

    Without a path, the English vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token).hex().upper(): int(rank) for token, rank in pairs}


def packed(entries: dict[str, object], buckets: int, value_type: str) -> Column:
    """A dictionary as one literal array of small maps, each key in the bucket of its hash.

    Spark searches a map entry by entry; spread over buckets a look-up takes a
    few comparisons. The dictionary must be small enough for every task.
    """
    maps: list[dict[str, object]] = [{} for _ in range(buckets)]
    for key, value in entries.items():
        maps[xxhash.xxh64_intdigest(key.encode(), 42) % buckets][key] = value
    return F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), f"array<map<string,{value_type}>>")


def _bucket(key: Column, buckets: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(buckets - 1)).cast("int")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def look_up(table: Column, key: Column, buckets: int) -> Column:
    return F.try_element_at(F.get(table, _bucket(key, buckets)), key)


def fold(piece: Column, ranks: Column) -> Column:
    """Token ids of a piece given in hex: each step merges the first pair of the lowest rank."""
    parts = F.regexp_extract_all(piece, F.lit(".."), 0)

    def merge(state: Column, _: Column) -> Column:
        pairs = F.transform(F.slice(state, 1, F.size(state) - 1),
                            lambda p, i: look_up(ranks, F.concat(p, F.get(state, i + 1)), RANK_BUCKETS))
        return bound(F.array_position(pairs, F.array_min(pairs)).cast("int"), lambda at: F.when(at > 0, F.concat(
            F.slice(state, 1, at - 1), F.array(F.concat(F.get(state, at - 1), F.get(state, at))),
            F.slice(state, at + 2, F.size(state)))).otherwise(state))

    merged = F.aggregate(F.slice(parts, 2, F.size(parts)), parts, merge)
    return F.transform(merged, lambda p: look_up(ranks, p, RANK_BUCKETS))


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one piece: always the first pair of the lowest rank."""
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    get, none = ranks.get, 1 << 31  # above every rank
    cuts, pairs = list(range(len(piece) + 1)), [get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (low := min(pairs)) < none:
        i = pairs.index(low)
        del pairs[i], cuts[i + 1]
        if i < len(pairs):
            pairs[i] = get(piece[cuts[i]:cuts[i + 2]], none)
        if i:
            pairs[i - 1] = get(piece[cuts[i - 1]:cuts[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_bytes`` with the candidate pairs in a heap, for pieces of any length."""
    ends = list(range(1, len(piece) + 1))  # of the part that starts at each byte; 0 once merged away
    before = list(range(-1, len(piece) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if ends[start] < len(piece):
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heappush(heap, (rank, start, end))

    for start in range(len(piece)):
        offer(start)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and middle < end and ends[middle] == end:
            ends[start], ends[middle] = end, 0
            if end < len(piece):
                before[end] = start
            offer(start)
            if before[start] >= 0:
                offer(before[start])
    out, start = [], 0
    while start < len(piece):
        out.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return out


def frequent_pieces(docs: DataFrame, ranks: dict[str, int], text_col: str = "text", share: float = 4e-7) -> dict[str, list[int]]:
    """Token ids of the pieces that make up at least ``share`` of all pieces of the corpus.

    Pieces seen under 16 times never do. At most ``1 / share`` pieces can, which bounds what reaches the driver and
    the tasks. All documents are counted, map-side first.
    """
    pieces = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit("(?U)" + PIECES), 0)).alias("piece"))
    counts = materialize(pieces.groupBy("piece").count().where("count > 1"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = counts.where(F.col("count") >= max(16.0, share * total)).select("piece")
    ids = bound(packed(ranks, RANK_BUCKETS, "int"), lambda r: fold(F.hex(F.encode("piece", "utf-8")), r))
    return {row["piece"]: row["ids"] for row in often.select("piece", ids.alias("ids")).collect()}


def encode(text: Column, ranks: dict[str, int], known: dict[str, list[int]]) -> Column:
    """Token ids of a text column as array<int>; null and empty texts give an empty array.

    ``known`` holds pieces encoded beforehand (``frequent_pieces``); it saves
    work and changes no result.
    """
    by_bytes = {bytes.fromhex(key): rank for key, rank in ranks.items()}
    packed_ids = {piece: np.array(ids, np.int32).tobytes() for piece, ids in known.items()}

    class Pieces(dict):
        """Ids of each piece as 32-bit numbers; merges what it does not hold yet."""

        held = 0

        def __missing__(self, piece: str) -> bytes:
            if (ids := packed_ids.get(piece)) is None:
                ids = np.array(merge_bytes(piece.encode("utf-8", "replace"), by_bytes), np.int32).tobytes()
                self.held += len(piece) + len(ids) + 200  # with what Python adds to an entry
                if self.held > MOST_RARE:
                    self.clear()
                    self.held = 0
            self[piece] = ids
            return ids

    def task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, ids_of = regex.compile(PIECES).findall, Pieces().__getitem__
        for texts in batches:
            found = [b"".join(map(ids_of, split(text.as_py() or ""))) for text in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return F.arrow_udf(task, "array<int>")(text)


def decode(ids: Column, ranks: dict[str, int]) -> Column:
    """The bytes of an array of token ids; ids without a token add nothing."""
    tokens = [""] * (max(ranks.values(), default=-1) + 1)
    for key, rank in ranks.items():
        tokens[rank] = key
    table = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    return F.unhex(bound(table, lambda t: F.array_join(F.transform(ids, lambda i: F.get(t, i)), "")))
