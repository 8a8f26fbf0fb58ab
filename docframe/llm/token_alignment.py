"""Alignment of two tokenizers on the same texts, as needed to carry token scores from one model to another.

Both token sequences of a text spell the same bytes. Wherever a token of each
ends at the same byte, the sequences can be cut; the tokens between two cuts
form a group, and the two that end it are linked. Ends are compared along a
diagonal: while tokens agree one to one, blocks of doubling length are compared
at once; where they don't, the shorter side advances until the ends meet again,
which gives the next diagonal.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.llm.byte_bpe import PIECES
from docframe.session import new_work_dir

BATCH_CHARS = 500_000
MOST_WORDS = 1 << 17  # that a task remembers
LONG_WORD = 100  # characters; longer ones are not remembered
_ID = 32  # bits of a token id within a link


class Vocabulary(NamedTuple):
    """The bytes of every token id, and the ids of texts, each read after one blank.

    ``encode`` gives None for a text that its tokens do not spell byte for byte.
    """

    tokens: list[bytes]
    encode: Callable[[list[str]], Iterable[list[int] | None]]


def byte_level(model: bytes) -> Vocabulary:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file; it spells every text, without special tokens.

    Its ids must follow the order of its merges, so that they serve as ranks.
    """
    spec = json.loads(model)
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # written as themselves
    rest = [b for b in range(256) if b not in own]  # written as the characters from 256 on
    byte_of = {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(rest)}
    special, vocab = {t["id"] for t in spec["added_tokens"]}, spec["model"]["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of the merges")
    ranks = {bytes(byte_of[c] for c in token): n for token, n in vocab.items() if n not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, n in ranks.items():
        tokens[n] = token
    encoding = tiktoken.Encoding("byte level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(tokens, lambda texts: [encoding.encode_ordinary(" " + text) for text in texts])


def pieces(model: bytes) -> Vocabulary:
    """A SentencePiece vocabulary from a model file; the model itself puts a blank before each text.

    If no piece has a blank behind another character, words with the blanks
    before them are encoded on their own, and remembered.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [model.id_to_piece(n) for n in range(model.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(n) else name.replace("▁", " ").encode() for n, name in enumerate(names)]
    by_words = not any("▁" in name.lstrip("▁") for name in names)
    words = re.compile(" *[^ ]+").findall
    known: dict[str, list[int] | None] = {}

    def encode(texts: list[str]) -> Iterator[list[int] | None]:
        # Blanks at the end have no word to go with.
        parts = [words(" " + text) if by_words and text[-1:] != " " else [" " + text] for text in texts]
        if len(known) > MOST_WORDS:
            known.clear()
        new = [part for part in {part for some in parts for part in some} if part not in known]
        for part, ids in zip(new, model.encode([part[1:] for part in new], num_threads=1)):
            known[part] = ids if b"".join(map(tokens.__getitem__, ids)) == part.encode("utf-8", "replace") else None
        for some in parts:
            found = list(map(known.__getitem__, some))
            yield None if None in found else list(chain.from_iterable(found))
        for part in new:
            if len(part) > LONG_WORD:
                del known[part]

    return Vocabulary(tokens, encode)


def common_ends(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs ``(place in a, place in b, length)`` of equal numbers in two rising sequences with the same last number."""
    a, b = np.append(a, -1), np.append(b, -2)  # nothing equals the added ends
    left, right = (x.astype(np.int32).tobytes() for x in (a, b))  # for blocks, which compare fast as bytes
    count, a, b = len(a) - 1, a.tolist(), b.tolist()
    runs, i, j = [], 0, 0
    while i < count:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        k, l, step = 4 * i + 4, 4 * j + 4, 4
        while left[k:k + step] == right[l:l + step]:
            k, l, step = k + step, l + step, 2 * step
        while step > 4:
            step //= 2
            if left[k:k + step] == right[l:l + step]:
                k, l = k + step, l + step
        runs.append((i, j, k // 4 - i))
        i, j = k // 4, l // 4
    return runs


class Aligner:
    """Aligns batches of texts under two vocabularies."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.sides = (a, b)
        self.sizes = [np.array([len(t) for t in side.tokens], dtype=np.int64) for side in self.sides]
        # Every id as text behind the sign that can stand before it: first of a group, or further ones.
        self.signs = [f"{sign}{n}" for side, first in zip(self.sides, ";|") for sign in (first, ",") for n in range(len(side.tokens))]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Columns for the texts: ``n_a``, ``n_b``, ``groups`` (as text) and ``links`` (both ids in one number)."""
        counts, ids = np.zeros((2, len(texts)), dtype=np.int64), ([], [])
        full = [n for n, text in enumerate(texts) if text]
        for n, *both in zip(full, *(side.encode([texts[n] for n in full]) for side in self.sides)):
            if None not in both:
                for k in (0, 1):
                    ids[k].append(np.array(both[k], dtype=np.int64))
                    counts[k, n] = len(both[k])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ids)
        runs = common_ends(*(np.cumsum(size[x]) for size, x in zip(self.sizes, (a, b))))
        i, j, length = np.array(runs, dtype=np.int64).reshape(-1, 3).T
        inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        last_a, last_b = np.repeat(i, length) + inner, np.repeat(j, length) + inner  # tokens that end a group
        upto = np.searchsorted(last_a, np.cumsum(counts[0]))  # groups up to the end of every text
        sign = np.empty(len(a) + len(b), dtype=np.int64)  # all ids in the order in which the groups are written
        start_a, start_b = (np.concatenate([[0], last[:-1] + 1]) for last in (last_a, last_b))
        for x, start, last, before, offset, width in (
                (a, start_a, last_a, start_b, 0, len(self.sizes[0])), (b, start_b, last_b, last_a + 1, 2 * len(self.sizes[0]), len(self.sizes[1]))):
            further = np.full(len(x), width)
            further[start[:len(last)]] = 0
            sign[np.arange(len(x)) + np.repeat(before[:len(last)], last + 1 - start[:len(last)])] = x + further + offset
        written = list(map(self.signs.__getitem__, sign.tolist()))
        ends = np.cumsum(counts.sum(0)).tolist()
        return {"n_a": pa.array(counts[0]), "n_b": pa.array(counts[1]),
                "groups": pa.array(["".join(written[s:e])[1:] for s, e in zip([0, *ends], ends)], pa.string()),
                "links": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], upto]), pa.int32()), pa.array(a[last_a] << _ID | b[last_b]))}


def align(docs: DataFrame, first: bytes, second: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_a, n_b, groups, links)`` of every row, in the order of the rows.

    ``first`` is the content of a byte-level JSON file, ``second`` of a
    SentencePiece model. ``groups`` lists the ids of each group, as in
    ``a1,a2|b1;a3|b2``. ``links`` holds the pairs of ids that end together, one
    number each (``link_ids``). Null and empty texts, and texts that either
    side does not spell byte for byte, have no tokens.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(first), pieces(second))
        for batch in batches:
            begin, size, texts = 0, 0, []
            for end, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BATCH_CHARS or end == len(batch):
                    yield pa.RecordBatch.from_pydict({"id": batch.column(0).slice(begin, end - begin), **aligner.align(texts)})
                    begin, size, texts = end, 0, []

    kind = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]).add("n_a", "long").add("n_b", "long").add(
        "groups", "string").add("links", T.ArrayType(T.LongType()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(task, kind).withColumnRenamed("id", id_col)


def link_ids(link: str = "link") -> list:
    """The two token ids of a link column."""
    return [F.shiftright(link, _ID).cast("int").alias("a"), F.col(link).bitwiseAND((1 << _ID) - 1).cast("int").alias("b")]


def with_link_counts(aligned: DataFrame, most_frequent: int = 1_000_000) -> DataFrame:
    """The rows of ``align`` (``links`` may be all that is left of it) with how common their links are.

    ``links`` gives way to ``n_links``, ``count_sum`` (over the links, how
    often each pair of ids is linked in the whole table) and ``n_best`` (links
    whose pair is the most common one of its second id, ties included).

    The rows are stored once. Pairs that make up at least one in
    ``most_frequent`` of all links are at most that many, so they are
    broadcast; only links of rarer pairs are shuffled, and none of those is a
    hot key.
    """
    spark = aligned.sparkSession
    folder = new_work_dir(spark, "alignment")
    # Links repeat a lot: a dictionary in each file takes two or three bytes for one.
    (aligned.withColumns({"row": F.monotonically_increasing_id(), "n_links": F.size("links").cast("long")}).write.option("parquet.dictionary.page.size", 16 << 20)
     .option("compression", "zstd").parquet(folder))
    rows = spark.read.parquet(folder)
    each = rows.select("row", F.explode("links").alias("link"))
    counted = each.groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    best = F.col("n") == F.max("n").over(Window.partitionBy(link_ids()[1]))
    counted.withColumn("best", best.cast("long")).write.parquet(f"{folder}-pairs")
    pairs = spark.read.parquet(f"{folder}-pairs")
    least = (pairs.agg(F.sum("n")).first()[0] or 0) / most_frequent
    frequent = F.broadcast(pairs.where(F.col("n") >= least))
    rare = each.join(frequent.select("link"), "link", "left_anti").join(pairs.where(F.col("n") < least).hint("merge"), "link")
    sums = each.join(frequent, "link").unionByName(rare).groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    rest = [c for c in aligned.columns if c != "links"]
    return rows.select("row", *[F.col(f"`{c}`") for c in rest], "n_links").join(sums, "row", "left").select(
        *[F.col(f"`{c}`") for c in rest], "n_links",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])
