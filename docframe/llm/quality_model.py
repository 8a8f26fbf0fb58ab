"""Quality classifier: logistic regression over hashed word n-grams.

Words and punctuation runs, and pairs of neighbours, are hashed into a fixed
number of weights. Training follows the regularised leader: every weight is
the closed-form minimum of the linearised losses so far plus L1 and L2 terms,
so weights of rare features stay exactly zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio: spreads hashes over the buckets
_TOKENS = re.compile(r"\w+|[^\w\s]+")
_hash = lru_cache(1 << 17)(lambda token: crc32(token.encode("utf-8", "replace")))


def features(text: str | None) -> np.ndarray:
    """Bucket numbers of all tokens and token pairs of the whole text, repeats included.

    A token followed by itself falls into one pair for all tokens, so that
    stuttering text is told by any word.
    """
    one = np.fromiter(map(_hash, _TOKENS.findall(text or "")), dtype=np.uint64)
    two = np.where(one[:-1] == one[1:], np.uint64(0), one[:-1] * _MIX + one[1:])
    mixed = np.concatenate([one, two ^ two >> np.uint64(29)]) * _MIX
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def probability(weights: np.ndarray, bias: float, found: np.ndarray) -> float:
    """Sigmoid of the sparse dot product; every feature counts by its share of the text."""
    z = bias + (float(weights[found].sum()) / np.sqrt(len(found)) if len(found) else 0.0)
    return float(1.0 / (1.0 + np.exp(-np.clip(z, -30, 30))))


def train(texts: list[str | None], labels: list[int], epochs: int = 3, rate: float = 0.1, smooth: float = 1.0,
          l1: float = 0.02, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes of follow-the-regularised-leader updates.

    Both labels weigh the same in total, whatever their numbers. Without
    examples, or with one label only, the model gives 0.5 or that label.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last place is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((smooth + np.sqrt(n[at])) / rate + l2))

    share = {label: len(labels) / (2 * max(1, labels.count(label))) for label in (0, 1)}
    examples = []
    for text, label in zip(texts, labels):
        at, times = np.unique(features(text), return_counts=True)
        x = np.append(times / np.sqrt(max(1, times.sum())), 1.0)
        examples.append((np.append(at, BUCKETS).astype(np.int32), x.astype(np.float32), label))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x, label = examples[i]
            w = weights(at)
            p = 1.0 / (1.0 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - label) * share[label] * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = weights(np.arange(BUCKETS + 1))
    return w[:-1].astype(np.float32), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_documents: int = 6000) -> tuple[np.ndarray, float]:
    """Train on labelled documents; at most about ``max_documents`` of them, chosen by a hash of the id.

    The bound keeps training in one task's memory; only the weights reach the
    driver. Rows with a null id, a label other than 0 or 1, or ids labelled
    both ways are left out.
    """
    clean = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("high")).where("label = high and id is not null"))
    chosen = clean.orderBy(F.xxhash64("id"), "id").limit(max_documents).select("id", "label")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").dropDuplicates(["id"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["id"])
        weights, bias = train([row["text"] for row in rows], [row["label"] for row in rows])
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    row = texts.coalesce(1).mapInArrow(learn, "weights binary, bias double").first()
    if row is None:  # nothing to learn from
        return np.zeros(BUCKETS, dtype=np.float32), 0.0
    return np.frombuffer(row["weights"], dtype=np.float32), row["bias"]


def score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability of label 1 for a text column; null and empty texts get the bias alone."""
    weights, bias = model

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([probability(weights, bias, features(t.as_py())) for t in texts], pa.float64())

    return F.arrow_udf(batch, "double")(text)
