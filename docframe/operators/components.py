"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docframe.session import materialize

_EDGE = "u long, v long"


def spanning_links(links: DataFrame) -> DataFrame:
    """Thin the links ``(u, v)`` of each task to a spanning forest of that task's nodes.

    A link whose ends are already joined by earlier links of the same task adds
    nothing to any component, so dense groups leave at most one link per node
    and task. Memory grows with the distinct nodes a task sees, not its links.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (p := parent.setdefault(x, x)) != x:
                parent[x] = parent[p]
                x = parent[x]
            return x

        for batch in batches:
            kept: tuple[list[int], list[int]] = ([], [])
            for u, v in zip(*(column.to_pylist() for column in batch.columns)):
                a, b = root(u), root(v)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    kept[0].append(u)
                    kept[1].append(v)
            yield pa.RecordBatch.from_pydict({name: pa.array(ends, pa.int64()) for name, ends in zip("uv", kept)})

    return links.select("u", "v").mapInArrow(thin, _EDGE)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``; component = smallest node reachable.

    Alternates two star contractions until no link changes: every node's larger
    neighbours, then its smaller ones, are linked to the smallest node around
    it. A node with very many links is reduced by map-side minima and joined
    back, never gathered. Each step is stored in the checkpoint folder. Links
    with a null end and self-links are ignored; no links give no rows.
    """
    links = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low).distinct())
        links = materialize(small)
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
