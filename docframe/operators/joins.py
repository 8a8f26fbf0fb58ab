"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in serialized bytes, that may be copied to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    One job over the side adds up its rows and the bytes of their JSON form;
    every task sends one partial sum. Store a side that is costly to compute
    before it comes here.
    Beyond either bound the side is left as it is and Spark plans a shuffle
    join, with adaptive execution splitting skewed partitions.
    """
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))), F.lit(0))
    rows, nbytes = df.agg(F.count(F.lit(1)), size).first()
    return F.broadcast(df) if rows <= max_rows and nbytes <= max_bytes else df
