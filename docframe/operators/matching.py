"""Latest earlier row that is large enough: an as-of join with a lower bound on a number.

Both tables are sorted by key and time together, once, and each task goes
through its share of the rows with a stack of the events that can still be
found: an event drops out when a later one is at least as large. A key may span
many shares. What is left on a share's stack answers the searches of later ones.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions.fields import quoted
from docframe.operators.asof import latest_before
from docframe.session import materialize


def _search_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each searching row of a sorted share with the event found there, then the stack of its last key as rows without an ``id``.

    Input: key columns, at, is_row, id, amount, share. ``continued`` marks rows
    of the share's first key, which may have more events in earlier shares.
    """
    group, groups, lows, held, names = None, 0, [], [], None  # lows: negated amounts, which rise along the stack
    for batch in batches:
        *keys, ats, is_row, ids, amounts, shares = (column.to_pylist() for column in batch.columns)
        names, kinds, share = batch.schema.names, batch.schema.types, shares[0] if shares else None
        found = []
        for *new, at, row, name, amount in zip(*keys, ats, is_row, ids, amounts):
            if new != group:
                group, groups, lows, held = new, groups + 1, [], []
            if row:
                place = bisect_right(lows, -amount) - 1
                found.append((*group, share, name, amount, groups == 1, *(held[place] if place >= 0 else (None, None))))
            else:
                while lows and lows[-1] >= -amount:
                    lows.pop()
                    held.pop()
                lows.append(-amount)
                held.append((at, name))
        yield _batch(found, names, kinds)
    if names:
        yield _batch([(*group, share, None, -low, False, *event) for low, event in zip(lows, held)], names, kinds)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    *keys, at, _, key, amount, share = kinds
    types = [*keys, share, key, amount, pa.bool_(), at, key]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                      [*names[:len(keys)], "share", "id", "amount", "continued", "event_at", "event_id"])


def latest_large_enough(rows: DataFrame, events: DataFrame, keys: list[str], at: str, amount: str, key: str = "_id") -> DataFrame:
    """``(key, event)`` for each of ``rows`` with a match: the latest event up to its time that has equal ``keys`` and at least its ``amount``.

    Both tables have these columns, filled, and a unique ``key``; amounts are
    positive integers. Of events at the same time the largest ``key`` counts.
    ``event`` holds that ``key`` and time.
    """
    names = [f"key{i}" for i in range(len(keys))]
    side = lambda df, is_row: df.select(
        *[F.col(quoted(k)).alias(name) for k, name in zip(keys, names)], F.col(quoted(at)).alias("at"), F.lit(is_row).alias("is_row"),
        F.col(quoted(key)).alias("id"), F.col(quoted(amount)).cast("int").alias("amount"))
    both, order = side(events, False).unionByName(side(rows, True)), [*names, "at", "is_row", "id"]
    kind = {f.name: f.dataType for f in both.schema}
    out = T.StructType([*[T.StructField(n, kind[n]) for n in names], T.StructField("share", T.IntegerType()), T.StructField("id", kind["id"]),
                        T.StructField("amount", T.IntegerType()), T.StructField("continued", T.BooleanType()),
                        T.StructField("event_at", kind["at"]), T.StructField("event_id", kind["id"])])
    searched = materialize(both.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("share", F.spark_partition_id()).mapInArrow(_search_share, out))

    # Rows without an event in their own share look in the last earlier one that has a large enough event of their key.
    left = searched.where("id IS NULL").withColumn("low", -F.col("amount"))
    largest = left.groupBy(*names, "share").agg(F.max("amount").alias("amount")).groupBy(*names).agg(
        F.collect_list(F.struct("share", "amount")).alias("shares"))  # at most one entry for each share
    fits = F.filter("shares", lambda s: (s["share"] < F.col("share")) & (s["amount"] >= F.col("amount")))
    wanted = (searched.where("id IS NOT NULL AND event_id IS NULL AND continued").join(F.broadcast(largest), names)
              .select(*names, F.array_max(fits)["share"].alias("share"), "id", (-F.col("amount")).alias("low")).where("share IS NOT NULL"))
    earlier = latest_before(wanted, left.select(*names, "share", "low", "event_at", "event_id"), "low", "low", tie="event_id", keys=[*names, "share"])
    found = searched.where("id IS NOT NULL AND event_id IS NOT NULL").select("id", "event_at", "event_id").unionByName(
        earlier.select("id", "event.event_at", "event.event_id"))
    return found.select(F.col("id").alias(key), F.struct(F.col("event_at").alias(at), F.col("event_id").alias(key)).alias("event"))
