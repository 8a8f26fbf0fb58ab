"""Totals per group of a collection, kept up to date while changes to it arrive.

Only the documents that a micro-batch touches are looked at: their state before
the batch is subtracted from the totals and their state after it added. Changes
may come late, out of order and repeatedly, as both states follow from all
changes logged so far (``docframe.streaming.changes``).

Layout under ``state_root``: ``log`` as in that module, and
``totals/batch_id=<n>`` with the complete totals after each batch; batch -1
holds those of the collection itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docframe.functions.fields import quoted
from docframe.operators.merge import merge_changes
from docframe.session import materialize
from docframe.streaming.changes import log_changes, touched_history
from docframe.streaming.sinks import latest_batch, read_batches, write_batch_once


def _totals(docs: DataFrame, group: str, value: str, sign: int = 1) -> DataFrame:
    return docs.groupBy(F.col(quoted(group)).alias("group")).agg(
        (sign * F.coalesce(F.sum(F.col(quoted(value)).cast("long")), F.lit(0))).alias("total"), (sign * F.count(F.lit(1))).alias("count"))


def start_live_totals(spark: SparkSession, base: DataFrame, changes: DataFrame, state_root: str, checkpoint: str, group: str = "Department",
                      value: str = "SaleNo", available_now: bool = True, key: str = "_id", target: str = "target_id") -> StreamingQuery:
    """Start keeping the totals of ``value`` per ``group`` of ``base`` under the streaming DataFrame ``changes``.

    Restarted with the same folders, it goes on where it stopped: a batch that
    was cut short is done again from the totals before it.
    """
    totals_root = f"{state_root.rstrip('/')}/totals"
    write_batch_once(_totals(base, group, value), totals_root, -1)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        logged = log_changes(batch, state_root, batch_id, target)
        totals = read_batches(spark, totals_root, [batch_id - 1]).drop("batch_id")
        found = touched_history(spark, base, logged, state_root, batch_id, key, target)
        if found is not None:
            docs, history = (materialize(part) for part in found)
            before = merge_changes(docs, history.where(F.col("batch_id") < batch_id).drop("batch_id"), key=key, target=target)
            after = merge_changes(docs, history.drop("batch_id"), key=key, target=target)
            parts = totals.unionByName(_totals(before, group, value, -1)).unionByName(_totals(after, group, value))
            totals = parts.groupBy("group").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).where("count > 0")
        write_batch_once(totals, totals_root, batch_id)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """``(group, total, count)`` as of the last batch; groups without documents have no row, null is a group."""
    return latest_batch(spark, f"{state_root.rstrip('/')}/totals")
