"""Apply a change feed to a stored collection continuously.

Each micro-batch of changes is stored once in a change log, and the
documents it touches are recomputed from the base collection and their whole
logged history with the batch merge (``docframe.operators.merge``). Changes
therefore take effect in change-time order even when they arrive late or out
of order, repeated deliveries count once, and the stored versions equal what
the batch merge gives once every change has arrived.

Layout under ``state_root``: ``log``, by ``log_bucket`` (changes
per batch, split by a hash bucket of the document id, so a batch reads only
the log partitions of the buckets it touches) and ``versions``
(new state of each touched document, with a ``present`` flag for
deletions). ``current_collection`` reads base plus latest versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docframe.operators.joins import bounded_broadcast
from docframe.operators.merge import merge_changes
from docframe.streaming.sinks import committed_batches, latest_per_key, read_batches, write_batch_once

# Hash buckets of the document id in the change log (at most this many values
# are collected to the driver per micro-batch to prune log partitions).
LOG_BUCKETS = 256


def log_changes(batch: DataFrame, state_root: str, batch_id: int, target: str = "target_id") -> DataFrame:
    """Store a batch's changes in the log, once; returns them as logged."""
    log_root = f"{state_root.rstrip('/')}/log"
    bucketed = batch.withColumn("log_bucket", F.pmod(F.xxhash64(F.col(target)), F.lit(LOG_BUCKETS)))
    # A bucket's changes meet in few files, however many tasks read the batch.
    write_batch_once(bucketed.hint("rebalance", "log_bucket"), log_root, batch_id, ["log_bucket"])
    return read_batches(batch.sparkSession, log_root, [batch_id], bucketed.schema).drop("batch_id")


def touched_history(spark: SparkSession, base: DataFrame, logged: DataFrame, state_root: str, batch_id: int, key: str = "_id",
                    target: str = "target_id") -> tuple[DataFrame, DataFrame] | None:
    """The stored documents that a logged batch touches, and all their changes up to it with a ``batch_id``; None for no rows."""
    touched = logged.select(target).distinct()
    buckets = [r[0] for r in logged.select("log_bucket").distinct().collect()]
    if not buckets:
        return None
    history = (read_batches(spark, f"{state_root.rstrip('/')}/log", schema=logged.schema)
               .where((F.col("batch_id") <= batch_id) & F.col("log_bucket").isin(buckets)).drop("log_bucket"))
    keys = touched.select(F.col(target).alias(key))
    return base.join(bounded_broadcast(keys), key, "left_semi"), history.join(bounded_broadcast(touched), target, "left_semi")


def start_changes_upsert(spark: SparkSession, base: DataFrame, changes: DataFrame, state_root: str,
                         checkpoint: str, available_now: bool = True, key: str = "_id",
                         target: str = "target_id") -> StreamingQuery:
    """Start applying the streaming DataFrame ``changes`` to the collection ``base``."""
    versions_root = f"{state_root.rstrip('/')}/versions"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        logged = log_changes(batch, state_root, batch_id, target)
        if batch_id in committed_batches(spark, versions_root):
            return
        found = touched_history(spark, base, logged, state_root, batch_id, key, target)
        if found is None:
            return
        docs, history = found
        merged = merge_changes(docs, history.drop("batch_id"), key=key, target=target)
        keys = logged.select(F.col(target).alias(key)).distinct()
        versions = (keys.join(merged.withColumn("present", F.lit(True)), key, "left")
                    .withColumn("present", F.coalesce("present", F.lit(False))))
        write_batch_once(versions, versions_root, batch_id)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_collection(spark: SparkSession, base: DataFrame, state_root: str, key: str = "_id") -> DataFrame:
    """The collection as of the last applied batch: base documents overlaid by their latest versions."""
    versions_root = f"{state_root.rstrip('/')}/versions"
    if not committed_batches(spark, versions_root):
        return base
    latest = latest_per_key(spark, versions_root, [key])
    untouched = base.join(latest.select(key), key, "left_anti")
    current = latest.where(F.col("present")).select(*base.columns)
    return untouched.unionByName(current)
