"""Keep a collection free of repeated appends while documents arrive.

The stream's state holds, for each distinct content, the smallest id seen so
far; each micro-batch stores the contents it changed. The result does not
depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docframe.operators.mutations import SALE_FIELDS
from docframe.streaming.sinks import latest_per_key, write_batch_once


def start_dedupe_copies(docs: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start removing copies (equal in all fields but ``_id``) from the streaming DataFrame ``docs``."""
    kept = docs.groupBy(*SALE_FIELDS).agg(F.min("_id").alias("_id"))
    writer = (kept.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch_once(batch, sink, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    """The documents kept so far, one per distinct content."""
    return latest_per_key(spark, sink, SALE_FIELDS).select("_id", *SALE_FIELDS)
