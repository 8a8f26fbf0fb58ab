"""Report landed files that no load committed in time, while both feeds keep arriving.

Landings and load log are joined as streams. A landing waits in the state until
the clocks of both feeds (their watermarks) have passed its deadline, and is
reported then if no commit came; one feed may therefore run ahead of the other.

The clocks move with the rows only, and after a restart not before both feeds
have brought one. Where files may stop landing, write heartbeats into both
feeds: rows with an empty file name and the present time.
A heartbeat far in the future ends a feed and settles all that still waits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docframe.streaming.sinks import committed_batches, read_batches, write_batch_once


def start_stuck_loads(landed: DataFrame, log: DataFrame, sink: str, checkpoint: str, within: str = "1 hour",
                      available_now: bool = True) -> StreamingQuery:
    """Start reporting landings without a commit at most ``within`` after them.

    ``landed`` streams ``(file_name, arrived_at)``, repeats allowed, and ``log``
    ``(file_name, status, logged_at)``, each in the order of its time.
    """
    # Rows at the watermark count as late; a second's delay keeps those that share the latest time.
    landings = (landed.select("file_name", F.col("arrived_at").cast("timestamp")).withWatermark("arrived_at", "1 second")
                .dropDuplicates(["file_name", "arrived_at"]))
    # Every log row has to move the clock, so the filter on the status must stay above
    # the watermark. Spark moves filters below it unless they read the time column.
    committed = F.when((F.col("status") == "committed") & F.col("logged_at").isNotNull(), F.col("file_name"))
    commits = log.select("file_name", "status", F.col("logged_at").cast("timestamp")).withWatermark("logged_at", "1 second").select(
        committed.alias("committed_file"), "logged_at")
    joined = landings.join(commits, F.expr(
        f"file_name = committed_file AND logged_at >= arrived_at AND logged_at <= arrived_at + INTERVAL {within}"), "left")

    def report(batch: DataFrame, batch_id: int) -> None:
        # Heartbeats are dropped here for the same reason.
        stuck = batch.where("committed_file IS NULL AND file_name <> ''").select("file_name", "arrived_at")
        write_batch_once(stuck, sink, batch_id)

    writer = joined.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(report)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stuck_loads(spark: SparkSession, sink: str) -> DataFrame:
    """All landings reported so far, ``(file_name, arrived_at)``."""
    if not committed_batches(spark, sink):
        return spark.createDataFrame([], "file_name string, arrived_at timestamp")
    return read_batches(spark, sink).select("file_name", "arrived_at")
