"""Streams over a landing folder of headerless sales CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docframe.functions.dates import month_of_date, valid_day
from docframe.operators.joins import bounded_broadcast
from docframe.operators.running import dealt, running
from docframe.session import list_in_few_tasks, materialize
from docframe.sources.collection import with_fresh_ids
from docframe.sources.csv import CSV_OPTIONS, SALES_SCHEMA, number_lines, parse_positioned_lines, plain_name
from docframe.sources.paths import qualified_prefix
from docframe.streaming.sinks import committed_batches, latest_batch, read_batches, write_batch_once


def _start(writer, available_now: bool, processing_time: str | None = None) -> StreamingQuery:
    """Process what is there and stop (``available_now``), or keep running.

    A running stream starts a micro-batch every ``processing_time`` (e.g.
    ``"1 minute"``), or as soon as the previous one ends when it is None.
    """
    if available_now:
        return writer.trigger(availableNow=True).start()
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.start()


def start_csv_to_collection(spark: SparkSession, landing_root: str, pattern: str, collection: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load newly landed files into ``collection``, each exactly once, with file and line number.

    ``pattern`` is a glob below ``landing_root`` (e.g. ``landing/*/*.csv``).
    Each micro-batch numbers the lines of its files, parses them, gives every
    row a fresh ``_id`` and stores the batch once under ``batch_id=<n>``.
    """
    list_in_few_tasks(spark)
    prefix = qualified_prefix(spark, landing_root)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(f"{landing_root.rstrip('/')}/{pattern}").select(
        F.col("_metadata.file_path").alias("__path"), "value")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("__rid", F.monotonically_increasing_id())
        parsed = parse_positioned_lines(number_lines(rows), prefix, SALES_SCHEMA)
        write_batch_once(with_fresh_ids(parsed), collection, batch_id)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    return _start(writer, available_now)


def loaded_rows(spark: SparkSession, collection: str) -> DataFrame:
    """Rows the stream loaded so far: file_name, line_no and the sales fields."""
    return read_batches(spark, collection).select("file_name", "line_no", *SALES_SCHEMA.fieldNames())


def start_monthly_totals(spark: SparkSession, landing_root: str, pattern: str, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running units and line counts per month of the year as files land.

    The per-month totals live in the stream's state store (one row per month)
    and the complete table is stored once per micro-batch.
    """
    list_in_few_tasks(spark)
    rows = (spark.readStream.options(**CSV_OPTIONS).schema(SALES_SCHEMA)
            .csv(f"{landing_root.rstrip('/')}/{pattern}"))
    totals = rows.groupBy(month_of_date("Date").alias("Month")).agg(
        F.coalesce(F.sum(F.col("SaleNo").cast("long")), F.lit(0).cast("long")).alias("total"),
        F.count(F.lit(1)).alias("lines"))
    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch_once(df, sink, batch_id)))
    return _start(writer, available_now)


def monthly_totals(spark: SparkSession, sink: str) -> DataFrame:
    return latest_batch(spark, sink)


def start_late_daily_totals(spark: SparkSession, landing_root: str, pattern: str, sink: str, checkpoint: str,
                            max_days_late: int = 7, available_now: bool = True) -> StreamingQuery:
    """Units and lines per sale day, files counted one after the other in landing order.

    Before each file the limit is the latest day seen in earlier files minus
    ``max_days_late``; older rows of the file are dropped. A micro-batch takes
    all files that have landed: the limits of its files follow from a running
    latest day over them. The complete totals are stored once per micro-batch;
    the next one goes on from their days.
    """
    list_in_few_tasks(spark)
    rows = (spark.readStream.options(**CSV_OPTIONS).schema(SALES_SCHEMA).csv(f"{landing_root.rstrip('/')}/{pattern}")
            .select("SaleNo", valid_day("Date").alias("day"), F.col("_metadata.file_modification_time").alias("__landed"),
                    plain_name(F.col("_metadata.file_path")).alias("__path")).where("day IS NOT NULL"))
    file = ["__landed", "__path"]

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        stored = committed_batches(spark, sink)
        if batch_id in stored:
            return
        days = materialize(batch.groupBy(*file, "day").agg(
            F.coalesce(F.sum(F.col("SaleNo").cast("long")), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("lines")))
        before = latest_batch(spark, sink) if stored else days.select("day", "total", "lines").limit(0)
        latest = F.lit(before.agg(F.max("day")).first()[0]).cast("date")
        files = running(dealt(days.groupBy(*file).agg(F.max("day").alias("newest")), [], file), [], file,
                        {"__earlier": ("max", F.col("newest"))}, current=False)
        limits = files.select(*file, F.date_sub(F.greatest("__earlier", latest), max_days_late).alias("__limit"))
        kept = days.join(bounded_broadcast(limits), file).where("__limit IS NULL OR day >= __limit")
        write_batch_once(before.unionByName(kept.select("day", "total", "lines")).groupBy("day").agg(
            F.sum("total").alias("total"), F.sum("lines").alias("lines")), sink, batch_id)

    return _start(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch), available_now)


def late_daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    return latest_batch(spark, sink).select("day", "total", "lines")
