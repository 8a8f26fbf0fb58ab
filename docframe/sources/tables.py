"""Named Parquet tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned input over all cores before CPU-heavy row work.

    A single unsplittable file (or one large row group) is read by one task;
    when that leaves cores idle, a round-robin repartition to the default
    parallelism lets the per-row parsing run everywhere. Inputs that already
    have at least that many partitions, as large tables do, are left alone,
    so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
