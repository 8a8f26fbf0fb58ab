"""Path helpers that go through Hadoop's file system layer (any storage Spark can reach)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), as Spark reports input files."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString().rstrip("/")


def qualified_prefix(spark: SparkSession, root: str) -> str:
    return qualified(spark, root) + "/"


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a folder (on HDFS-like stores) to a new ``target``, creating its parent."""
    jvm = spark._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` ([] when it does not exist)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; an error if there is one already."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(jpath, False).close()
