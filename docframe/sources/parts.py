"""Stored collections that can be changed in place, part by part.

The documents lie in a fixed number of parts by the hash of their key. A merge
writes new copies of the parts that its batch touches into the folder of one
run; all other parts stay the files they were. A run counts once Spark has put
its ``_SUCCESS`` marker there, which is the last thing a write does: a job that
stops midway leaves the collection as it was, and nothing is ever moved or
deleted. One job at a time may write.

Layout: ``<path>/parts=<count>/run=<n>/part=<p>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.functions.fields import quoted
from docframe.sources.paths import child_names, exists

PART = "__part"


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(parts)).cast("int")


def _write(docs: DataFrame, root: str, run: int) -> None:
    # Whole parts meet in few files; very large ones are split again.
    docs.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{root}/run={run}")


def _root(spark: SparkSession, path: str) -> tuple[str, int]:
    """Folder of the runs and number of parts."""
    found = [name for name in child_names(spark, path) if name.startswith("parts=")]
    if len(found) != 1:
        raise FileNotFoundError(f"no collection in parts at {path}")
    return f"{path.rstrip('/')}/{found[0]}", int(found[0].partition("=")[2])


def _runs(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in child_names(spark, root) if name.startswith("run="))


def part_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds each part now; parts without documents have none."""
    root, _ = _root(spark, path)
    current = {}
    for run in _runs(spark, root):
        if exists(spark, f"{root}/run={run}/_SUCCESS"):
            for name in child_names(spark, f"{root}/run={run}"):
                if name.startswith(PART):
                    current[int(name.partition("=")[2])] = f"{root}/run={run}/{name}"
    return current


def create_parts(docs: DataFrame, path: str, parts: int = 64, key: str = "_id") -> None:
    """Store ``docs`` as a new collection; choose ``parts`` so that one part is quick to rewrite."""
    spark, root = docs.sparkSession, f"{path.rstrip('/')}/parts={parts}"
    if any(name.startswith("parts=") for name in child_names(spark, path)):
        raise FileExistsError(f"{path} already holds a collection")
    docs.limit(0).coalesce(1).write.parquet(f"{root}/schema")  # an empty collection keeps its fields
    _write(docs.withColumn(PART, _part(F.col(quoted(key)), parts)), root, 0)


def read_parts(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """The documents as of now (of the parts ``only``); later merges don't change what this DataFrame reads."""
    schema = spark.read.parquet(f"{_root(spark, path)[0]}/schema").schema
    folders = [folder for part, folder in part_folders(spark, path).items() if only is None or part in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_into(batch: DataFrame, path: str, order: list[str], key: str = "_id", when_matched: str = "merge",
               when_not_matched: str = "insert") -> DataFrame:
    """Merge partial documents into the collection at ``path``; returns it afterwards.

    Rows of ``batch`` take effect in the order of the columns ``order``; their
    non-null fields are given. ``when_matched`` "merge" replaces the given
    fields of the document with that key, "replace" the whole document and
    "keepExisting" nothing; ``when_not_matched`` is "insert" or "discard".
    Rows with a null key are ignored. Merging a batch again changes nothing,
    and a batch without rows writes nothing.

    A document's rows are combined before they are shuffled, and only the
    parts with documents of the batch are read and written.
    """
    if when_matched not in ("merge", "replace", "keepExisting") or when_not_matched not in ("insert", "discard"):
        raise ValueError(f"unsupported $merge with {when_matched!r} and {when_not_matched!r}")
    spark = batch.sparkSession
    root, parts = _root(spark, path)
    schema = read_parts(spark, path, only=[]).schema
    fields = [f.name for f in schema if f.name != key]
    unknown = set(batch.columns) - {*fields, key, *order}
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)}")
    place = F.struct(*[F.col(quoted(c)) for c in order])
    value = {f.name: F.col(quoted(f.name)).cast(f.dataType) if f.name in batch.columns else F.lit(None).cast(f.dataType) for f in schema}
    rows = batch.where(F.col(quoted(key)).isNotNull()).groupBy(value[key].alias("__key"))
    if when_matched == "merge":
        given = rows.agg(*[F.max(F.when(value[f].isNotNull(), F.struct(place, value[f].alias("v"))))["v"].alias(f"__new{i}") for i, f in enumerate(fields)])
    else:
        last = rows.agg(F.max(F.struct(place, *[value[f].alias(f"__new{i}") for i, f in enumerate(fields)])).alias("last"))
        given = last.select("__key", *[f"last.__new{i}" for i in range(len(fields))])
    given = given.withColumn("__given", F.lit(True))
    touched = [row[0] for row in given.select(_part(F.col("__key"), parts)).distinct().collect()]  # at most the number of parts
    if touched:
        stored = read_parts(spark, path, touched).withColumn("__stored", F.lit(True))
        both = stored.join(given, F.col(quoted(key)) == F.col("__key"), "full" if when_not_matched == "insert" else "left")
        use = {"merge": lambda old, new: F.coalesce(new, old), "replace": lambda old, new: F.when(F.col("__given"), new).otherwise(old),
               "keepExisting": lambda old, new: F.when(F.col("__stored"), old).otherwise(new)}[when_matched]
        merged = {f: use(F.col(quoted(f)), F.col(f"__new{i}")) for i, f in enumerate(fields)} | {key: F.coalesce(F.col(quoted(key)), "__key")}
        result = both.select(*[merged[c].alias(c) for c in schema.names])
        _write(result.withColumn(PART, _part(F.col(quoted(key)), parts)), root, max(_runs(spark, root)) + 1)
    return read_parts(spark, path)
