"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: there is no
ring and no table to keep. When shards are appended, a key either stays or
moves into a new shard, so going from n to n + 1 shards moves about one row in
n + 1.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docframe.session import materialize

MULTIPLIER = 2862933555777941757  # of the published function's generator
DRAWS = 64  # after so many draws hardly any key is still jumping; it takes ln(shards) on average


def jump(key: Column, shards: int) -> Column:
    """Jump consistent hash of a long column into shards 0 to ``shards - 1``, as published.

    A key draws ever higher shard numbers from a generator seeded with itself
    and stays in the last one below ``shards``. Products of 64-bit numbers fit
    a decimal of 38 digits, so the generator is exact.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    number = lambda x: F.lit(Decimal(x)).cast("decimal(20,0)")
    seed = key.cast("decimal(20,0)") + F.when(key < 0, number(2 ** 64)).otherwise(number(0))
    state = lambda at, after, seed: F.struct(at.cast("long").alias("at"), after.cast("long").alias("after"),
                                             seed.cast("decimal(20,0)").alias("seed"))

    def draw(s: Column, _: Column) -> Column:
        seed = ((s["seed"] * number(MULTIPLIER) + 1) % number(2 ** 64)).cast("decimal(20,0)")
        top = F.floor(seed / number(2 ** 33)).cast("double")  # a fraction never rounds up to the next number here
        return F.when(s["after"] >= shards, s).otherwise(
            state(s["after"], F.floor((s["after"] + 1).cast("double") * (F.lit(2.0 ** 31) / (top + 1))), seed))

    walk = lambda start, draws: F.aggregate(F.array_repeat(F.lit(0), draws), start, draw)
    done = walk(state(F.lit(-1), F.lit(0), seed), min(shards, DRAWS))
    if shards > DRAWS:
        done = F.get(F.transform(F.array(done), lambda s: F.when(s["after"] >= shards, s).otherwise(walk(s, shards))), 0)
    return done["at"].cast("int")


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key of any type, by the hash of its text; all null keys share a shard."""
    return jump(F.xxhash64(key.cast("string")), shards)


def place(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot, grown_shard)`` of every row.

    ``size`` is the UTF-8 bytes of the text and one more; ``slot`` numbers the
    rows of a shard from 0 without gaps; ``grown_shard`` is the shard once
    another one is appended. A null text counts as empty. Repeated rows keep a
    row each. Other columns are not read.

    Each task's rows are numbered by themselves and moved up by the rows of
    the tasks before it, so neither a full shard nor a repeated key meets in
    one task.
    """
    key, text = F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        key.alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("crc"),
        shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at"))
    return rows.join(ahead, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("ahead") + own - 1).alias("slot"), F.col("grown").alias("grown_shard"))


def write_shards(docs: DataFrame, folder: str, shards: int, id_col: str = "doc_id", shard_col: str = "shard") -> None:
    """Write whole rows as Parquet under ``folder``, one sub-folder ``shard_col=<number>`` a shard.

    Each task writes its own files, so no shard passes through one task. An
    older column named ``shard_col`` is replaced. The folder must be new.
    """
    docs.withColumn(shard_col, shard_of(F.col(id_col), shards)).write.partitionBy(shard_col).parquet(folder)
