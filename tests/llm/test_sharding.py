"""Jump consistent hashing against a plain Python version, and the numbering of rows in shards."""

import zlib
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from docframe.llm import jobs, sharding


def jump_hash(key: int, shards: int) -> int:
    key, at, after = key % 2 ** 64, -1, 0
    while after < shards:
        at, key = after, (key * 2862933555777941757 + 1) % 2 ** 64
        after = int((at + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return at


@pytest.mark.parametrize("shards", [1, 2, 8, 9, 1000])
def test_jump_hash_equals_the_plain_loop(spark, shards):
    keys = [0, 1, -1, 42, 256, 2 ** 63 - 1, -2 ** 63, *(xxhash.xxh64_intdigest(str(i)) - 2 ** 63 for i in range(300))]
    got = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.jump(F.col("k"), shards)).collect()
    assert [s for _, s in got] == [jump_hash(k, shards) for k, _ in got]


def test_jump_hash_gives_the_published_values(spark):
    for key, shards, shard in ((1, 1, 0), (42, 57, 43), (0xDEAD10CC, 666, 361), (256, 1024, 520)):
        assert spark.range(1).select(sharding.jump(F.lit(key).cast("long"), shards)).first()[0] == shard


def test_every_row_gets_a_slot_and_new_shards_only_take(spark):
    rows = [(i, f"text {i % 7}") for i in range(3000)] + [(None, None)] * 500 + [(5, "again"), (6, ""), (5, "again"), (7, "ünï 🙂")]
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in rows], "doc_id long, text string, shard int, id string").repartition(7)
    got = sharding.place(docs, 8).collect()
    assert sorted((r["size"], r["text_crc32"]) for r in got) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
        key = None if r["doc_id"] is None else str(r["doc_id"])
        assert r["shard"] == (jump_hash(xxhash.xxh64_intdigest(key, 42), 8) if key else r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    assert len({r["shard"] for r in got if r["doc_id"] is None}) == 1
    assert 0.05 < sum(r["grown_shard"] == 8 for r in got if r["doc_id"] is not None) / 3000 < 0.2
    assert sharding.place(docs.limit(0), 8).count() == 0


def test_written_shards_hold_whole_rows(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "doc_id long, text string")
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.where(F.col("shard") != sharding.shard_of(F.col("doc_id"), 4)).isEmpty()
    assert sorted(back.select("doc_id", "text").collect()) == sorted(docs.collect())


def test_shard_assignment_job(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.shard_assignment(spark, str(tmp_path))
    assert got.columns[:7] == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert {(r["doc_id"], r["size"], r["law"]) for r in got.collect()} == {(1, 2, "key"), (2, 1, "key")}
