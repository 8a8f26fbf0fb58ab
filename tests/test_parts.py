"""Merging into a stored collection: results, untouched files, and jobs that stop midway."""

import os
import random
from pathlib import Path

import pytest

from docframe.operators.stages import aggregate
from docframe.sources import parts

DDL = "_id string, ID int, Name string"
BATCH = "seq int, _id string, ID int, Name string"


def files(folder):
    return {p: os.stat(p).st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def merged(docs, batch):
    out = {d[0]: d for d in docs}
    for _, key, number, name in sorted((b for b in batch if b[1] is not None), key=lambda b: b[0]):
        old = out.get(key, (key, None, None))
        out[key] = (key, old[1] if number is None else number, old[2] if name is None else name)
    return sorted(map(str, out.values()))


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_merges_equal_single_updates_and_repeat_safely(spark, tmp_path):
    rng, path = random.Random(1), str(tmp_path / "sales")
    docs = [(f"d{i}", i, f"n{i}") for i in range(200)]
    parts.create_parts(spark.createDataFrame(docs, DDL), path, parts=16)
    batch = [(i, rng.choice([None, "new", *[f"d{rng.randrange(260)}" for _ in range(9)]]), rng.choice([None, i]), rng.choice([None, f"x{i}"])) for i in range(300)]
    df = spark.createDataFrame(batch + batch[:20], BATCH).repartition(4)
    for _ in range(2):
        assert rows(parts.merge_into(df, path, order=["seq"])) == merged(docs, batch)


def test_a_small_batch_leaves_other_parts_alone(spark, tmp_path):
    path = str(tmp_path / "sales")
    parts.create_parts(spark.createDataFrame([(f"d{i}", i, None) for i in range(200)], DDL), path, parts=16)
    before, first, read_before = files(path), parts.part_folders(spark, path), parts.read_parts(spark, path)
    parts.merge_into(spark.createDataFrame([(1, "d7", None, "seven")], BATCH), path, order=["seq"])
    after, now = files(path), parts.part_folders(spark, path)
    assert before.items() <= after.items() and sum(now[p] != first[p] for p in now) == 1
    assert read_before.where("Name is not null").isEmpty() and parts.read_parts(spark, path).where("Name = 'seven'").count() == 1
    parts.merge_into(spark.createDataFrame([], BATCH), path, order=["seq"])
    assert files(path) == after


def test_an_unfinished_run_is_not_read(spark, tmp_path):
    path = str(tmp_path / "sales")
    parts.create_parts(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], DDL), path, parts=2)
    batch = spark.createDataFrame([(1, "a", 5, None), (1, "c", None, "z")], BATCH)
    parts.merge_into(batch, path, order=["seq"])
    (tmp_path / "sales/parts=2/run=1/_SUCCESS").unlink()  # as if the job had stopped before its end
    assert rows(parts.read_parts(spark, path)) == ["('a', 1, 'x')", "('b', 2, 'y')"]
    assert rows(parts.merge_into(batch, path, order=["seq"])) == ["('a', 5, 'x')", "('b', 2, 'y')", "('c', None, 'z')"]


@pytest.mark.parametrize("matched,missing,want", [
    ("replace", "insert", ["('a', None, 'n')", "('b', 2, 'y')", "('c', 3, None)"]),
    ("keepExisting", "insert", ["('a', 1, 'x')", "('b', 2, 'y')", "('c', 3, None)"]),
    ("merge", "discard", ["('a', 1, 'n')", "('b', 2, 'y')"])])
def test_merge_stage_and_its_options(spark, tmp_path, matched, missing, want):
    path = str(tmp_path / "sales")
    parts.create_parts(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], DDL), path)
    df = spark.createDataFrame([(2, "a", None, "n"), (1, "a", None, "early"), (1, "c", 3, None)], BATCH)
    stages = [{"$sort": {"seq": 1}}, {"$unset": "seq"}, {"$merge": {"into": "sales", "on": "_id", "whenMatched": matched, "whenNotMatched": missing}}]
    assert rows(aggregate(df, stages, {"sales": path})) == want


def test_empty_collections_keep_their_fields(spark, tmp_path):
    path = str(tmp_path / "sales")
    parts.create_parts(spark.createDataFrame([], DDL), path)
    assert parts.read_parts(spark, path).columns == ["_id", "ID", "Name"] and parts.read_parts(spark, path).count() == 0
    assert parts.merge_into(spark.createDataFrame([(1, "a", 1, None)], BATCH), path, order=["seq"]).count() == 1
    with pytest.raises(FileExistsError):
        parts.create_parts(spark.createDataFrame([], DDL), path)
    with pytest.raises(ValueError):
        parts.merge_into(spark.createDataFrame([(1, "a", 1)], "seq int, _id string, other int"), path, order=["seq"])
