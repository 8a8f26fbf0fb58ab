"""Versions of documents and running totals, against one-by-one evaluation."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from docframe.operators.history import versions
from docframe.operators.running import SHARE, dealt, running
from docframe.operators.stages import aggregate
from docframe.plans import sales_history
from tests.test_merge import CHANGE_DDL, DOC_DDL, EDGE_FEEDS, FIELDS, random_feed


@pytest.fixture(scope="module", autouse=True)
def many_small_tasks(spark):
    """Small tables would be put together into one task, where nothing has to be carried over."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def replayed(docs, changes):
    """All versions, by applying one change after the other."""
    rows, current, count = [], {}, {}
    for d in docs:
        current[d["_id"]] = [1, None, *[d[f] for f in FIELDS]]
        count[d["_id"]] = 1
    for c in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        key, old = c["target_id"], current.get(c["target_id"])
        if (old is None) != (c["op"] == "insert"):
            continue
        if old:
            rows.append((key, old[0], old[1], c["changed_at"], *old[2:]))
            del current[key]
        if c["op"] != "delete":
            count[key] = count.get(key, 0) + 1
            given = [c[f] for f in FIELDS]
            current[key] = [count[key], c["changed_at"], *([o if g is None else g for o, g in zip(old[2:], given)] if old else given)]
    return rows + [(key, v[0], v[1], None, *v[2:]) for key, v in current.items()]


def text(rows):
    return sorted(map(str, map(tuple, rows)))


def frames(spark, docs, changes):
    columns = ["change_id", "op", "target_id", *FIELDS, "changed_at"]
    return (spark.createDataFrame([tuple(d[c] for c in ["_id", *FIELDS]) for d in docs], DOC_DDL),
            spark.createDataFrame([tuple(c[k] for k in columns) for c in changes], CHANGE_DDL))


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_versions_equal_a_replay(spark, seed):
    docs, changes = random_feed(seed)
    got = versions(*frames(spark, docs, changes))
    assert got.columns == ["_id", "version", "valid_from", "valid_to", *FIELDS]
    assert text(got.collect()) == text(replayed(docs, changes))


@pytest.mark.parametrize("name", sorted(EDGE_FEEDS))
def test_versions_of_edge_feeds(spark, name):
    docs, _ = random_feed(1)
    assert text(versions(*frames(spark, docs, EDGE_FEEDS[name])).collect()) == text(replayed(docs, EDGE_FEEDS[name]))


def test_job_equals_a_replay_of_the_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        if os.path.isdir(folder):
            docs, changes = ([r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in ("sale_docs", "doc_changes"))
            assert text(sales_history.document_history(spark, folder).collect()) == text(replayed(docs, changes))


def test_one_busy_document_is_spread_over_tasks(spark):
    start, rng = datetime.datetime(2020, 1, 1), random.Random(5)
    changes = [{"change_id": i, "op": rng.choice(["set"] * 8 + ["insert", "delete"]), "target_id": "busy" if i % 10 else f"d{i}",
                "changed_at": start + datetime.timedelta(seconds=rng.randrange(2000)), "ID": rng.choice([None, i]), "Name": None,
                "Department": rng.choice([None, "x"]), "SaleNo": i, "Date": None} for i in range(4000)]
    docs, feed = frames(spark, [], changes)
    assert text(versions(docs, feed).collect()) == text(replayed([], changes))
    shares = dealt(feed, ["target_id"], ["changed_at", "change_id"]).where("target_id = 'busy'").groupBy(SHARE).count().collect()
    assert len(shares) > 4 and max(n for _, n in shares) < 1500


def test_running_values(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, "a", "a", "a", "b"]), i, rng.choice([None, rng.randint(-9, 9)])) for i in range(500)]
    split = dealt(spark.createDataFrame(rows, "k string, at int, v int"), ["k"], ["at"])
    for current in (True, False):
        got = running(split, ["k"], ["at"], {"total": ("sum", F.col("v")), "top": ("max", F.col("v")), "low": ("min", F.col("v"))}, current)
        for r in got.collect():
            before = [v for k, at, v in rows if k == r["k"] and v is not None and (at < r["at"] or current and at == r["at"])]
            assert (r["total"], r["top"], r["low"]) == ((sum(before), max(before), min(before)) if before else (None, None, None))


def test_window_fields_stage(spark):
    rng = random.Random(3)
    day = datetime.date(2020, 1, 1)
    docs = [(f"{i:03}", rng.choice([None, 1, 1, 2]), day + datetime.timedelta(rng.randrange(60)), rng.choice([None, rng.randint(1, 9)])) for i in range(200)]
    df = spark.createDataFrame(docs, "_id string, g int, day date, v int").repartition(5)
    got = aggregate(df, [{"$setWindowFields": {"partitionBy": "$g", "sortBy": {"day": 1}, "output": {
        "so_far": {"$sum": "$v", "window": {"documents": ["unbounded", "current"]}},
        "week": {"$sum": "$v", "window": {"range": [-1, 0], "unit": "week"}},
        "around": {"$max": "$v", "window": {"documents": [-1, 1]}},
        "all": {"$count": {}}}}}])
    assert got.columns == ["_id", "g", "day", "v", "so_far", "week", "around", "all"]
    for r in got.collect():
        own = sorted((d, i, v) for i, g, d, v in docs if g == r["g"])
        at = own.index((r["day"], r["_id"], r["v"]))
        assert r["so_far"] == sum(v or 0 for *_, v in own[:at + 1]) and r["all"] == len(own)
        assert r["week"] == sum(v or 0 for d, _, v in own if 0 <= (r["day"] - d).days <= 7)
        assert r["around"] == max((v for *_, v in own[max(0, at - 1):at + 2] if v is not None), default=None)
    with pytest.raises(ValueError):
        aggregate(df, [{"$setWindowFields": {"sortBy": {"g": 1, "day": 1}, "output": {"x": {"$sum": "$v", "window": {"range": [0, 1]}}}}}])
    with pytest.raises(ValueError):
        aggregate(df, [{"$setWindowFields": {"output": {"x": {"$push": "$v"}}}}])
