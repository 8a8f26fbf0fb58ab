"""Stages that make or gather rows ($densify, $fill, $bucketAuto, $facet, $unionWith) and as-of joins, by direct evaluation."""

import datetime
import random
from collections import Counter

import pytest

from docframe.operators.asof import latest_before
from docframe.operators.stages import aggregate


@pytest.fixture(scope="module", autouse=True)
def many_small_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_densify_and_fill(spark):
    rows = [("a", 3, "x"), ("a", 7, None), ("a", 7, None), (None, 1, None), (None, 3, "y"), ("b", None, "z"), ("c", 5, None)]
    df = spark.createDataFrame(rows, "k string, at int, v string")
    step = lambda bounds: {"$densify": {"field": "at", "partitionByFields": ["k"], "range": {"step": 2, "bounds": bounds}}}
    assert sorted(map(str, aggregate(df, [step("partition")]).collect())) == sorted(map(str, df.collect() + df.limit(0).union(
        spark.createDataFrame([("a", 5, None)], df.schema)).collect()))
    assert aggregate(df, [step("full")]).where("k = 'c'").count() == 4 and aggregate(df, [step([5, 9])]).where("k = 'c'").count() == 2
    last = lambda d: {"$fill": {"partitionByFields": ["k"], "sortBy": {"at": d}, "output": {"v": {"method": "locf"}}}}
    filled = {(r["k"], r["at"]): r["v"] for r in aggregate(df, [step("partition"), last(1)]).collect()}
    assert filled[("a", 5)] == filled[("a", 7)] == "x" and filled[(None, 1)] is None
    filled = aggregate(df, [last(-1), {"$fill": {"output": {"v": {"value": "none"}}}}])
    assert {(r["k"], r["at"], r["v"]) for r in filled.collect()} == {
        ("a", 3, "x"), ("a", 7, "none"), (None, 1, "y"), (None, 3, "y"), ("b", None, "z"), ("c", 5, "none")}
    assert aggregate(df.limit(0), [step("partition"), last(1)]).count() == 0


def greedy(values, buckets):
    values = sorted(values, key=lambda v: (v is not None, v or 0))
    size, out = max(1, (2 * len(values) + buckets) // (2 * buckets)), []
    while values:
        take = len(values) if len(out) == buckets - 1 else size
        while take < len(values) and values[take] == values[take - 1]:
            take += 1
        out.append(values[:take])
        values = values[take:]
    return [((b[0], out[i + 1][0] if i + 1 < len(out) else b[-1]), len(b)) for i, b in enumerate(out)]


@pytest.mark.parametrize("seed", range(4))
def test_bucket_auto(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([None, 5, 5, 5, rng.randint(-20, 60)][seed % 2:]) for _ in range([0, 7, 300, 1000][seed])]
    got = aggregate(spark.createDataFrame([(v,) for v in values], "v int"), [{"$bucketAuto": {"groupBy": "$v", "buckets": 10}}]).collect()
    assert [(tuple(r["_id"]), r["count"]) for r in got] == greedy(values, 10)


def test_facets_equal_separate_pipelines(spark):
    df = spark.range(500).selectExpr("id AS _id", "id % 7 AS g", "cast(id % 50 AS int) AS v").repartition(6)
    pipelines = {"counts": [{"$sortByCount": "$g"}], "first": [{"$sort": {"v": -1}}, {"$limit": 3}], "none": [{"$match": {"g": 99}}],
                 "sizes": [{"$bucket": {"groupBy": "$v", "boundaries": [0, 10, 40], "default": 99}}]}
    got = aggregate(df, [{"$facet": pipelines}]).collect()
    assert len(got) == 1
    for name, stages in pipelines.items():
        assert got[0][name] == aggregate(df, stages).collect()
    assert Counter(r["count"] for r in got[0]["sizes"]) == {100: 2, 300: 1}
    with pytest.raises(ValueError):
        aggregate(df, [{"$bucket": {"groupBy": "$v", "boundaries": [0, 10]}}])


def test_union_with(spark):
    a, b = spark.createDataFrame([(1, "x")], "ID int, Name string"), spark.createDataFrame([(2, 5), (3, 6)], "ID int, n int")
    got = aggregate(a, [{"$unionWith": {"coll": "b", "pipeline": [{"$match": {"n": 6}}]}}], {"b": b})
    assert sorted(map(tuple, got.collect())) == [(1, "x", None), (3, None, 6)]


def test_latest_earlier_event(spark):
    rng, start = random.Random(6), datetime.datetime(2020, 1, 1)
    time = lambda: start + datetime.timedelta(minutes=rng.randrange(120))
    rows = [(i, rng.choice([None, "a", "a", "b"]), rng.choice([None, *[time() for _ in range(9)]])) for i in range(300)]
    events = [(i, rng.choice([None, "a", "a", "c"]), time()) for i in range(60)]
    left = spark.createDataFrame(rows, "id int, k string, at timestamp")
    right = spark.createDataFrame(events, "event int, k string, at timestamp")
    for keys in ([], ["k"]):
        got = latest_before(left, right, "at", "at", tie="event", keys=keys).collect()
        assert len(got) == len(rows)
        for r in got:
            fits = [(at, e) for e, k, at in events if r["at"] and at <= r["at"] and (not keys or k == r["k"])]
            assert (r["event"]["event"] if r["event"] else None) == (max(fits)[1] if fits else None)
