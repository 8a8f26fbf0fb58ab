"""Arrays of documents in filters and stages, and documents picked by order, against direct evaluation."""

import json

from pyspark.sql import functions as F

from docframe.operators import stages
from docframe.operators.stages import aggregate

# Made-up orders, each with an array of lines.
ORDERS = [
    ("a", [("toys", 5, ["x", "y"]), ("food", 9, [])]), ("b", [("food", 60, None), (None, None, ["x"])]), ("c", []), ("d", None),
]
DDL = "_id string, lines array<struct<dep:string,n:int,tags:array<string>>>"


def ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_filters_reach_into_arrays(spark):
    df = spark.createDataFrame(ORDERS, DDL)
    find = lambda f: ids(aggregate(df, [{"$match": f}]))
    assert find({"lines.dep": "food"}) == ["a", "b"]
    assert find({"lines.n": {"$gt": 5, "$lt": 9}}) == ["a"]  # each bound by some element
    assert find({"lines": {"$elemMatch": {"n": {"$gt": 5, "$lt": 9}}}}) == []  # both by one element
    assert find({"lines": {"$elemMatch": {"dep": "food", "n": {"$gte": 10}}}}) == ["b"]
    assert find({"lines.dep": {"$ne": "toys"}}) == ["b", "c", "d"]
    assert find({"lines.dep": {"$exists": True}}) == ["a", "b"]
    assert find({"lines.tags": "x"}) == ["a", "b"]
    assert find({"lines.dep": {"$all": ["toys", "food"]}}) == ["a"]
    assert find({"lines": {"$size": 0}}) == ["c"]
    assert find({"lines.tags": {"$size": 2}}) == ["a"]
    assert find({"lines.dep": {"$regex": "^TO", "$options": "i"}}) == ["a"]


def test_projection_keeps_fields_of_documents_in_arrays(spark):
    got = aggregate(spark.createDataFrame(ORDERS, DDL), [{"$project": {"lines.n": 1}}])
    assert {r["_id"]: r["lines"] and [x.asDict() for x in r["lines"]] for r in got.collect()} == {
        "a": [{"n": 5}, {"n": 9}], "b": [{"n": 60}, {"n": None}], "c": [], "d": None}


def test_lookup_then_match_and_project(spark, sales_small):
    reps = spark.createDataFrame([(1, "toys"), (2, "food")], "ID int, Dep string")
    got = aggregate(sales_small, [
        {"$lookup": {"from": "reps", "localField": "ID", "foreignField": "ID", "as": "rep"}},
        {"$match": {"rep.Dep": "food"}}, {"$project": {"rep.Dep": 1}}], {"reps": reps}).collect()
    assert len(got) == 4 and all([x.asDict() for x in r["rep"]] == [{"Dep": "food"}] for r in got)


def test_first_and_last_follow_the_sort(sales_odd):
    rows = sales_odd.collect()
    low = lambda v: (v is not None, v or 0)
    for direction in (1, -1):
        got = aggregate(sales_odd, [
            {"$sort": {"SaleNo": direction}}, {"$project": {"ID": 1}},
            {"$group": {"_id": "$ID", "first": {"$first": "$_id"}, "last": {"$last": "$$ROOT"}}}]).collect()
        ordered = sorted(sorted(rows, key=lambda r: r["_id"]), key=lambda r: low(r["SaleNo"]), reverse=direction == -1)
        for r in got:
            mine = [x["_id"] for x in ordered if x["ID"] == r["_id"]]
            assert (r["first"], r["last"]["_id"]) == (mine[0], mine[-1])
            assert r["last"].asDict().keys() == {"_id", "ID"}


def test_deep_pages_equal_shallow_ones(sales_odd, monkeypatch):
    page = [{"$sort": {"SaleNo": -1}}, {"$skip": 3}, {"$limit": 9}]
    shallow = aggregate(sales_odd, page).collect()
    monkeypatch.setattr(stages, "TOP_ROWS", 1)
    deep = aggregate(sales_odd, page)
    assert deep.collect() == shallow and "TakeOrdered" not in deep._jdf.queryExecution().toString()


# Made-up damaged exports: (text, whether it is one JSON object).
BODIES = [('{"a":1}', True), (' {"a":[1,{"b":null}]} ', True), ('{"a":1} x', False), ('{"a":1}}', False), ('{"a":1},{"a":2}', False),
          ("{'a':1}", False), ('[{"a":2}]', False), ("", False), ('{"a":1', False), ('{"a":NaN}', False), ("{}", True), ('{"a":1}]', False),
          ('{"a":1,"a":1}', False)]
