"""Aggregation pipelines: stage semantics, shell and JSON text, errors."""

import pytest
from pyspark.sql import functions as F

from docframe.operators.pipeline_text import parse_aggregate_command, parse_stages_json
from docframe.operators.stages import aggregate

SUMMARY = [
    {"$match": {"$or": [{"SaleNo": {"$gt": 20, "$lt": 40}}, {"Name": {"$eq": "rep1"}}]}},
    {"$group": {"_id": {"Department": "$Department", "ID": "$ID"},
                "TotalSaleNo": {"$sum": "$SaleNo"}, "Count": {"$sum": 1}}},
    {"$project": {"_id.ID": 1, "_id.Department": 1, "Count": 1, "TotalSaleNo": 1}},
]


def flat(df):
    return sorted((r["_id"]["Department"], r["_id"]["ID"], r["TotalSaleNo"], r["Count"]) for r in df.collect())


def test_flagship_pipeline_on_small_sales(sales_small):
    out = aggregate(sales_small, SUMMARY)
    assert out.schema.simpleString() == \
        "struct<_id:struct<Department:string,ID:int>,TotalSaleNo:bigint,Count:bigint>"
    assert flat(out) == [("abc", 1, 35, 2), ("abc", 2, 65, 2), ("xyz", 3, 21, 1), ("xyz", 4, 39, 1)]


def test_range_only_pipeline(sales_small):
    stages = [SUMMARY[0] | {"$match": {"SaleNo": {"$gt": 20, "$lt": 40}}}] + SUMMARY[1:]
    assert flat(aggregate(sales_small, stages)) == \
        [("abc", 1, 25, 1), ("abc", 2, 65, 2), ("xyz", 3, 21, 1), ("xyz", 4, 39, 1)]


def test_group_sum_of_nulls_is_zero_and_null_key_is_a_group(sales_odd):
    out = aggregate(sales_odd.where(F.col("_id").isin("a2", "a7")),
                    [{"$group": {"_id": "$Department", "t": {"$sum": "$SaleNo"}, "n": {"$sum": 1}}}])
    assert sorted((r["_id"] or "", r["t"], r["n"]) for r in out.collect()) == [("", 0, 1), ("abc ", 0, 1)]


def test_empty_pipeline_returns_input(sales_small):
    assert aggregate(sales_small, []) is sales_small


def test_unknown_stage_is_rejected(sales_small):
    with pytest.raises(ValueError, match=r"\$bogus"):
        aggregate(sales_small, [{"$bogus": {}}])


def test_monthly_report_is_ordered_by_count(sales_small):
    out = aggregate(sales_small, [
        {"$group": {"_id": {"Month": {"$substr": ["$Date", 4, 2]}}, "TotalSaleNo": {"$sum": "$SaleNo"},
                    "count": {"$sum": 1}}},
        {"$sort": {"count": 1}}])
    assert [(r["_id"]["Month"], r["TotalSaleNo"], r["count"]) for r in out.collect()] == \
        [("12", 10, 1), ("01", 31, 2), ("03", 115, 4), ("02", 223, 5)]


def test_sort_skip_limit_pages_with_nulls_last(sales_odd):
    out = aggregate(sales_odd, [{"$sort": {"SaleNo": -1}}, {"$skip": 1}, {"$limit": 3}])
    assert [r["_id"] for r in out.collect()] == ["a6", "11", "09"]


def test_project_computed_and_exclusion(sales_odd):
    out = aggregate(sales_odd, [{"$addFields": {"Month": {"$substr": ["$Date", 4, 2]}}}, {"$project": {"Name": 0}}])
    assert out.columns == ["_id", "ID", "Department", "SaleNo", "Date", "Month"]
    months = {r["_id"]: r["Month"] for r in out.collect()}
    assert months["a2"] == "" and months["a4"] == "" and months["a8"] == "1" and months["a7"] == "-0"


def test_arithmetic_and_conditionals(sales_odd):
    out = aggregate(sales_odd, [{"$project": {
        "_id": 1,
        "units": {"$toLong": {"$ifNull": ["$SaleNo", 0]}},
        "returned": {"$cond": [{"$lt": ["$SaleNo", 0]}, {"$subtract": [0, "$SaleNo"]}, 0]},
        "share": {"$divide": [{"$ifNull": ["$SaleNo", 0]}, 100]}}}])
    rows = {r["_id"]: (r["units"], r["returned"], r["share"]) for r in out.collect()}
    assert rows["a3"] == (-5, 5, -0.05)
    assert rows["a2"] == (0, None, 0.0)
    assert rows["01"] == (10, 0, 0.1)
    assert out.schema["units"].dataType.simpleString() == "bigint"


def test_unwind_of_missing_and_single_values(spark):
    df = spark.createDataFrame([("1", "abc"), ("2", None)], "_id string, d string")
    assert aggregate(df, [{"$unwind": "$tags"}]).count() == 0
    assert aggregate(df, [{"$unwind": "$d"}]).collect() == [("1", "abc")]
    for path in ("$tags", "$d"):
        kept = aggregate(df, [{"$unwind": {"path": path, "preserveNullAndEmptyArrays": True}}])
        assert sorted(kept.collect()) == [("1", "abc"), ("2", None)]
    indexed = aggregate(df, [{"$unwind": {"path": "$tags", "includeArrayIndex": "at", "preserveNullAndEmptyArrays": True}}])
    assert sorted(indexed.collect()) == [("1", "abc", None), ("2", None, None)]


def test_push_follows_the_sort_over_many_tasks(spark):
    df = spark.range(2000).selectExpr("lpad(id, 4, '0') AS _id", "id % 3 AS g", "(id * 7919) % 2003 AS v").repartition(16)
    for direction in (1, -1):
        got = aggregate(df, [{"$sort": {"v": direction}}, {"$group": {"_id": "$g", "all": {"$push": "$v"}}}]).collect()
        assert len(got) == 3 and all(r["all"] == sorted(r["all"], reverse=direction == -1) and len(r["all"]) > 600 for r in got)


def test_lookup_with_unwind_is_one_join(spark):
    df = spark.createDataFrame([("1", 1), ("2", 2), ("3", None)], "_id string, ID int")
    reps = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n")], "ID int, Name string")
    lookup = {"$lookup": {"from": "reps", "localField": "ID", "foreignField": "ID", "as": "rep"}}
    for keep in (False, True):
        unwind = {"$unwind": {"path": "$rep", "preserveNullAndEmptyArrays": keep}}
        joined = aggregate(df, [lookup, unwind], {"reps": reps})
        apart = aggregate(aggregate(df, [lookup], {"reps": reps}), [unwind])
        assert joined.columns == apart.columns and sorted(map(str, joined.collect())) == sorted(map(str, apart.collect()))
        assert "collect_list" not in joined._jdf.queryExecution().toString()


def test_unwind_with_index(spark):
    roster = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, None)], "ID int, departments array<string>")
    out = aggregate(roster, [
        {"$unwind": {"path": "$departments", "includeArrayIndex": "idx"}},
        {"$project": {"_id": 0, "ID": 1, "idx": 1, "department": "$departments"}}])
    assert out.columns == ["ID", "idx", "department"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0, "a"), (1, 1, "b"), (1, 2, "a")]
    kept = aggregate(roster, [{"$unwind": {"path": "$departments", "preserveNullAndEmptyArrays": True}}])
    assert kept.count() == 5


def test_lookup_nests_matches_and_gives_empty_array(spark, sales_odd):
    roster = spark.createDataFrame([(1, "One", "abc"), (2, "Two", "xyz")], "ID int, Name string, Department string")
    out = aggregate(sales_odd, [{"$lookup": {"from": "roster", "localField": "ID", "foreignField": "ID",
                                             "as": "rep"}}], {"roster": roster})
    reps = {r["_id"]: [tuple(x) for x in r["rep"]] for r in out.collect()}
    assert reps["01"] == [(1, "One", "abc")]
    assert reps["a1"] == [] and reps["11"] == []
    assert out.count() == sales_odd.count()


def test_group_stats_collect_and_count(sales_odd):
    out = aggregate(sales_odd, [{"$group": {"_id": "$ID", "avg": {"$avg": "$SaleNo"}, "lo": {"$min": "$SaleNo"},
                                            "deps": {"$addToSet": "$Department"}}}, {"$count": "groups"}])
    assert out.collect()[0]["groups"] == 7


def test_shell_command_keeps_blanks_in_literals():
    coll, stages = parse_aggregate_command(
        "db.sales.q1.aggregate([{ $match: { Department: 'home goods', Name: \"a  b\" } }, {$limit: 2}])")
    assert coll == "sales.q1"
    assert stages == [{"$match": {"Department": "home goods", "Name": "a  b"}}, {"$limit": 2}]


def test_shell_command_allows_trailing_commas():
    _, stages = parse_aggregate_command("db.c.aggregate([{ $match: { a: 1, }, }, { $limit: 2 },])")
    assert stages == [{"$match": {"a": 1}}, {"$limit": 2}]


@pytest.mark.parametrize("text", ["not json", '{"$match": {}}', "[1, 2]", '[{"$match": {}}'])
def test_stage_text_that_is_not_an_array_of_documents_is_rejected(text):
    with pytest.raises(ValueError):
        parse_stages_json(text)


def test_sum_of_a_conditional_expression(sales_small):
    out = aggregate(sales_small, [{"$group": {"_id": None, "big": {"$sum": {"$cond": [{"$gt": ["$SaleNo", 30]},
                                                                                       "$SaleNo", 0]}},
                                              "text": {"$sum": "$Name"}, "none": {"$sum": "$Missing"}}}])
    row = out.collect()[0]
    assert (row["big"], row["text"], row["none"]) == (35 + 40 + 39 + 45 + 99, 0, 0)


def test_skip_without_limit_keeps_order_across_tasks(spark):
    df = spark.range(5000).selectExpr("CAST(id AS STRING) AS _id", "id % 97 AS k").repartition(7)
    out = aggregate(df, [{"$sort": {"k": -1}}, {"$skip": 1234}])
    expected = sorted(((r["k"], r["_id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))[1234:]
    assert [(r["k"], r["_id"]) for r in out.collect()] == expected
