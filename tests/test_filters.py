"""Document filters: two-valued nulls, no coercion, exact text, negation."""

import pytest

from docframe.operators.find import find
from tests.conftest import SALES_ODD, SALES_SMALL

ROWS = SALES_SMALL + SALES_ODD
COLS = ["_id", "ID", "Name", "Department", "SaleNo", "Date"]


def ids(df):
    return sorted(r["_id"] for r in df.collect())


def expect(pred):
    out = []
    for row in ROWS:
        doc = dict(zip(COLS, row))
        if pred(doc):
            out.append(doc["_id"])
    return sorted(out)


def gt(a, b):
    return a is not None and a > b


def lt(a, b):
    return a is not None and a < b


CASES = [
    ({"ID": 7}, lambda d: d["ID"] == 7),
    ({"ID": {"$ne": 1}}, lambda d: d["ID"] != 1),
    ({"SaleNo": {"$gt": 30}}, lambda d: gt(d["SaleNo"], 30)),
    ({"SaleNo": {"$gte": 10}}, lambda d: d["SaleNo"] is not None and d["SaleNo"] >= 10),
    ({"ID": {"$lt": 2}}, lambda d: lt(d["ID"], 2)),
    ({"SaleNo": {"$gt": 20, "$lt": 40}}, lambda d: gt(d["SaleNo"], 20) and lt(d["SaleNo"], 40)),
    ({"$and": [{"ID": 2}, {"SaleNo": {"$gt": 30}}]}, lambda d: d["ID"] == 2 and gt(d["SaleNo"], 30)),
    ({"$or": [{"SaleNo": {"$gt": 20, "$lt": 40}}, {"Name": {"$eq": "rep1"}}]},
     lambda d: (gt(d["SaleNo"], 20) and lt(d["SaleNo"], 40)) or d["Name"] == "rep1"),
    ({"$expr": {"$gt": ["$SaleNo", "$ID"]}},
     lambda d: d["SaleNo"] is not None and (d["ID"] is None or d["SaleNo"] > d["ID"])),
    ({"Department": {"$in": ["abc", "xyz"]}, "SaleNo": {"$lte": 30}},
     lambda d: d["Department"] in ("abc", "xyz") and d["SaleNo"] is not None and d["SaleNo"] <= 30),
    ({"Department": {"$nin": ["abc", "home goods"]}}, lambda d: d["Department"] not in ("abc", "home goods")),
    ({"$nor": [{"SaleNo": {"$gt": 20}}, {"ID": 7}]}, lambda d: not gt(d["SaleNo"], 20) and d["ID"] != 7),
    ({"SaleNo": {"$not": {"$gt": 20}}}, lambda d: not gt(d["SaleNo"], 20)),
    ({"Name": None}, lambda d: d["Name"] is None),
    ({"Name": {"$exists": False}}, lambda d: d["Name"] is None),
    ({"Department": "home goods"}, lambda d: d["Department"] == "home goods"),
    ({}, lambda d: True),
]


@pytest.mark.parametrize("filter_doc,pred", CASES, ids=[str(c[0]) for c in CASES])
def test_filter_matches_brute_force(sales_odd, filter_doc, pred):
    assert ids(find(sales_odd, filter_doc)) == expect(pred)


def test_ne_and_eq_partition_the_collection(sales_odd):
    eq = set(ids(find(sales_odd, {"ID": 1})))
    ne = set(ids(find(sales_odd, {"ID": {"$ne": 1}})))
    assert not eq & ne and len(eq | ne) == len(ROWS)


def test_nor_and_or_partition_the_collection(sales_odd):
    conds = [{"SaleNo": {"$gt": 20}}, {"ID": 7}]
    nor = set(ids(find(sales_odd, {"$nor": conds})))
    any_ = set(ids(find(sales_odd, {"$or": conds})))
    assert not nor & any_ and len(nor | any_) == len(ROWS)


def test_no_coercion_between_text_and_numbers(sales_odd):
    assert ids(find(sales_odd, {"Date": 20170105})) == []
    assert ids(find(sales_odd, {"Name": {"$gt": 3}})) == []
    assert len(ids(find(sales_odd, {"Date": {"$ne": 20170105}}))) == len(ROWS)


def test_unknown_field_reads_as_null(sales_odd):
    assert ids(find(sales_odd, {"Missing": None})) == sorted(r[0] for r in ROWS)
    assert ids(find(sales_odd, {"Missing": 3})) == []


def test_array_field_matches_any_element(spark):
    df = spark.createDataFrame([("1", ["a", "b"]), ("2", ["c"]), ("3", None)], "_id string, tags array<string>")
    assert ids(find(df, {"tags": "b"})) == ["1"]
    assert ids(find(df, {"tags": {"$in": ["c", "z"]}})) == ["2"]
    assert ids(find(df, {"tags": {"$ne": "b"}})) == ["2", "3"]


def test_find_projection_keeps_order_and_drops_id(sales_small):
    out = find(sales_small, {"SaleNo": {"$gte": 10, "$lt": 45}, "ID": {"$gt": 3}},
               {"ID": 1, "Name": 1, "SaleNo": 1, "_id": 0})
    assert out.columns == ["ID", "Name", "SaleNo"]
    assert sorted(tuple(r) for r in out.collect()) == [(4, "rep4", 39), (5, "rep5", 10)]


def test_positive_filters_reach_the_parquet_scan(spark, tmp_path, sales_small):
    path = str(tmp_path / "docs")
    sales_small.write.parquet(path)
    plan = find(spark.read.parquet(path), {"SaleNo": {"$gt": 20, "$lt": 40}, "ID": {"$ne": 1}}) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(SaleNo,20)" in plan and "LessThan(SaleNo,40)" in plan


def test_expr_without_dollar_compares_constants(sales_odd):
    assert len(ids(find(sales_odd, {"$expr": {"$gt": ["SaleNo", "ID"]}}))) == len(ROWS)


def test_field_names_are_case_sensitive(sales_odd):
    from docframe.operators.stages import aggregate
    assert ids(find(sales_odd, {"name": "rep1"})) == []
    with pytest.raises(ValueError, match="case"):
        aggregate(sales_odd, [{"$addFields": {"name": "x"}}])


def test_expr_compares_different_types_by_type_order(sales_odd):
    # Text orders above numbers; a null name orders below everything.
    with_name = [r[0] for r in ROWS if r[2] is not None]
    assert ids(find(sales_odd, {"$expr": {"$gt": ["$Name", "$ID"]}})) == sorted(with_name)
    assert ids(find(sales_odd, {"$expr": {"$eq": ["$Name", "$ID"]}})) == sorted(
        r[0] for r in ROWS if r[2] is None and r[1] is None)
