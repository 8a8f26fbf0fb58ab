"""Inserts, updates, deletes and de-duplication."""

import pytest

from docframe.operators import mutations
from tests.conftest import SALES_DDL


def names(df):
    return {r["_id"]: r["Name"] for r in df.collect()}


def test_update_many_sets_every_match_and_keeps_the_rest(sales_odd):
    out = names(mutations.update_many(sales_odd, {"ID": 2, "SaleNo": {"$gt": 30}}, {"Name": "lu"}))
    before = names(sales_odd)
    changed = {k for k in out if out[k] != before[k]}
    assert changed == {"05", "06"} and out["05"] == "lu"
    assert sales_odd.count() == len(out)


def test_update_one_changes_only_the_smallest_id(sales_small):
    out = names(mutations.update_one(sales_small, {"ID": 2, "SaleNo": {"$gt": 30}}, {"Name": "lu"}))
    assert [k for k, v in out.items() if v == "lu"] == ["05"]


def test_update_without_match_changes_nothing(sales_small):
    out = mutations.update_one(sales_small, {"ID": 99}, {"Name": "lu"})
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, sales_small.collect()))


def test_update_refuses_id_and_mistyped_values(sales_small):
    with pytest.raises(ValueError):
        mutations.update_many(sales_small, {}, {"_id": "x"})
    with pytest.raises(ValueError):
        mutations.update_many(sales_small, {}, {"SaleNo": "many"})


def test_delete_one_returns_the_removed_document(sales_small):
    remaining, removed = mutations.delete_one(sales_small, {"ID": 7})
    assert [r["_id"] for r in removed.collect()] == ["11"]
    assert sorted(r["_id"] for r in remaining.collect()) == [f"{i:02d}" for i in range(1, 13) if i != 11]


def test_delete_all_keeps_schema(sales_small):
    out = mutations.delete_all(sales_small)
    assert out.count() == 0 and out.schema == sales_small.schema


def test_insert_refuses_existing_and_repeated_ids(spark, sales_small):
    batch = spark.createDataFrame([("01", 9, "x", "d", 1, "20170101"), ("n1", 9, "x", "d", 1, "20170101"),
                                   ("n2", None, None, None, None, None), ("n1", 8, "y", "d", 2, "20170102")],
                                  SALES_DDL)
    result, refused = mutations.insert_documents(sales_small, batch)
    assert result.count() == 13
    assert sorted((r["_id"], r["reason"]) for r in refused.collect()) == [
        ("01", "_id already exists"), ("n1", "_id repeated within the batch"), ("n1", "_id repeated within the batch")]


def test_dedupe_keeps_smallest_id_and_is_idempotent(sales_odd):
    once = mutations.dedupe_copies(sales_odd)
    ids = sorted(r["_id"] for r in once.collect())
    assert "a5" in ids and "a6" not in ids and len(ids) == sales_odd.count() - 1
    twice = mutations.dedupe_copies(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_insert_one_adds_and_refuses_a_repeat(sales_small):
    doc = {"_id": "00", "ID": 9, "Name": "Tilda Brok", "Department": "garden", "SaleNo": 17, "Date": "20180604"}
    once = mutations.insert_one(sales_small, doc)
    assert once.count() == 13
    with pytest.raises(ValueError, match="already exists"):
        mutations.insert_one(once, doc)
