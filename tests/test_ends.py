"""First and last documents of large groups are found among few documents, and are the right ones."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from docframe.operators import ends
from docframe.operators.stages import aggregate
from docframe.plans import sales_upkeep

DAY = datetime.date(1969, 12, 30)
# Made-up values to sort by, each list in ascending order: null first, texts by their bytes.
ORDERED = {
    "string": [None, "", "2", "20170105", "20170105 b", "20170106", "a", "é", "ﬁ", "😀"],
    "int": [None, -2**31, -7, 0, 3, 2**31 - 1],
    "double": [None, float("-inf"), -0.5, 0.0, 1e300, float("inf")],
    "decimal(20,2)": [None, -5, 0, 7],
    "date": [None, DAY, DAY + datetime.timedelta(1), DAY + datetime.timedelta(900)],
}


@pytest.mark.parametrize("dtype", ORDERED)
@pytest.mark.parametrize("group", ["$k", None])
def test_first_and_last_of_narrowed_groups(spark, monkeypatch, dtype, group):
    monkeypatch.setattr(ends, "FEW_ROWS", 0)
    rng, values = random.Random(7), ORDERED[dtype]
    rows = [(f"{i:04d}", rng.choice([None, 1, 2, 3]), rng.randrange(len(values))) for i in range(300)]
    docs = (spark.createDataFrame(rows, "_id string, k int, rank int").repartition(4)
            .withColumn("v", F.array(*[F.lit(v).cast(dtype) for v in values])[F.col("rank")]))
    got = aggregate(docs, [{"$sort": {"v": 1}}, {"$group": {"_id": group, "first": {"$first": "$_id"}, "last": {"$last": "$$ROOT"}}}])
    assert "LeftSemi" in got._jdf.queryExecution().executedPlan().toString()
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    found = {r["_id"]: (r["first"], r["last"]["_id"]) for r in got.collect()}
    assert set(found) == ({None, 1, 2, 3} if group else {None})
    for key, pair in found.items():
        mine = [r[0] for r in ordered if group is None or r[1] == key]
        assert pair == (mine[0], mine[-1])


def test_only_documents_at_the_ends_are_left_to_sort(spark, monkeypatch):
    monkeypatch.setattr(ends, "FEW_ROWS", 0)
    docs = spark.range(10_000).selectExpr("id", "id % 5 AS k")
    left = ends.ends_of_groups(docs, [F.col("k")], F.col("id"))
    assert sorted(r["id"] for r in left.collect()) == [*range(5), *range(9995, 10_000)]
    unique = ends.ends_of_groups(docs, [F.col("id")], F.col("id"))
    assert unique is docs


def test_latest_sales_are_the_same_when_narrowed(spark, sf_small, monkeypatch):
    whole = sales_upkeep.latest_sale_per_rep(spark, sf_small).collect()
    monkeypatch.setattr(ends, "FEW_ROWS", 0)
    narrowed = sales_upkeep.latest_sale_per_rep(spark, sf_small)
    assert "LeftSemi" in narrowed._jdf.queryExecution().executedPlan().toString()
    assert sorted(narrowed.collect(), key=str) == sorted(whole, key=str)
