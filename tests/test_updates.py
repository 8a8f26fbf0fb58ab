"""Update operators, upserts and bulk updates against small hand-made and random cases."""

import random

import pytest

from docframe.operators.compare import differences

DDL = "_id string, ID int, total long, low int, meta struct<hits: int, tag: string>"
DOCS = [("a", 1, 10, 5, (1, "x")), ("b", 1, None, None, None), ("c", 2, 7, -3, (None, None))]


def rows(df):
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda r: (r["ID"] is None, r["ID"], r["_id"] or ""))


def test_differences_between_two_states(spark):
    ddl = "_id string, ID int, Name string"
    old = spark.createDataFrame([("a", 1, "x"), ("b", None, "y"), ("c", 3, None), ("d", 4, "é")], ddl)
    new = spark.createDataFrame([("a", 1, "x "), ("b", None, "y"), ("d", None, "é"), ("e", None, None)], ddl)
    got = {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r)) for r in differences(old, new, ["ID", "Name"]).collect()}
    assert got == {("a", "changed", ("Name",)), ("c", "removed", ()), ("d", "changed", ("ID", "Name")), ("e", "added", ())}
    assert differences(old, old, ["ID", "Name"]).count() == 0
