"""The latest earlier large-enough row equals a search through all rows."""

import random

import pytest

from docframe.operators import matching, running
from docframe.operators.matching import latest_large_enough

DDL = "_id string, k int, day int, units int"


@pytest.fixture(params=["true", "false"], ids=["few shares", "many shares"])
def merged_shares(spark, request):
    """Small tables usually end up in one task; without merging, a key spans several."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, request.param)
    yield
    spark.conf.set(setting, previous)


def test_equals_a_search_through_all_rows(spark, merged_shares):
    rng = random.Random(11)
    amounts = [1, 2, 3, 4, 7, 8, 31, 32, 33, 1000, 2**31 - 1]
    make = lambda name, n: [(f"{name}{i}", rng.choice([1, 1, 1, 2, 3]), rng.randrange(12), rng.choice(amounts)) for i in range(n)]
    wanted, offers = make("w", 120), make("o", 90)
    got = latest_large_enough(*(spark.createDataFrame(r, DDL).repartition(6) for r in (wanted, offers)), ["k"], "day", "units")
    want = {}
    for name, k, day, units in wanted:
        fits = [(d, o) for o, group, d, u in offers if group == k and d <= day and u >= units]
        if fits:
            want[name] = max(fits)
    assert {r[0]: tuple(r[1]) for r in got.collect()} == want
    assert latest_large_enough(spark.createDataFrame(wanted, DDL), spark.createDataFrame([], DDL), ["k"], "day", "units").count() == 0


def test_takes_each_event_once(spark):
    """Events with many 1 bits in their amount are not multiplied before the sort."""
    events = spark.range(4000).selectExpr("cast(id AS string) AS _id", "1 AS k", "cast(id AS int) AS day", "2147483647 AS units")
    wanted = spark.range(1).selectExpr("'w' AS _id", "1 AS k", "5000 AS day", "7 AS units")
    stored = []
    keep = matching.materialize
    with pytest.MonkeyPatch.context() as patch:
        for module in (matching, running):
            patch.setattr(module, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
        found = latest_large_enough(wanted, events, ["k"], "day", "units")
    assert [tuple(r["event"]) for r in found.collect()] == [(3999, "3999")]
    assert sum(df.count() for df in stored) < 4001
