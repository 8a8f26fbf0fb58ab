"""Random sort/skip/limit pages agree with a direct ordering (null lowest, _id last)."""

from functools import cmp_to_key

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docframe.operators.stages import aggregate
from tests.conftest import SALES_ODD, SALES_SMALL

COLS = ["_id", "ID", "Name", "Department", "SaleNo", "Date"]
ROWS = [dict(zip(COLS, r)) for r in SALES_SMALL + SALES_ODD]


def ordered(spec):
    keys = list(spec.items()) + ([] if "_id" in spec else [("_id", 1)])

    def cmp(a, b):
        for field, direction in keys:
            x, y = a[field], b[field]
            if x == y:
                continue
            if x is None or y is None:
                less = x is None
            else:
                less = x < y
            return (-1 if less else 1) * direction
        return 0
    return sorted(ROWS, key=cmp_to_key(cmp))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fields=st.lists(st.sampled_from(["ID", "Name", "Department", "SaleNo", "Date"]), min_size=1, max_size=3,
                       unique=True),
       directions=st.lists(st.sampled_from([1, -1]), min_size=3, max_size=3),
       skip=st.integers(0, 25), limit=st.one_of(st.none(), st.integers(1, 8)))
def test_random_pages(sales_odd, fields, directions, skip, limit):
    spec = dict(zip(fields, directions))
    stages = [{"$sort": spec}, {"$skip": skip}] + ([{"$limit": limit}] if limit else [])
    got = [r["_id"] for r in aggregate(sales_odd, stages).collect()]
    want = [r["_id"] for r in ordered(spec)][skip:]
    assert got == (want[:limit] if limit else want)
