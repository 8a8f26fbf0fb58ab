"""Random filter documents agree with a direct evaluation of the filter rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docframe.operators.find import find
from tests.conftest import SALES_ODD, SALES_SMALL

ROWS = SALES_SMALL + SALES_ODD
COLS = ["_id", "ID", "Name", "Department", "SaleNo", "Date"]
NUMERIC = {"ID", "SaleNo"}
VALUES = {
    "ID": st.sampled_from([None, 0, 1, 2, 3, 7, -1, "2"]),
    "SaleNo": st.sampled_from([None, 0, 5, 20, 21, 30, 40, 250000, "30"]),
    "Name": st.sampled_from([None, "rep1", "Rep2", " rep2", "rëp3", "zz", 3]),
    "Department": st.sampled_from([None, "abc", "abc ", "ABC", "", "home goods", "xyz", 1]),
}


def fits(field, value):
    if value is None:
        return True
    if isinstance(value, bool):
        return False
    return isinstance(value, (int, float)) if field in NUMERIC else isinstance(value, str)


def compare(op, a, b):
    if op == "$eq":
        return a == b
    if op == "$gt":
        return a > b
    if op == "$gte":
        return a >= b
    if op == "$lt":
        return a < b
    return a <= b


def holds(doc, field, op, arg):
    """The filter rules: two-valued, no coercion, $ne/$nin/$not match nulls."""
    v = doc[field]
    if op == "$exists":
        return (v is not None) == arg
    if op == "$not":
        return not all(holds(doc, field, o, a) for o, a in arg.items())
    if op in ("$in", "$nin"):
        hit = any((x is None and v is None) or (x is not None and v is not None and fits(field, x) and v == x)
                  for x in arg)
        return hit if op == "$in" else not hit
    if op == "$ne":
        return not holds(doc, field, "$eq", arg)
    if arg is None:
        return op == "$eq" and v is None
    if v is None or not fits(field, arg):
        return False
    return compare(op, v, arg)


def evaluate(doc, spec):
    out = True
    for key, cond in spec.items():
        if key == "$and":
            out = out and all(evaluate(doc, s) for s in cond)
        elif key == "$or":
            out = out and any(evaluate(doc, s) for s in cond)
        elif key == "$nor":
            out = out and not any(evaluate(doc, s) for s in cond)
        else:
            out = out and all(holds(doc, key, op, arg) for op, arg in cond.items())
    return out


@st.composite
def condition(draw):
    field = draw(st.sampled_from(sorted(VALUES)))
    op = draw(st.sampled_from(["$eq", "$ne", "$gt", "$gte", "$lt", "$lte", "$in", "$nin", "$exists", "$not"]))
    if op in ("$in", "$nin"):
        arg = draw(st.lists(VALUES[field], min_size=1, max_size=3))
    elif op == "$exists":
        arg = draw(st.booleans())
    elif op == "$not":
        inner = draw(st.sampled_from(["$eq", "$gt", "$lte"]))
        arg = {inner: draw(VALUES[field])}
    else:
        arg = draw(VALUES[field])
    return {field: {op: arg}}


filters = st.recursive(
    condition(),
    lambda children: st.one_of(
        st.builds(lambda xs: {"$and": xs}, st.lists(children, min_size=1, max_size=3)),
        st.builds(lambda xs: {"$or": xs}, st.lists(children, min_size=1, max_size=3)),
        st.builds(lambda xs: {"$nor": xs}, st.lists(children, min_size=1, max_size=2)),
    ),
    max_leaves=4,
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=filters)
def test_random_filters_match_direct_evaluation(sales_odd, spec):
    got = sorted(r["_id"] for r in find(sales_odd, spec).select("_id").collect())
    want = sorted(row[0] for row in ROWS if evaluate(dict(zip(COLS, row)), spec))
    assert got == want, spec
