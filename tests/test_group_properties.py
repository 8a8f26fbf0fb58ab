"""Random $group stages agree with a direct evaluation of the accumulators."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docframe.operators.stages import aggregate
from tests.conftest import SALES_ODD, SALES_SMALL

ROWS = [dict(zip(["_id", "ID", "Name", "Department", "SaleNo", "Date"], r)) for r in SALES_SMALL + SALES_ODD]
FIELDS = ["ID", "Name", "Department", "SaleNo"]
NUMERIC = {"ID", "SaleNo"}


def accumulate(op, field, docs):
    values = [d[field] for d in docs if field and d[field] is not None]
    if op == "$sum":
        if field is None:
            return len(docs)
        return sum(values) if field in NUMERIC else 0
    if op == "$avg":
        return sum(values) / len(values) if values and field in NUMERIC else None
    if op == "$min":
        return min(values) if values else None
    if op == "$max":
        return max(values) if values else None
    return sorted(set(values))


def key_of(doc, key_spec):
    if key_spec is None:
        return None
    if isinstance(key_spec, str):
        return doc[key_spec]
    return tuple(doc[f] for f in key_spec)


accumulators = st.dictionaries(
    st.sampled_from(["a", "b", "c"]),
    st.tuples(st.sampled_from(["$sum", "$avg", "$min", "$max", "$addToSet"]), st.sampled_from(FIELDS + [None])),
    min_size=1, max_size=3)
keys = st.one_of(st.none(), st.sampled_from(FIELDS), st.lists(st.sampled_from(FIELDS), min_size=2, max_size=2,
                                                                unique=True))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(key_spec=keys, accs=accumulators)
def test_random_groups_match_direct_evaluation(sales_odd, key_spec, accs):
    accs = {n: (op, f) for n, (op, f) in accs.items() if f is not None or op == "$sum"}
    if not accs:
        return
    if key_spec is None:
        id_doc = None
    elif isinstance(key_spec, str):
        id_doc = "$" + key_spec
    else:
        id_doc = {f: "$" + f for f in key_spec}
    stage = {"_id": id_doc}
    for name, (op, field) in accs.items():
        stage[name] = {op: 1 if field is None else "$" + field}
    out = aggregate(sales_odd, [{"$group": stage}]).collect()

    groups = {}
    for doc in ROWS:
        groups.setdefault(key_of(doc, key_spec), []).append(doc)

    def normalize(v):
        return round(v, 9) if isinstance(v, float) else (list(v) if isinstance(v, (list, tuple)) else v)

    got = {}
    for row in out:
        k = row["_id"]
        k = tuple(k) if isinstance(key_spec, list) else k
        got[k] = {n: normalize(row[n]) for n in accs}
    want = {k: {n: normalize(accumulate(op, f, docs)) for n, (op, f) in accs.items()} for k, docs in groups.items()}
    assert got == want, stage
