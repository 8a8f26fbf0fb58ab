"""Random inclusion projections keep exactly the named paths, in input order."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docframe.operators.stages import aggregate

DDL = "_id string, a int, s struct<x: int, y: string, z: struct<p: int, q: int>>, b string"
ROWS = [("1", 1, (10, "y1", (100, 200)), "b1"), ("2", None, None, "b2"), ("3", 3, (30, None, None), None)]
PATHS = ["a", "b", "s", "s.x", "s.y", "s.z", "s.z.p", "s.z.q"]
ORDER = {"_id": None, "a": None, "s": {"x": None, "y": None, "z": {"p": None, "q": None}}, "b": None}


def as_dict(row, shape):
    if row is None:
        return None
    values = list(row)
    return {k: (as_dict(v, shape[k]) if shape[k] else v) for k, v in zip(shape, values)}


def keep(value, shape, tree):
    """Project a nested dict by a tree of kept paths, keeping the input order."""
    out = {}
    for name, sub_shape in shape.items():
        if name not in tree:
            continue
        if tree[name] is True:
            out[name] = value[name] if value is not None else None
        elif sub_shape:
            inner = value[name] if value is not None else None
            out[name] = keep(inner, sub_shape, tree[name])
    return out


def tree_of(paths):
    tree = {}
    for path in sorted(paths, key=lambda p: p.count(".")):
        node, parts = tree, path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
            if node is True:
                break
        else:
            node[parts[-1]] = True
    return tree


def to_plain(v):
    if hasattr(v, "asDict"):
        return {k: to_plain(x) for k, x in v.asDict().items()}
    return v


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paths=st.lists(st.sampled_from(PATHS), min_size=1, max_size=4, unique=True), drop_id=st.booleans())
def test_random_inclusions(spark, paths, drop_id):
    df = spark.createDataFrame(ROWS, DDL)
    spec = {p: 1 for p in paths}
    if drop_id:
        spec["_id"] = 0
    out = aggregate(df, [{"$project": spec}])
    tree = tree_of(paths + ([] if drop_id else ["_id"]))
    want = [keep(as_dict(r, ORDER), ORDER, tree) for r in ROWS]
    got = [{k: to_plain(v) for k, v in r.asDict().items()} for r in out.collect()]
    # Null parents keep their kept fields as nulls inside a present document.
    assert [list(g) for g in got] == [list(w) for w in want]
    assert [g == w or _nulls_match(g, w) for g, w in zip(got, want)] == [True] * len(ROWS)


def _nulls_match(got, want):
    if isinstance(got, dict) and isinstance(want, dict):
        return list(got) == list(want) and all(_nulls_match(got[k], want[k]) for k in got)
    if isinstance(got, dict) and want is None:
        return all(_nulls_match(v, None) for v in got.values())
    return got == want
