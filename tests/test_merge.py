"""Change-feed merge: compared with a one-change-at-a-time replay."""

import datetime
import os
import random

import pytest

from docframe.operators.merge import merge_changes, rejected_changes
from docframe.sources.tables import read_table

FIELDS = ["ID", "Name", "Department", "SaleNo", "Date"]
DOC_DDL = "_id string, ID int, Name string, Department string, SaleNo int, Date string"
CHANGE_DDL = ("change_id long, op string, target_id string, ID int, Name string, Department string, "
              "SaleNo int, Date string, changed_at timestamp")


def replay(docs, changes):
    """Apply changes one by one in (changed_at, change_id) order; returns (state, rejected ids)."""
    seen, unique = set(), []
    for c in changes:
        if c["change_id"] not in seen:
            seen.add(c["change_id"])
            unique.append(c)
    unique.sort(key=lambda c: (c["changed_at"], c["change_id"]))
    state = {d["_id"]: {f: d[f] for f in FIELDS} for d in docs}
    rejected = set()
    for c in unique:
        t = c["target_id"]
        if c["op"] == "insert":
            if t in state:
                rejected.add(c["change_id"])
            else:
                state[t] = {f: c[f] for f in FIELDS}
        elif c["op"] == "set":
            if t not in state:
                rejected.add(c["change_id"])
            else:
                state[t].update({f: c[f] for f in FIELDS if c[f] is not None})
        elif c["op"] == "delete":
            if t in state:
                del state[t]
            else:
                rejected.add(c["change_id"])
    return state, rejected


def random_feed(seed):
    rng = random.Random(seed)
    docs = [{"_id": f"d{i}", "ID": i, "Name": f"n{i}", "Department": "abc", "SaleNo": i, "Date": "20170101"}
            for i in range(8)]
    base = datetime.datetime(2019, 1, 1)
    changes = []
    for cid in range(60):
        op = rng.choice(["insert", "set", "set", "delete"])
        vals = {f: None for f in FIELDS}
        if op == "insert":
            vals = {"ID": rng.choice([None, 1, 2]), "Name": rng.choice([None, "x", " y "]), "Department": "d",
                    "SaleNo": rng.randint(-3, 50), "Date": "20180101"}
        elif op == "set":
            for f in FIELDS:
                if rng.random() < 0.4:
                    vals[f] = rng.randint(0, 9) if f in ("ID", "SaleNo") else f"v{rng.randint(0, 9)}"
        change = {"change_id": cid, "op": op, "target_id": f"d{rng.randint(0, 12)}", **vals,
                  "changed_at": base + datetime.timedelta(minutes=rng.randint(0, 20))}
        changes.append(change)
        if rng.random() < 0.1:
            changes.append(dict(change))
    rng.shuffle(changes)
    return docs, changes


def as_rows(state):
    return sorted((k, *[v[f] for f in FIELDS]) for k, v in state.items())


@pytest.mark.parametrize("seed,bucket", [(1, 3600), (2, 60), (3, 120), (4, 1)])
def test_merge_matches_replay_on_random_feeds(spark, seed, bucket):
    docs, changes = random_feed(seed)
    docs_df = spark.createDataFrame([tuple(d[c] for c in ["_id", *FIELDS]) for d in docs], DOC_DDL)
    cols = ["change_id", "op", "target_id", *FIELDS, "changed_at"]
    changes_df = spark.createDataFrame([tuple(c[k] for k in cols) for c in changes], CHANGE_DDL)
    state, rejected = replay(docs, changes)
    merged = merge_changes(docs_df, changes_df)
    assert sorted(tuple(r) for r in merged.collect()) == as_rows(state)
    got = {r["change_id"] for r in rejected_changes(docs_df, changes_df, bucket_seconds=bucket).collect()}
    assert got == rejected


def test_merge_matches_replay_on_the_change_feed(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    docs_df = read_table(spark, sf, "sale_docs")
    changes_df = read_table(spark, sf, "doc_changes")
    docs = [r.asDict() for r in docs_df.collect()]
    changes = [r.asDict() for r in changes_df.collect()]
    state, rejected = replay(docs, changes)
    assert sorted(tuple(r) for r in merge_changes(docs_df, changes_df).collect()) == as_rows(state)
    assert {r["change_id"] for r in rejected_changes(docs_df, changes_df).collect()} == rejected


def change(cid, op, target, minute, **values):
    row = {"change_id": cid, "op": op, "target_id": target, "changed_at": datetime.datetime(2019, 1, 1, 0, minute)}
    row.update({f: values.get(f) for f in FIELDS})
    return row


EDGE_FEEDS = {
    "empty": [],
    "only_missing_targets": [change(1, "set", "zz", 1, Name="x"), change(2, "delete", "zz", 2)],
    "insert_delete_insert": [change(1, "insert", "n1", 1, ID=1, Name="a"), change(2, "delete", "n1", 2),
                             change(3, "insert", "n1", 3, ID=2), change(4, "set", "n1", 4, SaleNo=9),
                             change(5, "set", "n1", 0, Name="early")],
    "tie_broken_by_change_id": [change(7, "set", "d1", 5, Name="second"), change(6, "set", "d1", 5, Name="first"),
                                change(8, "delete", "d2", 5), change(9, "insert", "d2", 5, ID=5),
                                change(9, "insert", "d2", 5, ID=5)],
}


@pytest.mark.parametrize("name", sorted(EDGE_FEEDS))
def test_merge_edge_feeds(spark, name):
    docs = [{"_id": f"d{i}", "ID": i, "Name": f"n{i}", "Department": "abc", "SaleNo": i, "Date": "20170101"}
            for i in range(3)]
    changes = EDGE_FEEDS[name]
    docs_df = spark.createDataFrame([tuple(d[c] for c in ["_id", *FIELDS]) for d in docs], DOC_DDL)
    cols = ["change_id", "op", "target_id", *FIELDS, "changed_at"]
    changes_df = spark.createDataFrame([tuple(c[k] for k in cols) for c in changes], CHANGE_DDL)
    state, rejected = replay(docs, changes)
    assert sorted(tuple(r) for r in merge_changes(docs_df, changes_df).collect()) == as_rows(state)
    assert {r["change_id"] for r in rejected_changes(docs_df, changes_df).collect()} == rejected
