"""Totals kept up to date by a stream equal a full recount after every batch."""

from collections import Counter, defaultdict

import pytest

from docframe.sources.paths import child_names
from docframe.streaming.totals import current_totals, start_live_totals
from tests.test_merge import CHANGE_DDL, DOC_DDL, FIELDS, random_feed, replay


def recount(state):
    counts, totals = Counter(d["Department"] for d in state.values()), defaultdict(int)
    for d in state.values():
        totals[d["Department"]] += d["SaleNo"] or 0
    return {(name, totals[name], n) for name, n in counts.items()}


@pytest.mark.parametrize("seed", [1, 7])
def test_totals_equal_a_recount_after_each_batch(spark, tmp_path, seed):
    docs, changes = random_feed(seed)
    docs[0]["Department"] = docs[1]["Department"] = None
    base = spark.createDataFrame([tuple(d[c] for c in ["_id", *FIELDS]) for d in docs], DOC_DDL)
    columns = ["change_id", "op", "target_id", *FIELDS, "changed_at"]
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    waves = [changes[:25], changes[25:26], changes[26:]]
    for n, wave in enumerate(waves):  # in random order of time; each wave restarts the stream
        spark.createDataFrame([tuple(c[k] for k in columns) for c in wave], CHANGE_DDL).write.parquet(f"{landing}/wave={n}")
        stream = spark.readStream.schema(CHANGE_DDL).parquet(f"{landing}/wave=*")
        start_live_totals(spark, base, stream, state, str(tmp_path / "checkpoint")).awaitTermination()
        expected = recount(replay(docs, [c for w in waves[:n + 1] for c in w])[0])
        assert {tuple(r) for r in current_totals(spark, state).collect()} == expected
    stream = spark.readStream.schema(CHANGE_DDL).parquet(f"{landing}/wave=*")
    before = child_names(spark, f"{state}/totals")
    start_live_totals(spark, base, stream, state, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(child_names(spark, f"{state}/totals")) == sorted(before)


def test_a_batch_cut_short_is_done_again(spark, tmp_path):
    docs, changes = random_feed(3)
    base = spark.createDataFrame([tuple(d[c] for c in ["_id", *FIELDS]) for d in docs], DOC_DDL)
    columns = ["change_id", "op", "target_id", *FIELDS, "changed_at"]
    spark.createDataFrame([tuple(c[k] for k in columns) for c in changes], CHANGE_DDL).write.parquet(str(tmp_path / "in/wave=0"))
    for n in range(2):  # with a new checkpoint the same batch comes again, as after a stop before its end
        stream = spark.readStream.schema(CHANGE_DDL).parquet(str(tmp_path / "in/wave=*"))
        start_live_totals(spark, base, stream, str(tmp_path / "state"), str(tmp_path / f"checkpoint{n}")).awaitTermination()
        assert {tuple(r) for r in current_totals(spark, str(tmp_path / "state")).collect()} == recount(replay(docs, changes)[0])
