"""Streaming jobs: exactly-once loads across restarts, watermarks, change feeds."""

import datetime
import os

from docframe.operators.merge import merge_changes
from docframe.operators.reports import monthly_reduce
from docframe.sources.csv import read_csv, read_csv_lines
from docframe.streaming import changes as change_stream
from docframe.streaming import csv_streams
from tests.test_merge import CHANGE_DDL, DOC_DDL, random_feed

PATTERN = "landing/*/*.csv"


def land(root, name, lines, stamp):
    path = os.path.join(root, "landing", "d", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def test_csv_stream_loads_each_file_once_across_restarts(spark, tmp_path):
    root = str(tmp_path)
    land(root, "a.csv", ["1,a,d,5,20170110", "", "2,b,d,x,20170111"], 1000)
    land(root, "b.csv", ["3,c,d,7,20170103"], 2000)
    csv_streams.start_csv_to_collection(spark, root, PATTERN, f"{root}/coll", f"{root}/ck").awaitTermination()
    csv_streams.start_csv_to_collection(spark, root, PATTERN, f"{root}/coll", f"{root}/ck").awaitTermination()
    land(root, "c.csv", ["4,e,d,9,20170120", "4,e,d,9,20170120"], 3000)
    csv_streams.start_csv_to_collection(spark, root, PATTERN, f"{root}/coll", f"{root}/ck").awaitTermination()
    got = sorted(tuple(r) for r in csv_streams.loaded_rows(spark, f"{root}/coll").collect())
    expected = sorted(tuple(r) for r in read_csv_lines(spark, root).collect())
    assert got == expected and len(got) == 5
    ids = [r["_id"] for r in spark.read.parquet(f"{root}/coll").collect()]
    assert len(set(ids)) == 5


def test_monthly_totals_survive_restart(spark, tmp_path):
    root = str(tmp_path)
    land(root, "a.csv", ["1,a,d,5,20170110", "2,b,d,,20170211"], 1000)
    csv_streams.start_monthly_totals(spark, root, PATTERN, f"{root}/out", f"{root}/ck").awaitTermination()
    land(root, "b.csv", ["3,c,d,7,20180103", "3,c,d,7,2018"], 2000)
    csv_streams.start_monthly_totals(spark, root, PATTERN, f"{root}/out", f"{root}/ck").awaitTermination()
    got = sorted(tuple(r) for r in csv_streams.monthly_totals(spark, f"{root}/out").collect())
    batch = monthly_reduce(read_csv(spark, f"{root}/landing")).collect()
    assert got == sorted((r["Month"], r["SaleNo"]["_1"], r["SaleNo"]["_2"]) for r in batch)
    assert dict((m, (t, n)) for m, t, n in got)["01"] == (12, 2)


def test_late_rows_are_dropped_per_file(spark, tmp_path):
    root = str(tmp_path)
    land(root, "a.csv", ["1,x,y,5,20170110", "1,x,y,1,bad"], 1000)
    land(root, "b.csv", ["1,x,y,7,20170103", "1,x,y,1,20170102"], 2000)
    csv_streams.start_late_daily_totals(spark, root, PATTERN, f"{root}/out", f"{root}/ck").awaitTermination()
    land(root, "c.csv", ["1,x,y,9,20170120", "1,x,y,4,20170110", "1,x,y,2,20170112"], 3000)
    land(root, "d.csv", ["1,x,y,,20170113"], 4000)
    csv_streams.start_late_daily_totals(spark, root, PATTERN, f"{root}/out", f"{root}/ck").awaitTermination()
    got = sorted(tuple(r) for r in csv_streams.late_daily_totals(spark, f"{root}/out").collect())
    day = datetime.date
    assert got == [(day(2017, 1, 3), 7, 1), (day(2017, 1, 10), 9, 2), (day(2017, 1, 12), 2, 1),
                   (day(2017, 1, 13), 0, 1), (day(2017, 1, 20), 9, 1)]


def test_change_stream_ends_as_batch_merge(spark, tmp_path):
    docs, changes = random_feed(5)
    base = spark.createDataFrame([tuple(d[c] for c in ["_id", "ID", "Name", "Department", "SaleNo", "Date"])
                                  for d in docs], DOC_DDL)
    cols = ["change_id", "op", "target_id", "ID", "Name", "Department", "SaleNo", "Date", "changed_at"]
    feed = spark.createDataFrame([tuple(c[k] for k in cols) for c in changes], CHANGE_DDL)
    root = str(tmp_path)
    half = len(changes) // 2
    first = spark.createDataFrame([tuple(c[k] for k in cols) for c in changes[:half]], CHANGE_DDL)
    second = spark.createDataFrame([tuple(c[k] for k in cols) for c in changes[half:]], CHANGE_DDL)
    for i, part in enumerate([first, second]):
        part.write.parquet(f"{root}/feed/wave={i}")
        stream = spark.readStream.schema(feed.schema).parquet(f"{root}/feed/wave=*")
        change_stream.start_changes_upsert(spark, base, stream, f"{root}/state", f"{root}/ck").awaitTermination()
    got = sorted(tuple(r) for r in change_stream.current_collection(spark, base, f"{root}/state").collect())
    assert got == sorted(tuple(r) for r in merge_changes(base, feed).collect())


def test_late_drop_boundary_ignores_session_time_zone(spark, tmp_path):
    root = str(tmp_path)
    land(root, "a.csv", ["1,x,y,5,20170320"], 1000)
    # Clocks moved forward on 2017-03-12 in this zone; the limit must still be exactly 7 days.
    land(root, "b.csv", ["1,x,y,7,20170313", "1,x,y,1,20170312"], 2000)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        csv_streams.start_late_daily_totals(spark, root, PATTERN, f"{root}/out", f"{root}/ck").awaitTermination()
        got = sorted(tuple(r) for r in csv_streams.late_daily_totals(spark, f"{root}/out").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    day = datetime.date
    assert got == [(day(2017, 3, 13), 7, 1), (day(2017, 3, 20), 5, 1)]


def test_first_file_may_hold_days_before_1970(spark, tmp_path):
    root = str(tmp_path)
    land(root, "a.csv", ["1,a,d,5,19690105", "1,a,d,7,19690106"], 1000)
    csv_streams.start_late_daily_totals(spark, root, PATTERN, f"{root}/out", f"{root}/ck").awaitTermination()
    got = {(str(r["day"]), r["total"]) for r in spark.read.parquet(f"{root}/out").collect()}
    assert got == {("1969-01-05", 5), ("1969-01-06", 7)}


def test_change_stream_goes_on_after_an_empty_file(spark, tmp_path):
    base = spark.createDataFrame([("a", 1, "n", "d", 5, "20170101")], DOC_DDL)
    feed, root = str(tmp_path / "feed"), str(tmp_path / "state")
    empty = spark.createDataFrame([], CHANGE_DDL)
    one = spark.createDataFrame([(1, "set", "a", None, None, None, 9, None, datetime.datetime(2018, 1, 1))], CHANGE_DDL)
    for rows in (empty, one):
        rows.coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(empty.schema).parquet(feed)
        change_stream.start_changes_upsert(spark, base, stream, root, str(tmp_path / "ck")).awaitTermination()
    assert [r["SaleNo"] for r in change_stream.current_collection(spark, base, root).collect()] == [9]


def test_late_rows_of_many_files_are_judged_file_by_file_in_one_batch(spark, tmp_path):
    import random
    rng, root, latest, want = random.Random(3), str(tmp_path), None, {}
    first = datetime.date(2017, 1, 1)
    for number in range(40):
        days = [first + datetime.timedelta(days=number + rng.randrange(-12, 3)) for _ in range(5)]
        land(root, f"{number}.csv", [f"1,x,y,{i + 1},{d:%Y%m%d}" for i, d in enumerate(days)], 1000 + number)
        for i, d in enumerate(days):
            if latest is None or d >= latest - datetime.timedelta(days=7):
                total, lines = want.get(d, (0, 0))
                want[d] = total + i + 1, lines + 1
        latest = max(days + [latest or days[0]])
    csv_streams.start_late_daily_totals(spark, root, PATTERN, f"{root}/out", f"{root}/ck").awaitTermination()
    assert {r["day"]: (r["total"], r["lines"]) for r in csv_streams.late_daily_totals(spark, f"{root}/out").collect()} == want
    assert [p.name for p in (tmp_path / "out").glob("batch_id=*")] == ["batch_id=0"]


def listing_tasks(spark, start) -> str:
    """The number of tasks that the session lists files with after ``start``."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.unset(key)
    try:
        start().awaitTermination()
        return spark.conf.get(key)
    finally:
        spark.conf.unset(key)


def test_loading_stream_lists_files_in_few_tasks(spark, tmp_path):
    root = str(tmp_path)
    land(root, "a.csv", ["1,x,y,5,20170110"], 1000)
    assert int(listing_tasks(spark, lambda: csv_streams.start_csv_to_collection(spark, root, PATTERN, f"{root}/out", f"{root}/ck"))) < 100


def test_monthly_totals_list_files_in_few_tasks(spark, tmp_path):
    root = str(tmp_path)
    land(root, "a.csv", ["1,x,y,5,20170110"], 1000)
    assert int(listing_tasks(spark, lambda: csv_streams.start_monthly_totals(spark, root, PATTERN, f"{root}/out", f"{root}/ck"))) < 100


def test_change_log_has_few_files_however_many_tasks_read_the_feed(spark, tmp_path):
    feed = spark.range(3000).selectExpr("id AS change_id", "concat('d', id) AS target_id").repartition(8)
    assert change_stream.log_changes(feed, str(tmp_path), 0).count() == 3000
    assert len(list(tmp_path.glob("log/batch_id=0/*/log_bucket=*/*.parquet"))) <= change_stream.LOG_BUCKETS + 8
