"""The stream of stuck loads equals a search file by file, whichever feed runs ahead."""

import datetime
import random

import pytest

from docframe.streaming.stuck import start_stuck_loads, stuck_loads

START = datetime.datetime(2018, 1, 1)
END = datetime.datetime(9000, 1, 1)
LANDED, LOG = "file_name string, arrived_at timestamp", "file_name string, status string, logged_at timestamp"


def at(minutes):
    return START + datetime.timedelta(minutes=minutes)


class Feeds:
    """Two landing folders whose rows arrive in waves; every wave restarts the stream."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.wave = spark, str(folder), 0

    def arrive(self, landed, log):
        self.wave += 1
        for name, rows, ddl in (("landed", landed, LANDED), ("log", log, LOG)):
            self.spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{self.folder}/{name}/wave={self.wave}")
        streams = (self.spark.readStream.schema(ddl).parquet(f"{self.folder}/{name}/wave=*") for name, ddl in (("landed", LANDED), ("log", LOG)))
        start_stuck_loads(*streams, f"{self.folder}/out", f"{self.folder}/checkpoint").awaitTermination()
        return sorted(tuple(r) for r in stuck_loads(self.spark, f"{self.folder}/out").collect())


@pytest.mark.parametrize("ahead", ["landed", "log", None])
def test_equals_a_search_file_by_file(spark, tmp_path, ahead):
    rng = random.Random(str(ahead))
    landed = sorted([(f"f{i % 25}", at(rng.randrange(0, 600, 20))) for i in range(40)], key=lambda r: r[1])
    log = sorted([(f"f{rng.randrange(28)}", rng.choice(["committed", "committed", "started", "failed"]), at(rng.randrange(0, 700, 20)))
                  for _ in range(80)], key=lambda r: r[2])
    log += log[-2:]  # logged twice
    cut = {"landed": (35, 10), "log": (5, 75), None: (20, 40)}[ahead]
    feeds, lines = Feeds(spark, tmp_path), [row for row in landed for _ in range(3)]  # a row for each line of a file
    feeds.arrive(lines[:3 * cut[0] - 1], log[:cut[1]])
    feeds.arrive(lines[3 * cut[0] - 1:], log[cut[1]:])
    got = feeds.arrive([("", END)], [("", "heartbeat", END)])
    hour = datetime.timedelta(hours=1)
    assert got == sorted((f, t) for f, t in set(landed)
                         if not any(g == f and s == "committed" and t <= c <= t + hour for g, s, c in log))


def test_reports_when_the_hour_is_over_and_only_once(spark, tmp_path):
    feeds = Feeds(spark, tmp_path)
    assert feeds.arrive([("a", at(0)), ("b", at(5))], [("b", "committed", at(65))]) == []
    assert feeds.arrive([("c", at(70))], []) == []  # the log may still be behind
    assert feeds.arrive([("", at(71))], [("x", "failed", at(71))]) == [("a", at(0))]  # log rows of any status move the clock
    assert feeds.arrive([], []) == [("a", at(0))]
    assert feeds.arrive([("", END)], [("", "heartbeat", END)]) == [("a", at(0)), ("c", at(70))]
