"""Compacted capture logs.  URLs and responses are made up for the tests."""

import datetime

from placeloom.operators.captures import latest_captures
from placeloom.operators.compaction import compacted_captures
from placeloom.plans.capture_log import compact, read_captures

SCHEMA = "capture_id bigint, kind string, request_key string, status int, content_type string, body string, fetched_at timestamp"


def log(spark):
    at = lambda day: datetime.datetime(2026, 3, 1) + datetime.timedelta(days=day)
    rows = [
        (1, "get", "u", 200, "text/html", "same", at(-90)),
        (2, "get", "u", 200, "text/html", "old", at(-60)),
        (3, "get", "u", None, None, None, at(-30)),   # on the border: the latest of the old ones
        (4, "get", "u", 200, "text/html", "same", at(-2)),
        (5, "head", "u", 200, None, "", at(-80)),
        (6, "get", "v", 404, "text/html", "same", at(-80)),
        (7, "get", "v", 500, "text/html", "lost", at(-80) - datetime.timedelta(seconds=1)),
        (8, "get", "w", 200, "text/html", "", at(0)),
        (8, "get", "w", 200, "text/html", "", at(0)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_what_is_kept(spark):
    got = {r.capture_id: r.body_capture_id for r in compacted_captures(log(spark)).collect()}
    assert got == {3: None, 4: 4, 5: 5, 6: 4, 8: 5}
    assert compacted_captures(log(spark).limit(0)).count() == 0
    assert compacted_captures(log(spark), keep_days=365).count() == 8


def test_written_log_serves_runs_and_stays_as_it_is(spark, scratch):
    log(spark).write.parquet(f"{scratch}/log")
    paths = compact(spark, f"{scratch}/log", f"{scratch}/small")
    small = read_captures(spark, f"{scratch}/small")
    assert small.schema.names == log(spark).schema.names
    assert {(r.capture_id, r.body) for r in small.collect()} == {(3, None), (4, "same"), (5, ""), (6, "same"), (8, "")}
    assert spark.read.parquet(f"{paths['bodies']}").count() == 2
    now = lambda captures: sorted(map(str, latest_captures(captures).drop("captures").collect()))
    assert now(small) == now(log(spark))
    compact(spark, f"{scratch}/small", f"{scratch}/again")
    assert sorted(map(str, read_captures(spark, f"{scratch}/again").collect())) == sorted(map(str, small.collect()))
