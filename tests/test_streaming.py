"""Streaming jobs reach the batch result whatever the arrival order, batching or restarts."""

import os
import random

import pyarrow.parquet as pq

from placeloom.jobs import captures
from placeloom.streaming import archives as sa
from placeloom.streaming import captures as sc
from placeloom.streaming.tables import current


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_capture_stream_survives_restart_and_shuffled_arrival(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{folder}/web_captures.parquet")
    idx = list(range(table.num_rows))
    random.Random(7).shuffle(idx)
    src = f"{scratch}/src"
    os.makedirs(src)
    chunks = [idx[i::5] for i in range(5)]
    schema = spark.read.parquet(f"{folder}/web_captures.parquet").schema
    out, ck = f"{scratch}/table", f"{scratch}/ck"
    for n, chunk in enumerate(chunks):
        pq.write_table(table.take(chunk), f"{src}/part-{n}.parquet")
        if n in (1, 4):
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
            q = sc.start_latest_captures(stream, out, ck, {"availableNow": True})
            q.awaitTermination()
            q.stop()
    got = current(spark, out, sc.LATEST_SCHEMA, ["kind", "request_key"])
    assert _rows(got) == _rows(captures.latest_captures(spark, folder))


def test_archive_stream_matches_batch_ingest(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/place_archives.parquet").select("path", "content").collect()
    src = f"{scratch}/exports"
    os.makedirs(src)
    random.Random(3).shuffle(rows)
    for i, r in enumerate(rows):
        name = r.path.rsplit("/", 1)[-1]
        with open(f"{src}/{name}", "wb") as fh:
            fh.write(r.content)
    listing = spark.read.format("binaryFile").load(src)
    stream = sa.archive_file_stream(spark, src, max_files_per_trigger=2)
    q = sa.start_place_ingest(stream, f"{scratch}/places", f"{scratch}/errors", f"{scratch}/ck",
                              {"availableNow": True})
    q.awaitTermination()
    q.stop()
    from placeloom.operators import places as plc
    from placeloom.sources.archives import archive_entries
    batch = plc.dedupe_places(plc.place_rows_cleaned(archive_entries(listing.select("path", "content"))))
    got = sa.current_places(spark, f"{scratch}/places")
    strip = lambda df: _rows(df.select("place_id", "name", "address", "city", "state", "website", "member", "row_no"))
    assert strip(got) == strip(batch)


def test_change_log_merges_and_compacts(spark, scratch):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from placeloom.streaming import tables

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    path = f"{scratch}/t"
    for b in range(13):
        rows = [(f"k{b % 4}", b), ("all", b)]
        tables.upsert(spark.createDataFrame(rows, schema), b, path, ["k"], schema, compact_every=5)
    # A replayed batch writes the same rows again under the same batch number.
    tables.upsert(spark.createDataFrame([("k0", 12), ("all", 12)], schema), 12, path, ["k"], schema, compact_every=5)
    latest = {r.k: r.v for r in tables.current(spark, path, schema, ["k"]).collect()}
    assert latest == {"k0": 12, "k1": 9, "k2": 10, "k3": 11, "all": 12}
    # A first-wins table: values arrive in any order over increasing batches; the smallest v wins.
    path2 = f"{scratch}/first"
    for b, v in enumerate([7, 3, 12, 0, 9, 5, 11, 1, 10, 2, 8, 4, 6]):
        rows = [(f"k{v % 4}", v), ("all", v)]
        tables.append_changes(spark.createDataFrame(rows, schema), b, path2, schema)
        if b % 5 == 0 and b > 0:
            tables.compact(spark, path2, schema, ["k"], b, F.col("v"))
    first = {r.k: r.v for r in tables.current(spark, path2, schema, ["k"], F.col("v")).collect()}
    assert first == {"k0": 0, "k1": 1, "k2": 2, "k3": 3, "all": 0}


def test_archive_stream_resumes_after_a_stop(spark, data_dir, scratch):
    from placeloom.operators import places as plc
    from placeloom.sources.archives import archive_entries

    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/place_archives.parquet").select("path", "content").collect()
    random.Random(5).shuffle(rows)
    src = f"{scratch}/exports"
    os.makedirs(src)

    def land(batch):
        for r in batch:
            with open(f"{src}/{r.path.rsplit('/', 1)[-1]}", "wb") as fh:
                fh.write(r.content)

    def run_until_idle():
        q = sa.start_place_ingest(sa.archive_file_stream(spark, src, max_files_per_trigger=1), f"{scratch}/places",
                                  f"{scratch}/errors", f"{scratch}/ck", {"availableNow": True})
        q.awaitTermination()
        q.stop()

    land(rows[:3])
    run_until_idle()
    land(rows[3:])
    run_until_idle()
    run_until_idle()  # a restart with nothing new changes nothing
    listing = spark.read.format("binaryFile").load(src).select("path", "content")
    entries = archive_entries(listing)
    cols = ["place_id", "name", "address", "city", "state", "website", "member", "row_no"]
    got = sa.current_places(spark, f"{scratch}/places").select(*cols)
    assert _rows(got) == _rows(plc.dedupe_places(plc.place_rows_cleaned(entries)).select(*cols))
    errs = sa.current_errors(spark, f"{scratch}/errors").select("member", "reason")
    assert _rows(errs) == _rows(plc.place_ingest_errors(entries).select("member", "reason"))


def test_status_windows_survive_restart_and_replays(spark, data_dir, scratch):
    import duckdb

    from placeloom.jobs.streams import CAPTURE_STREAM_STATUS_WINDOWS_SQL

    folder = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{folder}/web_captures.parquet")
    idx = list(range(table.num_rows))
    random.Random(9).shuffle(idx)
    src = f"{scratch}/src"
    os.makedirs(src)
    schema = spark.read.parquet(f"{folder}/web_captures.parquet").schema
    out, ck = f"{scratch}/table", f"{scratch}/ck"
    # The last part replays rows already seen, as a re-sent log segment would.
    parts = [idx[: len(idx) // 2], idx[len(idx) // 2:], idx[: len(idx) // 4]]
    for n, part in enumerate(parts):
        pq.write_table(table.take(part), f"{src}/part-{n}.parquet")
        stream = spark.readStream.schema(schema).parquet(src)
        q = sc.start_status_windows(stream, out, ck, {"availableNow": True})
        q.awaitTermination()
        q.stop()
    got = current(spark, out, sc.WINDOW_SCHEMA, ["kind", "window_start"])
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW web_captures AS SELECT * FROM read_parquet('{folder}/web_captures.parquet')")
    want = sorted((k, w.replace(tzinfo=None), c, o, r)
                  for k, w, c, o, r in con.sql(CAPTURE_STREAM_STATUS_WINDOWS_SQL).fetchall())
    assert sorted(tuple(r) for r in got.collect()) == want
