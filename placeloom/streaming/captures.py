"""Streaming views of the capture log: the latest capture per request, and hourly status windows.

Both read ``web_captures`` rows as a stream in any order and batching.
Replays are dropped with a stateful ``dropDuplicates`` on ``capture_id``;
the aggregations have no watermark, so a late row still updates its request
or window.  Updated keys are upserted into a snapshot table per batch, and
the checkpoint lets a restarted query resume without loss or double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from placeloom.streaming.tables import upsert

LATEST_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("capture_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body_chars", T.LongType()),
    T.StructField("captures", T.LongType()),
])

WINDOW_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("captures", T.LongType()),
    T.StructField("ok", T.LongType()),
    T.StructField("raised", T.LongType()),
])


def _unique(stream: DataFrame) -> DataFrame:
    narrow = stream.select("capture_id", "kind", "request_key", "status", "fetched_at",
                           F.char_length("body").cast("bigint").alias("body_chars"))
    return narrow.dropDuplicates(["capture_id"])


def latest_capture_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest capture and capture count per (kind, request_key)."""
    best = F.max_by(F.struct("capture_id", "status", "fetched_at", "body_chars"),
                    F.struct("fetched_at", "capture_id"))
    agg = _unique(stream).groupBy("kind", "request_key").agg(best.alias("b"), F.count(F.lit(1)).alias("n"))
    return agg.select("kind", "request_key", "b.capture_id", "b.status", "b.fetched_at", "b.body_chars",
                      F.col("n").cast("bigint").alias("captures"))


def status_window_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: captures, successes and raised requests per kind and UTC hour."""
    agg = _unique(stream).groupBy("kind", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status").isNull()).alias("raised"),
    )
    return agg.select("kind", F.col("w.start").alias("window_start"),
                      *[F.col(c).cast("bigint").alias(c) for c in ["captures", "ok", "raised"]])


def start_latest_captures(stream: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    updates = latest_capture_updates(stream)
    w = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: upsert(df, bid, table_path, ["kind", "request_key"], LATEST_SCHEMA))
    return (w.trigger(**trigger) if trigger else w).start()


def start_status_windows(stream: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    updates = status_window_updates(stream)
    w = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: upsert(df, bid, table_path, ["kind", "window_start"], WINDOW_SCHEMA))
    return (w.trigger(**trigger) if trigger else w).start()
