"""Streaming place ingest: export archives land in a folder, the places table stays current.

Each micro-batch decodes its new archives with the same pass as the batch
ingest and appends the first listing per place_id within the batch to the
places change log; readers keep the smallest (archive, member, row_no) per
place, so the result does not depend on arrival order or batching, and a
replayed batch only repeats rows that lose or tie.  Skipped inputs are
appended to the errors table.  Consumed files are tracked by the stream
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from placeloom.operators.places import PLACE_COLUMNS, dedupe_places, place_ingest_errors, place_rows_cleaned
from placeloom.sources.archives import archive_entries
from placeloom.streaming.tables import append_changes, compact, current

PLACES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PLACE_COLUMNS]
    + [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
       T.StructField("row_no", T.LongType())])

ERRORS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["archive", "member", "reason"]])


def archive_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of an export folder as (path, content) rows."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    r = spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", "*.zip")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder).select("path", "content")


PLACE_KEYS = ["place_id"]
ERROR_KEYS = ["archive", "member"]
COMPACT_EVERY = 10


def place_order():
    """First-wins order of a place's listings."""
    return F.struct("archive", "member", "row_no")


def _merge_batch(batch: DataFrame, batch_id: int, places_path: str, errors_path: str) -> None:
    spark = batch.sparkSession
    entries = archive_entries(batch).persist()
    try:
        append_changes(dedupe_places(place_rows_cleaned(entries)), batch_id, places_path, PLACES_SCHEMA)
        append_changes(place_ingest_errors(entries), batch_id, errors_path, ERRORS_SCHEMA)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact(spark, places_path, PLACES_SCHEMA, PLACE_KEYS, batch_id, place_order())
            compact(spark, errors_path, ERRORS_SCHEMA, ERROR_KEYS, batch_id)
    finally:
        entries.unpersist()


def current_places(spark: SparkSession, places_path: str) -> DataFrame:
    return current(spark, places_path, PLACES_SCHEMA, PLACE_KEYS, place_order())


def current_errors(spark: SparkSession, errors_path: str) -> DataFrame:
    return current(spark, errors_path, ERRORS_SCHEMA, ERROR_KEYS)


def start_place_ingest(stream: DataFrame, places_path: str, errors_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest over a stream of (path, content) archive rows."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: _merge_batch(df, bid, places_path, errors_path))
    return (w.trigger(**trigger) if trigger else w).start()


