"""Streaming jobs run to completion over a folder's tables, for checks and backfills.

Each job reads its table as a stream (``availableNow``), keeps the state and
output under a fresh folder inside ``spark.checkpoint.dir``, and returns the
resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from placeloom.operators import captures as cap
from placeloom.operators import schools as sch
from placeloom.session import checkpoint_dir
from placeloom.sources.tables import read_table
from placeloom.streaming import archives as sa
from placeloom.streaming import captures as sc
from placeloom.streaming import schools as ss
from placeloom.streaming.tables import current


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table as a stream of its files, whether it is a folder of parts or one file."""
    r = spark.readStream.schema(read_table(spark, folder, name).schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return r.parquet(str(path))
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(query) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def capture_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest capture per request, kept current from the capture log read as a stream."""
    base = _scratch(spark, "capture_stream_latest")
    _run(sc.start_latest_captures(_table_stream(spark, folder, "web_captures"), f"{base}/table",
                                  f"{base}/checkpoint", {"availableNow": True}))
    return current(spark, f"{base}/table", sc.LATEST_SCHEMA, ["kind", "request_key"])


def capture_stream_status_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Captures, successes and raised requests per kind and hour, from a stream."""
    base = _scratch(spark, "capture_stream_status_windows")
    _run(sc.start_status_windows(_table_stream(spark, folder, "web_captures"), f"{base}/table",
                                 f"{base}/checkpoint", {"availableNow": True}))
    return current(spark, f"{base}/table", sc.WINDOW_SCHEMA, ["kind", "window_start"])


def school_directory_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The uncapped school directory, kept current while map elements arrive as a stream."""
    base = _scratch(spark, "school_directory_stream")
    wc = read_table(spark, folder, "web_captures")
    areas = sch.area_resolution(read_table(spark, folder, "search_locations"), cap.capture_index(wc), wc)
    areas = areas.select("loc_ord", "location", "area_id", "outcome").cache()
    _run(ss.start_school_directory(areas, _table_stream(spark, folder, "map_elements"), f"{base}/table",
                                   f"{base}/checkpoint", {"availableNow": True}))
    areas.unpersist()
    return current(spark, f"{base}/table", ss.DIRECTORY_SCHEMA, ["school", "city"])


def place_archive_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct-places table, kept current while export archives arrive as a stream."""
    base = _scratch(spark, "place_archive_stream_ingest")
    stream = _table_stream(spark, folder, "place_archives").select("path", "content")
    _run(sa.start_place_ingest(stream, f"{base}/places", f"{base}/errors", f"{base}/checkpoint",
                               {"availableNow": True}))
    return sa.current_places(spark, f"{base}/places")


# Reference SQL (DuckDB, tables as views by name): the final tables equal these batch results.

CAPTURE_STREAM_STATUS_WINDOWS_SQL = """
WITH u AS (
  SELECT capture_id, any_value(kind) AS kind, any_value(status) AS status, any_value(fetched_at) AS fetched_at
  FROM web_captures GROUP BY capture_id)
SELECT kind, date_trunc('hour', fetched_at) AS window_start, CAST(count(*) AS BIGINT) AS captures,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS raised
FROM u GROUP BY kind, date_trunc('hour', fetched_at)
"""
