"""Streaming school directory: map elements arrive as a stream, the directory stays current.

Locations and their resolved areas are static; elements join them as a
stream-static join, and a ``min_by`` aggregate per (school, city) keeps the
row from the smallest (loc_ord, seq), so a late element with a smaller seq
replaces the row it precedes.  No watermark: late rows always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from placeloom.operators.schools import SCHOOL_COLUMNS, classify, named_school_elements, resolved_areas, school_fields
from placeloom.streaming.tables import upsert

DIRECTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SCHOOL_COLUMNS]
    + [T.StructField("loc_ord", T.LongType()), T.StructField("seq", T.LongType())])


def directory_updates(areas: DataFrame, elements: DataFrame) -> DataFrame:
    els = named_school_elements(elements).select("area_id", "seq", "tags")
    j = els.join(resolved_areas(areas), "area_id", "inner")
    rows = classify(j.select("loc_ord", "seq", *school_fields(F.col("location"))))
    payload = F.struct(*[c for c in SCHOOL_COLUMNS if c not in ("school", "city")], "loc_ord", "seq")
    agg = rows.groupBy("school", "city").agg(
        F.min_by(payload, F.struct(F.col("loc_ord").cast("bigint"), F.col("seq").cast("bigint"))).alias("p"))
    return agg.select("school", "city", "p.*").select(
        *SCHOOL_COLUMNS, F.col("loc_ord").cast("bigint"), F.col("seq").cast("bigint"))


def start_school_directory(areas: DataFrame, elements: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    updates = directory_updates(areas, elements)
    w = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: upsert(df, bid, table_path, ["school", "city"], DIRECTORY_SCHEMA))
    return (w.trigger(**trigger) if trigger else w).start()
