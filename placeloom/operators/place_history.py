"""Places over time: when each version of a listing held, and what each export added.

Exports are dated by their file's modification time.  An export that leaves a place
out says nothing about it, so a version ends only where another begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.operators.places import ORD_COLUMNS

VERSION_FIELDS = ["name", "address", "city", "state", "website"]


def dated_rows(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Cleaned place rows with the ``modification_time`` of the archive that they come from."""
    return rows.join(listing.select(F.col("path").alias("archive"), "modification_time"), "archive")


def place_history(dated: DataFrame) -> DataFrame:
    """One row per place and version: place_id, valid_from, valid_to, and the version's fields.

    Of several rows at one time the first by archive, member and row counts.  A version
    begins where any field differs from the time before, also when it returns to an
    earlier value; ``valid_to`` is NULL for the version that still holds.
    """
    fields = F.struct(*VERSION_FIELDS)
    at_time = dated.groupBy("place_id", "modification_time").agg(F.min_by(fields, F.struct(*ORD_COLUMNS)).alias("fields"))
    order = Window.partitionBy("place_id").orderBy("modification_time")
    starts = at_time.withColumn("before", F.lag("fields").over(order)).filter("before is null or before != fields")
    return starts.select("place_id", F.col("modification_time").alias("valid_from"), F.lead("modification_time").over(order).alias("valid_to"), "fields.*")


def export_timeline(dated: DataFrame, listing: DataFrame) -> DataFrame:
    """Per export file time: archives, place rows from them, and places never listed before."""
    archives = listing.filter(F.col("path").endswith(".zip")).groupBy("modification_time").agg(F.count(F.lit(1)).alias("archives"))
    # A place and time is one row from here on, however many listings it has.
    per_time = dated.groupBy("place_id", "modification_time").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("modification_time").over(Window.partitionBy("place_id")) == F.col("modification_time")
    added = per_time.withColumn("first", first).groupBy("modification_time").agg(F.sum("n").alias("rows"), F.count_if("first").alias("first"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return archives.join(added, "modification_time", "left").select(
        "modification_time", count("archives").alias("archives"), count("rows").alias("rows_ingested"), count("first").alias("places_first_seen"))
