"""Flattened pages: anchors and price mentions of the latest captures.

Pages are parsed where they are stored: the Python pass runs on the scan of
``web_captures`` (filtered to one kind and status 200, pushed to Parquet), and
only the small flattened rows are joined to the chosen latest capture ids.
Bodies, the bulk of the log, are never shuffled.  Captures that lost to a
later one are parsed too, which costs less than moving every body; replayed
captures give identical rows, removed on (capture_id, rec, ord) after the
join, which is already partitioned by capture_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.html import PAGE_ROW_SCHEMA, flatten_pages_fn
from placeloom.session import spread

# Up to so many chosen capture ids (8 bytes each) are broadcast to filter the scan before parsing.
CHOSEN_BROADCAST_LIMIT = 1_000_000


def flatten(pages: DataFrame, **options: bool) -> DataFrame:
    """Run the HTML pass over (capture_id, url, body) rows; the options are those of ``html.page_rows``."""
    return spread(pages.select("capture_id", "url", "body"), "capture_id").mapInArrow(flatten_pages_fn(**options), PAGE_ROW_SCHEMA)


def latest_page_rows(web_captures: DataFrame, latest: DataFrame, kind: str, **options: bool) -> DataFrame:
    """Flattened rows of the latest status-200 captures of ``kind``, keyed by request_key."""
    scan = web_captures.filter((F.col("kind") == kind) & (F.col("status") == 200)).select(
        "capture_id", F.col("request_key").alias("url"), "body")
    chosen = latest.filter((F.col("kind") == kind) & (F.col("status") == 200)).select(
        "capture_id", "request_key")
    ids = chosen.select("capture_id")
    if ids.limit(CHOSEN_BROADCAST_LIMIT + 1).count() <= CHOSEN_BROADCAST_LIMIT:
        # Superseded captures aren't parsed.  With more ids, leaving them out would mean a shuffle of all bodies.
        scan = scan.join(F.broadcast(ids), "capture_id", "left_semi")
    rows = flatten(scan, **options)
    return rows.join(chosen, "capture_id", "inner").dropDuplicates(["capture_id", "rec", "ord"])


def raw_page_anchors(pages: DataFrame) -> DataFrame:
    """Every ``<a href>`` of the shared pages table (page_id, url, html), resolved against url."""
    src = pages.filter(F.col("html").isNotNull()).select(
        F.col("page_id").alias("capture_id"), "url", F.col("html").alias("body"))
    rows = flatten(src, texts=True, mentions=False)
    return rows.filter(F.col("href_ord").isNotNull()).select(
        F.col("capture_id").alias("page_id"), F.col("href_ord").alias("anchor_ord"),
        "href", "resolved", "text")
