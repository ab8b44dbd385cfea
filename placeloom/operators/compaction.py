"""A capture log without what no run needs: old captures that a later one replaced, and bodies stored more than once.

Bodies are told apart by their SHA-256 digest and move only when they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.operators.captures import CAPTURE_KEY
from placeloom.session import Workspace

KEPT_COLUMNS = ["capture_id", *CAPTURE_KEY, "status", "content_type", "fetched_at"]


def compacted_captures(web_captures: DataFrame, keep_days: int = 30) -> DataFrame:
    """Every capture of the newest ``keep_days`` times 24 hours, and the latest earlier one of each request.

    ``body_capture_id`` names the kept capture under which an equal body is stored, the
    smallest; it is NULL without a body.  Repeated rows count once, and failed captures like
    any other.  An empty log stays empty.
    """
    work = Workspace(web_captures.sparkSession, "compaction")
    rows = work.save(web_captures.select(*KEPT_COLUMNS, F.unhex(F.sha2("body", 256)).alias("digest")).distinct(), "captures")
    newest = rows.agg(F.max("fetched_at")).scalar()
    recent = F.coalesce(F.col("fetched_at") > newest - F.make_dt_interval(F.lit(keep_days)), F.lit(False))
    row = F.struct("capture_id", "status", "content_type", "fetched_at", "digest")
    earlier = rows.filter(~recent).groupBy(*CAPTURE_KEY).agg(F.max_by(row, F.struct("fetched_at", "capture_id")).alias("row")).select(*CAPTURE_KEY, "row.*")
    kept = work.save(rows.filter(recent).unionByName(earlier), "kept")
    # Stored, so that the join below can split a body that very many captures share.
    bodies = work.save(kept.filter("digest is not null").groupBy("digest").agg(F.min("capture_id").alias("body_capture_id")), "bodies")
    return kept.join(bodies, "digest", "left").select(*KEPT_COLUMNS, "body_capture_id")


def stored_bodies(web_captures: DataFrame, compacted: DataFrame) -> DataFrame:
    """(capture_id, body) for each distinct body of ``compacted``."""
    ids = compacted.filter("capture_id = body_capture_id").select("capture_id")
    return web_captures.join(ids, "capture_id", "left_semi").select("capture_id", "body").dropDuplicates(["capture_id"])


def with_bodies(compacted: DataFrame, bodies: DataFrame) -> DataFrame:
    """The capture log that ``compacted`` and its stored bodies stand for."""
    return compacted.join(bodies.withColumnRenamed("capture_id", "body_capture_id"), "body_capture_id", "left").select(
        *KEPT_COLUMNS[:5], "body", "fetched_at")
