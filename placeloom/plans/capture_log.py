"""Compacting a capture log on storage, and reading either kind of log for a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.operators.compaction import compacted_captures, stored_bodies, with_bodies
from placeloom.plans.outputs import complete_versions, read_output, write_output

CAPTURES_NAME, BODIES_NAME = "captures", "bodies"


def compact(spark: SparkSession, captures_path: str, output_path: str, keep_days: int = 30) -> dict[str, str]:
    """Write the compacted log of ``captures_path`` under ``output_path``: captures without bodies, and each body once.

    The captures are written last, so a log that a lost run left unfinished is never read.
    """
    log = read_captures(spark, captures_path)
    paths = {name: f"{output_path.rstrip('/')}/{name}" for name in (BODIES_NAME, CAPTURES_NAME)}
    kept = compacted_captures(log, keep_days)
    write_output(stored_bodies(log, kept), paths[BODIES_NAME])
    write_output(kept, paths[CAPTURES_NAME])
    return paths


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture log at ``path``, which may be a Parquet table or a compacted log."""
    captures = f"{path.rstrip('/')}/{CAPTURES_NAME}"
    if not complete_versions(spark, captures):
        return spark.read.parquet(path)
    return with_bodies(read_output(spark, captures), read_output(spark, f"{path.rstrip('/')}/{BODIES_NAME}"))
