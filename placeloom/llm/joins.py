"""Joins that keep long texts where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of so many keys takes under 200 MB on each executor.
BROADCAST_ROWS = 4_000_000


def with_keys(rows: DataFrame, keys: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """Join ``rows`` to a table of short ``keys``, which is counted first.

    Up to ``BROADCAST_ROWS`` keys go to every executor, so that ``rows``, with
    their long texts, aren't shuffled.  Beyond that it is a shuffled join.
    """
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, how)
