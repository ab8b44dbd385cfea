"""Capture-log jobs over web_captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.operators import captures as cap
from placeloom.operators.compaction import compacted_captures
from placeloom.sources.tables import Tables


def latest_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The effective response of every request: its latest capture, with body size and capture count."""
    return cap.latest_captures(Tables(spark, folder).web_captures)


def capture_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose repeated captures disagree in outcome, for recrawl and audit."""
    return cap.capture_conflicts(Tables(spark, folder).web_captures)


def capture_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Captures, requests and latest outcomes per request kind and HTTP status."""
    return cap.capture_status_summary(Tables(spark, folder).web_captures)


def capture_freshness(spark: SparkSession, folder: str, max_age_days: int = 30) -> DataFrame:
    """Per request kind, requests whose latest capture is stale or raised and need a recrawl."""
    return cap.capture_freshness(Tables(spark, folder).web_captures, max_age_days)


def capture_body_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Body sizes of the latest captures per kind, to plan for long pages."""
    return cap.capture_body_size_profile(Tables(spark, folder).web_captures)


def approx_top_capture_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The hosts with the most page captures (HEAD and GET): the hot keys of joins on captures."""
    return cap.top_capture_hosts(Tables(spark, folder).web_captures)


def capture_log_compaction(spark: SparkSession, folder: str, keep_days: int = 30) -> DataFrame:
    """The captures that recent and future runs need, each naming the capture that its body is stored under."""
    return compacted_captures(Tables(spark, folder).web_captures, keep_days)


# Reference SQL (DuckDB, tables as views by name) stating what each job returns.

_UNIQUE_CAPTURES = """
u AS (
  SELECT capture_id, any_value(kind) AS kind, any_value(request_key) AS request_key,
         any_value(status) AS status, any_value(fetched_at) AS fetched_at,
         any_value(length(body)) AS body_chars
  FROM web_captures GROUP BY capture_id)"""

LATEST_CAPTURES_SQL = f"""
WITH {_UNIQUE_CAPTURES},
r AS (
  SELECT *, row_number() OVER (PARTITION BY kind, request_key ORDER BY fetched_at DESC, capture_id DESC) AS rn,
         count(*) OVER (PARTITION BY kind, request_key) AS captures
  FROM u)
SELECT kind, request_key, capture_id, status, fetched_at,
       CAST(body_chars AS BIGINT) AS body_chars, CAST(captures AS BIGINT) AS captures
FROM r WHERE rn = 1
"""

CAPTURE_CONFLICTS_SQL = f"""
WITH {_UNIQUE_CAPTURES},
latest AS ({LATEST_CAPTURES_SQL})
SELECT u.kind, u.request_key, CAST(count(*) AS BIGINT) AS captures,
       CAST(count(DISTINCT coalesce(CAST(u.status AS VARCHAR), 'raised')) AS BIGINT) AS outcomes,
       any_value(latest.status) AS latest_status
FROM u JOIN latest ON u.kind = latest.kind AND u.request_key = latest.request_key
GROUP BY u.kind, u.request_key
HAVING count(DISTINCT coalesce(CAST(u.status AS VARCHAR), 'raised')) >= 2
"""

CAPTURE_STATUS_SUMMARY_SQL = f"""
WITH {_UNIQUE_CAPTURES},
latest AS ({LATEST_CAPTURES_SQL}),
g AS (SELECT kind, status, CAST(count(*) AS BIGINT) AS captures,
             CAST(count(DISTINCT request_key) AS BIGINT) AS requests FROM u GROUP BY kind, status),
l AS (SELECT kind, status, count(*) AS n FROM latest GROUP BY kind, status)
SELECT g.kind, g.status, g.captures, g.requests, CAST(coalesce(l.n, 0) AS BIGINT) AS latest
FROM g LEFT JOIN l ON g.kind = l.kind AND g.status IS NOT DISTINCT FROM l.status
"""

CAPTURE_FRESHNESS_SQL = f"""
WITH latest AS ({LATEST_CAPTURES_SQL}),
n AS (SELECT max(fetched_at) AS newest FROM web_captures),
f AS (SELECT kind, fetched_at < newest - INTERVAL 30 DAY AS stale, status IS NULL AS raised FROM latest, n)
SELECT kind, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE stale) AS BIGINT) AS stale,
       CAST(count(*) FILTER (WHERE raised) AS BIGINT) AS raised,
       CAST(count(*) FILTER (WHERE stale OR raised) AS BIGINT) AS stale_or_raised
FROM f GROUP BY kind
"""

CAPTURE_BODY_SIZE_PROFILE_SQL = f"""
WITH latest AS ({LATEST_CAPTURES_SQL})
SELECT kind, CAST(count(*) AS BIGINT) AS requests, CAST(count(body_chars) AS BIGINT) AS with_body,
       CAST(sum(body_chars) AS BIGINT) AS total_chars, CAST(max(body_chars) AS BIGINT) AS max_chars,
       CAST(count(*) FILTER (WHERE body_chars > 100000) AS BIGINT) AS over_100k
FROM latest GROUP BY kind
"""

CAPTURE_LOG_COMPACTION_SQL = """
WITH u AS (SELECT DISTINCT * FROM web_captures),
r AS (
  SELECT *, fetched_at > max(fetched_at) OVER () - INTERVAL 720 HOUR AS recent FROM u),
k AS (
  SELECT *, row_number() OVER (PARTITION BY kind, request_key, recent ORDER BY fetched_at DESC, capture_id DESC) AS n
  FROM r QUALIFY recent OR n = 1)
SELECT capture_id, kind, request_key, status, content_type, fetched_at,
       CASE WHEN body IS NOT NULL THEN min(capture_id) OVER (PARTITION BY body) END AS body_capture_id
FROM k
"""
