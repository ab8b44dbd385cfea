"""The capture log: one effective response per request, and audits of the log.

Every web lookup of the directory jobs (search pages, link checks, shop sites,
geocoder answers) is a join against ``web_captures`` instead of a live request.
A request may be captured many times, so each lookup uses its *latest*
capture: the greatest ``fetched_at``, then the greatest ``capture_id``.

Scale notes: the log is wide (bodies of hundreds of KB) and skewed (a chain's
URLs are polled over and over).  The operators here project bodies away before
any shuffle, drop replayed rows on ``capture_id`` (an evenly spread key), and
aggregate per request with partial aggregation, so a hot request costs one
pre-aggregated row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.text import url_host

CAPTURE_KEY = ["kind", "request_key"]


def unique_captures(web_captures: DataFrame, body_chars: bool = True) -> DataFrame:
    """One narrow row per ``capture_id`` (replayed rows are exact copies).

    Columns: capture_id, kind, request_key, status, fetched_at, and body_chars
    when asked for; without it the body column is never read.  Copies share
    every value, so the dedupe keeps fixed-width ``max`` buffers and groups on
    (capture_id, kind, request_key), which plans as a hash aggregate and
    spreads a hot request over the shuffle by capture_id.
    """
    aggs = [F.max("status").alias("status"), F.max("fetched_at").alias("fetched_at")]
    if body_chars:
        aggs.append(F.max(F.char_length("body")).cast("bigint").alias("body_chars"))
    return web_captures.groupBy("capture_id", "kind", "request_key").agg(*aggs)


def latest_captures(web_captures: DataFrame, body_chars: bool = True) -> DataFrame:
    """The effective capture of every (kind, request_key).

    Columns: kind, request_key, capture_id, status, fetched_at, body_chars, captures.
    With ``body_chars=False`` (the index every lookup uses) body_chars is NULL
    and bodies are not read.
    """
    caps = unique_captures(web_captures, body_chars)
    if not body_chars:
        caps = caps.withColumn("body_chars", F.lit(None).cast("bigint"))
    order = F.struct("fetched_at", "capture_id")
    best = F.max_by(F.struct("capture_id", "status", "fetched_at", "body_chars"), order)
    agg = caps.groupBy(*CAPTURE_KEY).agg(best.alias("b"), F.count(F.lit(1)).alias("captures"))
    return agg.select(
        *CAPTURE_KEY,
        F.col("b.capture_id").alias("capture_id"),
        F.col("b.status").alias("status"),
        F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.body_chars").alias("body_chars"),
        F.col("captures").cast("bigint").alias("captures"),
    )


def capture_index(web_captures: DataFrame) -> DataFrame:
    """The latest capture per request without body sizes: what lookups join against."""
    return latest_captures(web_captures, body_chars=False)


def lookup(requests: DataFrame, latest: DataFrame, kind: str, key: Column | str,
           prefix: str) -> DataFrame:
    """Attach the latest capture of ``kind`` whose request_key equals ``key``.

    Adds ``<prefix>_status`` and ``<prefix>_capture_id``; both are NULL when the
    request raised or was never captured, which the callers treat alike.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    side = latest.filter(F.col("kind") == kind).select(
        F.col("request_key").alias(f"_{prefix}_key"),
        F.col("status").alias(f"{prefix}_status"),
        F.col("capture_id").alias(f"{prefix}_capture_id"),
    )
    joined = requests.join(side, key_col == F.col(f"_{prefix}_key"), "left")
    return joined.drop(f"_{prefix}_key")


def capture_conflicts(web_captures: DataFrame) -> DataFrame:
    """Requests whose captures disagree in outcome (a status, or NULL for raised)."""
    caps = unique_captures(web_captures, body_chars=False)
    latest = capture_index(web_captures).select(*CAPTURE_KEY, F.col("status").alias("latest_status"))
    outcome = F.coalesce(F.col("status").cast("string"), F.lit("raised"))
    per = caps.groupBy(*CAPTURE_KEY).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct(outcome).alias("outcomes"),
    ).filter(F.col("outcomes") >= 2)
    return per.join(latest, CAPTURE_KEY, "inner").select(
        *CAPTURE_KEY,
        F.col("captures").cast("bigint"),
        F.col("outcomes").cast("bigint"),
        "latest_status",
    )


def capture_status_summary(web_captures: DataFrame) -> DataFrame:
    """Captures, requests and latest outcomes per (kind, status); NULL status is its own group."""
    caps = unique_captures(web_captures, body_chars=False)
    per_req = caps.groupBy("kind", "status", "request_key").agg(F.count(F.lit(1)).alias("n"))
    by_status = per_req.groupBy("kind", "status").agg(
        F.sum("n").cast("bigint").alias("captures"),
        F.count(F.lit(1)).cast("bigint").alias("requests"),
    )
    latest = capture_index(web_captures).groupBy("kind", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("latest"))
    cond = (by_status["kind"] == latest["kind"]) & by_status["status"].eqNullSafe(latest["status"])
    return by_status.join(latest, cond, "left").select(
        by_status["kind"], by_status["status"], "captures", "requests",
        F.coalesce(latest["latest"], F.lit(0)).cast("bigint").alias("latest"),
    )


def capture_freshness(web_captures: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Per kind, requests whose latest capture is older than ``max_age_days`` before the newest, or raised."""
    latest = capture_index(web_captures)
    newest = web_captures.agg(F.max("fetched_at")).scalar()
    cutoff = newest - F.make_dt_interval(F.lit(max_age_days))
    flagged = latest.select(
        "kind",
        (F.col("fetched_at") < cutoff).alias("stale"),
        F.col("status").isNull().alias("raised"),
    )
    return flagged.groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if("stale").cast("bigint").alias("stale"),
        F.count_if("raised").cast("bigint").alias("raised"),
        F.count_if(F.col("stale") | F.col("raised")).cast("bigint").alias("stale_or_raised"),
    )


def capture_body_size_profile(web_captures: DataFrame, long_body: int = 100_000) -> DataFrame:
    """Per kind, how many latest captures carry a body, their total and largest size."""
    latest = latest_captures(web_captures)
    return latest.groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count("body_chars").cast("bigint").alias("with_body"),
        F.sum("body_chars").cast("bigint").alias("total_chars"),
        F.max("body_chars").cast("bigint").alias("max_chars"),
        F.count_if(F.col("body_chars") > long_body).cast("bigint").alias("over_100k"),
    )


def top_capture_hosts(web_captures: DataFrame, top: int = 20) -> DataFrame:
    """The hosts with the most page captures (kinds head and get), counted exactly.

    The per-host count aggregates partially before the shuffle, so it costs
    about as much as a sketch and has no error; share is of all such captures.
    """
    caps = unique_captures(web_captures.filter(F.col("kind").isin("head", "get")), body_chars=False)
    hosts = caps.select(url_host(F.col("request_key")).alias("host")).filter(F.col("host").isNotNull())
    counts = hosts.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    top_hosts = counts.orderBy(F.col("n").desc(), F.col("host").asc()).limit(top)
    return top_hosts.select(
        "host", F.col("n").cast("double").alias("captures"), (F.col("n") / total).alias("share"))
