"""Ordering-link discovery: platform searches, result anchors, candidates, validation.

For each place and delivery platform a search query is built; its captured
result page yields anchors (unwrapping the engine's ``/l/?uddg=`` redirects),
the first anchor naming the platform's domain and store path becomes the
candidate, and otherwise the first platform URL found anywhere in the page
does.  A candidate is kept only when its captured HEAD check returned 200, or
another HEAD status was followed by a GET with 200.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.text import form_decode, form_encode, percent_decode
from placeloom.operators.captures import lookup
from placeloom.operators.pages import latest_page_rows

PLATFORMS = ["ubereats", "doordash", "grubhub"]

# Delivery platforms: the domain a link must name and the path markers it must contain.
PLATFORM_RULES = {
    "ubereats": ("ubereats.com", ["/store/", "/brand/"]),
    "doordash": ("doordash.com", ["/store/"]),
    "grubhub": ("grubhub.com", ["/restaurant/"]),
}

# Platform URLs anywhere in a page body: scheme, optional www., one of the domains, a path.
FALLBACK_URL = r'(?U)https?://(?:www\.)?(?:ubereats\.com|doordash\.com|grubhub\.com)/[^\s"<>]+'


def _has_marker(platform: Column, url: Column) -> Column:
    out = F.lit(False)
    for name, (_, markers) in PLATFORM_RULES.items():
        hit = F.lit(False)
        for m in markers:
            hit = hit | url.contains(m)
        out = F.when(platform == name, hit).otherwise(out)
    return out


def _domain(platform: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, (domain, _) in PLATFORM_RULES.items():
        out = F.when(platform == name, F.lit(domain)).otherwise(out)
    return out


def platform_rule(platform: Column, url: Column) -> Column:
    """The platform's domain and one of its markers, as case-sensitive substrings."""
    return url.contains(_domain(platform)) & _has_marker(platform, url)


def search_requests(places: DataFrame, latest: DataFrame) -> DataFrame:
    """One search per place and platform, with its captured search status."""
    p = places.select("place_id", "name", "address", "city",
                      F.explode(F.array(*[F.lit(x) for x in PLATFORMS])).alias("platform"))
    q = p.select("place_id", "platform",
                 F.concat_ws(" ", "name", "address", "city", "platform").alias("query"))
    q = q.withColumn("encoded_query", form_encode(F.col("query")))
    q = lookup(q, latest, "search", "query", "search")
    return q.select("place_id", "platform", "query", "encoded_query", "search_status")


def unwrap_redirect(href: Column) -> Column:
    """The ``uddg`` target of an ``/l/`` redirect link, else the href unchanged.

    A host with unbalanced ``[`` and ``]``, or brackets around something other
    than an IPv6 literal (hex digits, colons and dots with at least one colon)
    or a ``v``-prefixed future address, makes the href malformed: it is kept
    as it is, never unwrapped.
    """
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://([^/?#]*))?([^?#]*)"
    host = F.regexp_extract(href, parts, 1)
    path = F.regexp_extract(href, parts, 2)
    bracketed = F.regexp_extract(host, r"\[([^\]]*)\]", 1)
    literal = bracketed.rlike(r"^(?:[0-9A-Fa-f.]*:[0-9A-Fa-f:.]*(?:%.+)?|v[0-9A-Fa-f]+\..+)$")
    malformed = (host.contains("[") != host.contains("]")) | (host.contains("[") & ~literal)
    query = F.regexp_extract(href, r"^[^?#]*\?([^#]*)", 1)
    params = F.filter(F.split(query, "&"), lambda x: x.startswith("uddg=") & (F.length(x) > 5))
    raw = F.substr(F.get(params, 0), F.lit(6), F.lit(1 << 30))
    decoded = form_decode(raw)
    return F.when((path == "/l/") & ~malformed & decoded.isNotNull(), decoded).otherwise(href)


def search_result_anchors(web_captures: DataFrame, latest: DataFrame) -> DataFrame:
    """Result anchors (class ``result__url``) of every latest 200 search page."""
    rows = latest_page_rows(web_captures, latest, "search", mentions=False, menu_flags=False, results_only=True)
    href = F.coalesce(F.col("href"), F.lit(""))
    return rows.select("request_key", F.col("result_ord").alias("anchor_ord"),
                    href.alias("href"), unwrap_redirect(href).alias("url"))


def fallback_urls(web_captures: DataFrame, latest: DataFrame) -> DataFrame:
    """(request_key, urls) of latest 200 search pages: platform URLs in the body, cut at ``&`` and decoded.

    The regular expression runs on the scan, so bodies are not shuffled.
    """
    scan = web_captures.filter((F.col("kind") == "search") & (F.col("status") == 200)).select(
        "capture_id", F.regexp_extract_all("body", F.lit(FALLBACK_URL), 0).alias("raw"))
    scan = scan.select("capture_id", F.transform(
        "raw", lambda u: percent_decode(F.substring_index(u, "&", 1))).alias("urls"))
    chosen = latest.filter((F.col("kind") == "search") & (F.col("status") == 200)).select(
        "capture_id", "request_key")
    return scan.join(chosen, "capture_id", "inner").dropDuplicates(["capture_id"]).select("request_key", "urls")


def platform_link_candidates(requests: DataFrame, anchors: DataFrame, fallback: DataFrame,
                             strict_domain: bool = False) -> DataFrame:
    """First rule-meeting anchor per (place, platform), else the first fallback URL with the marker.

    By default the fallback accepts a URL naming any platform's domain;
    ``strict_domain=True`` requires the platform's own domain.
    """
    fallback_rule = platform_rule if strict_domain else (lambda p, u: _has_marker(p, u))
    searched = requests.filter(F.col("search_status") == 200)
    keys = searched.select("query", "platform").distinct()
    a = keys.join(anchors.withColumnRenamed("request_key", "query"), "query", "inner")
    a = a.filter(platform_rule(F.col("platform"), F.col("url")))
    first_anchor = a.groupBy("query", "platform").agg(F.min_by("url", "anchor_ord").alias("a_url"))
    f = keys.join(fallback.withColumnRenamed("request_key", "query"), "query", "inner")
    f = f.select("query", "platform",
                 F.get(F.filter("urls", lambda u: fallback_rule(F.col("platform"), u)), 0).alias("f_url"))
    per_query = keys.join(first_anchor, ["query", "platform"], "left").join(f, ["query", "platform"], "left")
    per_query = per_query.select(
        "query", "platform",
        F.coalesce("a_url", "f_url").alias("url"),
        F.when(F.col("a_url").isNotNull(), "anchor").when(F.col("f_url").isNotNull(), "fallback").alias("source"),
    ).filter(F.col("url").isNotNull())
    return searched.select("place_id", "platform", "query").join(per_query, ["query", "platform"], "inner").select(
        "place_id", "platform", "url", "source")


def url_checks(candidates: DataFrame, latest: DataFrame) -> DataFrame:
    """url, head_status, get_status: the captured checks of each distinct candidate URL.

    Store the result before ``validate_links`` joins it: a URL that very many places
    share is then one row here, and its places can be split over tasks.
    """
    urls = lookup(candidates.select("url").distinct(), latest, "head", "url", "head")
    return lookup(urls, latest, "get", "url", "get").select("url", "head_status", "get_status")


def validate_links(candidates: DataFrame, checks: DataFrame) -> DataFrame:
    """Candidates whose HEAD returned 200, or another HEAD status then a GET with 200."""
    head, get = F.col("head_status"), F.col("get_status")
    kept = (head == 200) | (head.isNotNull() & (get == 200))
    return candidates.join(checks.filter(kept), "url").select(
        "place_id", "platform", "url", "source", "head_status",
        F.when(head != 200, get).alias("get_status"))


def platform_cross_domain_links(candidates: DataFrame, validated: DataFrame) -> DataFrame:
    fb = candidates.filter((F.col("source") == "fallback") & ~F.col("url").contains(_domain(F.col("platform"))))
    found = F.lit(None).cast("string")
    for name in reversed(PLATFORMS):
        dom = PLATFORM_RULES[name][0]
        found = F.when(F.col("url").contains(dom), F.lit(dom)).otherwise(found)
    v = validated.select("place_id", "platform", F.lit(True).alias("_v"))
    return fb.join(v, ["place_id", "platform"], "left").select(
        "place_id", "platform", "url", found.alias("found_domain"),
        F.coalesce("_v", F.lit(False)).alias("validated"))


def link_validation_funnel(places: DataFrame, requests: DataFrame, candidates: DataFrame,
                           validated: DataFrame) -> DataFrame:
    """Per platform: searched, candidates by source, passed by HEAD or GET, rejected (non-override places)."""
    ids = places.select("place_id")
    r = requests.join(ids, "place_id", "left_semi").filter(F.col("search_status") == 200)
    searched = r.groupBy("platform").agg(F.count(F.lit(1)).alias("searched"))
    v = validated.select("place_id", "platform", "head_status", F.lit(True).alias("_kept"))
    c = candidates.join(ids, "place_id", "left_semi").join(v, ["place_id", "platform"], "left")
    per = c.groupBy("platform").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("source") == "anchor").alias("from_anchor"),
        F.count_if(F.col("source") == "fallback").alias("from_fallback"),
        F.count_if(F.col("_kept") & (F.col("head_status") == 200)).alias("head_ok"),
        F.count_if(F.col("_kept") & (F.col("head_status") != 200)).alias("get_ok"),
        F.count_if(F.col("_kept").isNull()).alias("rejected"),
    )
    base = places.sparkSession.createDataFrame([(p,) for p in PLATFORMS], "platform string")
    out = base.join(searched, "platform", "left").join(per, "platform", "left")
    cols = ["searched", "candidates", "from_anchor", "from_fallback", "head_ok", "get_ok", "rejected"]
    return out.select("platform", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def platform_presence_by_state(places: DataFrame, candidates: DataFrame, validated: DataFrame) -> DataFrame:
    plat = F.explode(F.array(*[F.lit(x) for x in PLATFORMS])).alias("platform")
    p = places.select("place_id", "state", plat)
    c = candidates.select("place_id", "platform", F.lit(True).alias("_c"))
    v = validated.select("place_id", "platform", F.lit(True).alias("_v"))
    j = p.join(c, ["place_id", "platform"], "left").join(v, ["place_id", "platform"], "left")
    return j.groupBy("state", "platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("places"),
        F.count("_c").cast("bigint").alias("candidates"),
        F.count("_v").cast("bigint").alias("linked"),
    )
