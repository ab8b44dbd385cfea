"""Search queries, redirect unwrapping, candidate choice and link validation.

All shops, search pages, store URLs and HTTP outcomes here are made up for the tests.
"""

from pyspark.sql import functions as F

from placeloom.functions.html import page_rows
from placeloom.functions.text import form_encode, percent_decode
from placeloom.operators import links as lk
from placeloom.operators import overrides as ov

CAPTURE_SCHEMA = ("capture_id bigint, kind string, request_key string, status int, content_type string, "
                  "body string, fetched_at timestamp")


def _captures(spark, rows):
    import datetime
    t0 = datetime.datetime(2026, 1, 1)
    full = [(i, k, key, st, "text/html", body, t0 + datetime.timedelta(minutes=i))
            for i, (k, key, st, body) in enumerate(rows)]
    return spark.createDataFrame(full, CAPTURE_SCHEMA)


def test_form_encoding_matches_the_query_rules(spark):
    df = spark.createDataFrame([("Oak Deli  Salem doordash",), ("a~b*c/é",)], "q string")
    got = [r[0] for r in df.select(form_encode(F.col("q"))).collect()]
    assert got == ["Oak+Deli++Salem+doordash", "a~b%2Ac%2F%C3%A9"]


def test_unwrap_and_percent_decode(spark):
    df = spark.createDataFrame([
        ("//s.example/l/?uddg=https%3A%2F%2Fdoordash.com%2Fstore%2F1&rut=9",),
        ("//s.example/l/?uddg=&uddg=x+y",),
        ("https://s.example/x/?uddg=abc",),
        ("/l/?a=1",),
    ], "href string")
    got = [r[0] for r in df.select(lk.unwrap_redirect(F.col("href"))).collect()]
    assert got == ["https://doordash.com/store/1", "x y", "https://s.example/x/?uddg=abc", "/l/?a=1"]
    d = spark.createDataFrame([("https://grubhub.com/restaurant/a%20b+c%zz",)], "u string")
    assert d.select(percent_decode(F.col("u"))).first()[0] == "https://grubhub.com/restaurant/a b+c%zz"


def test_only_results_of_a_search_page_leave_the_parser():
    page = ('<a href="/about">About</a><div class="r"><a class="result__url" href="/1">1</a><a href="/2">2</a></div>'
            '<!-- <a class="result__url" href="/no"> --><br/><A CLASS=\'x result__url\' href=/3>3</A>')
    rows = list(page_rows(1, "http://search.example/", page, mentions=False, menu_flags=False, results_only=True))
    # ord, href_ord and result_ord still count all anchors before.
    assert [r[2:6] for r in rows] == [(1, 1, 0, "/1"), (3, 3, 1, "/3")]


def test_candidates_fallback_and_validation(spark):
    search_page = ('<a class="result__url" href="https://ubereats.com/city/x">c</a>'
                   '<a class="result__url" href="https://ubereats.com/brand/y">b</a>'
                   '<a class="result__url" href="https://ubereats.com/store/z">s</a>')
    fallback_page = 'text https://doordash.com/store/1&x=2 more'
    captures = _captures(spark, [
        ("search", "Oak Deli  Salem ubereats", 200, search_page),
        ("search", "Oak Deli  Salem doordash", 200, fallback_page),
        ("search", "Oak Deli  Salem grubhub", 202, search_page),
        ("head", "https://ubereats.com/brand/y", 405, None),
        ("get", "https://ubereats.com/brand/y", 200, "ok"),
        ("head", "https://doordash.com/store/1", None, None),
    ])
    places = spark.createDataFrame([("p1", "Oak Deli", "", "Salem", "MA", "")],
                                   "place_id string, name string, address string, city string, state string, "
                                   "website string")
    from placeloom.operators.captures import latest_captures
    latest = latest_captures(captures)
    req = lk.search_requests(places, latest)
    cands = lk.platform_link_candidates(req, lk.search_result_anchors(captures, latest),
                                        lk.fallback_urls(captures, latest))
    got = {(r.platform, r.url, r.source) for r in cands.collect()}
    assert got == {("ubereats", "https://ubereats.com/brand/y", "anchor"),
                   ("doordash", "https://doordash.com/store/1", "fallback")}
    val = {(r.platform, r.head_status, r.get_status) for r in lk.validate_links(cands, lk.url_checks(cands, latest)).collect()}
    assert val == {("ubereats", 405, 200)}


def test_override_rules_first_priority_wins_and_capitals_never_match(spark):
    places = spark.createDataFrame([("a", "Millstone Bagel Co"), ("b", "Noodle Republic"), ("c", "Tea"), ("d", "")],
                                   "place_id string, name string")
    rules = spark.createDataFrame([(20, "millstone"), (30, "bagel"), (50, "Noodle Republic"), (60, "ea"), (70, ""), (80, "bagels")],
                                  "priority int, name_contains string")
    got = {(r.place_id, r.priority) for r in ov.override_matches(places, rules).collect()}
    assert got == {("a", 20), ("b", 70), ("c", 60), ("d", 70)}
    usage = {r.priority: (r.matched, r.won, r.shadowed) for r in ov.override_rule_usage(places, rules).collect()}
    assert usage == {20: (1, 1, 0), 30: (1, 0, 1), 50: (0, 0, 0), 60: (1, 1, 0), 70: (4, 2, 2), 80: (0, 0, 0)}


def test_strict_domain_fallback(spark):
    from placeloom.operators.captures import capture_index
    captures = _captures(spark, [("search", "Oak  Salem ubereats", 200, "see https://doordash.com/store/9 now")])
    places = spark.createDataFrame([("p1", "Oak", "", "Salem")], "place_id string, name string, address string, "
                                                                 "city string")
    latest = capture_index(captures)
    req = lk.search_requests(places, latest)
    args = (req, lk.search_result_anchors(captures, latest), lk.fallback_urls(captures, latest))
    loose = {(r.platform, r.url) for r in lk.platform_link_candidates(*args).collect()}
    # Only the Uber Eats search was captured; its fallback accepts a DoorDash store URL.
    assert loose == {("ubereats", "https://doordash.com/store/9")}
    strict = {(r.platform, r.url) for r in lk.platform_link_candidates(*args, strict_domain=True).collect()}
    assert strict == set()
