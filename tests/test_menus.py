"""Home page, menu link and one-hop page choice, with the items each branch yields.

All sites, pages, store URLs and HTTP outcomes here are made up for the tests.
"""

import datetime

from placeloom.operators.enrichment import Enrichment

CAPTURE_SCHEMA = ("capture_id bigint, kind string, request_key string, status int, content_type string, "
                  "body string, fetched_at timestamp")
PLACE_SCHEMA = "place_id string, name string, address string, city string, state string, website string"

HOME = '<p><a href="/about">About</a><a href="/x">Food</a>{link}</p><ul><li><b>Home Soup</b><span>$4</span></li></ul>'


def test_page_choice_branches_and_items(spark):
    t0 = datetime.datetime(2026, 1, 1)
    places = spark.createDataFrame([
        ("a", "A", "", "", "", "a.example"),           # no menu link: home page items
        ("b", "B", "", "", "", "http://b.example"),    # link 200 without prices: menu page, no items
        ("c", "C", "", "", "", "c.example"),           # link 404: back to the home page
        ("d", "D", "", "", "", "d.example"),           # link raised: no menu at all
        ("e", "E", "", "", "", "HTTP://e.example"),    # gains a second scheme, never captured
        ("f", "F", "", "", "", ""),                    # no website
    ], PLACE_SCHEMA)
    link = '<a href="menu.html">See</a>'
    rows = [
        ("get", "http://a.example", 200, HOME.format(link="")),
        ("get", "http://b.example", 200, HOME.format(link=link)),
        ("get", "http://b.example/menu.html", 200, "<p>No prices here</p>"),
        ("get", "http://c.example", 200, HOME.format(link=link)),
        ("get", "http://c.example/menu.html", 404, "missing"),
        ("get", "http://d.example", 200, HOME.format(link=link)),
        ("get", "http://d.example/menu.html", None, None),
    ]
    caps = spark.createDataFrame([(i, k, key, st, "text/html", body, t0) for i, (k, key, st, body) in enumerate(rows)],
                                 CAPTURE_SCHEMA)
    e = Enrichment(places, caps, None)
    homes = {r.place_id: (r.site_url, r.loaded) for r in e.homes.collect()}
    assert homes["e"] == ("http://HTTP://e.example", False)
    assert "f" not in homes
    links = {r.site_url: r.menu_url for r in e.menu_links.collect()}
    assert links == {"http://b.example": "http://b.example/menu.html", "http://c.example": "http://c.example/menu.html",
                     "http://d.example": "http://d.example/menu.html"}
    pages = {r.place_id: (r.page_url, r.branch) for r in e.menu_pages.collect()}
    assert pages == {"a": ("http://a.example", "home"), "b": ("http://b.example/menu.html", "menu"),
                     "c": ("http://c.example", "home_after_failed_link"), "d": (None, "link_raised")}
    items = {(r.shop_code, r.name) for r in e.menu_export.collect()}
    assert items == {("a", "Home Soup"), ("c", "Home Soup")}
    summary = {r.place_id: r.source for r in e.shop_menu_summary().collect()}
    assert summary == {"a": "home", "b": "menu", "c": "home_after_failed_link", "d": "link_raised",
                       "e": "home_not_loaded", "f": "no_website"}


def test_grubhub_only_shop_reports_missing_links(spark):
    t0 = datetime.datetime(2026, 1, 1)
    places = spark.createDataFrame([("g", "Gee", "", "Salem", "MA", "")], PLACE_SCHEMA)
    page = '<a class="result__url" href="https://grubhub.com/restaurant/gee/1">g</a>'
    caps = spark.createDataFrame([
        (1, "search", "Gee  Salem grubhub", 200, "text/html", page, t0),
        (2, "head", "https://grubhub.com/restaurant/gee/1", 200, None, None, t0),
    ], CAPTURE_SCHEMA)
    e = Enrichment(places, caps, None)
    assert [(r.platform, r.head_status) for r in e.validated.collect()] == [("grubhub", 200)]
    assert e.links_export.count() == 0
    assert {r.failure_reason for r in e.missing_report.collect()} == {"Menu Not Found", "Ordering Links Not Found"}


def test_menu_link_hosts_counts_off_site_links(spark):
    t0 = datetime.datetime(2026, 1, 1)
    places = spark.createDataFrame([
        ("a", "A", "", "", "", "www.a.example"),
        ("b", "B", "", "", "", "http://a.example:8080/"),
        ("c", "C", "", "", "", "c.example"),
    ], PLACE_SCHEMA)
    rows = [
        ("get", "http://www.a.example", 200, '<a href="/menu">Menu</a>'),
        ("get", "http://a.example:8080/", 200, '<a href="https://menus.example/a">Our menu</a>'),
        ("get", "http://c.example", 200, "<p>no links</p>"),
    ]
    caps = spark.createDataFrame([(i, k, key, st, "text/html", body, t0) for i, (k, key, st, body) in enumerate(rows)],
                                 CAPTURE_SCHEMA)
    got = {r.site_host: (r.shops, r.with_menu_link, r.off_site_links)
           for r in Enrichment(places, caps, None).menu_link_hosts().collect()}
    assert got == {"a.example": (2, 2, 1), "c.example": (1, 0, 0)}
