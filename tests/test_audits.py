"""Audits of what a run publishes.  Shops, pages, addresses and exports are made up for the tests."""

import datetime

import pytest

from placeloom.operators import audits
from placeloom.operators.enrichment import Enrichment
from placeloom.operators.menus import menu_item_candidates, published_candidates

NOW = datetime.datetime(2026, 1, 1)


@pytest.mark.parametrize("name, url, share", [
    ("Café Sol", "https://a.example/store/sol-cafe/77", 1.0),
    ("Café Sol", "https://a.example/store/caf%C3%A9?x=sol", 0.5),
    ("Tony's Pizza", "https://a.example/brand/tony%E2%80%99s-pizza#menu", 1.0),
    ("Pizza Pizza Roma", "https://a.example/restaurant/burger%FF%ZZroma", 0.0),
    ("Pizza Roma", "https://a.example/x/store/Roma_1/brand/pizza", 1.0),
    ("鮨 二", "https://a.example/store/%E9%AE%A8", 0.5),
    ("ＡＢＣ 12", "https://a.example/store/abc+12", 1.0),
    ("Sol", "https://a.example/sol", 0.0),
    ("Sol", None, 0.0),
    ("!!", "https://a.example/store/x", None),
    (None, "https://a.example/store/x", None),
])
def test_share_of_a_name_in_an_address(name, url, share):
    assert audits.name_share(name, url) == share


def test_mismatches(spark):
    links = spark.createDataFrame([("a", "doordash", "https://d.example/store/noodle-bar-1"), ("a", "grubhub", "https://g.example/restaurant/red-lantern"),
                                   ("b", "doordash", "https://d.example/store/x")], "place_id string, platform string, url string")
    places = spark.createDataFrame([("a", "Red Lantern"), ("b", "?")], "place_id string, name string")
    assert [tuple(r) for r in audits.ordering_link_mismatches(links, places).collect()] == [("a", "doordash", "Red Lantern", "https://d.example/store/noodle-bar-1", 0.0)]
    assert audits.ordering_link_mismatches(links, places, min_share=0.0).count() == 0


def test_closed_places(spark):
    day = [NOW + datetime.timedelta(days=n) for n in range(3)]
    rows = [
        ("shut", "CLOSED_PERMANENTLY", day[1], "b.zip", 0), ("shut", "OPERATIONAL", day[0], "a.zip", 0), ("shut", None, day[2], "c.zip", 0), ("shut", "nan", day[2], "c.zip", 1),
        ("back", "CLOSED_TEMPORARILY", day[0], "a.zip", 1), ("back", "OPERATIONAL", day[1], "b.zip", 1),
        ("tie", "CLOSED_TEMPORARILY", day[1], "b.zip", 2), ("tie", "OPERATIONAL", day[1], "b.zip", 3),
        ("case", "closed", day[1], "b.zip", 4), ("blank", "", day[1], "b.zip", 5),
    ]
    dated = spark.createDataFrame([(*r[:4], "m.csv", r[4]) for r in rows], "place_id string, business_status string, modification_time timestamp, archive string, member string, row_no long")
    places = spark.createDataFrame([(p, p.upper()) for p in ("shut", "back", "tie", "case", "blank")], "place_id string, name string")
    menu = spark.createDataFrame([("shut",), ("shut",), ("back",)], "shop_code string")
    links = spark.createDataFrame([("tie",)], "shop_code string")
    got = {tuple(r) for r in audits.closed_places(dated, places, menu, links).collect()}
    assert got == {("shut", "SHUT", "CLOSED_PERMANENTLY", day[1], 2, False), ("tie", "TIE", "CLOSED_TEMPORARILY", day[1], 0, True)}


def test_menu_item_faults(spark):
    page = ("<ul><li><b>Roast duck</b> <i>$1,299.00</i></li><li><b>Soup</b> <i>$4</i> <u>$6</u></li><li>Tea for two $3.</li>"
            "<li><script>var x = 'hidden';</script><i>$7</i></li><li>Cola<!-- was $5 --></li><li><b>ab</b></li></ul>")
    caps = spark.createDataFrame([(1, "get", "http://a.example", 200, "text/html", page, NOW)],
                                 "capture_id bigint, kind string, request_key string, status int, content_type string, body string, fetched_at timestamp")
    places = spark.createDataFrame([(p, p, "", "", "", "a.example") for p in "xy"], "place_id string, name string, address string, city string, state string, website string")
    e = Enrichment(places, caps)
    candidates = menu_item_candidates(e.price_pages, quotes=True)
    rows = audits.menu_item_faults(candidates, published_candidates(e.item_candidates), e.menu_pages).collect()
    assert {(r.node_ord, r.fault, r["name"], r.price, r.written_price) for r in rows} == {
        (0, "price_cut", "$1,299.00", "1", "1,299.00"),
        (0, "price_in_name", "$1,299.00", "1", "1,299.00"),
        (2, "borrowed_name", "Soup", "6", "6"),
        (3, "price_in_name", "Tea for two $3.", "3", "3"),
        (4, "hidden_text", "var x = 'hidden';", "7", "7"),
        (5, "hidden_text", "Cola", "5", "5"),
    }
    assert all(r.published and r.places == 2 for r in rows)
    assert not audits.menu_item_faults(candidates, published_candidates(e.item_candidates, cap=1), e.menu_pages).filter("node_ord > 0 and published").count()
