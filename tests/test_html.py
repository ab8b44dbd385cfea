"""Hand-traced cases for the lenient HTML pass and the menu mining rules.

The pages here are made up for the tests, many deliberately malformed.
"""

import time

import pytest
from pyspark.sql import functions as F

from placeloom.functions.html import anchor_texts, menu_anchors, page_rows, parse, price_texts
from placeloom.operators import menus as mn


def _mentions(html):
    texts, mentions = price_texts(parse(html))
    return [(m, m[1:], [[t for t in texts[a:b] if t != m] for a, b in ranges]) for m, ranges, _ in mentions]


def _pages(spark, html):
    """One page as the menu operators take it."""
    rows = [("p", *r[-2:]) for r in page_rows(1, None, html, anchors=False)]
    return spark.createDataFrame(rows, "page_url string, texts array<string>, mentions array<struct<matched_text string, ranges array<struct<first int, stop int>>, starts array<array<string>>>>")


def test_price_in_list_item_takes_nearest_named_ancestor():
    rows = _mentions("<li><b>Soup</b><i>Hot  leek</i><span>$4.50</span></li>")
    assert rows == [("$4.50", "4.50", [[], ["Soup", "Hot  leek"], ["Soup", "Hot  leek"]])]


def test_node_with_name_and_price_is_its_own_name():
    rows = _mentions("<p>Latte $4.50</p>")
    assert rows[0][0] == "$4.50"
    assert rows[0][2][0] == ["Latte $4.50"]


def test_thousands_separator_stops_the_price():
    assert _mentions("<p>Cake $1,299.00</p>")[0][1] == "1"


def test_void_elements_do_not_open_and_stray_end_tags_are_ignored():
    doc = parse("<div>a<br>b</span><p>c</div>d")
    assert doc.nodes == ["a", "b", "c", "d"]
    div = next(e for e in [*doc.anchors, doc.root] if e is doc.root)
    assert (div.start, div.end) == (0, 4)
    rows = _mentions("<div><p>$5</div>$6")
    # $5's ancestors: p, div, document; $6 sits directly in the document.
    assert [len(r[2]) for r in rows] == [3, 1]


def test_unclosed_elements_contain_what_follows():
    rows = _mentions("<div><b>Tea<p>$2")
    assert rows[0][2][0] == []
    assert rows[0][2][1] == ["Tea"]


def test_entities_are_decoded_within_one_text_node():
    doc = parse("<p>Fish &amp; Chips $9</p>")
    assert doc.nodes == ["Fish & Chips $9"]


def test_script_and_comment_text_count_for_prices_not_anchor_text():
    rows = _mentions("<div><!-- $3 promo --><script>var p='$4';</script></div>")
    assert [r[0] for r in rows] == ["$3", "$4"]
    doc = parse("<a href='/m'>Our <!-- x -->menu<script>1</script></a>")
    assert anchor_texts(doc) == ["Our menu"]


def test_anchor_rows_resolve_and_flag_result_links():
    rows = list(page_rows(1, "http://oak.example", "<a href='/about'>A</a><a class='x result__url' "
                          "href='Food.html'>F</a><a>none</a>", texts=True, mentions=False, menu_flags=False))
    assert [(r[2], r[3], r[4], r[5], r[6]) for r in rows] == [
        (0, 0, None, "/about", "http://oak.example/about"),
        (1, 1, 0, "Food.html", "http://oak.example/Food.html"),
        (2, None, None, None, None),
    ]


def test_text_that_speaks_of_a_menu():
    html = ("<a>Our ME<b>NU</b></a><a>me<!-- -->nu</a><a>me</a>nu<a><!-- menu -->x</a><a>m<script>menu</script></a>"
            "<a><template><b>menu</b></template></a><a><ruby>x<rt>menu</rt></ruby></a><a><rt>x</rt>menu</a>")
    assert menu_anchors(parse(html)) == [True, True, False, False, False, False, False, True]


def test_unclosed_anchors_take_time_in_proportion():
    def seconds(n):
        start = time.perf_counter()
        list(page_rows(1, "http://a.example/", "<a href='/x'>some words</a1>" * n))
        return time.perf_counter() - start
    seconds(1000)
    assert min(seconds(8000) for _ in range(3)) < 5 * min(seconds(4000) for _ in range(3))


def test_long_page_with_very_many_prices(spark):
    html = "<div>" + "".join(f"<b>Dish {i}</b><i>{'tasty ' * 90}</i><span>${i}.50</span>" for i in range(2100)) + "</div>"
    assert len(html) > 1_200_000
    pages = _pages(spark, html)
    got = mn.menu_item_candidates(pages).orderBy("node_ord").collect()
    assert len(got) == 2100 and {r.name for r in got} == {"Dish 0"} and got[7].description == ("tasty " * 90)[:200] and got[7].price == "7.50"
    sizes = mn.price_mentions(_pages(spark, html.replace("tasty ", ""))).selectExpr("node_ord", "transform(contexts, c -> size(c)) as n").collect()
    assert len(sizes) == 2100 and all(r.n == [0, 4199, 4199] for r in sizes)


def test_mentions_of_much_text_are_spread_over_partitions(spark):
    pages = spark.range(40).selectExpr(
        "concat('http://a.example/', id) as page_url", "array('Tea', repeat('x', 50000), '$2') as texts",
        "array(named_struct('matched_text', '$2', 'ranges', array(named_struct('first', 0, 'stop', 3)))) as mentions").coalesce(1)
    got = mn.price_mentions(pages).select("page_url", F.expr("transform(contexts[0], t -> length(t))").alias("n"), F.spark_partition_id().alias("part")).collect()
    assert len({r.page_url for r in got}) == len(got) == 40 and all(r.n == [3, 50000] for r in got)
    assert len({r.part for r in got}) > 3


def test_menu_candidates_cap_and_dedupe(spark):
    html = ("<div><b>Tea</b><i>$2</i><b>Pie</b><i>$3</i></div>"
            "<ul>" + "".join(f"<li><b>Item{i % 3}</b><span>$5</span></li>" for i in range(20)) + "</ul>")
    cands = mn.menu_item_candidates(_pages(spark, html))
    got = {(r.node_ord, r.name, r.description, r.price) for r in cands.collect()}
    assert (0, "Tea", "Pie $3", "2") in got
    assert (1, "Tea", "$2 Pie", "3") in got
    items = mn.page_menu_items(cands).orderBy("item_ord").collect()
    # 15 kept before dedupe: Tea/2, Tea/3, then 13 list items cycling three names.
    assert [(r.name, r.price) for r in items] == [("Tea", "2"), ("Tea", "3"), ("Item0", "5"), ("Item1", "5"),
                                                  ("Item2", "5")]
    assert [r.item_ord for r in items] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("html,expected", [
    ("<p>" + "x" * 96 + " $1</p>", (1, "x" * 96 + " $1", "")),
    ("<p>" + "x" * 97 + " $1</p>", None),
    ("<div>Name <b>a \n b</b><p><i>ab</i>$1</p></div>", (2, "Name", "a b ab")),
])
def test_name_length_bounds(spark, html, expected):
    got = [(r.level, r.name, r.description) for r in mn.menu_item_candidates(_pages(spark, html)).collect()]
    assert got == ([expected] if expected else [])


def _random_tree(rng, depth=0):
    tags = ["div", "p", "li", "ul", "b", "i", "span", "td"]
    words = ["Soup", "Tea", "hot", "  leek ", "$4.50", "$12", "Pie $3", "x", "", "Latte $4.50", "$1,299.00"]
    parts = []
    for _ in range(rng.randint(0, 4)):
        if depth < 4 and rng.random() < 0.5:
            t = rng.choice(tags)
            parts.append(f"<{t}>{_random_tree(rng, depth + 1)}</{t}>")
        else:
            parts.append(rng.choice(words))
    return "".join(parts)


def _tree_contexts(markup):
    import xml.etree.ElementTree as ET
    from placeloom.functions.html import PRICE_RE

    root = ET.fromstring(f"<root>{markup}</root>")
    parents = {c: p for p in root.iter() for c in p}
    out = []

    def chain(el):
        seq = []
        while el is not None and len(seq) < 3:
            seq.append(el)
            el = parents.get(el)
        return seq

    def visit(el):
        if el.text and PRICE_RE.search(el.text):
            out.append((el.text, chain(el)))
        for child in el:
            visit(child)
            if child.tail and PRICE_RE.search(child.tail):
                out.append((child.tail, chain(el)))

    visit(root)
    rows = []
    for text, ancestors in out:
        matched = PRICE_RE.search(text).group(0)
        contexts = [[t.strip() for t in a.itertext() if t.strip() and t.strip() != matched] for a in ancestors]
        rows.append((matched, contexts))
    return rows


def test_ancestor_contexts_match_an_independent_tree_model():
    import random

    rng = random.Random(11)
    checked = 0
    for _ in range(300):
        markup = _random_tree(rng)
        want = _tree_contexts(markup)
        got = [(m, c) for m, _, c in _mentions(markup)]
        assert got == want, markup
        checked += len(want)
    assert checked > 100
