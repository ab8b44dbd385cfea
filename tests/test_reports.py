"""Reports without reference SQL, checked against brute-force versions and invariants."""

import math
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from placeloom.jobs import captures, restaurant, schools


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def enrichment(spark, folder):
    return restaurant.enrichment(spark, folder)


def test_approx_distinct_menu_items_within_five_percent(spark, enrichment):
    menu = enrichment.menu_export.collect()
    state = {r.place_id: r.state for r in enrichment.places.collect()}
    exact = defaultdict(set)
    for r in menu:
        if r.name is not None:
            exact[state[r.shop_code]].add((r.name.lower(), r.price))
    got = {r.state: r.distinct_items for r in enrichment.approx_distinct_menu_items_by_state().collect()}
    for st, items in exact.items():
        assert abs(got[st] - len(items)) <= 0.05 * len(items)


def test_approx_distinct_school_names_within_five_percent(spark, folder):
    exact = duckdb.sql(f"""
        SELECT area_id, count(DISTINCT tags['name']) FROM read_parquet('{folder}/map_elements.parquet')
        WHERE tags['amenity'] = 'school' AND tags['name'] <> '' GROUP BY area_id""").fetchall()
    got = {r.area_id: r.distinct_names for r in schools.approx_distinct_school_names_by_area(spark, folder).collect()}
    assert set(got) == {a for a, _ in exact}
    for area, n in exact:
        assert abs(got[area] - n) <= 0.05 * n


def test_price_quantiles_fall_within_rank_bounds(spark, enrichment):
    menu = enrichment.menu_export.collect()
    where = {r.place_id: (r.state, r.city) for r in enrichment.places.collect()}
    groups = defaultdict(list)
    import re
    for r in menu:
        if r.price is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", r.price):
            groups[where[r.shop_code]].append(float(r.price))
    rows = {(r.state, r.city): r for r in enrichment.menu_price_quantiles_by_city().collect()}
    assert set(rows) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert rows[key].items == n
        for q, v in ((0.5, rows[key].p50), (0.9, rows[key].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert any(abs(rk - target) <= max(0.01 * n, 0) or rk == target for rk in ranks)


def test_top_capture_hosts_are_exact(spark, folder):
    got = {r.host: (r.captures, r.share) for r in captures.approx_top_capture_hosts(spark, folder).collect()}
    rows = duckdb.sql(f"""
        WITH u AS (SELECT DISTINCT capture_id, kind, request_key FROM read_parquet('{folder}/web_captures.parquet')
                   WHERE kind IN ('head', 'get') AND strpos(request_key, '://') > 0),
        h AS (SELECT lower(regexp_extract(substr(request_key, strpos(request_key, '://') + 3), '^[^/?#]*')) AS host
              FROM u)
        SELECT host, count(*) AS n, sum(count(*)) OVER () AS total FROM h GROUP BY host""").fetchall()
    total = rows[0][2]
    exact = {h: n for h, n, _ in rows}
    for host, n in exact.items():
        if n >= 0.05 * total:
            assert host in got
    for host, (c, share) in got.items():
        assert c == exact[host] and abs(share - exact[host] / total) < 1e-9
    assert len(got) == min(20, len(exact))


def test_identity_groups_match_union_find(spark, folder, enrichment):
    groups = {r.place_id: (r.group_id, r.group_size) for r in restaurant.place_identity_groups(spark, folder).collect()}
    ids = [r.place_id for r in enrichment.places.collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in enrichment.place_identity_edges().collect():
        by_key[r.key].append(r.place_id)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for i in ids:
        comps[find(i)].append(i)
    want = {i: (min(c), len(c)) for c in comps.values() for i in c}
    assert groups == want
    assert any(size > 1 for _, size in groups.values())


def test_each_shop_has_a_menu_or_a_menu_gap_never_both(spark, enrichment):
    with_menu = {r.shop_code for r in enrichment.menu_export.select("shop_code").collect()}
    missing = enrichment.missing_report.collect()
    no_menu = {r.shop_code for r in missing if r.failure_reason == "Menu Not Found"}
    ids = {r.place_id for r in enrichment.places.collect()}
    assert with_menu | no_menu == ids and not (with_menu & no_menu)
    linked = {r.shop_code for r in enrichment.links_export.collect()}
    no_links = {r.shop_code for r in missing if r.failure_reason == "Ordering Links Not Found"}
    assert linked | no_links == ids and not (linked & no_links)


def test_results_do_not_depend_on_partitioning(spark, folder):
    from placeloom.jobs.places import places
    from placeloom.operators.enrichment import Enrichment
    from placeloom.sources.tables import Tables

    def fresh_menu():
        t = Tables(spark, folder)
        e = Enrichment(places(t), t.web_captures, t.shop_overrides)
        return sorted(map(tuple, e.menu_export.collect()), key=str)

    a = fresh_menu()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = fresh_menu()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b and len(a) > 0


def test_recrawl_list_covers_uncaptured_and_is_consistent(spark, folder, enrichment):
    t_loc = spark.read.parquet(f"{folder}/search_locations.parquet")
    work = enrichment.recrawl_work_list(t_loc).collect()
    never = {(r.kind, r.request_key): r.needed_by for r in work if r.reason == "never_captured"}
    unc = {(r.kind, r.request_key): r.needed_by for r in enrichment.uncaptured_requests(t_loc).collect()}
    assert never == unc
    assert all(r.last_fetched_at is not None for r in work if r.reason != "never_captured")


def test_funnel_counts_agree_with_outputs(spark, enrichment):
    rows = enrichment.funnel_by_state().collect()
    assert sum(r.places for r in rows) == enrichment.places.count()
    assert sum(r.with_links for r in rows) == enrichment.links_export.count()
    shops_with_items = enrichment.menu_export.select("shop_code").distinct().count()
    assert sum(r.with_items for r in rows) == shops_with_items


@pytest.mark.parametrize("price,expected", [
    ("123456789012345", "123456789012345.00"), ("0" * 50 + "9" * 36 + ".994999", "9" * 36 + ".99"), ("9" * 36 + ".995", None), ("1" + "0" * 36, None), ("3.", "2.50"), ("0010.0050", "10.01"),
])
def test_price_stats_round_half_up_and_tolerate_wide_values(spark, price, expected):
    from placeloom.operators.enrichment import Enrichment

    e = Enrichment(spark.createDataFrame([("a", "A", "", "Salem", "MA", "")],
                                         "place_id string, name string, address string, city string, "
                                         "state string, website string"),
                   spark.createDataFrame([], "capture_id bigint, kind string, request_key string, status int, "
                                             "content_type string, body string, fetched_at timestamp"))
    e.__dict__["menu_export"] = spark.createDataFrame(
        [("A", "a", 0, "x", "", "1.005"), ("A", "a", 1, "y", "", "2.5"), ("A", "a", 2, "z", "", "n/a"), ("A", "a", 3, "w", "", price)],
        "shop_name string, shop_code string, item_ord int, name string, description string, price string")
    row = e.menu_price_stats_by_city().first()
    assert (row.items, row.shops) == (4, 1)
    assert str(row.min_price) == "1.01"
    assert row.max_price == (expected and Decimal(expected))
    values = [1.005, 2.5] + ([float(price)] if price[-1] != "." else [])
    assert row.avg_price == pytest.approx(sum(values) / len(values))


def test_enrichment_is_rebuilt_when_inputs_change(spark, data_dir, scratch):
    import os
    import shutil

    src = f"{data_dir}/sf0.001"
    for name in ("place_archives", "web_captures", "shop_overrides"):
        shutil.copyfile(f"{src}/{name}.parquet", f"{scratch}/{name}.parquet")
    first = restaurant.enrichment(spark, scratch)
    assert restaurant.enrichment(spark, scratch) is first
    rules = spark.read.parquet(f"{src}/shop_overrides.parquet").limit(0)
    rules.write.parquet(f"{scratch}/rules-empty")
    # Replace the rule table with an empty one of the same schema.
    empty = [f for f in os.listdir(f"{scratch}/rules-empty") if f.endswith(".parquet")][0]
    shutil.copyfile(f"{scratch}/rules-empty/{empty}", f"{scratch}/shop_overrides.parquet")
    second = restaurant.enrichment(spark, scratch)
    assert second is not first
    assert second.matches.count() == 0
