"""Round trips: inputs rendered from the shared tables go through the real passes unchanged.

Customer rows become zipped CSV and JSON exports with varied headers; each
customer's line items become a menu page.  The expected results are computed
independently, by brute force in Python or in SQL over the same tables.
"""

import io
import json
import zipfile

import duckdb

from placeloom.operators import menus as mn
from placeloom.operators import places as plc
from placeloom.operators.pages import flatten
from placeloom.sources.archives import archive_entries

CSV_HEADERS = ["PlaceID", "Shop_Name", "Formatted_Address", "City", "State", "Website"]
JSON_KEYS = ["place_id", "name", "address", "city", "state", "website"]


def _customers(folder):
    return duckdb.sql(f"""
        SELECT c.c_custkey, c.c_name, c.c_mktsegment, n.n_name, c.c_nationkey
        FROM read_parquet('{folder}/customer.parquet') c
        LEFT JOIN read_parquet('{folder}/nation.parquet') n ON n.n_nationkey = c.c_nationkey
        ORDER BY c.c_custkey""").fetchall()


def _render_row(k, name, segment, nation):
    pid = f"P{k - 1 if k % 10 == 9 else k}"
    nm = "" if k % 17 == 0 else ("nan" if k % 19 == 0 else name)
    addr = "" if k % 6 == 0 else f"  {k} Main St "
    site = "" if k % 7 == 0 else (f"shop{k}.example" if k % 3 == 0 else f"https://shop{k}.example/")
    return [pid, nm, addr, nation or "", segment or "", site]


def test_zip_exports_round_trip(spark, data_dir):
    rows = _customers(f"{data_dir}/sf0.001")
    by_nation = {}
    for k, name, seg, nation, nk in rows:
        by_nation.setdefault(nk, []).append(_render_row(k, name, seg, nation))
    listing, rendered = [], []
    for nk, prow in sorted(by_nation.items(), key=lambda kv: str(kv[0])):
        archive = f"file:/exports/nation_{nk}.zip"
        half = len(prow) // 2
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            csv_text = ",".join(CSV_HEADERS) + "\n" + "".join(
                ",".join(f'"{v}"' for v in r) + "\n" for r in prow[:half])
            z.writestr("a/places.csv", csv_text)
            z.writestr("b/places.jsonl", "".join(json.dumps(dict(zip(JSON_KEYS, r))) + "\n" for r in prow[half:]))
        listing.append((archive, buf.getvalue()))
        rendered += [(archive, "a/places.csv", i, r) for i, r in enumerate(prow[:half])]
        rendered += [(archive, "b/places.jsonl", i, r) for i, r in enumerate(prow[half:])]
    df = spark.createDataFrame(listing, "path string, content binary")
    got = {r.place_id: (r.name, r.address, r.city, r.state, r.website, r.archive, r.member, r.row_no)
           for r in plc.dedupe_places(plc.place_rows_cleaned(archive_entries(df))).collect()}
    want = {}
    for archive, member, i, r in sorted(rendered, key=lambda x: (x[0], x[1], x[2])):
        pid, name, addr, city, state, site = [v.strip() for v in r]
        if pid in ("", "nan") or name in ("", "nan") or pid in want:
            continue
        want[pid] = (name, addr, city, state, site, archive, member, i)
    assert got == want


MENU_SQL = """
WITH lines AS (
  SELECT o.o_custkey AS custkey, l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_suppkey,
         p.p_name AS name, p.p_type AS description, CAST(p.p_size % 3 AS VARCHAR) || '.50' AS price
  FROM read_parquet('{f}/lineitem.parquet') l
  JOIN read_parquet('{f}/orders.parquet') o ON o.o_orderkey = l.l_orderkey
  JOIN read_parquet('{f}/part.parquet') p ON p.p_partkey = l.l_partkey),
ranked AS (SELECT *, row_number() OVER (PARTITION BY custkey
                 ORDER BY l_orderkey, l_linenumber, l_partkey, l_suppkey) AS pos FROM lines)
SELECT * FROM ranked ORDER BY custkey, pos
"""


def test_menu_pages_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = duckdb.sql(MENU_SQL.format(f=folder)).fetchall()
    pages = {}
    for custkey, *_, name, desc, price, pos in lines:
        pages.setdefault(custkey, []).append((name, desc, price))
    html = {k: "<html><body><ul>" + "".join(
        f"<li><b>{n}</b><i>{d}</i><span>${p}</span></li>" for n, d, p in items) + "</ul></body></html>"
        for k, items in pages.items()}
    src = spark.createDataFrame([(k, f"http://shop{k}.example/menu", b) for k, b in html.items()],
                                "capture_id bigint, url string, body string")
    rows = flatten(src, anchors=False).selectExpr("CAST(capture_id AS STRING) AS page_url", "texts", "mentions")
    items = mn.page_menu_items(mn.menu_item_candidates(rows))
    got = sorted((int(r.page_url), r.item_ord, r.name, r.description, r.price) for r in items.collect())
    want = []
    for k, its in pages.items():
        seen, n = set(), 0
        for name, desc, price in its[:15]:
            if (name.lower(), price) in seen:
                continue
            seen.add((name.lower(), price))
            want.append((k, n, name, desc, price))
            n += 1
    assert got == sorted(want)
