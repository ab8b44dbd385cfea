"""One bad input never stops a run: it is reported or read leniently, and everything beside it survives.

All archives, pages, answers and rows here are made up for the tests, most of them deliberately broken.
"""

import datetime
import io
import os
import zipfile

from placeloom.functions.html import page_rows
from placeloom.jobs import captures, streams
from placeloom.operators import captures as cap
from placeloom.operators import places as plc
from placeloom.operators import schools as sch
from placeloom.operators.enrichment import Enrichment
from placeloom.plans.outputs import read_output, write_output
from placeloom.sources import archives as arc

CAPTURES = "capture_id bigint, kind string, request_key string, status int, content_type string, body string, fetched_at timestamp"


def test_odd_members_beside_good_ones(spark):
    long = "x" * 200_000
    members = {"a.csv": f"place_id,name\n1,{long}\n", "b.json": "[" * 50_000, "c.json": '[{"place_id": "3", "name": "half \\ud800 pair", "\\udc00": 1}]',
               "d.jsonl": '{"place_id": "4", "name": ' + '{"a":' * 3000 + "1" + "}" * 3000 + "}", "e.csv": "place_id,name\n5,Oak\n"}
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    entries = arc.archive_entries(spark.createDataFrame([("good.zip", data.getvalue()), ("bad.zip", b"PK")], "path string, content binary"))
    assert {r.place_id: r.name for r in plc.place_rows_cleaned(entries).collect()} == {"1": long, "3": "half � pair", "5": "Oak"}
    errors = [r.asDict() for r in plc.place_ingest_errors(entries).collect()]
    assert len(errors) == 3 and sum("bad_json" in r.values() for r in errors) == 2


def test_marked_sections_that_open_nothing():
    for odd in ("<![foo[x]]>", "<![", "<![ >", "<![if IE]>", "<![CDATA["):
        rows = list(page_rows(1, "http://a.example/", f'<a href="/menu">Menu</a><p>$4</p>{odd}', texts=True))
        assert [r[1] for r in rows] == ["a", "p"], odd
    rows = list(page_rows(1, "http://a.example/", '<![if IE]><a href="/x">x</a><![endif]>', mentions=False))
    assert [r[5] for r in rows] == ["/x"]


def test_malformed_menu_link_leaves_a_shop_without_menu(spark):
    now = datetime.datetime(2026, 1, 1)
    places = spark.createDataFrame([("a", "A", "", "", "", "a.example"), ("b", "B", "", "", "", "b.example")],
                                   "place_id string, name string, address string, city string, state string, website string")
    body = '<a href="{}">menu</a><ul><li><b>Home Soup</b><span>$4</span></li></ul>'
    pages = [(1, "get", "http://a.example", 200, "text/html", body.format("http://[menu"), now), (2, "get", "http://b.example", 200, "text/html", body.format("//[menu"), now)]
    e = Enrichment(places, spark.createDataFrame(pages, CAPTURES), None)
    assert {r.place_id: (r.page_url, r.branch) for r in e.menu_pages.collect()} == {"a": (None, "link_raised"), "b": (None, "link_raised")}
    assert {r.menu_url for r in e.menu_links.collect()} == {"http://[menu"}
    assert e.page_items.count() == 0


def test_geocoder_answers_that_are_not_one_json_array(spark):
    now = datetime.datetime(2026, 1, 1)
    bodies = {'[{"osm_id": 42}]\n': "resolved", '[{"osm_id": 42}] junk': "bad_payload", "[] x": "bad_payload", "[],[]": "bad_payload", '[], "a": 1': "bad_payload",
              "[]": "no_hit", " null ": "no_hit", '[{"osm_id": 9223372036854775807}]': "bad_payload", '[{"osm_id": 1}': "bad_payload"}
    rows = [(i, "geocode", f"town {i}", 200, "application/json", body, now) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, CAPTURES)
    locations = spark.createDataFrame([(i, f"town {i}") for i in range(len(bodies))], "loc_ord bigint, location string")
    got = sch.area_resolution(locations, cap.capture_index(pages), pages).orderBy("loc_ord").collect()
    assert [r.outcome for r in got] == list(bodies.values())
    assert got[0].area_id == 3_600_000_042


def test_streams_read_a_table_of_part_files(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.001/web_captures.parquet")
    table.repartition(3).write.parquet(f"{scratch}/web_captures.parquet")
    assert len([f for f in os.listdir(f"{scratch}/web_captures.parquet") if f.startswith("part")]) == 3
    parts = {tuple(r) for r in streams.capture_stream_latest(spark, scratch).collect()}
    assert parts and parts == {tuple(r) for r in captures.latest_captures(spark, scratch).collect()}
    assert parts == {tuple(r) for r in streams.capture_stream_latest(spark, f"{data_dir}/sf0.001").collect()}


def test_csv_outputs_come_back_as_they_were(spark, scratch):
    rows = [(' edge "spaces" ', "two\nlines, and a comma"), ("", None), ("x", ""), ("back\\slash\\", '"'), ("\ttab\t", "a\n\nb")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_output(df, f"{scratch}/out", "csv")
    assert sorted(map(tuple, read_output(spark, f"{scratch}/out", "csv").collect()), key=str) == sorted(rows, key=str)
