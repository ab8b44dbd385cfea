"""The restaurant run writes every labelled output, replaces old output and keeps schemas when empty.

Shops, pages, store URLs and the override rule are made up for the tests.
"""

import datetime
import io
import os
import zipfile

from placeloom.plans import restaurant
from placeloom.plans.outputs import read_output

CAPTURE_SCHEMA = ("capture_id bigint, kind string, request_key string, status int, content_type string, "
                  "body string, fetched_at timestamp")
RULE_SCHEMA = ("priority int, name_contains string, items array<struct<name:string,description:string,"
               "price:string>>, ubereats string, doordash string, grubhub string")


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _inputs(spark, with_places=True):
    csv = (b"place_id,name,address,city,state,website\n"
           b"s1,Lantern Tea House,1 Main,Salem,MA,lantern.example\n"
           b"s2,Oak Deli,2 Main,Salem,MA,oak.example\n"
           b"s3,Unknown Cafe,3 Main,Lynn,MA,\n") if with_places else b"place_id,name\n"
    listing = spark.createDataFrame([("file:/exports/a.zip", _zip({"places.csv": csv}))],
                                    "path string, content binary")
    t0 = datetime.datetime(2026, 1, 1)
    home = ('<html><body><a href="/menu">Menu</a><ul><li><b>Soup</b><i>hot</i><span>$4.50</span></li>'
            '</ul></body></html>')
    menu = '<ul><li><b>Bagel</b><span>$2</span></li><li><b>Bagel</b><span>$2</span></li></ul>'
    caps = spark.createDataFrame([
        (1, "get", "http://oak.example", 200, "text/html", home, t0),
        (2, "get", "http://oak.example/menu", 200, "text/html", menu, t0),
        (3, "search", "Oak Deli 2 Main Salem doordash", 200, "text/html",
         '<a class="result__url" href="https://doordash.com/store/oak">x</a>', t0),
        (4, "head", "https://doordash.com/store/oak", 200, None, None, t0),
    ], CAPTURE_SCHEMA)
    # Made-up override rule for the test.
    rules = spark.createDataFrame([(10, "lantern tea", [("Jasmine Tea", "hot", "4.75")],
                                    "https://www.ubereats.com/store/lantern/1", "", "")], RULE_SCHEMA)
    return listing, caps, rules


def test_run_writes_labelled_outputs(spark, scratch):
    listing, caps, rules = _inputs(spark)
    out = f"{scratch}/restaurant/output"
    paths = restaurant.run(spark, listing, caps, rules, out)
    assert paths["missing_report"] == f"{scratch}/restaurant/missing_report"
    menu = read_output(spark, paths["menu_data"])
    assert menu.columns == ["Shop Name", "Shop Code (Place Id)", "Name", "Description", "Price", "item_ord"]
    got = {(r["Shop Code (Place Id)"], r["Name"], r["Price"]) for r in menu.collect()}
    assert got == {("s1", "Jasmine Tea", "4.75"), ("s2", "Bagel", "2")}
    links = read_output(spark, paths["External Shop Links Sheet"])
    assert links.columns == ["Shop Name", "Shop Code", "Ubareats Links", "Doordash Links"]
    assert {(r["Shop Code"], r["Ubareats Links"], r["Doordash Links"]) for r in links.collect()} == {
        ("s1", "https://www.ubereats.com/store/lantern/1", ""), ("s2", "", "https://doordash.com/store/oak")}
    missing = {(r["Shop Code"], r["Failure Reason"]) for r in read_output(spark, paths["missing_report"]).collect()}
    assert missing == {("s3", "Menu Not Found"), ("s3", "Ordering Links Not Found")}
    # A second run replaces the output instead of adding to it.
    restaurant.run(spark, listing, caps, rules, out)
    assert read_output(spark, paths["menu_data"]).count() == 2


def test_empty_input_keeps_schemas(spark, scratch):
    listing, caps, rules = _inputs(spark, with_places=False)
    paths = restaurant.run(spark, listing, caps, rules, f"{scratch}/o/output")
    for name in ["menu_data", "ordering_links", "Menu Sheet", "External Shop Links Sheet", "missing_report"]:
        df = read_output(spark, paths[name])
        assert df.count() == 0 and len(df.columns) >= 4
        assert os.path.isdir(paths[name])


def test_command_line_runs_the_school_flow(spark, data_dir, scratch):
    from placeloom import cli

    folder = f"{data_dir}/sf0.001"
    paths = cli.main(["school", "--locations", f"{folder}/search_locations.parquet",
                      "--captures", f"{folder}/web_captures.parquet", "--elements", f"{folder}/map_elements.parquet",
                      "--output", f"{scratch}/school"])
    assert read_output(spark, paths["Schools"]).columns[:2] == ["School", "City"]
