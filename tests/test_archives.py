"""Decoding export archives: formats, quirks and skipped inputs.

The archives, members and places here are made up for the tests, some deliberately broken.
"""

import io
import zipfile

from placeloom.operators import places as plc
from placeloom.sources import archives as arc


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _listing(spark, archives):
    return spark.createDataFrame(list(archives.items()), "path string, content binary")


def test_csv_and_json_decoding_rules():
    cols, rows = arc.decode_csv("\ufeffplace_id,name,city\r\n007,Oak,N/A\r\n\r\n008,Elm\r\n".encode())
    assert cols == ["place_id", "name", "city"]
    assert rows == [["007", "Oak", None], ["008", "Elm", None]]
    cols, rows = arc.decode_json(b'{"a": 1, "b": null}\n\n{"c": [1, {"d": true}], "a": 2.50}\n')
    assert cols == ["a", "b", "c"]
    assert rows == [["1", None, None], ["2.50", None, '[1,{"d":true}]']]
    cols, rows = arc.decode_json(b'[{"x": "y"}]')
    assert rows == [["y"]]


def test_bad_members_and_archives_are_reported(spark):
    good = _zip({
        "d/e/a.csv": b"PlaceID,Shop_Name,Formatted_Address,City,State,Website\n p1 , Oak Deli ,,Salem,MA,oak.example\n",
        "x.CSV": b"place_id,name\nq,Q\n",
        "notes.txt": b"hello",
        "inner.zip": _zip({"z.csv": b"place_id,name\nz,Z\n"}),
        "ragged.csv": b"place_id,name\nr,R,extra\n",
        "lines.json": b'{"place_id": "j1", "name": "Jay"}\n{"place_id": "j2", bad\n',
        "space.json": b' [{"place_id": "s1", "name": "Ess"}]',
        "arr.jsonl": b'[{"place_id": "a1", "name": "Ay"}]',
        "ids.csv": b"id,name\n1,A\n",
        "county.csv": b"place_id,name,county_name\nc1,Cee,Kent County\n",
    })
    # bad.zip is a deliberately truncated archive, made up for the test.
    listing = _listing(spark, {"file:/x/good.zip": good, "file:/x/bad.zip": b"PK\x03\x04trunc",
                               "file:/x/UPPER.ZIP": good})
    entries = arc.archive_entries(listing)
    listing_rows = {(r.archive, r.member, r.format) for r in arc.archive_member_listing(listing).collect()}
    assert ("file:/x/good.zip", "x.CSV", None) in listing_rows
    assert not any(r[0] == "file:/x/UPPER.ZIP" for r in listing_rows)
    errors = {(r.archive, r.member, r.reason) for r in plc.place_ingest_errors(entries).collect()}
    assert errors == {
        ("file:/x/bad.zip", None, "bad_archive"),
        ("file:/x/good.zip", "ragged.csv", "bad_csv"),
        ("file:/x/good.zip", "lines.json", "bad_json"),
        ("file:/x/good.zip", "space.json", "bad_json"),
        ("file:/x/good.zip", "ids.csv", "no_id_or_name"),
    }
    places = {r.place_id: r for r in plc.dedupe_places(plc.place_rows_cleaned(entries)).collect()}
    assert set(places) == {"p1", "a1", "c1"}
    assert (places["p1"].name, places["p1"].address, places["p1"].city) == ("Oak Deli", "", "Salem")
    assert places["c1"].name == "Kent County"


def test_first_listing_wins_and_blank_names_drop(spark):
    z1 = _zip({"a.csv": b"place_id,name\np1,\np1,nan\np2,B\n"})
    z2 = _zip({"a.csv": b"place_id,name\np1,A\np2,C\n"})
    entries = arc.archive_entries(_listing(spark, {"file:/x/1.zip": z1, "file:/x/2.zip": z2}))
    got = {r.place_id: (r.name, r.archive) for r in plc.dedupe_places(plc.place_rows_cleaned(entries)).collect()}
    assert got == {"p1": ("A", "file:/x/2.zip"), "p2": ("B", "file:/x/1.zip")}


def test_column_roles_last_header_wins(spark):
    z = _zip({"m.csv": b"Place ID,place_id,name,county_name,capacity\n1,2,3,4,5\n"})
    entries = arc.archive_entries(_listing(spark, {"file:/x/r.zip": z}))
    roles = {r.role: (r.header, r.position) for r in plc.place_column_roles(entries).collect()}
    assert roles == {"place_id": ("place_id", 1), "name": ("county_name", 3), "city": ("capacity", 4)}


def test_explicit_roles_override_substring_rules(spark):
    z = _zip({"m.csv": b"place_id,name,county_name\np1,Oak,Kent\n"})
    entries = arc.archive_entries(_listing(spark, {"file:/x/r.zip": z}))
    default = plc.place_rows_cleaned(entries).first()
    assert default.name == "Kent"
    mapped = plc.place_rows_cleaned(entries, {"county_name": None, "name": "name"}).first()
    assert mapped.name == "Oak"


def test_repeated_member_name_keeps_the_later_entry(spark):
    import warnings
    buf = io.BytesIO()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("a.csv", b"place_id,name\np1,Old\n")
            z.writestr("a.csv", b"place_id,name\np1,New\n")
    listing = _listing(spark, {"file:/x/d.zip": buf.getvalue()})
    entries = arc.archive_entries(listing)
    assert arc.archive_member_listing(listing).count() == 1
    assert plc.place_rows_cleaned(entries).first().name == "New"


def test_listing_equals_the_heads_of_decoded_members(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        listing = spark.read.parquet(f"{data_dir}/{scale}/place_archives.parquet")
        heads = arc.member_heads(arc.archive_entries(listing)).filter("member is not null").select("archive", "member", "format", "bytes")
        assert sorted(map(tuple, heads.collect()), key=str) == sorted(map(tuple, arc.archive_member_listing(listing).collect()), key=str)
