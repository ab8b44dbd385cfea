"""Versions of places over dated exports.  Places and files are made up for the tests."""

import datetime

from placeloom.operators.place_history import dated_rows, export_timeline, place_history

DAY = [datetime.datetime(2026, 1, d) for d in range(1, 7)]


def test_versions_and_timeline(spark):
    listing = spark.createDataFrame([("/b.zip", DAY[0]), ("/a.zip", DAY[1]), ("/c.zip", DAY[2]), ("/c2.zip", DAY[2]), ("/d.zip", DAY[3]), ("/broken.zip", DAY[4]), ("/x.txt", DAY[5])],
                                    "path string, modification_time timestamp")
    row = lambda archive, no, place, city, website="": (place, "Elm", "", city, "", website, archive, "m.csv", no)
    rows = spark.createDataFrame([
        row("/b.zip", 0, "p", "Salem"), row("/b.zip", 1, "p", "later row of the same file"),
        row("/a.zip", 0, "p", "Salem"),                               # nothing new
        row("/c2.zip", 0, "p", "second archive of that time"), row("/c.zip", 5, "p", "Lynn"),
        row("/d.zip", 0, "p", "Salem"),                               # a value that returns
        row("/a.zip", 1, "P", "Salem"), row("/d.zip", 1, "P", "Salem", "elm.example"),
    ], "place_id string, name string, address string, city string, state string, website string, archive string, member string, row_no bigint")
    dated = dated_rows(rows, listing)
    assert sorted((r.place_id, r.valid_from, r.valid_to, r.city, r.website) for r in place_history(dated).collect()) == [
        ("P", DAY[1], DAY[3], "Salem", ""), ("P", DAY[3], None, "Salem", "elm.example"),
        ("p", DAY[0], DAY[2], "Salem", ""), ("p", DAY[2], DAY[3], "Lynn", ""), ("p", DAY[3], None, "Salem", "")]
    assert sorted(map(tuple, export_timeline(dated, listing).collect())) == [
        (DAY[0], 1, 2, 1), (DAY[1], 1, 2, 1), (DAY[2], 2, 2, 0), (DAY[3], 1, 2, 0), (DAY[4], 1, 0, 0)]


def test_every_ingested_place_has_one_open_version(spark, data_dir):
    from placeloom.jobs import places

    for scale in ("sf0.001", "odd"):
        folder = f"{data_dir}/{scale}"
        history = places.place_history(spark, folder).collect()
        still = [r for r in history if r.valid_to is None]
        ids = {r.place_id for r in places.place_export_ingest(spark, folder).collect()}
        assert len(still) == len(ids) and {r.place_id for r in still} == ids
        times = places.place_ingest_member_timeline(spark, folder).collect()
        assert sum(r.places_first_seen for r in times) == len(ids) and len(history) >= len(ids)
        assert sum(r.rows_ingested for r in times) == places.place_rows_cleaned(spark, folder).count()
