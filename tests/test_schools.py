"""School directory rules on hand-built map elements, and the rerun idempotence of the school run.

The map elements, geocoder answers and curated rows here are made up for the tests.
"""

from placeloom.operators import schools as sch

EL_SCHEMA = "area_id bigint, seq bigint, osm_type string, osm_id bigint, tags map<string,string>"
AREA_SCHEMA = "loc_ord bigint, location string, area_id bigint, outcome string"


def test_fields_classification_and_cap(spark):
    areas = spark.createDataFrame([(0, "Salem", 3600000042, "resolved"), (1, "Nowhere", None, "no_hit")],
                                  AREA_SCHEMA)
    els = [
        (3600000042, 1, "node", 1, {"amenity": "school"}),
        (3600000042, 2, "node", 2, {"amenity": "school", "name": ""}),
        (3600000042, 3, "node", 3, {"amenity": "school", "name": "Elm Academy"}),
        (3600000042, 4, "way", 4, {"amenity": "school", "name": "Private High School", "website": "w",
                                   "contact:phone": "555"}),
        (3600000042, 5, "node", 5, {"amenity": "school", "name": "Republic Academy", "phone": "",
                                    "contact:phone": "555", "addr:housenumber": "5", "addr:street": "Elm St",
                                    "addr:postcode": "01970"}),
        (3600000042, 6, "node", 6, {"amenity": "School", "name": "Capital"}),
        (3600000042, 7, "node", 7, {"amenity": "school", "name": "Gap", "addr:city": ""}),
    ] + [(3600000042, 10 + i, "node", 10 + i, {"amenity": "school", "name": f"S{i}"}) for i in range(12)]
    els.append(els[3])  # an exact repeat
    elements = spark.createDataFrame(els, EL_SCHEMA)
    capped = sch.capped_location_schools(areas, elements)
    rows = {r.rank: r for r in capped.collect()}
    assert sorted(rows) == list(range(1, 11))
    assert (rows[1].school, rows[1].city, rows[1].address) == ("Elm Academy", "Salem", "Salem")
    assert rows[3].phone == "" and rows[3].address == "5, Elm St, Salem, 01970"
    assert rows[4].address == "" and rows[4].city == ""
    new = {r.school: r for r in sch.new_school_rows(capped).collect()}
    assert (new["Elm Academy"].category, new["Elm Academy"].description,
            new["Elm Academy"].verification_status) == ("Schools", "School in Salem", "Unverified")
    assert (new["Private High School"].category, new["Private High School"].verification_status) == (
        "Private Schools", "Verified")
    assert new["Republic Academy"].category == "Public Schools"
    gaps = {(r.location, r.school_name, r.missing_fields) for r in
            sch.gap_rows(areas.select("loc_ord", "location"), capped).collect()}
    assert ("Salem", "Elm Academy", "Website, Phone") in gaps
    assert ("Salem", "Gap", "Website, Phone, Address") in gaps
    assert ("Nowhere", "N/A", "All") in gaps


def test_prior_rows_win_and_rerun_changes_nothing(spark, scratch):
    from placeloom.plans import school as plan
    from placeloom.plans.outputs import read_output
    locs = spark.createDataFrame([(0, "Salem")], "loc_ord bigint, location string")
    import datetime
    caps = spark.createDataFrame(
        [(1, "geocode", "Salem", 200, "application/json", '[{"osm_id": 42, "osm_type": "relation"}]',
          datetime.datetime(2026, 1, 1))],
        "capture_id bigint, kind string, request_key string, status int, content_type string, body string, "
        "fetched_at timestamp")
    els = spark.createDataFrame([(3600000042, 1, "node", 1, {"amenity": "school", "name": "Elm Academy"}),
                                 (3600000042, 2, "node", 2, {"amenity": "school", "name": "Oak School",
                                                             "website": "w", "phone": "p"})], EL_SCHEMA)
    prior = spark.createDataFrame([(0, "Elm Academy", "Salem", "Schools", "https://elm", "curated", "Verified",
                                    "1 Main", "555")],
                                  "sheet_row bigint, School string, City string, Category string, Website string, "
                                  "Description string, `Verification Status` string, Address string, Phone string")
    prior.write.parquet(f"{scratch}/p0/Schools")
    first = plan.run(spark, locs, caps, els, f"{scratch}/p0", f"{scratch}/out1")
    got = {r["School"]: r for r in read_output(spark, first["Schools"]).collect()}
    assert got["Elm Academy"]["Description"] == "curated"
    assert set(got) == {"Elm Academy", "Oak School"}
    second = plan.run(spark, locs, caps, els, f"{scratch}/out1", f"{scratch}/out2")
    for name in ("Schools", "Missing Data Report"):
        a = sorted(map(tuple, read_output(spark, first[name]).collect()), key=str)
        b = sorted(map(tuple, read_output(spark, second[name]).collect()), key=str)
        assert a == b


def test_stale_gap_rows_flags_contradicted_prior_rows(spark):
    areas = spark.createDataFrame([(0, "Salem", 3600000042, "resolved")], AREA_SCHEMA)
    elements = spark.createDataFrame([
        (3600000042, 1, "node", 1, {"amenity": "school", "name": "Oak School", "website": "w", "phone": "p"}),
        (3600000042, 2, "node", 2, {"amenity": "school", "name": "Elm School"}),
    ], EL_SCHEMA)
    capped = sch.capped_location_schools(areas, elements)
    gaps = spark.createDataFrame([
        (0, "Salem", "Oak School", "Phone", "Data not provided by OpenStreetMap"),
        (1, "Salem", "Elm School", "Website", None),
        (2, "Salem", "N/A", "All", None),
        (3, "Boston", "Oak School", "Phone", None),
        (4, "Salem", None, "Phone", None),
    ], "sheet_row bigint, location string, school_name string, missing_fields string, reason string")
    got = [tuple(r) for r in sch.stale_gap_rows(gaps, capped).collect()]
    assert got == [(0, "Salem", "Oak School", "Phone")]
