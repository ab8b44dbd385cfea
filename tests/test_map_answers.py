"""Captured map answers as the school flow's element table.  All answers, areas and schools are made up for the tests."""

import datetime
import json

from placeloom.operators.map_answers import answer_elements, map_answers, unusable_areas
from placeloom.plans import school as plan
from placeloom.plans.outputs import read_output

CAPTURES = "capture_id bigint, kind string, request_key string, status int, content_type string, body string, fetched_at timestamp"


def log(spark, rows):
    """(kind, key, status, body, day) as a capture log."""
    return spark.createDataFrame([(i, kind, key, status, None, body, datetime.datetime(2026, 1, day)) for i, (kind, key, status, body, day) in enumerate(rows)], CAPTURES)


def test_latest_answers_are_unpacked_whole_or_not_at_all(spark):
    school = {"type": "node", "id": 7, "lat": 1.5, "tags": {"amenity": "school", "name": "Élan \"A\"", "levels": 2, "note": None}}
    good = json.dumps({"remark": "cut short", "elements": [school, school, {"type": "way", "id": 1 << 70}, {"id": True, "tags": []}]})
    captures = log(spark, [
        ("overpass", "10", 200, '{"elements": []}', 1), ("overpass", "10", 200, good, 2),
        ("overpass", "11", 200, good, 1), ("overpass", "11", None, None, 2),
        ("overpass", "12", 200, good, 1), ("overpass", "12", 429, "busy", 1),
        ("overpass", "13", 200, good[:-5], 1), ("overpass", "14", 200, good + " {}", 1), ("overpass", "15", 200, "[]", 1),
        ("overpass", "16", 200, '{"elements": [1]}', 1), ("overpass", "17", 200, '{"elements": null}', 1), ("overpass", "18", 200, "{}", 1),
        ("overpass", "19", 200, '{"a": NaN}', 1), ("overpass", "20", 200, None, 1), ("overpass", "21", 302, '{"elements": [{"tags": {"\\ud800": "x"}}]}', 1),
        ("overpass", "010", 200, good, 1), ("overpass", "0", 200, good, 1), ("overpass", "9" * 19, 200, good, 1), ("overpass", "10\n", 200, good, 1), ("get", "22", 200, good, 1)])
    answers = map_answers(captures.unionByName(captures))
    tags = {"amenity": "school", "name": "Élan \"A\"", "levels": "2", "note": None}
    assert sorted(map(tuple, answer_elements(answers).collect()), key=str) == [
        (10, 0, "node", 7, tags), (10, 1, "node", 7, tags), (10, 2, "way", None, {}), (10, 3, None, None, {}), (21, 0, None, None, {"?": "x"})]
    assert dict(map(tuple, unusable_areas(answers).collect())) == {
        11: "raised", 12: "http_error", 13: "not_json", 14: "not_json", 15: "not_an_object", 16: "bad_elements", 17: "bad_elements", 19: "not_json", 20: "no_body"}


def test_school_flow_runs_from_captures_alone(spark, scratch):
    areas = log(spark, [("geocode", "Salem", 200, '[{"osm_id": 1, "osm_type": "relation"}]', 1), ("geocode", "Lynn", 200, '[{"osm_id": 2, "osm_type": "relation"}]', 1)])
    answer = json.dumps({"elements": [{"type": "node", "id": 5, "tags": {"amenity": "school", "name": "Elm School", "phone": "1"}}]})
    answers = log(spark, [("overpass", "3600000001", 200, answer, 1), ("overpass", "3600000002", 504, None, 1)])
    locations = spark.createDataFrame([(0, "Salem"), (1, "Lynn")], "loc_ord bigint, location string")
    paths = plan.run_from_captures(spark, locations, areas, answers, None, scratch)
    read = lambda name: read_output(spark, paths[name])
    assert [(r.School, r.City) for r in read("Schools").collect()] == [("Elm School", "Salem")]
    assert {(r.Location, r["Missing Field(s)"]) for r in read("Missing Data Report").collect()} == {("Salem", "Website"), ("Lynn", "All")}
    assert [tuple(r) for r in read("unusable_areas").collect()] == [(3600000002, "http_error")]
