"""Fuzzy school links against comparing all names of a city.  Schools and cities are made up for the tests."""

import random
import re

from placeloom.jobs.schools import school_directory
from placeloom.operators.school_links import curated_school_links, refreshed_schools
from placeloom.plans import school
from placeloom.sources.tables import Tables


def fold(text):
    return re.sub(r"[\s\x1c-\x1f]+", " ", text.lower()).strip()


def cut(name):
    return {name[i:i + 3] for i in range(max(1, len(name) - 2))}


def brute(curated, candidates):
    out = []
    for row, school, city in curated:
        if not fold(school or "") or not fold(city or ""):
            continue
        a, best = fold(school), None
        for loc, seq, kind, osm, name, where in candidates:
            b = fold(name)
            if fold(where or "") == fold(city) and re.findall("[0-9]+", a) == re.findall("[0-9]+", b):
                common, either = len(cut(a) & cut(b)), len(cut(a) | cut(b))
                if 5 * common >= 3 * either:
                    best = min(best or (1,), (-common / either, loc, seq, kind, osm, name))
        if best:
            out.append((row, *best[1:], -best[0]))
    return sorted(out)


def test_equals_comparing_all_names(spark):
    rng = random.Random(2)
    words = ["Elm", "Oak", "Saint", "St.", "Mary", "North", "High", "School", "Primary", "Academy", "No", "4", "5", "École", "ß"]
    name = lambda: rng.choice([" ", "  ", " "]).join(rng.sample(words, rng.randrange(1, 6)))
    cities = ["Salem", "salem ", "Lynn", "", None, "Très Loin"]
    candidates = [(rng.randrange(3), i, "node", i, name(), rng.choice(cities)) for i in range(400)] + [(0, 900, "way", 1, " ", "Salem"), (0, 901, "way", 2, "Ab", "Salem")]
    curated = [(i, rng.choice([name(), name(), candidates[i][4].upper() + rng.choice(["", "s", " 4"])]), rng.choice(cities)) for i in range(200)]
    curated += [(900, None, "Salem"), (901, "ab", "SALEM"), (902, " ", "Salem")]
    got = curated_school_links(spark.createDataFrame(curated, "sheet_row bigint, school string, city string"),
                               spark.createDataFrame(candidates, "loc_ord bigint, seq bigint, osm_type string, osm_id bigint, school string, city string"))
    got, want = sorted(map(tuple, got.collect())), brute(curated, candidates)
    assert len(want) > 40 and got == want


def test_refreshed_schools(spark):
    columns = "sheet_row long, school string, city string, category string, website string, description string, verification_status string, address string, phone string"
    curated = spark.createDataFrame([
        (0, "Oak Hill School", "Salem", "Schools", None, " ", "Unverified", "", "1"),
        (1, "Oak Hill School", "Salem", "Schools", "own", "d", "Unverified", "a", "2"),
        (2, "Elm School", "Salem", None, None, None, None, None, None),
        (3, None, None, None, None, None, None, None, None),
    ], columns)
    found = spark.createDataFrame([(0, 5, "node", 1, "Oak Hill Schol", "salem", "w", "5", "addr", "desc"), (0, 6, "node", 2, "Elm School", "Salem", "", "", "Salem", "")],
                                  "loc_ord long, seq long, osm_type string, osm_id long, school string, city string, website string, phone string, address string, description string")
    got = refreshed_schools(curated, found)
    assert [tuple(r) for r in got.orderBy("sheet_row").collect()] == [
        (0, "Oak Hill School", "Salem", "Schools", "w", " ", "Verified", "addr", "1", ["website", "address"]),
        (1, "Oak Hill School", "Salem", "Schools", "own", "d", "Unverified", "a", "2", []),
        (2, "Elm School", "Salem", None, None, None, None, "Salem", None, ["address"]),
        (3, None, None, None, None, None, None, None, None, []),
    ]
    assert refreshed_schools(got.drop("filled"), found).filter("size(filled) > 0").count() == 0


def test_a_run_takes_refreshed_sheets(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    t.curated_schools.write.parquet(f"{scratch}/prior/Schools")
    t.curated_gaps.write.parquet(f"{scratch}/prior/Missing Data Report")
    school.refresh_prior(spark, t.search_locations, t.web_captures, t.map_elements, f"{scratch}/prior", f"{scratch}/refreshed")
    prior = school.prior_tables(spark, f"{scratch}/refreshed")
    assert prior["Schools"].count() == t.curated_schools.count() and prior["Missing Data Report"].count() == t.curated_gaps.count()
    schools, _ = school.build(t.search_locations, t.web_captures, t.map_elements, prior["Schools"], prior["Missing Data Report"])
    assert schools.count() == school_directory(spark, f"{data_dir}/sf0.001").count()
