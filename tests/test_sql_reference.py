"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime
import decimal
import math

import duckdb
import pytest

from placeloom.jobs import captures, schools, streams

TABLES = ["nation", "customer", "web_captures", "map_elements", "search_locations", "curated_schools",
          "curated_gaps"]

CASES = [
    (captures.latest_captures, captures.LATEST_CAPTURES_SQL),
    (captures.capture_conflicts, captures.CAPTURE_CONFLICTS_SQL),
    (captures.capture_status_summary, captures.CAPTURE_STATUS_SUMMARY_SQL),
    (captures.capture_freshness, captures.CAPTURE_FRESHNESS_SQL),
    (captures.capture_body_size_profile, captures.CAPTURE_BODY_SIZE_PROFILE_SQL),
    (captures.capture_log_compaction, captures.CAPTURE_LOG_COMPACTION_SQL),
    (schools.area_resolution, schools.AREA_RESOLUTION_SQL),
    (schools.capped_location_schools, schools.CAPPED_LOCATION_SCHOOLS_SQL),
    (schools.new_school_rows, schools.NEW_SCHOOL_ROWS_SQL),
    (schools.school_directory, schools.SCHOOL_DIRECTORY_SQL),
    (schools.school_gap_report, schools.SCHOOL_GAP_REPORT_SQL),
    (schools.school_directory_full, schools.SCHOOL_DIRECTORY_FULL_SQL),
    (schools.school_duplicates_across_areas, schools.SCHOOL_DUPLICATES_ACROSS_AREAS_SQL),
    (schools.curated_school_duplicates, schools.CURATED_SCHOOL_DUPLICATES_SQL),
    (schools.location_alias_groups, schools.LOCATION_ALIAS_GROUPS_SQL),
    (schools.gap_counts_by_location, schools.GAP_COUNTS_BY_LOCATION_SQL),
    (schools.geocode_hit_ambiguity, schools.GEOCODE_HIT_AMBIGUITY_SQL),
    (schools.school_category_counts, schools.SCHOOL_CATEGORY_COUNTS_SQL),
    (schools.school_contact_completeness, schools.SCHOOL_CONTACT_COMPLETENESS_SQL),
    (schools.curated_vs_osm_changes, schools.CURATED_VS_OSM_CHANGES_SQL),
    (schools.stale_gap_rows, schools.STALE_GAP_ROWS_SQL),
    (streams.capture_stream_latest, captures.LATEST_CAPTURES_SQL),
    (streams.capture_stream_status_windows, streams.CAPTURE_STREAM_STATUS_WINDOWS_SQL),
    (streams.school_directory_stream, schools.SCHOOL_DIRECTORY_FULL_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = _sorted(con.sql(sql).fetchall())
    got = _sorted(job(spark, folder).collect())
    assert got == expected
