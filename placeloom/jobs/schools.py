"""School directory jobs over search_locations, web_captures, map_elements and the curated sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.jobs.captures import LATEST_CAPTURES_SQL
from placeloom.operators import captures as cap
from placeloom.operators import map_answers as ans
from placeloom.operators import school_links as sl
from placeloom.operators import schools as sch
from placeloom.session import materialize
from placeloom.sources.tables import Tables, input_signature


# Resolved-area tables already written in this process, by session, folder and input signature.
_AREAS: dict[tuple, DataFrame] = {}
_AREA_INPUTS = ("search_locations", "web_captures")


def _areas(t: Tables) -> DataFrame:
    """Resolved locations, written once under spark.checkpoint.dir and shared by the jobs of a session.

    The table has one row per searched location; read back from its files it
    carries its real size, so the planner can broadcast it into the join with
    the much larger map elements instead of shuffling them.  A change to the
    input files starts a new build.
    """
    key = (t.spark.sparkContext.applicationId, t.folder, input_signature(t.spark, t.folder, _AREA_INPUTS))
    areas = _AREAS.get(key)
    if areas is None:
        latest = cap.capture_index(t.web_captures)
        areas = materialize(sch.area_resolution(t.search_locations, latest, t.web_captures), "areas")
        _AREAS[key] = areas
    return areas


def _capped(t: Tables) -> DataFrame:
    return sch.capped_location_schools(_areas(t), t.map_elements)


def area_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each searched location resolved to a map area from its geocoder capture, or why not."""
    return _areas(Tables(spark, folder)).select("loc_ord", "location", "area_id", "outcome")


def capped_location_schools(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten named schools of each resolved location, with fields read from tags."""
    return _capped(Tables(spark, folder))


def new_school_rows(spark: SparkSession, folder: str) -> DataFrame:
    """This run's classified directory rows, before the merge with curated rows."""
    return sch.new_school_rows(_capped(Tables(spark, folder)))


def school_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The Schools directory: curated rows, then new rows, first per (school, city)."""
    t = Tables(spark, folder)
    return sch.school_directory(t.curated_schools, sch.new_school_rows(_capped(t)))


def school_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Missing Data Report: curated rows, then schools lacking contact fields and empty locations."""
    t = Tables(spark, folder)
    return sch.school_gap_report(t.curated_gaps, sch.gap_rows(t.search_locations, _capped(t)))


def school_directory_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every named school of every resolved location, classified, without cap or curated rows."""
    t = Tables(spark, folder)
    return sch.school_directory_full(_areas(t), t.map_elements)


def map_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The element table made from the latest captured answer of each map area."""
    return ans.answer_elements(ans.map_answers(Tables(spark, folder).map_captures))


def curated_school_links(spark: SparkSession, folder: str) -> DataFrame:
    """The map element that each curated school row most likely describes, found by name within its city."""
    t = Tables(spark, folder)
    return sl.curated_school_links(t.curated_schools, sch.location_schools(_areas(t), t.map_elements, cap=None))


def curated_school_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The curated sheet with its gaps filled from the map elements that its rows describe."""
    t = Tables(spark, folder)
    return sl.refreshed_schools(t.curated_schools, sch.location_schools(_areas(t), t.map_elements, cap=None))


def school_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per map area, named schools by category and how many are verified."""
    t = Tables(spark, folder)
    return sch.school_category_counts(_areas(t), t.map_elements)


def school_contact_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per map area, schools with a website, a phone, an address, and all three."""
    t = Tables(spark, folder)
    return sch.school_contact_completeness(_areas(t), t.map_elements)


def school_duplicates_across_areas(spark: SparkSession, folder: str) -> DataFrame:
    """School elements returned by more than one searched area."""
    return sch.school_duplicates_across_areas(Tables(spark, folder).map_elements)


def gap_counts_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched location, capped schools and how many lack each contact field."""
    t = Tables(spark, folder)
    areas = _areas(t)
    return sch.gap_counts_by_location(t.search_locations, areas, sch.capped_location_schools(areas, t.map_elements))


def location_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map areas reached from several differently written locations."""
    return sch.location_alias_groups(_areas(Tables(spark, folder)))


def geocode_hit_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved locations whose geocoder answer had several hits or a non-relation first hit."""
    return sch.geocode_hit_ambiguity(_areas(Tables(spark, folder)))


def curated_school_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Curated (school, city) pairs with several rows, of which the merge keeps the first."""
    return sch.curated_school_duplicates(Tables(spark, folder).curated_schools)


def curated_vs_osm_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields where new map data differs from the curated row the merge keeps."""
    t = Tables(spark, folder)
    return sch.curated_vs_osm_changes(t.curated_schools, sch.new_school_rows(_capped(t)))


def stale_gap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Curated gap rows that new complete data contradicts but the merge keeps."""
    t = Tables(spark, folder)
    return sch.stale_gap_rows(t.curated_gaps, _capped(t))


def approx_distinct_school_names_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct school names per map area over the full element table."""
    return sch.approx_distinct_school_names_by_area(Tables(spark, folder).map_elements)


# Reference SQL (DuckDB, tables as views by name) stating what each job returns.

AREA_RESOLUTION_SQL = f"""
WITH latest AS ({LATEST_CAPTURES_SQL}),
b AS (SELECT capture_id, any_value(body) AS body FROM web_captures WHERE kind = 'geocode' GROUP BY capture_id),
v AS (SELECT capture_id, CASE WHEN json_valid(body) THEN body END AS jb FROM b),
j AS (
  SELECT l.loc_ord, l.location, c.status, json_type(v.jb) AS jt,
         CASE WHEN json_type(v.jb) = 'ARRAY' THEN json_array_length(v.jb) END AS hits,
         CASE WHEN json_type(v.jb) = 'ARRAY' THEN json_type(v.jb, '$[0].osm_id') END AS idt,
         CASE WHEN json_type(v.jb) = 'ARRAY' THEN json_extract_string(v.jb, '$[0].osm_id') END AS ids
  FROM search_locations l
  LEFT JOIN latest c ON c.kind = 'geocode' AND c.request_key = l.location
  LEFT JOIN v ON v.capture_id = c.capture_id),
o AS (
  SELECT *, CASE
    WHEN status IS NULL THEN 'raised'
    WHEN status >= 400 THEN 'http_error'
    WHEN jt = 'NULL' THEN 'no_hit'
    WHEN jt = 'ARRAY' AND hits = 0 THEN 'no_hit'
    WHEN idt IN ('BIGINT', 'UBIGINT') THEN 'resolved'
    WHEN idt = 'VARCHAR' AND regexp_full_match(ids, '\\s*[+-]?[0-9]+\\s*') THEN 'resolved'
    ELSE 'bad_payload' END AS outcome
  FROM j)
SELECT loc_ord, location,
       CASE WHEN outcome = 'resolved' THEN CAST(trim(ids) AS BIGINT) + 3600000000 END AS area_id, outcome
FROM o
"""

_ELEMENTS = """
el AS (
  SELECT area_id, seq, any_value(osm_type) AS osm_type, any_value(osm_id) AS osm_id, any_value(tags) AS tags
  FROM map_elements
  WHERE tags['amenity'] = 'school' AND tags['name'] IS NOT NULL AND tags['name'] <> ''
  GROUP BY area_id, seq)"""

_FIELDS = """
  el.tags['name'] AS school,
  coalesce(el.tags['addr:city'], a.location) AS city,
  coalesce(el.tags['website'], '') AS website,
  coalesce(el.tags['phone'], el.tags['contact:phone'], '') AS phone,
  array_to_string(list_filter([coalesce(el.tags['addr:housenumber'], ''), coalesce(el.tags['addr:street'], ''),
                               coalesce(el.tags['addr:city'], a.location), coalesce(el.tags['addr:postcode'], '')],
                              lambda x: x <> ''), ', ') AS address,
  coalesce(el.tags['description'], '') AS description"""

CAPPED_LOCATION_SCHOOLS_SQL = f"""
WITH areas AS ({AREA_RESOLUTION_SQL}), {_ELEMENTS},
r AS (
  SELECT a.loc_ord, a.location, a.area_id, el.seq, el.osm_type, el.osm_id, {_FIELDS},
         row_number() OVER (PARTITION BY a.loc_ord ORDER BY el.seq) AS rank
  FROM areas a JOIN el ON el.area_id = a.area_id WHERE a.outcome = 'resolved')
SELECT loc_ord, location, CAST(rank AS INTEGER) AS rank, area_id, seq, osm_type, osm_id,
       school, city, website, phone, address, description
FROM r WHERE rank <= 10
"""

_CLASSIFY = """
  CASE WHEN lower(school) LIKE '%private%' THEN 'Private Schools'
       WHEN lower(school) LIKE '%public%' OR lower(school) LIKE '%high school%' THEN 'Public Schools'
       ELSE 'Schools' END AS category,
  CASE WHEN description <> '' THEN description ELSE 'School in ' || city END AS description,
  CASE WHEN website <> '' AND phone <> '' THEN 'Verified' ELSE 'Unverified' END AS verification_status"""

NEW_SCHOOL_ROWS_SQL = f"""
WITH c AS ({CAPPED_LOCATION_SCHOOLS_SQL}),
k AS (SELECT loc_ord, rank, school, city, {_CLASSIFY}, website, address, phone FROM c)
SELECT loc_ord, rank, school, city, category, website, description, verification_status, address, phone FROM k
"""

SCHOOL_DIRECTORY_SQL = f"""
WITH n AS ({NEW_SCHOOL_ROWS_SQL}),
rows AS (
  SELECT school, city, category, website, description, verification_status, address, phone,
         0 AS src, sheet_row AS a, 0 AS b FROM curated_schools
  UNION ALL
  SELECT school, city, category, website, description, verification_status, address, phone,
         1 AS src, loc_ord AS a, rank AS b FROM n),
r AS (SELECT *, row_number() OVER (PARTITION BY school, city ORDER BY src, a, b) AS rn FROM rows)
SELECT school, city, category, website, description, verification_status, address, phone FROM r WHERE rn = 1
"""

SCHOOL_GAP_REPORT_SQL = f"""
WITH c AS ({CAPPED_LOCATION_SCHOOLS_SQL}),
g AS (
  SELECT loc_ord, rank, location, school AS school_name,
         array_to_string(list_filter([CASE WHEN website = '' THEN 'Website' END,
                                      CASE WHEN phone = '' THEN 'Phone' END,
                                      CASE WHEN address = '' THEN 'Address' END], lambda x: x IS NOT NULL), ', ')
           AS missing_fields,
         'Data not provided by OpenStreetMap' AS reason
  FROM c),
e AS (
  SELECT loc_ord, 0 AS rank, location, 'N/A' AS school_name, 'All' AS missing_fields,
         'No schools found for location or location not resolved.' AS reason
  FROM search_locations WHERE loc_ord NOT IN (SELECT loc_ord FROM c)),
rows AS (
  SELECT location, school_name, missing_fields, reason, 0 AS src, sheet_row AS a, 0 AS b FROM curated_gaps
  UNION ALL SELECT location, school_name, missing_fields, reason, 1, loc_ord, rank FROM g WHERE missing_fields <> ''
  UNION ALL SELECT location, school_name, missing_fields, reason, 1, loc_ord, rank FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY location, school_name, missing_fields ORDER BY src, a, b) AS rn
      FROM rows)
SELECT location, school_name, missing_fields, reason FROM r WHERE rn = 1
"""

SCHOOL_DIRECTORY_FULL_SQL = f"""
WITH areas AS ({AREA_RESOLUTION_SQL}), {_ELEMENTS},
s AS (
  SELECT a.loc_ord, el.seq, {_FIELDS}
  FROM areas a JOIN el ON el.area_id = a.area_id WHERE a.outcome = 'resolved'),
c AS (SELECT loc_ord, seq, school, city, {_CLASSIFY}, website, address, phone FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY school, city ORDER BY loc_ord, seq) AS rn FROM c)
SELECT school, city, category, website, description, verification_status, address, phone,
       CAST(loc_ord AS BIGINT) AS loc_ord, CAST(seq AS BIGINT) AS seq
FROM r WHERE rn = 1
"""

SCHOOL_DUPLICATES_ACROSS_AREAS_SQL = """
SELECT osm_type, osm_id, CAST(count(DISTINCT area_id) AS BIGINT) AS areas,
       list_sort(list(DISTINCT area_id)) AS area_ids, CAST(count(DISTINCT tags['name']) AS BIGINT) AS names
FROM map_elements
WHERE tags['amenity'] = 'school' AND tags['name'] IS NOT NULL AND tags['name'] <> ''
GROUP BY osm_type, osm_id HAVING count(DISTINCT area_id) >= 2
"""

CURATED_SCHOOL_DUPLICATES_SQL = """
SELECT school, city, CAST(count(*) AS BIGINT) AS row_count, CAST(min(sheet_row) AS BIGINT) AS kept_sheet_row,
       count(DISTINCT (category, website, description, verification_status, address, phone)) > 1 AS differing
FROM curated_schools GROUP BY school, city HAVING count(*) >= 2
"""

LOCATION_ALIAS_GROUPS_SQL = f"""
WITH areas AS ({AREA_RESOLUTION_SQL})
SELECT area_id, list_sort(list(DISTINCT location)) AS locations, CAST(count(*) AS BIGINT) AS entries
FROM areas WHERE outcome = 'resolved' GROUP BY area_id HAVING count(DISTINCT location) >= 2
"""

GAP_COUNTS_BY_LOCATION_SQL = f"""
WITH areas AS ({AREA_RESOLUTION_SQL}), c AS ({CAPPED_LOCATION_SCHOOLS_SQL})
SELECT l.loc_ord, l.location, coalesce(a.outcome = 'resolved', false) AS resolved,
       CAST(count(c.rank) AS BIGINT) AS schools,
       CAST(count(c.rank) FILTER (WHERE c.website = '') AS BIGINT) AS no_website,
       CAST(count(c.rank) FILTER (WHERE c.phone = '') AS BIGINT) AS no_phone,
       CAST(count(c.rank) FILTER (WHERE c.address = '') AS BIGINT) AS no_address,
       CAST(count(c.rank) FILTER (WHERE c.website <> '' AND c.phone <> '' AND c.address <> '') AS BIGINT) AS complete
FROM search_locations l LEFT JOIN areas a ON a.loc_ord = l.loc_ord LEFT JOIN c ON c.loc_ord = l.loc_ord
GROUP BY l.loc_ord, l.location, a.outcome
"""

GEOCODE_HIT_AMBIGUITY_SQL = f"""
WITH latest AS ({LATEST_CAPTURES_SQL}),
b AS (SELECT capture_id, any_value(body) AS body FROM web_captures WHERE kind = 'geocode' GROUP BY capture_id),
v AS (SELECT capture_id, CASE WHEN json_valid(body) THEN body END AS jb FROM b),
areas AS ({AREA_RESOLUTION_SQL}),
h AS (
  SELECT l.loc_ord, CAST(json_array_length(v.jb) AS INTEGER) AS hits,
         json_extract_string(v.jb, '$[0].osm_type') AS first_type
  FROM search_locations l
  JOIN latest c ON c.kind = 'geocode' AND c.request_key = l.location
  JOIN v ON v.capture_id = c.capture_id
  WHERE json_type(v.jb) = 'ARRAY')
SELECT a.loc_ord, a.location, h.hits, h.first_type
FROM areas a JOIN h ON h.loc_ord = a.loc_ord
WHERE a.outcome = 'resolved' AND (h.hits >= 2 OR h.first_type IS NULL OR h.first_type <> 'relation')
"""

_AREA_ELEMENTS = f"""
areas AS ({AREA_RESOLUTION_SQL}),
first_loc AS (SELECT area_id, arg_min(location, loc_ord) AS location FROM areas
              WHERE outcome = 'resolved' GROUP BY area_id),
e AS (SELECT DISTINCT area_id, osm_type, osm_id, seq, tags FROM map_elements
      WHERE tags['amenity'] = 'school' AND tags['name'] IS NOT NULL AND tags['name'] <> ''),
el AS (
  SELECT e.area_id, e.osm_type, e.osm_id, e.seq,
         e.tags['name'] AS school,
         coalesce(e.tags['website'], '') AS website,
         coalesce(e.tags['phone'], e.tags['contact:phone'], '') AS phone,
         array_to_string(list_filter([coalesce(e.tags['addr:housenumber'], ''), coalesce(e.tags['addr:street'], ''),
                                      coalesce(e.tags['addr:city'], f.location), coalesce(e.tags['addr:postcode'], '')],
                                     lambda x: x <> ''), ', ') AS address
  FROM e JOIN first_loc f ON f.area_id = e.area_id)"""

SCHOOL_CATEGORY_COUNTS_SQL = f"""
WITH {_AREA_ELEMENTS},
c AS (SELECT *, CASE WHEN lower(school) LIKE '%private%' THEN 'Private Schools'
                     WHEN lower(school) LIKE '%public%' OR lower(school) LIKE '%high school%' THEN 'Public Schools'
                     ELSE 'Schools' END AS category FROM el)
SELECT area_id, category, CAST(count(*) AS BIGINT) AS schools,
       CAST(count(*) FILTER (WHERE website <> '' AND phone <> '') AS BIGINT) AS verified
FROM c GROUP BY area_id, category
"""

SCHOOL_CONTACT_COMPLETENESS_SQL = f"""
WITH {_AREA_ELEMENTS}
SELECT area_id, CAST(count(*) AS BIGINT) AS schools,
       CAST(count(*) FILTER (WHERE website <> '') AS BIGINT) AS with_website,
       CAST(count(*) FILTER (WHERE phone <> '') AS BIGINT) AS with_phone,
       CAST(count(*) FILTER (WHERE address <> '') AS BIGINT) AS with_address,
       CAST(count(*) FILTER (WHERE website <> '' AND phone <> '' AND address <> '') AS BIGINT) AS complete
FROM el GROUP BY area_id
"""

CURATED_VS_OSM_CHANGES_SQL = f"""
WITH n AS ({NEW_SCHOOL_ROWS_SQL}),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY school, city ORDER BY sheet_row) AS rn
                     FROM curated_schools) WHERE rn = 1),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY school, city ORDER BY loc_ord, rank) AS rn
                     FROM n) WHERE rn = 1),
j AS (SELECT p.school, p.city,
             [('category', p.category, q.category), ('website', p.website, q.website),
              ('description', p.description, q.description),
              ('verification_status', p.verification_status, q.verification_status),
              ('address', p.address, q.address), ('phone', p.phone, q.phone)] AS pairs
      FROM p JOIN q ON p.school IS NOT DISTINCT FROM q.school AND p.city IS NOT DISTINCT FROM q.city),
u AS (SELECT school, city, unnest(pairs) AS d FROM j)
SELECT school, city, d[1] AS field, d[2] AS prior_value, d[3] AS new_value
FROM u WHERE coalesce(d[2], '') <> coalesce(d[3], '')
"""

STALE_GAP_ROWS_SQL = f"""
WITH c AS ({CAPPED_LOCATION_SCHOOLS_SQL})
SELECT g.sheet_row, g.location, g.school_name, g.missing_fields
FROM curated_gaps g
WHERE g.school_name IS NOT NULL AND g.school_name <> 'N/A'
  AND EXISTS (SELECT 1 FROM c WHERE c.location = g.location AND c.school = g.school_name
              AND c.website <> '' AND c.phone <> '' AND c.address <> '')
"""
