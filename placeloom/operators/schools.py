"""School directory: searched locations to classified schools and a missing-data report.

Flow: each searched location is resolved to a map area from its captured
geocoder answer; the area's elements tagged ``amenity=school`` with a name
become directory rows (first ten per location, in response order); rows are
classified, merged after the curated rows and deduplicated by (school, city).
Schools lacking a website, phone or address, and locations without any school,
go to the Missing Data Report.

Scale notes: map elements are the big, skewed input (one area can hold a
tenth of all rows).  The per-location cap is a ``dense_rank`` window limit, so
Spark applies a partial per-partition limit before the shuffle and the hot
area sends at most ten distinct positions per map task.  Keep-first merges
are ``min_by`` aggregations, which aggregate partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.operators.captures import lookup

AREA_OFFSET = 3_600_000_000

NO_SCHOOL_REASON = "No schools found for location or location not resolved."
GAP_REASON = "Data not provided by OpenStreetMap"

SCHOOL_COLUMNS = ["school", "city", "category", "website", "description",
                  "verification_status", "address", "phone"]
GAP_COLUMNS = ["location", "school_name", "missing_fields", "reason"]

# Labels of the Schools and Missing Data Report sheets, in column order.
SCHOOL_LABELS = ["School", "City", "Category", "Website", "Description",
                 "Verification Status", "Address", "Phone"]
GAP_LABELS = ["Location", "School Name", "Missing Field(s)", "Reason"]


# ---------------------------------------------------------------- areas

def area_resolution(locations: DataFrame, latest: DataFrame, web_captures: DataFrame) -> DataFrame:
    """Resolve each location to a map area id from its latest geocoder capture.

    outcome is ``raised`` (no capture or NULL status), ``http_error`` (400 and
    above), ``no_hit`` (empty array or JSON null), ``resolved`` (first hit has an
    integer ``osm_id``) or ``bad_payload``.  area_id is osm_id + 3,600,000,000.
    Also returns ``hits`` and ``first_type`` for audits.
    """
    req = lookup(locations.select("loc_ord", "location"), latest, "geocode", "location", "geo")
    bodies = (web_captures.filter(F.col("kind") == "geocode")
              .select(F.col("capture_id").alias("geo_capture_id"), "body")
              .dropDuplicates(["geo_capture_id"]))
    j = req.join(bodies, "geo_capture_id", "left")
    opts = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    is_array = F.col("body").rlike(r"^[ \t\n\r]*\[")
    # The reader ignores what follows a JSON value.  Inside other brackets it can't.
    in_array = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<array<string>>", opts)
    in_object = F.from_json(F.concat(F.lit('{"hits":'), "body", F.lit("}")), "struct<hits:array<string>>", opts)
    alone = (F.size(in_array) == 1) & in_object["hits"].isNotNull()
    hits = F.when(is_array & alone, F.from_json("body", "array<string>", opts))
    first = F.from_json(F.get(F.col("hits_arr"), 0), "struct<osm_id:string,osm_type:string>", opts)
    j = j.withColumn("hits_arr", hits).withColumn("first", first)
    osm_id = F.col("first.osm_id")
    good_id = osm_id.rlike(r"(?U)^\s*[+-]?[0-9]+\s*$")
    id_val = F.trim(F.regexp_replace(osm_id, r"(?U)\s", "")).try_cast("bigint")
    area_id = F.try_add(id_val, F.lit(AREA_OFFSET))
    status = F.col("geo_status")
    outcome = (
        F.when(status.isNull(), "raised")
        .when(status >= 400, "http_error")
        .when(F.col("body").rlike(r"^[ \t\n\r]*null[ \t\n\r]*$"), "no_hit")
        .when(F.col("hits_arr").isNotNull() & (F.size("hits_arr") == 0), "no_hit")
        .when(good_id & area_id.isNotNull(), "resolved")
        .otherwise("bad_payload")
    )
    j = j.withColumn("outcome", outcome)
    return j.select(
        "loc_ord", "location",
        F.when(F.col("outcome") == "resolved", area_id).alias("area_id"),
        "outcome",
        F.when(F.col("hits_arr").isNotNull(), F.size("hits_arr")).alias("hits"),
        F.col("first.osm_type").alias("first_type"),
    )


def resolved_areas(areas: DataFrame) -> DataFrame:
    return areas.filter(F.col("outcome") == "resolved").select("loc_ord", "location", "area_id")


def named_school_elements(map_elements: DataFrame) -> DataFrame:
    """Elements tagged amenity exactly ``school`` with a non-empty name tag."""
    tags = F.col("tags")
    return map_elements.filter(
        (tags["amenity"] == "school") & tags["name"].isNotNull() & (tags["name"] != "")
    )


# ---------------------------------------------------------------- fields

def school_fields(location: Column) -> list[Column]:
    """Directory fields read from ``tags`` with the directory defaults; nothing is trimmed."""
    tags = F.col("tags")
    city = F.coalesce(tags["addr:city"], location)
    parts = F.array(
        F.coalesce(tags["addr:housenumber"], F.lit("")),
        F.coalesce(tags["addr:street"], F.lit("")),
        city,
        F.coalesce(tags["addr:postcode"], F.lit("")),
    )
    address = F.array_join(F.filter(parts, lambda p: p != ""), ", ")
    return [
        tags["name"].alias("school"),
        city.alias("city"),
        F.coalesce(tags["website"], F.lit("")).alias("website"),
        F.coalesce(tags["phone"], tags["contact:phone"], F.lit("")).alias("phone"),
        address.alias("address"),
        F.coalesce(tags["description"], F.lit("")).alias("description"),
    ]


def school_category(school: Column) -> Column:
    low = F.lower(school)
    return (F.when(low.contains("private"), "Private Schools")
            .when(low.contains("public") | low.contains("high school"), "Public Schools")
            .otherwise("Schools"))


def classify(df: DataFrame) -> DataFrame:
    """Add category, final description and verification_status to school rows."""
    desc = F.when(F.col("description") != "", F.col("description")).otherwise(
        F.concat(F.lit("School in "), F.col("city")))
    verified = F.when((F.col("website") != "") & (F.col("phone") != ""), "Verified").otherwise("Unverified")
    return (df.withColumn("category", school_category(F.col("school")))
              .withColumn("description", desc)
              .withColumn("verification_status", verified))


# ---------------------------------------------------------------- selection

def location_schools(areas: DataFrame, map_elements: DataFrame, cap: int | None = 10) -> DataFrame:
    """Named school elements of each resolved location, in seq order, first ``cap`` kept.

    Rows equal in (area_id, seq) are copies.  With a cap, positions are ranked
    by ``dense_rank`` over seq so copies share a rank and Spark can limit each
    partition before the shuffle; the copies are then dropped.
    """
    els = named_school_elements(map_elements).select("area_id", "seq", "osm_type", "osm_id", "tags")
    joined = resolved_areas(areas).join(els, "area_id", "inner")
    if cap is not None:
        w = Window.partitionBy("loc_ord").orderBy("seq")
        joined = joined.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= cap)
        joined = joined.dropDuplicates(["loc_ord", "seq"]).withColumn("rank", F.col("_r").cast("int"))
    else:
        joined = joined.dropDuplicates(["loc_ord", "seq"])
    fields = school_fields(F.col("location"))
    cols = ["loc_ord", "location"] + (["rank"] if cap is not None else []) + [
        "area_id", "seq", "osm_type", "osm_id"]
    return joined.select(*cols, *fields)


def capped_location_schools(areas: DataFrame, map_elements: DataFrame, cap: int = 10) -> DataFrame:
    return location_schools(areas, map_elements, cap).select(
        "loc_ord", "location", "rank", "area_id", "seq", "osm_type", "osm_id",
        "school", "city", "website", "phone", "address", "description")


def new_school_rows(capped: DataFrame) -> DataFrame:
    """Classified directory rows of this run, before the merge with curated rows."""
    return classify(capped).select("loc_ord", "rank", *SCHOOL_COLUMNS)


# ---------------------------------------------------------------- merge

def keep_first(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """First row per ``keys`` (NULL keys equal) by ``order``; returns ``keys`` + ``columns``."""
    payload = F.struct(*[F.col(c) for c in columns if c not in keys])
    agg = df.groupBy(*keys).agg(F.min_by(payload, order).alias("_p"))
    return agg.select(*keys, "_p.*").select(*columns)


def school_directory(prior: DataFrame | None, new_rows: DataFrame, keep_order: bool = False) -> DataFrame:
    """Curated rows first (sheet_row order), then new rows (loc_ord, rank); first per (school, city)."""
    new = new_rows.select(
        *[F.col(c).cast("string") for c in SCHOOL_COLUMNS],
        F.struct(F.lit(1).alias("src"), F.col("loc_ord").cast("bigint").alias("a"),
                 F.col("rank").cast("bigint").alias("b")).alias("_o"),
    )
    rows = new
    if prior is not None:
        old = prior.select(
            *[F.col(c).cast("string") for c in SCHOOL_COLUMNS],
            F.struct(F.lit(0).alias("src"), F.col("sheet_row").cast("bigint").alias("a"),
                     F.lit(0).cast("bigint").alias("b")).alias("_o"),
        )
        rows = old.unionByName(new)
    out = keep_first(rows, ["school", "city"], F.col("_o"), SCHOOL_COLUMNS + ["_o"])
    return out if keep_order else out.select(*SCHOOL_COLUMNS)


def gap_rows(locations: DataFrame, capped: DataFrame) -> DataFrame:
    """New report rows: one per capped school lacking a field, one per location with none.

    Carries loc_ord and rank (0 for a location without schools) for ordering.
    """
    missing = F.array_compact(F.array(
        F.when(F.col("website") == "", F.lit("Website")),
        F.when(F.col("phone") == "", F.lit("Phone")),
        F.when(F.col("address") == "", F.lit("Address")),
    ))
    gaps = capped.select(
        "loc_ord", "rank", F.col("location"), F.col("school").alias("school_name"),
        F.array_join(missing, ", ").alias("missing_fields"),
        F.lit(GAP_REASON).alias("reason"),
    ).filter(F.col("missing_fields") != "")
    found = capped.select("loc_ord").distinct()
    empty = locations.select("loc_ord", "location").join(found, "loc_ord", "left_anti").select(
        "loc_ord", F.lit(0).alias("rank"), "location",
        F.lit("N/A").alias("school_name"), F.lit("All").alias("missing_fields"),
        F.lit(NO_SCHOOL_REASON).alias("reason"),
    )
    return gaps.unionByName(empty)


def school_gap_report(prior: DataFrame | None, new_gaps: DataFrame, keep_order: bool = False) -> DataFrame:
    """Prior report rows first, then new rows; first per (location, school_name, missing_fields)."""
    new = new_gaps.select(
        *[F.col(c).cast("string") for c in GAP_COLUMNS],
        F.struct(F.lit(1).alias("src"), F.col("loc_ord").cast("bigint").alias("a"),
                 F.col("rank").cast("bigint").alias("b")).alias("_o"),
    )
    rows = new
    if prior is not None:
        old = prior.select(
            *[F.col(c).cast("string") for c in GAP_COLUMNS],
            F.struct(F.lit(0).alias("src"), F.col("sheet_row").cast("bigint").alias("a"),
                     F.lit(0).cast("bigint").alias("b")).alias("_o"),
        )
        rows = old.unionByName(new)
    out = keep_first(rows, ["location", "school_name", "missing_fields"], F.col("_o"), GAP_COLUMNS + ["_o"])
    return out if keep_order else out.select(*GAP_COLUMNS)


# ---------------------------------------------------------------- uncapped views and audits

def school_directory_full(areas: DataFrame, map_elements: DataFrame) -> DataFrame:
    """Every named school of every resolved location, classified; first per (school, city) by (loc_ord, seq)."""
    rows = classify(location_schools(areas, map_elements, cap=None))
    rows = rows.withColumn("_o", F.struct(F.col("loc_ord").cast("bigint").alias("a"),
                                          F.col("seq").cast("bigint").alias("b")))
    out = keep_first(rows, ["school", "city"], F.col("_o"), SCHOOL_COLUMNS + ["_o"])
    return out.select(*SCHOOL_COLUMNS, F.col("_o.a").alias("loc_ord"), F.col("_o.b").alias("seq"))


def area_school_elements(areas: DataFrame, map_elements: DataFrame) -> DataFrame:
    """Uncapped named school elements per distinct resolved area, one per (osm_type, osm_id, seq).

    Fields use the location text of the smallest loc_ord resolving to the area.
    """
    first_loc = resolved_areas(areas).groupBy("area_id").agg(
        F.min_by("location", "loc_ord").alias("location"))
    els = named_school_elements(map_elements).dropDuplicates(["area_id", "osm_type", "osm_id", "seq"])
    j = els.join(first_loc, "area_id", "inner")
    return j.select("area_id", "seq", "osm_type", "osm_id", *school_fields(F.col("location")))


def school_category_counts(areas: DataFrame, map_elements: DataFrame) -> DataFrame:
    els = area_school_elements(areas, map_elements)
    verified = (F.col("website") != "") & (F.col("phone") != "")
    return els.groupBy("area_id", school_category(F.col("school")).alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("schools"),
        F.count_if(verified).cast("bigint").alias("verified"),
    )


def school_contact_completeness(areas: DataFrame, map_elements: DataFrame) -> DataFrame:
    els = area_school_elements(areas, map_elements)
    w, p, a = (F.col("website") != ""), (F.col("phone") != ""), (F.col("address") != "")
    return els.groupBy("area_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("schools"),
        F.count_if(w).cast("bigint").alias("with_website"),
        F.count_if(p).cast("bigint").alias("with_phone"),
        F.count_if(a).cast("bigint").alias("with_address"),
        F.count_if(w & p & a).cast("bigint").alias("complete"),
    )


def school_duplicates_across_areas(map_elements: DataFrame) -> DataFrame:
    """School elements returned by two or more areas."""
    els = named_school_elements(map_elements).select(
        "osm_type", "osm_id", "area_id", F.col("tags")["name"].alias("name"))
    per = els.groupBy("osm_type", "osm_id").agg(
        F.array_sort(F.collect_set("area_id")).alias("area_ids"),
        F.count_distinct("name").alias("names"),
    )
    return per.filter(F.size("area_ids") >= 2).select(
        "osm_type", "osm_id", F.size("area_ids").cast("bigint").alias("areas"),
        "area_ids", F.col("names").cast("bigint"))


def gap_counts_by_location(locations: DataFrame, areas: DataFrame, capped: DataFrame) -> DataFrame:
    counts = capped.groupBy("loc_ord").agg(
        F.count(F.lit(1)).alias("schools"),
        F.count_if(F.col("website") == "").alias("no_website"),
        F.count_if(F.col("phone") == "").alias("no_phone"),
        F.count_if(F.col("address") == "").alias("no_address"),
        F.count_if((F.col("website") != "") & (F.col("phone") != "") & (F.col("address") != "")).alias("complete"),
    )
    base = locations.select("loc_ord", "location").join(
        areas.select("loc_ord", (F.col("outcome") == "resolved").alias("resolved")), "loc_ord", "left")
    j = base.join(counts, "loc_ord", "left")
    z = F.lit(0)
    return j.select(
        "loc_ord", "location", F.coalesce("resolved", F.lit(False)).alias("resolved"),
        *[F.coalesce(F.col(c), z).cast("bigint").alias(c)
          for c in ["schools", "no_website", "no_phone", "no_address", "complete"]],
    )


def location_alias_groups(areas: DataFrame) -> DataFrame:
    per = resolved_areas(areas).groupBy("area_id").agg(
        F.array_sort(F.collect_set("location")).alias("locations"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    )
    return per.filter(F.size("locations") >= 2)


def geocode_hit_ambiguity(areas: DataFrame) -> DataFrame:
    r = areas.filter(F.col("outcome") == "resolved")
    flag = (F.col("hits") >= 2) | F.col("first_type").isNull() | (F.col("first_type") != "relation")
    return r.filter(flag).select("loc_ord", "location", F.col("hits").cast("int"), "first_type")


def curated_school_duplicates(curated: DataFrame) -> DataFrame:
    """Curated (school, city) pairs with two or more rows; the merge keeps the smallest sheet_row."""
    others = [c for c in SCHOOL_COLUMNS if c not in ("school", "city")]
    # JSON text of the other columns: equal rows give equal text, NULL fields included.
    variant = F.to_json(F.struct(*[F.col(c).cast("string") for c in others]), {"ignoreNullFields": "false"})
    per = curated.groupBy("school", "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min("sheet_row").cast("bigint").alias("kept_sheet_row"),
        F.count_distinct(variant).alias("_variants"),
    )
    return per.filter(F.col("row_count") >= 2).select(
        "school", "city", "row_count", "kept_sheet_row", (F.col("_variants") > 1).alias("differing"))


def curated_vs_osm_changes(curated: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per (school, city) in both the curated rows and the new rows, the fields that differ."""
    prior = keep_first(curated.withColumn("_o", F.col("sheet_row")), ["school", "city"],
                       F.col("_o"), SCHOOL_COLUMNS)
    new = keep_first(new_rows.withColumn("_o", F.struct("loc_ord", "rank")), ["school", "city"],
                     F.col("_o"), SCHOOL_COLUMNS)
    fields = ["category", "website", "description", "verification_status", "address", "phone"]
    p = prior.select("school", "city", *[F.col(f).alias(f"p_{f}") for f in fields])
    n = new.select(F.col("school").alias("n_school"), F.col("city").alias("n_city"),
                   *[F.col(f).alias(f"n_{f}") for f in fields])
    cond = p["school"].eqNullSafe(n["n_school"]) & p["city"].eqNullSafe(n["n_city"])
    j = p.join(n, cond, "inner")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"p_{f}").alias("prior_value"),
                               F.col(f"n_{f}").alias("new_value")) for f in fields])
    ex = j.select("school", "city", F.explode(pairs).alias("d"))
    differs = F.coalesce(F.col("d.prior_value"), F.lit("")) != F.coalesce(F.col("d.new_value"), F.lit(""))
    return ex.filter(differs).select("school", "city", "d.field", "d.prior_value", "d.new_value")


def stale_gap_rows(curated_gaps: DataFrame, capped: DataFrame) -> DataFrame:
    complete = capped.filter((F.col("website") != "") & (F.col("phone") != "") & (F.col("address") != ""))
    keys = complete.select(F.col("location").alias("_l"), F.col("school").alias("_s")).distinct()
    g = curated_gaps.filter(F.col("school_name").isNotNull() & (F.col("school_name") != "N/A"))
    j = g.join(keys, (g["location"] == keys["_l"]) & (g["school_name"] == keys["_s"]), "left_semi")
    return j.select(F.col("sheet_row").cast("bigint"), "location", "school_name", "missing_fields")


def approx_distinct_school_names_by_area(map_elements: DataFrame, rsd: float = 0.01) -> DataFrame:
    els = named_school_elements(map_elements)
    return els.groupBy("area_id").agg(
        F.approx_count_distinct(F.col("tags")["name"], rsd).cast("double").alias("distinct_names"),
        F.count_distinct("osm_type", "osm_id").cast("bigint").alias("elements"),
    )
