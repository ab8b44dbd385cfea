"""Place rows from decoded exports: column roles, cleaning, first-wins dedupe, audits.

Each export member keeps its own header list, so the six place roles are
found per member by substring rules on the lower-cased header, evaluated with array
expressions on every record (no shuffle).  The distinct-places table keeps the
first listing of each place_id by (archive, member, row_no); the dedupe is a
``min_by`` aggregate, which combines partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.text import strip_ws
from placeloom.sources.archives import member_heads, records

ROLES = ["place_id", "name", "address", "city", "state", "website"]
PLACE_COLUMNS = ["place_id", "name", "address", "city", "state", "website"]
ORD_COLUMNS = ["archive", "member", "row_no"]


def header_role(header: Column) -> Column:
    """The first role a header's lower-cased text matches, or NULL."""
    h = F.lower(header)
    return (F.when(h.contains("place_id") | h.contains("placeid"), "place_id")
            .when(h.contains("name"), "name")
            .when(h.contains("address"), "address")
            .when(h.contains("city"), "city")
            .when(h.contains("state"), "state")
            .when(h.contains("website"), "website"))


def header_roles(columns: Column, explicit: dict[str, str] | None = None) -> Column:
    """The role of each header, in header order (NULL for a header with none).

    ``explicit`` maps headers, as written, to roles; a header listed there
    takes that role (or none, when mapped to ``None``) instead of the
    substring rules.
    """
    def role_of(h: Column) -> Column:
        out = header_role(h)
        for header, r in (explicit or {}).items():
            out = F.when(h == header, F.lit(r).cast("string")).otherwise(out)
        return out
    return F.transform(columns, role_of)


def last_position(roles: Column, role: str) -> Column:
    """0-based index of the last header taking ``role``, or -1 (NULL for an empty header list)."""
    from_end = F.array_position(F.reverse(roles), F.lit(role))
    return F.when(F.size(roles) > 0, F.when(from_end > 0, F.size(roles) - from_end).otherwise(-1))


def role_position(columns: Column, role: str, explicit: dict[str, str] | None = None) -> Column:
    """Index of the last header taking ``role``, or -1 (NULL for an empty header list)."""
    return last_position(header_roles(columns, explicit), role)


def place_column_roles(entries: DataFrame) -> DataFrame:
    """Per decoded member and role, the header that takes it and its position."""
    heads = member_heads(entries).filter(F.col("columns").isNotNull()).withColumn(
        "_roles", header_roles(F.col("columns")))
    pos = F.array(*[F.struct(F.lit(r).alias("role"), last_position(F.col("_roles"), r).alias("position"))
                    for r in ROLES])
    ex = heads.select("archive", "member", "columns", F.explode(pos).alias("p"))
    ex = ex.filter(F.col("p.position") >= 0)
    return ex.select(
        "archive", "member", F.col("p.role").alias("role"),
        F.get(F.col("columns"), F.col("p.position")).alias("header"),
        F.col("p.position").cast("int").alias("position"),
    )


def _nan_to_empty(c: Column) -> Column:
    return F.when(c == "nan", F.lit("")).otherwise(c)


def place_rows_cleaned(entries: DataFrame, explicit_roles: dict[str, str] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Valid place rows of every member with both an id and a name role, stripped, not deduplicated.

    Each record's headers are mapped to roles once; every role then takes the
    value at its last header.  ``explicit_roles`` optionally maps headers to
    roles ahead of the substring rules.  ``also`` names further headers, in lower
    case, whose stripped values are kept as columns.
    """
    recs = records(entries).withColumn("_roles", header_roles(F.col("columns"), explicit_roles))
    roles = F.col("_roles")
    vals = {r: F.coalesce(strip_ws(F.get(F.col("values"), last_position(roles, r))), F.lit("")) for r in ROLES}
    has_roles = F.array_contains(roles, "place_id") & F.array_contains(roles, "name")
    rows = recs.filter(has_roles).select(
        vals["place_id"].alias("place_id"), vals["name"].alias("name"),
        *[_nan_to_empty(vals[r]).alias(r) for r in ["address", "city", "state", "website"]],
        *ORD_COLUMNS,
        *[strip_ws(F.get(F.col("values"), last_position(F.transform("columns", F.lower), h))).alias(h) for h in also],
    )
    bad = F.col("place_id").isin("", "nan") | F.col("name").isin("", "nan")
    return rows.filter(~bad)


def dedupe_places(rows: DataFrame) -> DataFrame:
    """One row per place_id (case-sensitive): the first by (archive, member, row_no)."""
    order = F.struct(*ORD_COLUMNS)
    payload = F.struct(*[c for c in PLACE_COLUMNS + ORD_COLUMNS if c != "place_id"])
    agg = rows.groupBy("place_id").agg(F.min_by(payload, order).alias("_p"))
    return agg.select("place_id", "_p.*").select(*PLACE_COLUMNS, *ORD_COLUMNS)


def place_ingest_errors(entries: DataFrame) -> DataFrame:
    """Every skipped archive or member, with the reason."""
    heads = member_heads(entries)
    decode_errors = heads.filter(F.col("error").isNotNull()).select("archive", "member", F.col("error").alias("reason"))
    decoded = heads.filter(F.col("columns").isNotNull()).withColumn("_roles", header_roles(F.col("columns")))
    complete = F.array_contains("_roles", "place_id") & F.array_contains("_roles", "name")
    no_roles = decoded.filter(~F.coalesce(complete, F.lit(False))).select(
        "archive", "member", F.lit("no_id_or_name").alias("reason"))
    return decode_errors.unionByName(no_roles)


def place_duplicate_listings(rows: DataFrame) -> DataFrame:
    """place_ids listed two or more times, with the listing the ingest keeps."""
    order = F.struct(*ORD_COLUMNS)
    variant = F.to_json(F.struct(*["name", "address", "city", "state", "website"]))
    per = rows.groupBy("place_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_distinct("name").cast("bigint").alias("names"),
        F.min_by(F.struct("name", "archive", "member"), order).alias("_k"),
        F.count_distinct(variant).alias("_v"),
    )
    return per.filter(F.col("listings") >= 2).select(
        "place_id", "listings", "names",
        F.col("_k.name").alias("kept_name"), F.col("_k.archive").alias("kept_archive"),
        F.col("_k.member").alias("kept_member"), (F.col("_v") > 1).alias("conflicting"))


def place_field_fill_rates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("archive", "member").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("place_id").cast("bigint").alias("distinct_ids"),
        *[F.count_if(F.col(c) != "").cast("bigint").alias(f"{c}_filled")
          for c in ["address", "city", "state", "website"]],
    )


def export_header_inventory(entries: DataFrame) -> DataFrame:
    heads = member_heads(entries).filter(F.col("columns").isNotNull())
    per = heads.groupBy(F.col("columns").alias("headers")).agg(
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.sum("n_records").cast("bigint").alias("records"),
    ).withColumn("_roles", header_roles(F.col("headers")))

    def role_header(role):
        pos = last_position(F.col("_roles"), role)
        return F.when(pos >= 0, F.get(F.col("headers"), pos))
    return per.select("headers", "members", "records",
                      role_header("place_id").alias("id_header"), role_header("name").alias("name_header"))


def shared_site_groups(places: DataFrame) -> DataFrame:
    """Websites used by two or more places."""
    p = places.filter(F.col("website") != "")
    per = p.groupBy("website").agg(
        F.count(F.lit(1)).cast("bigint").alias("places"),
        F.count_distinct("city").cast("bigint").alias("cities"),
        F.count_distinct("name").cast("bigint").alias("names"),
        F.min("place_id").alias("first_place_id"),
    )
    return per.filter(F.col("places") >= 2)
