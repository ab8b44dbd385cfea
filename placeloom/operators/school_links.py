"""Linking curated school rows to map elements despite spelling differences.

Names are compared by the three-character pieces that they share.  Not every
curated name of a city is compared with every school there: sorted by how rare they
are, two names that are similar enough have at least one piece in common among
their first few, so only such pairs are formed, and then measured exactly.  Equal
names of a city are one entry on either side, however many schools bear them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.text import squish
from placeloom.session import Workspace

#: The least similarity of a link, in per cent.
LEAST_SIMILARITY = 60


def folded(text: Column) -> Column:
    """Lower case, white-space runs as one space, ends stripped."""
    return squish(F.lower(text))


def pieces(name: Column) -> Column:
    """The distinct three-character substrings of a folded name; a shorter name is its own only one."""
    cuts = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(name) - 2, F.lit(1))), lambda i: F.substr(name, i, F.lit(3)))
    return F.array_distinct(cuts)


def _names(rows: DataFrame) -> DataFrame:
    """Distinct (city, name) with the digit runs that both sides of a link must share."""
    digits = F.array_join(F.regexp_extract_all("name", F.lit("[0-9]+"), 0), " ")
    return rows.select("city", "name").distinct().select("city", "name", digits.alias("digits"), pieces(F.col("name")).alias("pieces"))


def _keys(names: DataFrame, rarity: DataFrame, percent: int) -> DataFrame:
    """Each name once for every piece that a similar enough name must share one of."""
    size = F.size("pieces")
    # Names alike to p per cent share p per cent of the larger set, so they can't miss this many of either's pieces.
    enough = size - F.ceil(size * percent / 100) + 1
    spread = names.select("city", "name", "digits", enough.alias("enough"), F.explode("pieces").alias("piece")).join(rarity, "piece", "left")
    order = Window.partitionBy("city", "name").orderBy(F.col("n").asc_nulls_first(), "piece")
    return spread.withColumn("at", F.row_number().over(order)).filter("at <= enough and n is not null").select("city", "name", "digits", "piece")


def curated_school_links(curated: DataFrame, candidates: DataFrame, percent: int = LEAST_SIMILARITY) -> DataFrame:
    """The most similar candidate of each curated row's city: sheet_row, the candidate's identity and the similarity.

    ``candidates`` has loc_ord, seq, osm_type, osm_id, school and city.  Similarity is
    the number of pieces that two names share over the number that either has.
    Names with other digits in them never match, so School 4 isn't linked to School 5.
    Of equally similar candidates the first by (loc_ord, seq) counts.  Curated rows
    without a school or city, or without a similar candidate, have no link.
    """
    work = Workspace(curated.sparkSession, "school-links")
    wanted = curated.select("sheet_row", folded(F.col("city")).alias("city"), folded(F.col("school")).alias("name")).filter("city != '' and name != ''")
    found = candidates.select(folded(F.col("city")).alias("city"), folded(F.col("school")).alias("name"), F.struct("loc_ord", "seq", "osm_type", "osm_id", "school").alias("element"))
    found = found.join(wanted.select("city").distinct(), "city", "left_semi")
    found = work.save(found.groupBy("city", "name").agg(F.min("element").alias("element")), "candidates")
    left, right = work.save(_names(wanted), "curated-names"), work.save(_names(found), "candidate-names")

    rarity = right.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarity = work.save(rarity, "rarity")
    near = _keys(left, rarity, percent).alias("l").join(_keys(right, rarity, percent).alias("r"), ["city", "digits", "piece"])
    near = near.select("city", F.col("l.name").alias("name"), F.col("r.name").alias("other")).distinct()
    pairs = (near.join(left.select("city", "name", F.col("pieces").alias("own")), ["city", "name"])
             .join(right.select("city", F.col("name").alias("other"), F.col("pieces").alias("its")), ["city", "other"]))
    common = F.size(F.array_intersect("own", "its"))
    pairs = pairs.select("city", "name", "other", common.alias("common"), (F.size("own") + F.size("its") - common).alias("either"))
    pairs = pairs.filter(F.lit(100) * F.col("common") >= F.lit(percent) * F.col("either"))
    pairs = pairs.join(found.withColumnRenamed("name", "other"), ["city", "other"]).withColumn("similarity", F.col("common") / F.col("either"))
    best = pairs.groupBy("city", "name").agg(F.min_by(F.struct("element", "similarity"), F.struct(-F.col("similarity"), "element")).alias("best"))
    return wanted.join(best, ["city", "name"]).select(
        F.col("sheet_row").cast("bigint").alias("sheet_row"), *[F.col(f"best.element.{c}").alias(c) for c in ("loc_ord", "seq", "osm_type", "osm_id")],
        F.col("best.element.school").alias("map_school"), F.col("best.similarity").alias("similarity"))


#: What a map element can fill, in the order in which filled columns are listed.
FILLED = ["website", "description", "address", "phone"]


def refreshed_schools(curated: DataFrame, candidates: DataFrame, percent: int = LEAST_SIMILARITY) -> DataFrame:
    """``curated`` with empty fields filled from the linked candidates, and the names of these in ``filled``.

    A row whose website or phone was filled becomes ``Verified`` if it now has both.
    Nothing else changes, so refreshing the result again fills nothing.
    """
    work = Workspace(curated.sparkSession, "school-refresh")
    links = curated_school_links(curated, candidates, percent).select("sheet_row", "loc_ord", "seq").dropDuplicates(["sheet_row"])
    found = work.save(links.join(candidates, ["loc_ord", "seq"]).select("sheet_row", F.struct(*FILLED).alias("element")), "found")
    empty = lambda c: F.coalesce(c, F.lit("")) == ""
    fills = {c: empty(F.col(c)) & ~empty(F.col(f"element.{c}")) for c in FILLED}
    filled = F.array_compact(F.array(*[F.when(fills[c], F.lit(c)) for c in FILLED]))
    value = {c: F.when(fills[c], F.col(f"element.{c}")).otherwise(F.col(c)) for c in FILLED}
    verified = (fills["website"] | fills["phone"]) & ~empty(value["website"]) & ~empty(value["phone"])
    value["verification_status"] = F.when(verified, "Verified").otherwise(F.col("verification_status"))
    columns = ["school", "city", "category", "website", "description", "verification_status", "address", "phone"]
    return curated.join(found, "sheet_row", "left").select(
        F.col("sheet_row").cast("bigint").alias("sheet_row"), *[value.get(c, F.col(c)).alias(c) for c in columns], filled.alias("filled"))
