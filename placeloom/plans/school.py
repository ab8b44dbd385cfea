"""The school run: locations and map data in, Schools and Missing Data Report out.

Prior sheets are read as datasets with either the sheet labels (``School``,
``Verification Status``, ...) or snake_case names; an absent or unreadable
one counts as empty.  Outputs carry the sheet labels in order, then a
``sheet_row`` ordinal, so a rerun with them as prior rows keeps their order
and changes nothing.
New rows get ordinals after every prior one, from their location order and
rank; no global sort or single-partition numbering is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.operators import captures as cap
from placeloom.operators import map_answers as ans
from placeloom.operators import schools as sch
from placeloom.operators.school_links import refreshed_schools
from placeloom.plans.outputs import labelled, read_optional, read_output, write_output
from placeloom.session import materialize

SCHOOLS_NAME = "Schools"
REPORT_NAME = "Missing Data Report"
ELEMENTS_NAME = "map_elements"
UNUSABLE_NAME = "unusable_areas"
CAP = 10


def prior_table(df: DataFrame | None, columns: list[str], labels: list[str]) -> DataFrame | None:
    """Prior rows with snake_case columns; sheet labels must match exactly, absent columns are NULL.

    A dataset without ``sheet_row`` is ordered as its files are read.
    """
    if df is None:
        return None
    by_label = dict(zip(labels, columns))
    renamed = df.select(*[F.col(f"`{c}`").alias(by_label.get(c, c)) for c in df.columns])
    if "sheet_row" not in renamed.columns:
        renamed = renamed.withColumn("sheet_row", F.monotonically_increasing_id())
    have = set(renamed.columns)
    return renamed.select(
        F.col("sheet_row").cast("bigint"),
        *[(F.col(c).cast("string") if c in have else F.lit(None).cast("string")).alias(c) for c in columns])


def _with_sheet_row(out: DataFrame, prior: DataFrame | None) -> DataFrame:
    if prior is None:
        base = F.lit(-1).cast("bigint")
    else:
        base = prior.agg(F.coalesce(F.max("sheet_row"), F.lit(-1)).cast("bigint")).scalar()
    o = F.col("_o")
    row = F.when(o["src"] == 0, o["a"]).otherwise(base + 1 + o["a"] * (CAP + 1) + o["b"])
    return out.withColumn("sheet_row", row).drop("_o")


def build(locations: DataFrame, web_captures: DataFrame, map_elements: DataFrame,
          prior_schools: DataFrame | None, prior_report: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(schools, report) with snake_case columns and a sheet_row ordinal."""
    latest = cap.capture_index(web_captures)
    areas = materialize(sch.area_resolution(locations, latest, web_captures), "areas")
    capped = sch.capped_location_schools(areas, map_elements, CAP)
    ps = prior_table(prior_schools, sch.SCHOOL_COLUMNS, sch.SCHOOL_LABELS)
    pr = prior_table(prior_report, sch.GAP_COLUMNS, sch.GAP_LABELS)
    schools = _with_sheet_row(sch.school_directory(ps, sch.new_school_rows(capped), keep_order=True), ps)
    report = _with_sheet_row(sch.school_gap_report(pr, sch.gap_rows(locations, capped), keep_order=True), pr)
    return schools, report


def prior_tables(spark: SparkSession, prior_path: str | None, fmt: str = "parquet") -> dict[str, DataFrame | None]:
    """The prior Schools and Missing Data Report datasets under ``prior_path``; each is None when absent or unreadable."""
    return {name: read_optional(spark, f"{prior_path}/{name}" if prior_path else None, fmt)
            for name in (SCHOOLS_NAME, REPORT_NAME)}


def run(spark: SparkSession, locations: DataFrame, web_captures: DataFrame, map_elements: DataFrame,
        prior_path: str | None, output_path: str, fmt: str = "parquet") -> dict[str, str]:
    """The school flow's one entry point: read the prior sheets, build both, write them under ``output_path``."""
    prior = prior_tables(spark, prior_path, fmt)
    schools, report = build(locations, web_captures, map_elements, prior[SCHOOLS_NAME], prior[REPORT_NAME])
    paths = {SCHOOLS_NAME: f"{output_path}/{SCHOOLS_NAME}", REPORT_NAME: f"{output_path}/{REPORT_NAME}"}
    write_output(labelled(schools, sch.SCHOOL_COLUMNS + ["sheet_row"], sch.SCHOOL_LABELS + ["sheet_row"]),
                 paths[SCHOOLS_NAME], fmt)
    write_output(labelled(report, sch.GAP_COLUMNS + ["sheet_row"], sch.GAP_LABELS + ["sheet_row"]),
                 paths[REPORT_NAME], fmt)
    return paths


def run_from_captures(spark: SparkSession, locations: DataFrame, web_captures: DataFrame, map_captures: DataFrame,
                      prior_path: str | None, output_path: str, fmt: str = "parquet") -> dict[str, str]:
    """The school flow from captured answers alone.

    Writes the element table of the areas' latest answers (always as Parquet, for its
    tags) and the areas whose latest answer is unusable, then runs the school flow on
    that table.
    """
    answers = materialize(ans.map_answers(map_captures), "map-answers")
    paths = {ELEMENTS_NAME: f"{output_path}/{ELEMENTS_NAME}", UNUSABLE_NAME: f"{output_path}/{UNUSABLE_NAME}"}
    write_output(ans.answer_elements(answers), paths[ELEMENTS_NAME])
    write_output(ans.unusable_areas(answers), paths[UNUSABLE_NAME], fmt)
    return paths | run(spark, locations, web_captures, read_output(spark, paths[ELEMENTS_NAME]), prior_path, output_path, fmt)


def refresh_prior(spark: SparkSession, locations: DataFrame, web_captures: DataFrame, map_elements: DataFrame,
                  prior_path: str, output_path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the prior sheets under ``output_path``, the Schools with gaps filled from the map, for a run to take as its prior rows."""
    prior = prior_tables(spark, prior_path, fmt)
    areas = materialize(sch.area_resolution(locations, cap.capture_index(web_captures), web_captures), "areas")
    paths = {}
    if prior[SCHOOLS_NAME] is not None:
        # Stored, since rows without a sheet_row of their own are numbered as they are read.
        curated = materialize(prior_table(prior[SCHOOLS_NAME], sch.SCHOOL_COLUMNS, sch.SCHOOL_LABELS), "curated")
        schools = refreshed_schools(curated, sch.location_schools(areas, map_elements, cap=None))
        paths[SCHOOLS_NAME] = f"{output_path}/{SCHOOLS_NAME}"
        write_output(labelled(schools, sch.SCHOOL_COLUMNS + ["sheet_row"], sch.SCHOOL_LABELS + ["sheet_row"]), paths[SCHOOLS_NAME], fmt)
    if prior[REPORT_NAME] is not None:
        paths[REPORT_NAME] = f"{output_path}/{REPORT_NAME}"
        write_output(prior[REPORT_NAME], paths[REPORT_NAME], fmt)
    return paths
