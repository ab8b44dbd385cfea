"""Whole-run jobs: both flows write their outputs, and the counts are read back from them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from placeloom.plans import restaurant, school
from placeloom.plans.outputs import run_counts, write_output
from placeloom.session import checkpoint_dir
from placeloom.sources.tables import Tables


def enrichment_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows processed, loaded and saved by a run of both flows over a folder's tables."""
    t = Tables(spark, folder)
    base = f"{checkpoint_dir(spark)}/enrichment_run-{uuid.uuid4().hex}"
    prior = f"{base}/prior"
    write_output(t.curated_schools, f"{prior}/{school.SCHOOLS_NAME}")
    write_output(t.curated_gaps, f"{prior}/{school.REPORT_NAME}")
    r = restaurant.run(spark, t.place_archives, t.web_captures, t.shop_overrides, f"{base}/restaurant/output")
    s = school.run(spark, t.search_locations, t.web_captures, t.map_elements, prior, f"{base}/school")
    return run_counts(spark, {
        "places_processed": r["places"], "menu_rows": r["menu_data"], "link_rows": r["ordering_links"],
        "missing_rows": r["missing_report"], "schools_loaded": f"{prior}/{school.SCHOOLS_NAME}",
        "schools_saved": s[school.SCHOOLS_NAME], "gaps_loaded": f"{prior}/{school.REPORT_NAME}",
        "gaps_saved": s[school.REPORT_NAME],
    })
