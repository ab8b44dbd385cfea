"""The restaurant run: export folder in, menu, links and missing-shop outputs out.

One entry point takes the export folder and the output folder.  Archives are
read with Spark's ``binaryFile`` source (only ``*.zip`` directly in the
folder), decoded once, and the places and skipped-input tables are written
first; later steps read the written places back.  What several outputs need, such
as parsed pages, is stored once under the checkpoint folder.  Each output is written as a new
version that readers take over earlier runs, and keeps its schema when
empty.  The missing-shop report goes to the parent of the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.operators import places as plc
from placeloom.operators.enrichment import Enrichment
from placeloom.plans.capture_log import read_captures
from placeloom.plans.outputs import labelled, read_output, write_output
from placeloom.session import materialize
from placeloom.sources.archives import archive_entries

MENU_LABELS = ["Shop Name", "Shop Code (Place Id)", "Name", "Description", "Price"]
MENU_SHEET_LABELS = ["Shop Name", "Shop Code", "Name", "Description", "Price"]
LINK_LABELS = ["Shop Name", "Shop Code", "Uber Eats Link", "DoorDash Link"]
LINK_SHEET_LABELS = ["Shop Name", "Shop Code", "Ubareats Links", "Doordash Links"]
MISSING_LABELS = ["Shop Name", "Shop Code", "Place ID", "Failure Reason"]


def read_exports(spark: SparkSession, export_folder: str) -> DataFrame:
    """The ``*.zip`` files directly in ``export_folder`` as (path, content) rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(export_folder)


def _parent(path: str) -> str:
    p = path.rstrip("/")
    return p.rsplit("/", 1)[0] if "/" in p else "."


def outputs(enr: Enrichment) -> dict[str, DataFrame]:
    """The five labelled outputs of a run, by dataset name."""
    menu = enr.menu_export
    links = enr.links_export
    m_cols = ["shop_name", "shop_code", "name", "description", "price"]
    l_cols = ["shop_name", "shop_code", "uber_eats_link", "doordash_link"]
    missing_cols = ["shop_name", "shop_code", "place_id", "failure_reason"]
    return {
        "menu_data": labelled(menu, m_cols + ["item_ord"], MENU_LABELS + ["item_ord"]),
        "ordering_links": labelled(links, l_cols, LINK_LABELS),
        "Menu Sheet": labelled(menu, m_cols + ["item_ord"], MENU_SHEET_LABELS + ["item_ord"]),
        "External Shop Links Sheet": labelled(links, l_cols, LINK_SHEET_LABELS),
        "missing_report": labelled(enr.missing_report, missing_cols, MISSING_LABELS),
    }


def run(spark: SparkSession, listing: DataFrame, web_captures: DataFrame, rules: DataFrame | None,
        output_folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Ingest, enrich and write every output; returns the written paths by name."""
    out = output_folder.rstrip("/")
    entries = materialize(archive_entries(listing), "entries")
    places = plc.dedupe_places(plc.place_rows_cleaned(entries))
    paths = {"places": f"{out}/places", "place_errors": f"{out}/place_errors"}
    write_output(places, paths["places"], fmt)
    write_output(plc.place_ingest_errors(entries), paths["place_errors"], fmt)
    places = read_output(spark, paths["places"], fmt)
    for name, df in outputs(Enrichment(places, web_captures, rules, materialize=True)).items():
        path = f"{_parent(out)}/{name}" if name == "missing_report" else f"{out}/{name}"
        write_output(df, path, fmt)
        paths[name] = path
    return paths


def run_folder(spark: SparkSession, export_folder: str, captures_path: str, output_folder: str,
               rules_path: str | None = None, fmt: str = "parquet") -> dict[str, str]:
    """The restaurant flow's one entry point: export folder and output folder in, outputs written."""
    rules = spark.read.parquet(rules_path) if rules_path else None
    return run(spark, read_exports(spark, export_folder), read_captures(spark, captures_path), rules,
               output_folder, fmt)
