"""Place export jobs over place_archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.operators import place_history as hist
from placeloom.operators import places as plc
from placeloom.sources import archives as arc
from placeloom.sources.tables import Tables


def entries(t: Tables) -> DataFrame:
    return arc.archive_entries(t.place_archives)


def places(t: Tables) -> DataFrame:
    """The distinct-places table of a folder's exports."""
    return plc.dedupe_places(plc.place_rows_cleaned(entries(t)))


def archive_member_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every file member of each readable export ZIP, with its size and the decoder it gets."""
    return arc.archive_member_listing(Tables(spark, folder).place_archives)


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every decodable CSV and JSON member, under the member's own header list."""
    return arc.records(entries(Tables(spark, folder)))


def place_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Which header of each member takes each place role (id, name, address, city, state, website)."""
    return plc.place_column_roles(entries(Tables(spark, folder)))


def place_rows_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """All valid place rows, stripped and cleaned, before deduplication, with their source position."""
    return plc.place_rows_cleaned(entries(Tables(spark, folder)))


def place_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct-places table: the first listing of each place id across all exports."""
    return places(Tables(spark, folder))


def place_ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive or member the ingest skipped, with the reason."""
    return plc.place_ingest_errors(entries(Tables(spark, folder)))


def place_duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Places listed more than once, with the listing the ingest keeps and whether they conflict."""
    return plc.place_duplicate_listings(plc.place_rows_cleaned(entries(Tables(spark, folder))))


def place_field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per export member, valid rows, distinct ids and how often each optional field is filled."""
    return plc.place_field_fill_rates(plc.place_rows_cleaned(entries(Tables(spark, folder))))


def export_header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts across members, and which layouts lack an id or name column."""
    return plc.export_header_inventory(entries(Tables(spark, folder)))


def shared_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Websites shared by several places (chains): the source of join skew and shared menus."""
    return plc.shared_site_groups(places(Tables(spark, folder)))


def dated_rows(t: Tables, also: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned place rows with the time of their export, and the columns ``also`` of the exports."""
    return hist.dated_rows(plc.place_rows_cleaned(entries(t), also=also), t.place_archives)


def place_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each place's listing over the dated exports, with the period in which it held."""
    return hist.place_history(dated_rows(Tables(spark, folder)))


def place_ingest_member_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file time, how many place rows came in and how many places were new."""
    t = Tables(spark, folder)
    return hist.export_timeline(dated_rows(t), t.place_archives)
