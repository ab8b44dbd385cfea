"""Audits of what a run is about to publish: closed shops, other shops' links, and items that misquote their page."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.operators.places import ORD_COLUMNS

STATUS_HEADER = "business_status"


def closed_places(dated: DataFrame, places: DataFrame, menu_export: DataFrame, links_export: DataFrame) -> DataFrame:
    """Places whose newest stated status is closed, with what is still published for them.

    ``dated`` has cleaned place rows with their status and the time of their export.  Rows
    without a status say nothing.  Of several rows in the newest exports the first by
    archive, member and row counts.
    """
    stated = dated.filter(~F.coalesce(F.col(STATUS_HEADER), F.lit("")).isin("", "nan"))
    order = F.struct((-F.unix_micros("modification_time")).alias("age"), *ORD_COLUMNS)
    newest = stated.groupBy("place_id").agg(F.min_by(F.struct(STATUS_HEADER, F.col("modification_time").alias("listed_at")), order).alias("newest"))
    closed = newest.select("place_id", "newest.*").filter(F.col(STATUS_HEADER).startswith("CLOSED"))
    menus = menu_export.groupBy(F.col("shop_code").alias("place_id")).agg(F.count(F.lit(1)).alias("menu_rows"))
    links = links_export.select(F.col("shop_code").alias("place_id"), F.lit(True).alias("has_links")).distinct()
    return (closed.join(places.select("place_id", "name"), "place_id").join(menus, "place_id", "left").join(links, "place_id", "left")
            .select("place_id", "name", STATUS_HEADER, "listed_at", F.coalesce("menu_rows", F.lit(0)).cast("bigint").alias("menu_rows"), F.coalesce("has_links", F.lit(False)).alias("has_links")))


_SHOP_IN_URL = re.compile(r"/(?:store|brand|restaurant)/([^?#]*)")
_UNDECODED = re.compile("[\udc80-\udcff]")


def words(text: str) -> set[str]:
    """The runs of letters and digits in ``text``, whatever their case and accents."""
    plain = (c for c in unicodedata.normalize("NFKD", text) if c not in "'’" and not unicodedata.category(c).startswith("M"))
    return set("".join(c if c.isalpha() or c.isdecimal() else " " for c in "".join(plain).lower()).split())


def name_share(name: str | None, url: str | None) -> float | None:
    """The share of a name's words that a store address has as well; None for a name without words."""
    wanted, path = words(name or ""), _SHOP_IN_URL.search(url or "")
    # Bytes that aren't UTF-8 stay escaped.
    said = _UNDECODED.sub(lambda m: f"%{ord(m[0]) - 0xDC00:02X}", unquote(path[1], errors="surrogateescape")) if path else ""
    return len(wanted & words(said)) / len(wanted) if wanted else None


def _with_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares = [name_share(name, url) for name, url in zip(batch["name"].to_pylist(), batch["url"].to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shares, pa.float64())], [*batch.schema.names, "name_share"])


def ordering_link_mismatches(links: DataFrame, places: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Working links whose address has less than ``min_share`` of the words of their place's name."""
    named = links.select("place_id", "platform", "url").join(places.select("place_id", "name"), "place_id").select("place_id", "platform", "name", "url")
    return named.mapInArrow(_with_share, named.withColumn("name_share", F.lit(None).cast("double")).schema).filter(F.col("name_share") < min_share)


def menu_item_faults(candidates: DataFrame, published: DataFrame, menu_pages: DataFrame) -> DataFrame:
    """One row per item candidate and fault: page_url, node_ord, fault, name, price, written_price, published, places.

    ``published`` has the (page_url, node_ord) of the candidates that become menu items.
    """
    faulty = candidates.filter(F.size("faults") > 0)
    places = menu_pages.groupBy("page_url").agg(F.count(F.lit(1)).alias("places"))
    out = published.select("page_url", "node_ord", F.lit(True).alias("published"))
    return (faulty.join(out, ["page_url", "node_ord"], "left").join(places, "page_url", "left")
            .select("page_url", "node_ord", F.explode("faults").alias("fault"), "name", "price", "written_price",
                    F.coalesce("published", F.lit(False)).alias("published"), F.coalesce("places", F.lit(0)).cast("bigint").alias("places")))
