"""Menu extraction: home pages, the menu link, the chosen page, and priced items.

A shop's website gives its home page URL (``http://`` prefixed unless it
starts with ``http``).  On a loaded home page the first anchor whose href
mentions ``menu`` or ``food``, or whose text mentions ``menu``, is the menu
link; one hop is followed.  Items are mined from the chosen page: every text
node with a ``$`` price takes its name and description from the nearest of
its three ancestors whose first text is 3 to 99 characters long.  The first
15 such items per page are kept, then the first per lower-cased name and
price.

Sites are looked up, followed and parsed once each, however many shops share one.
The result is stored, and one join brings it back to the shops.  That join is the
only step that grows with a chain, and Spark can split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.html import DESCRIPTION_CHARS, MENTION_SCHEMA, NAME_MAX, NAME_MIN, expand_mentions
from placeloom.operators.captures import lookup
from placeloom.operators.pages import latest_page_rows

MENU_CAP = 15
#: Bytes of page text whose mentions are made together.
TEXTS_TOGETHER = 256 << 10


def place_sites(places: DataFrame) -> DataFrame:
    """place_id, site_url for places with a website."""
    site = F.when(F.col("website").startswith("http"), F.col("website")).otherwise(F.concat(F.lit("http://"), F.col("website")))
    return places.filter(F.col("website") != "").select("place_id", site.alias("site_url"))


def loaded_sites(shops: DataFrame, latest: DataFrame) -> DataFrame:
    """site_url, home_status, loaded: the captured outcome of each distinct home page."""
    sites = lookup(shops.select("site_url").distinct(), latest, "get", "site_url", "home")
    return sites.select("site_url", "home_status", F.coalesce(F.col("home_status") == 200, F.lit(False)).alias("loaded"))


def home_pages(shops: DataFrame, sites: DataFrame) -> DataFrame:
    """place_id, site_url, home_status, loaded for places with a website."""
    return shops.join(sites, "site_url").select("place_id", "site_url", "home_status", "loaded")


def _pages(web_captures: DataFrame, latest: DataFrame, urls: DataFrame, **options: bool) -> DataFrame:
    """Flattened rows of the latest pages of ``urls`` (column request_key)."""
    return latest_page_rows(web_captures, latest.join(urls, "request_key", "left_semi"), "get", **options)


def menu_link_choice(web_captures: DataFrame, latest: DataFrame, sites: DataFrame) -> DataFrame:
    """site_url, menu_href, menu_url: the first menu-looking anchor of each loaded home page."""
    rows = _pages(web_captures, latest, sites.filter("loaded").select(F.col("site_url").alias("request_key")), mentions=False)
    low = F.lower("href")
    a = rows.filter(F.col("href").isNotNull() & (low.contains("menu") | low.contains("food") | F.col("menu_text")))
    first = a.groupBy("request_key").agg(F.min_by(F.struct("href", "resolved"), "ord").alias("f"))
    return first.select(F.col("request_key").alias("site_url"),
                        F.col("f.href").alias("menu_href"), F.col("f.resolved").alias("menu_url"))


def site_menu_pages(sites: DataFrame, links: DataFrame, latest: DataFrame) -> DataFrame:
    """site_url, menu_url, menu_status, page_url, branch of each loaded site under the one-hop rule."""
    h = sites.filter("loaded").select("site_url").join(links, "site_url", "left")
    h = lookup(h, latest, "get", "menu_url", "menu")
    st = F.col("menu_status")
    branch = (F.when(F.col("menu_href").isNull(), "home")
              .when(st == 200, "menu")
              .when(st.isNotNull(), "home_after_failed_link")
              .otherwise("link_raised"))
    page = (F.when(F.col("menu_href").isNull(), F.col("site_url"))
            .when(st == 200, F.col("menu_url"))
            .when(st.isNotNull(), F.col("site_url")))
    return h.select("site_url", "menu_url", "menu_status", page.alias("page_url"), branch.alias("branch"))


def menu_page_choice(shops: DataFrame, site_pages: DataFrame) -> DataFrame:
    """place_id, page_url, branch for places whose home page loaded."""
    return shops.join(site_pages, "site_url").select("place_id", "page_url", "branch")


def price_pages(web_captures: DataFrame, latest: DataFrame, site_pages: DataFrame) -> DataFrame:
    """page_url, quotes, texts, mentions: one row for each chosen page that has a price."""
    chosen = site_pages.filter(F.col("page_url").isNotNull()).select(F.col("page_url").alias("request_key")).distinct()
    return _pages(web_captures, latest, chosen, anchors=False, menu_flags=False).select(F.col("request_key").alias("page_url"), "quotes", "texts", "mentions")


def price_mentions(pages: DataFrame) -> DataFrame:
    """page_url, node_ord, matched_text, price, contexts for every price of ``pages`` (page_url, texts, mentions).

    Each row repeats all texts of three ancestors, so a page's rows can be far larger than
    the page.  They are therefore made in Python and handed over a few at a time.

    A partition has the mentions of a few pages only: written as Parquet, its texts then
    fit one dictionary and are stored once, not for every mention.
    """
    size = pages.agg(F.sum(F.octet_length(F.array_join("texts", "")))).first()[0] or 0
    return pages.select("page_url", "texts", "mentions").repartition(1 + size // TEXTS_TOGETHER, "page_url").mapInArrow(expand_mentions, MENTION_SCHEMA)


def menu_item_candidates(pages: DataFrame, keys: tuple[str, ...] = ("page_url",), quotes: bool = False) -> DataFrame:
    """A named candidate per mention of ``pages`` (the columns ``keys``, and mentions), from its nearest usable ancestor (level 1 to 3).

    ``quotes`` adds written_price and faults, which say how the page itself has the item.
    """
    levels = F.transform("m.starts", lambda texts, i: F.struct((i + 1).alias("level"), texts.alias("texts")))
    named = F.filter(levels, lambda c: F.char_length(F.get(c["texts"], F.lit(0))).between(NAME_MIN, NAME_MAX))
    m = pages.select(*keys, *(["quotes"] if quotes else []), F.posexplode("mentions").alias("node_ord", "m")).select(
        *keys, "node_ord", F.substr("m.matched_text", F.lit(2)).alias("price"), F.get(named, F.lit(0)).alias("pick"), *([F.get("quotes", F.col("node_ord")).alias("quote")] if quotes else []))
    texts = F.col("pick.texts")
    rest = F.array_join(F.slice(texts, 2, F.greatest(F.size(texts) - 1, F.lit(0))), " ")
    return m.filter("pick is not null").select(*keys, "node_ord", F.col("pick.level").cast("int").alias("level"), F.get(texts, F.lit(0)).alias("name"),
                                               F.substr(rest, F.lit(1), F.lit(DESCRIPTION_CHARS)).alias("description"), "price", *(["quote.*"] if quotes else []))


def published_candidates(candidates: DataFrame, cap: int = MENU_CAP) -> DataFrame:
    """First ``cap`` candidates per page, then the first per (lower-cased name, price)."""
    w = Window.partitionBy("page_url").orderBy("node_ord")
    capped = candidates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= cap)
    first = capped.groupBy("page_url", F.lower("name").alias("_k"), "price").agg(
        F.min_by(F.struct("node_ord", "name", "description"), "node_ord").alias("i"))
    return first.select("page_url", "i.node_ord", "i.name", "i.description", "price")


def page_menu_items(candidates: DataFrame, cap: int = MENU_CAP) -> DataFrame:
    """The published candidates of each page, with item_ord from 0."""
    items = published_candidates(candidates, cap)
    w2 = Window.partitionBy("page_url").orderBy("node_ord")
    return items.select("page_url", (F.row_number().over(w2) - 1).cast("int").alias("item_ord"),
                        "name", "description", "price")


def menu_pages_without_items(pages: DataFrame, items: DataFrame, latest: DataFrame) -> DataFrame:
    chosen = pages.filter(F.col("page_url").isNotNull())
    per = chosen.groupBy("page_url").agg(F.count(F.lit(1)).cast("bigint").alias("places"))
    empty = per.join(items.select("page_url").distinct(), "page_url", "left_anti")
    sizes = latest.filter(F.col("kind") == "get").select(F.col("request_key").alias("page_url"), "body_chars")
    return empty.join(sizes, "page_url", "left").select("page_url", "places", "body_chars")
