"""Restaurant enrichment jobs over place_archives, web_captures and shop_overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.jobs.places import dated_rows, places
from placeloom.operators import audits
from placeloom.operators import changes as ch
from placeloom.operators import links as lk
from placeloom.operators import menus as mn
from placeloom.operators import overrides as ov
from placeloom.operators.captures import capture_index, latest_captures
from placeloom.operators.enrichment import Enrichment
from placeloom.operators.identity import identity_groups
from placeloom.operators.pages import raw_page_anchors
from placeloom.sources.tables import Tables, input_signature


# Enrichments already built in this process, by session, folder and input signature.
_BUILT: dict[tuple, Enrichment] = {}
_INPUTS = ("place_archives", "web_captures", "shop_overrides")


def enrichment(spark: SparkSession, folder: str) -> Enrichment:
    """The restaurant flow over a folder's tables, with its shared intermediates materialized.

    Reports over the same unchanged inputs in one session share one build, as
    they would share a materialized view; any change to the input files
    (size, count or modification time) starts a new build.
    """
    key = (spark.sparkContext.applicationId, folder, input_signature(spark, folder, _INPUTS))
    built = _BUILT.get(key)
    if built is None:
        t = Tables(spark, folder)
        built = Enrichment(places(t), t.web_captures, t.shop_overrides, materialize=True)
        _BUILT[key] = built
    return built


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The platform search query of every place and platform, with its captured search status."""
    return enrichment(spark, folder).requests


def search_result_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Result links of every captured search page, with redirect links unwrapped."""
    t = Tables(spark, folder)
    return lk.search_result_anchors(t.web_captures, capture_index(t.web_captures))


def platform_link_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and platform, the first ordering-link candidate from results or the page text."""
    e = enrichment(spark, folder)
    return lk.platform_link_candidates(e.requests, e.anchors, e.fallback)


def validated_platform_links(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose captured HEAD, or HEAD then GET, check returned 200."""
    e = enrichment(spark, folder)
    return lk.validate_links(e.candidates, e.url_checks)


def override_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Places matched by a caller's override rule, with the winning rule."""
    t = Tables(spark, folder)
    return ov.override_matches(places(t), t.shop_overrides)


def override_rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per override rule, how many places it wins and how many it matches but loses."""
    t = Tables(spark, folder)
    return ov.override_rule_usage(places(t), t.shop_overrides)


def link_validation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, places searched, candidates found by source, and validation outcomes."""
    e = enrichment(spark, folder)
    return lk.link_validation_funnel(e.remaining, e.requests, e.candidates, e.validated)


def platform_cross_domain_links(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback links that name another platform's domain, and whether they validated."""
    e = enrichment(spark, folder)
    return lk.platform_cross_domain_links(e.candidates, e.validated)


def platform_presence_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and platform, places with a candidate and with a validated link."""
    e = enrichment(spark, folder)
    return lk.platform_presence_by_state(e.remaining, e.candidates, e.validated)


def home_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's home page URL as built from its website, and whether its capture loaded."""
    return enrichment(spark, folder).homes


def menu_link_choice(spark: SparkSession, folder: str) -> DataFrame:
    """The menu link found on each loaded home page, resolved to an absolute URL."""
    return enrichment(spark, folder).menu_links


def menu_page_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, which captured page its menu comes from under the one-hop rule."""
    e = enrichment(spark, folder)
    return mn.menu_page_choice(e.shops, e.site_pages)


def price_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every price mention on the chosen pages with the texts of its three nearest ancestors."""
    return enrichment(spark, folder).mentions


def menu_item_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """A named menu item candidate per price mention, from its nearest usable ancestor."""
    return enrichment(spark, folder).item_candidates


def page_menu_items(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items of each chosen page: first fifteen candidates, then first per name and price."""
    e = enrichment(spark, folder)
    return mn.page_menu_items(e.item_candidates)


def menu_pages_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen menu pages that yield no items, for parser or crawl follow-up."""
    e = enrichment(spark, folder)
    pages_log = e.web_captures.filter(F.col("kind") == "get")
    return mn.menu_pages_without_items(e.menu_pages, e.page_items, latest_captures(pages_log))


def restaurant_menu_export(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items per shop: override items, or the items of the shop's chosen page."""
    return enrichment(spark, folder).menu_export


def restaurant_links_export(spark: SparkSession, folder: str) -> DataFrame:
    """Shops with an Uber Eats or DoorDash ordering link, from overrides or validated results."""
    return enrichment(spark, folder).links_export


def restaurant_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shops that ended without menu items or without ordering links."""
    return enrichment(spark, folder).missing_report


def shop_menu_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, where its menu came from and how many (priced) items it got."""
    return enrichment(spark, folder).shop_menu_summary()


def link_coverage_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and city, shops with links, with menus, with both and with neither."""
    return enrichment(spark, folder).link_coverage_by_city()


def menu_price_stats_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and city, item counts and the range and mean of readable prices."""
    return enrichment(spark, folder).menu_price_stats_by_city()


def menu_price_quantiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile menu prices per state and city."""
    return enrichment(spark, folder).menu_price_quantiles_by_city()


def menu_item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred menu item names offered by the most shops."""
    return enrichment(spark, folder).menu_item_popularity()


def menu_price_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Items a shop lists under one name at several prices."""
    return enrichment(spark, folder).menu_price_variants()


def approx_distinct_menu_items_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct (name, price) menu items per state, in one cheap pass."""
    return enrichment(spark, folder).approx_distinct_menu_items_by_state()


def uncaptured_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests the runs need that were never captured: the next crawl's work list."""
    t = Tables(spark, folder)
    return enrichment(spark, folder).uncaptured_requests(t.search_locations)


def place_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of places sharing a site host or a validated ordering link."""
    e = enrichment(spark, folder)
    return identity_groups(e.places.select("place_id"), e.place_identity_edges())


def shared_page_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Every hyperlink of the shared raw pages table, resolved against the page URL."""
    return raw_page_anchors(Tables(spark, folder).pages)


def recrawl_work_list(spark: SparkSession, folder: str, max_age_days: int = 30) -> DataFrame:
    """Needed requests never captured, raised, or older than the cutoff, with the reason."""
    t = Tables(spark, folder)
    return enrichment(spark, folder).recrawl_work_list(t.search_locations, max_age_days)


def restaurant_funnel_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, how many places reach each stage of the enrichment."""
    return enrichment(spark, folder).funnel_by_state()


def menu_link_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Per site host, shops with loaded home pages, with a menu link, and with a menu link to another host."""
    return enrichment(spark, folder).menu_link_hosts()


def menu_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Items added, removed or repriced between successive captures of each shop menu page."""
    e = enrichment(spark, folder)
    return ch.menu_price_changes(e.web_captures, e.site_pages.select("page_url"))


def restaurant_run_changes(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Shops whose menu or ordering links differ from a run with the captures of ``days`` days ago."""
    now = enrichment(spark, folder)
    # Shops with an override rule have the same rows in every run.
    earlier = Enrichment(now.remaining, ch.captures_until(now.web_captures, days), materialize=True)
    own = lambda rows: rows.join(now.matches.select(F.col("place_id").alias("shop_code")), "shop_code", "left_anti")
    return ch.export_changes({"menu": earlier.menu_export, "links": earlier.links_export}, {"menu": own(now.menu_export), "links": own(now.links_export)})


def menu_link_redirect_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose menu link leads elsewhere once the home page's redirect is followed."""
    e = enrichment(spark, folder)
    return ch.menu_link_redirect_audit(e.menu_links, e.site_pages, e.shops, Tables(spark, folder).site_landings)


def closed_places(spark: SparkSession, folder: str) -> DataFrame:
    """Shops that their newest listing calls closed, with the menu rows and links still published for them."""
    e = enrichment(spark, folder)
    return audits.closed_places(dated_rows(Tables(spark, folder), (audits.STATUS_HEADER,)), e.places, e.menu_export, e.links_export)


def ordering_link_mismatches(spark: SparkSession, folder: str, min_share: float = 0.5) -> DataFrame:
    """Working ordering links whose address names another shop."""
    e = enrichment(spark, folder)
    return audits.ordering_link_mismatches(e.validated, e.places, min_share)


def menu_item_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items that don't say what their page says: cut prices, and names that are prices, hidden or another item's."""
    e = enrichment(spark, folder)
    candidates = mn.menu_item_candidates(e.price_pages, quotes=True)
    return audits.menu_item_faults(candidates, mn.published_candidates(e.item_candidates), e.menu_pages)
