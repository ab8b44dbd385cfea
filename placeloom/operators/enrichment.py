"""The restaurant enrichment flow as one lazily built set of DataFrames.

``Enrichment`` wires places, the capture log and the override rules through
link discovery and menu extraction.  Every attribute is a DataFrame built on
first use, so a report asks only for what it needs.

Several reports read the same intermediates under different column
selections, which defeats exchange reuse, so with ``materialize=True`` the
shared ones (places, the latest-capture index, override matches, candidates,
link checks, sites, chosen pages and their items) are written
once as Parquet under ``spark.checkpoint.dir`` and read back.
They are small next to the inputs: narrow per-request rows, one row per
place, and parsed rows instead of page bodies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.text import READABLE_PRICE, squish, url_host
from placeloom.operators import links as lk
from placeloom.operators import menus as mn
from placeloom.operators import overrides as ov
from placeloom.operators.captures import capture_index
from placeloom.session import checkpoint_dir, materialize

MENU_COLUMNS = ["shop_name", "shop_code", "item_ord", "name", "description", "price"]
LINK_COLUMNS = ["shop_name", "shop_code", "uber_eats_link", "doordash_link"]
MISSING_COLUMNS = ["shop_name", "shop_code", "place_id", "failure_reason"]

MENU_NOT_FOUND = "Menu Not Found"
LINKS_NOT_FOUND = "Ordering Links Not Found"


class Enrichment:
    def __init__(self, places: DataFrame, web_captures: DataFrame, rules: DataFrame | None = None,
                 materialize: bool = False):
        self.materialize = materialize
        if materialize:
            checkpoint_dir(places.sparkSession)
        self.places = self._freeze(places, "places")
        self.web_captures = web_captures
        self.rules = rules

    def _freeze(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.materialize else df

    # -- shared inputs
    @cached_property
    def latest(self) -> DataFrame:
        return self._freeze(capture_index(self.web_captures), "capture_index")

    @cached_property
    def matches(self) -> DataFrame:
        if self.rules is None:
            schema = "place_id string, name string, priority int, name_contains string"
            return self.places.sparkSession.createDataFrame([], schema)
        return self._freeze(ov.override_matches(self.places, self.rules), "override_matches")

    @cached_property
    def remaining(self) -> DataFrame:
        """Places without an override rule: they go through search and page mining."""
        return self.places.join(self.matches.select("place_id"), "place_id", "left_anti")

    # -- links
    @cached_property
    def requests(self) -> DataFrame:
        return lk.search_requests(self.places, self.latest)

    @cached_property
    def anchors(self) -> DataFrame:
        return lk.search_result_anchors(self.web_captures, self.latest)

    @cached_property
    def fallback(self) -> DataFrame:
        return lk.fallback_urls(self.web_captures, self.latest)

    @cached_property
    def candidates(self) -> DataFrame:
        return self._freeze(lk.platform_link_candidates(self.requests, self.anchors, self.fallback), "candidates")

    @cached_property
    def url_checks(self) -> DataFrame:
        return self._freeze(lk.url_checks(self.candidates, self.latest), "url_checks")

    @cached_property
    def validated(self) -> DataFrame:
        return self._freeze(lk.validate_links(self.candidates, self.url_checks), "validated")

    # -- menus
    @cached_property
    def shops(self) -> DataFrame:
        return mn.place_sites(self.remaining)

    @cached_property
    def sites(self) -> DataFrame:
        return self._freeze(mn.loaded_sites(self.shops, self.latest), "sites")

    @cached_property
    def homes(self) -> DataFrame:
        return mn.home_pages(self.shops, self.sites)

    @cached_property
    def menu_links(self) -> DataFrame:
        return self._freeze(mn.menu_link_choice(self.web_captures, self.latest, self.sites), "menu_links")

    @cached_property
    def site_pages(self) -> DataFrame:
        return self._freeze(mn.site_menu_pages(self.sites, self.menu_links, self.latest), "site_pages")

    @cached_property
    def menu_pages(self) -> DataFrame:
        return self._freeze(mn.menu_page_choice(self.shops, self.site_pages), "menu_pages")

    @cached_property
    def price_pages(self) -> DataFrame:
        return self._freeze(mn.price_pages(self.web_captures, self.latest, self.site_pages), "price_pages")

    @cached_property
    def mentions(self) -> DataFrame:
        return mn.price_mentions(self.price_pages)

    @cached_property
    def item_candidates(self) -> DataFrame:
        return mn.menu_item_candidates(self.price_pages)

    @cached_property
    def page_items(self) -> DataFrame:
        return self._freeze(mn.page_menu_items(self.item_candidates), "page_items")

    # -- outputs
    @cached_property
    def menu_export(self) -> DataFrame:
        """One row per place and menu item: override items, else the chosen page's items."""
        m = self.matches.select("place_id", "priority")
        rules = self.rules.select("priority", "items") if self.rules is not None else None
        rows = []
        if rules is not None:
            o = m.join(rules, "priority", "inner").join(
                self.places.select("place_id", F.col("name").alias("shop_name")), "place_id", "inner")
            o = o.select("shop_name", F.col("place_id").alias("shop_code"),
                         F.posexplode("items").alias("item_ord", "item"))
            rows.append(o.select("shop_name", "shop_code", F.col("item_ord").cast("int"),
                                 "item.name", "item.description", "item.price"))
        pages = self.menu_pages.filter(F.col("page_url").isNotNull())
        shops = pages.join(self.places.select("place_id", F.col("name").alias("shop_name")), "place_id", "inner")
        w = shops.join(self.page_items, "page_url", "inner").select(
            "shop_name", F.col("place_id").alias("shop_code"), "item_ord", "name", "description", "price")
        rows.append(w)
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out.select(*MENU_COLUMNS)

    @cached_property
    def links_export(self) -> DataFrame:
        """One row per place with a non-empty Uber Eats or DoorDash link."""
        v = self.validated.join(self.matches.select("place_id"), "place_id", "left_anti")
        per = v.groupBy("place_id").agg(
            F.max(F.when(F.col("platform") == "ubereats", F.col("url"))).alias("ue"),
            F.max(F.when(F.col("platform") == "doordash", F.col("url"))).alias("dd"),
        )
        found = per.select("place_id", F.coalesce("ue", F.lit("")).alias("ue"), F.coalesce("dd", F.lit("")).alias("dd"))
        if self.rules is not None:
            r = self.rules.select("priority", "ubereats", "doordash")
            o = self.matches.select("place_id", "priority").join(r, "priority", "inner").select(
                "place_id", F.coalesce("ubereats", F.lit("")).alias("ue"), F.coalesce("doordash", F.lit("")).alias("dd"))
            found = found.unionByName(o)
        j = found.filter((F.col("ue") != "") | (F.col("dd") != "")).join(
            self.places.select("place_id", "name"), "place_id", "inner")
        return j.select(F.col("name").alias("shop_name"), F.col("place_id").alias("shop_code"),
                        F.col("ue").alias("uber_eats_link"), F.col("dd").alias("doordash_link"))

    @cached_property
    def missing_report(self) -> DataFrame:
        """One row per place and failure reason.

        Places are unique by place_id and the two reasons are disjoint, so the
        rows are distinct without a dedupe shuffle.
        """
        p = self.places.select("place_id", "name")
        no_menu = p.join(self.menu_export.select(F.col("shop_code").alias("place_id")), "place_id", "left_anti")
        no_link = p.join(self.links_export.select(F.col("shop_code").alias("place_id")), "place_id", "left_anti")
        rows = no_menu.select("name", "place_id", F.lit(MENU_NOT_FOUND).alias("failure_reason")).unionByName(
            no_link.select("name", "place_id", F.lit(LINKS_NOT_FOUND).alias("failure_reason")))
        return rows.select(F.col("name").alias("shop_name"), F.col("place_id").alias("shop_code"),
                           "place_id", "failure_reason")

    # -- reports
    def shop_menu_summary(self) -> DataFrame:
        counts = self.menu_export.groupBy(F.col("shop_code").alias("place_id")).agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("price").rlike(READABLE_PRICE)).alias("priced"))
        src = (self.places.select("place_id")
               .join(self.matches.select("place_id", F.lit("override").alias("o")), "place_id", "left")
               .join(self.menu_pages.select("place_id", "branch"), "place_id", "left")
               .join(self.homes.select("place_id", "loaded"), "place_id", "left"))
        source = (F.when(F.col("o").isNotNull(), F.col("o"))
                  .when(F.col("branch").isNotNull(), F.col("branch"))
                  .when(F.col("loaded") == F.lit(False), "home_not_loaded")
                  .otherwise("no_website"))
        j = src.select("place_id", source.alias("source")).join(counts, "place_id", "left")
        return j.select("place_id", "source", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                        F.coalesce("priced", F.lit(0)).cast("bigint").alias("priced"))

    def link_coverage_by_city(self) -> DataFrame:
        linked = self.links_export.select(F.col("shop_code").alias("place_id"), F.lit(True).alias("_l"))
        menu = self.menu_export.select(F.col("shop_code").alias("place_id")).distinct().withColumn("_m", F.lit(True))
        j = self.places.select("place_id", "state", "city").join(linked, "place_id", "left").join(menu, "place_id", "left")
        l, m = F.col("_l").isNotNull(), F.col("_m").isNotNull()
        return j.groupBy("state", "city").agg(
            F.count(F.lit(1)).cast("bigint").alias("places"),
            F.count_if(l).cast("bigint").alias("with_links"),
            F.count_if(m).cast("bigint").alias("with_menu"),
            F.count_if(l & m).cast("bigint").alias("with_both"),
            F.count_if(~l & ~m).cast("bigint").alias("with_neither"),
        )

    def _menu_with_place(self) -> DataFrame:
        return self.menu_export.join(
            self.places.select(F.col("place_id").alias("shop_code"), "state", "city"), "shop_code", "inner")

    def menu_price_stats_by_city(self) -> DataFrame:
        """Per (state, city): items, shops, and the least, greatest and mean readable price.

        Extremes are exact decimals, rounded half up to cents.  One with more than 36
        digits before the point is NULL.
        """
        m = self._menu_with_place().withColumn("_p", F.when(F.col("price").rlike(READABLE_PRICE), F.col("price")))
        # Readable prices without leading zeros are ordered by their length and then as text.
        whole = F.regexp_replace(F.substring_index("_p", ".", 1), "^0+", "")
        cents = F.when(F.col("_p").contains("."), F.substring_index("_p", ".", -1)).otherwise("")
        m = m.withColumn("_k", F.when(F.col("_p").isNotNull(), F.struct(F.length(whole).alias("n"), whole.alias("whole"), F.rtrim(cents, F.lit("0")).alias("cents"))))

        def rounded(key: Column) -> Column:
            up = F.when(F.rpad(key["cents"], 3, "0").substr(3, 1) >= "5", F.lit("0.01")).otherwise("0").cast("decimal(38,2)")
            number = F.concat(F.lit("0"), key["whole"], F.lit("."), F.rpad(key["cents"], 2, "0"))
            return F.try_add(number.try_cast("decimal(38,2)"), up).try_cast("decimal(38,2)")
        agg = m.groupBy("state", "city").agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            F.count_distinct("shop_code").cast("bigint").alias("shops"),
            F.min("_k").alias("low"), F.max("_k").alias("high"), F.avg(F.col("_p").try_cast("double")).alias("avg_price"))
        return agg.select("state", "city", "items", "shops", rounded(F.col("low")).alias("min_price"), rounded(F.col("high")).alias("max_price"), "avg_price")

    def menu_price_quantiles_by_city(self, accuracy: int = 10_000) -> DataFrame:
        m = self._menu_with_place().filter(F.col("price").rlike(READABLE_PRICE))
        m = m.withColumn("_v", F.col("price").try_cast("double"))
        q = F.percentile_approx("_v", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
        agg = m.groupBy("state", "city").agg(F.count(F.lit(1)).cast("bigint").alias("items"), q.alias("_q"))
        return agg.select("state", "city", "items", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))

    def menu_item_popularity(self, top: int = 100) -> DataFrame:
        key = squish(F.lower("name"))
        m = self.menu_export.select(key.alias("name_key"), "shop_code").filter(
            F.col("name_key").isNotNull() & (F.col("name_key") != ""))
        agg = m.groupBy("name_key").agg(F.count_distinct("shop_code").cast("bigint").alias("shops"),
                                        F.count(F.lit(1)).cast("bigint").alias("item_rows"))
        return agg.orderBy(F.col("shops").desc(), F.col("name_key").asc()).limit(top)

    def menu_price_variants(self) -> DataFrame:
        m = self.menu_export.filter(F.col("name").isNotNull()).select(
            "shop_code", F.lower("name").alias("name_key"), "price")
        agg = m.groupBy("shop_code", "name_key").agg(F.array_sort(F.collect_set("price")).alias("prices"))
        return agg.filter(F.size("prices") >= 2).select(
            "shop_code", "name_key", F.size("prices").cast("bigint").alias("variants"), "prices")

    def approx_distinct_menu_items_by_state(self, rsd: float = 0.01) -> DataFrame:
        m = self._menu_with_place()
        # One text per (lower-cased name, price) pair; a NULL price stays distinct from ''.
        item = F.when(F.col("name").isNotNull(), F.concat(
            F.lower("name"), F.lit("\u0000"), F.coalesce(F.concat(F.lit("="), "price"), F.lit("NULL"))))
        return m.groupBy("state").agg(
            F.approx_count_distinct(item, rsd).cast("double").alias("distinct_items"),
            F.count_distinct("shop_code").cast("bigint").alias("shops"),
        )

    def needed_requests(self, locations: DataFrame | None = None) -> DataFrame:
        """(kind, request_key, who) for every request the enrichment and school runs look up.

        who names the place, or the searched location by loc_ord, that needs it.
        """
        ids = self.remaining.select("place_id")
        req = self.requests.join(ids, "place_id", "left_semi")
        cands = self.candidates.join(ids, "place_id", "left_semi")
        need = [
            req.select(F.lit("search").alias("kind"), F.col("query").alias("request_key"),
                       F.col("place_id").alias("who")),
            cands.select(F.lit("head").alias("kind"), F.col("url").alias("request_key"), F.col("place_id").alias("who")),
        ]
        heads = self.latest.filter(F.col("kind") == "head").select(
            F.col("request_key").alias("url"), F.col("status").alias("hs"))
        need.append(cands.join(heads, "url", "inner").filter(F.col("hs") != 200).select(
            F.lit("get").alias("kind"), F.col("url").alias("request_key"), F.col("place_id").alias("who")))
        need.append(self.homes.select(F.lit("get").alias("kind"), F.col("site_url").alias("request_key"),
                                      F.col("place_id").alias("who")))
        ml = self.shops.join(self.site_pages.filter("menu_url is not null"), "site_url")
        need.append(ml.select(F.lit("get").alias("kind"), F.col("menu_url").alias("request_key"),
                              F.col("place_id").alias("who")))
        if locations is not None:
            need.append(locations.select(F.lit("geocode").alias("kind"), F.col("location").alias("request_key"),
                                         F.concat(F.lit("loc:"), F.col("loc_ord").cast("string")).alias("who")))
        out = need[0]
        for n in need[1:]:
            out = out.unionByName(n)
        return out

    def uncaptured_requests(self, locations: DataFrame | None = None) -> DataFrame:
        """Needed requests with no capture at all (a raised capture counts as captured)."""
        seen = self.web_captures.select("kind", "request_key").distinct()
        missing = self.needed_requests(locations).join(seen, ["kind", "request_key"], "left_anti")
        return missing.groupBy("kind", "request_key").agg(F.count_distinct("who").cast("bigint").alias("needed_by"))

    def recrawl_work_list(self, locations: DataFrame | None = None, max_age_days: int = 30) -> DataFrame:
        """Needed requests to fetch again: never captured, latest capture raised, or older than the cutoff.

        The cutoff is ``max_age_days`` before the newest capture in the log.
        """
        newest = self.web_captures.agg(F.max("fetched_at")).scalar()
        idx = self.latest.select("kind", "request_key", "status", "fetched_at")
        j = self.needed_requests(locations).join(idx, ["kind", "request_key"], "left")
        cutoff = newest - F.make_dt_interval(F.lit(max_age_days))
        reason = (F.when(F.col("fetched_at").isNull(), "never_captured")
                  .when(F.col("status").isNull(), "raised")
                  .when(F.col("fetched_at") < cutoff, "stale"))
        j = j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
        return j.groupBy("kind", "request_key", "reason").agg(
            F.count_distinct("who").cast("bigint").alias("needed_by"),
            F.max("fetched_at").alias("last_fetched_at"))

    def funnel_by_state(self) -> DataFrame:
        """Per state: places, overridden, with a website, home page loaded, menu page followed, with items, with links."""
        p = self.places.select("place_id", "state")
        flags = [
            self.matches.select("place_id", F.lit(True).alias("overridden")),
            self.homes.select("place_id", F.lit(True).alias("with_website"), F.col("loaded").alias("home_loaded")),
            self.menu_pages.select("place_id", (F.col("branch") == "menu").alias("menu_followed")),
            self.menu_export.select(F.col("shop_code").alias("place_id")).distinct().withColumn("with_items", F.lit(True)),
            self.links_export.select(F.col("shop_code").alias("place_id"), F.lit(True).alias("with_links")),
        ]
        for f in flags:
            p = p.join(f, "place_id", "left")
        cols = ["overridden", "with_website", "home_loaded", "menu_followed", "with_items", "with_links"]
        return p.groupBy("state").agg(
            F.count(F.lit(1)).cast("bigint").alias("places"),
            *[F.count_if(F.coalesce(F.col(c), F.lit(False))).cast("bigint").alias(c) for c in cols])

    def menu_link_hosts(self) -> DataFrame:
        """Per site host: shops with a loaded home page, those with a menu link, and links leaving the site.

        A menu link is off-site when its host (``www.`` and port removed) differs
        from the site's: menus kept on another platform, which the one-hop rule
        follows like any page.
        """
        j = self.shops.join(self.site_pages, "site_url")
        site_host = url_host(F.col("site_url"), strip_port=True, strip_www=True)
        menu_host = url_host(F.col("menu_url"), strip_port=True, strip_www=True)
        j = j.select(site_host.alias("site_host"), F.col("menu_url").isNotNull().alias("linked"),
                     (F.col("menu_url").isNotNull() & ~menu_host.eqNullSafe(site_host)).alias("off_site"))
        return j.groupBy("site_host").agg(
            F.count(F.lit(1)).cast("bigint").alias("shops"),
            F.count_if("linked").cast("bigint").alias("with_menu_link"),
            F.count_if("off_site").cast("bigint").alias("off_site_links"),
        )

    def place_identity_edges(self) -> DataFrame:
        """(place_id, key) links: a shared site host or a shared validated ordering link."""
        site = F.when(F.col("website").startswith("http"), F.col("website")).otherwise(
            F.concat(F.lit("http://"), F.col("website")))
        host = url_host(site, strip_port=True, strip_www=True)
        hosts = self.places.filter(F.col("website") != "").select(
            "place_id", F.concat(F.lit("host:"), host).alias("key"), host.alias("_h")).filter(
            F.col("_h").isNotNull() & (F.col("_h") != "")).drop("_h")
        urls = self.validated.select("place_id", F.concat(F.lit("url:"), F.col("url")).alias("key"))
        return hosts.unionByName(urls).distinct()
