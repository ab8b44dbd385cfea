"""The physical plans keep the shapes the jobs rely on at scale (read from ``explain`` output)."""

import re

import pytest
from pyspark.sql import functions as F

from placeloom.jobs import restaurant, schools
from placeloom.operators import pages
from placeloom.operators.captures import capture_index
from placeloom.operators.identity import first_place_links, with_group_size
from placeloom.operators.links import validate_links
from placeloom.operators.menus import home_pages, menu_page_choice
from placeloom.operators.overrides import override_matches
from placeloom.operators.pages import latest_page_rows
from placeloom.session import materialize


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookups_never_read_bodies(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.01"
    plan = _plan(capture_index(spark.read.parquet(f"{folder}/web_captures.parquet")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert schemas and all("body" not in s for s in schemas)


def test_page_bodies_are_not_joined_when_very_many_are_chosen(spark, data_dir, capsys, monkeypatch):
    captures = spark.read.parquet(f"{data_dir}/sf0.01/web_captures.parquet")
    few = latest_page_rows(captures, capture_index(captures), "search", mentions=False)
    monkeypatch.setattr(pages, "CHOSEN_BROADCAST_LIMIT", 10)
    many = latest_page_rows(captures, capture_index(captures), "search", mentions=False)
    tree = _plan(many, capsys).split("\n\n")[0]
    # What the parser reads is printed below it, up to the other side of the join above.
    below = tree[tree.index("MapInArrow"):]
    assert "Join" not in below
    key = ["request_key", "ord", "href"]
    assert sorted(map(str, few.select(key).collect())) == sorted(map(str, many.select(key).collect()))


def test_location_cap_is_limited_before_the_shuffle(spark, data_dir, capsys):
    plan = _plan(schools.capped_location_schools(spark, f"{data_dir}/sf0.01"), capsys)
    tree = plan.split("\n\n")[0]
    lines = [ln for ln in tree.splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    limits = [i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln]
    # A partial limit sits below (after, in the printed tree) an exchange, and a final one above it.
    assert len(limits) >= 2 and any("Exchange" in ln for ln in lines[limits[0]:limits[-1]])


def test_areas_are_broadcast_into_the_element_join(spark, data_dir, capsys):
    plan = _plan(schools.school_directory_full(spark, f"{data_dir}/sf0.01"), capsys)
    assert "BroadcastHashJoin" in plan


def test_override_rules_are_matched_by_a_key(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.01"
    places = restaurant.enrichment(spark, folder).places
    plan = _plan(override_matches(places, spark.read.parquet(f"{folder}/shop_overrides.parquet")), capsys)
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


@pytest.fixture()
def splits_early(spark):
    """Limits so low that a join on a few thousand rows of one key is split where Spark can split it."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
             "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _is_split(joined):
    return "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_places_of_one_url_are_split_over_tasks(spark, splits_early):
    """A third of the places share one site and one ordering link.  Made up for the test."""
    url = F.when(F.col("id") % 3 == 0, F.lit("http://chain.example")).otherwise(F.concat(F.lit("http://"), "id"))
    places = materialize(spark.range(60_000).repartition(8).select(F.col("id").cast("string").alias("place_id"), url.alias("site_url"), url.alias("url"),
                                                                  F.lit("ubereats").alias("platform"), F.lit("anchor").alias("source")), "hot-places")
    urls = materialize(places.select("url").distinct().select("url", F.lit(200).alias("head_status"), F.lit(None).cast("int").alias("get_status")), "hot-urls")
    sites = urls.select(F.col("url").alias("site_url"), F.col("url").alias("page_url"), F.lit("home").alias("branch"), "head_status")
    for joined in (validate_links(places, urls), menu_page_choice(places, sites), home_pages(places, sites.selectExpr("site_url", "head_status as home_status", "true as loaded"))):
        assert len(joined.collect()) == 60_000
        assert _is_split(joined)


def test_places_of_one_group_are_split_over_tasks(spark, splits_early):
    """A third of the places share one key and so one group.  Made up for the test."""
    key = F.when(F.col("id") % 3 == 0, F.lit("chain")).otherwise(F.col("id").cast("string"))
    edges = materialize(spark.range(60_000).repartition(8).select(F.col("id").cast("string").alias("place_id"), key.alias("key")), "hot-edges")
    for joined in (first_place_links(edges), with_group_size(edges.withColumnRenamed("key", "group_id"))):
        assert len(joined.collect()) == 60_000
        assert _is_split(joined)
