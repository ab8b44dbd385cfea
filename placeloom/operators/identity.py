"""Groups of places that share a site or an ordering link, directly or through other places.

Places that share a key belong together, and so, transitively, do places
linked through chains of keys.  Each place links to the smallest place of each
of its keys, never to every other place of the key, so a chain with a million
shops gives a million links.

Each count or minimum of a group is stored before it is joined back.  Spark would
otherwise reuse its shuffle for that join, and couldn't split a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.operators.components import component_labels
from placeloom.session import Workspace


def first_place_links(edges: DataFrame) -> DataFrame:
    """(a, b): each place of (place_id, key) edges with the smallest place of its key."""
    firsts = Workspace(edges.sparkSession, "identity").save(edges.groupBy("key").agg(F.min("place_id").alias("first")), "firsts")
    return edges.join(firsts, "key").select(F.col("place_id").alias("a"), F.col("first").alias("b"))


def with_group_size(labels: DataFrame) -> DataFrame:
    """(place_id, group_id, group_size) from stored (place_id, group_id) rows."""
    sizes = Workspace(labels.sparkSession, "identity").save(labels.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size")), "sizes")
    return labels.join(sizes, "group_id").select("place_id", "group_id", "group_size")


def identity_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(place_id, group_id, group_size) from place nodes and (place_id, key) edges."""
    work = Workspace(edges.sparkSession, "identity")
    labels = component_labels(first_place_links(work.save(edges, "edges"))).withColumnRenamed("node", "place_id")
    labels = (nodes.select("place_id").distinct().join(labels, "place_id", "left")
              .select("place_id", F.coalesce("label", "place_id").alias("group_id")))
    return with_group_size(work.save(labels, "labels"))
