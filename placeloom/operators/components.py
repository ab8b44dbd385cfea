"""Connected components of a graph held as an edge table, in a few rounds however long its chains are.

The edges are rewritten until every component is a star around its smallest
node.  A round has two steps.  First each node connects its larger neighbours
to the smallest node it knows; then each node connects its smaller neighbours,
and itself, to the smallest of them.  Both steps keep components intact, never
add edges beyond those they replace, and together shorten paths so fast that
the number of rounds grows with the logarithm of a chain's length.  The smallest
neighbour is a ``min`` aggregate, which combines before the shuffle, so a node
with very many neighbours is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.session import Workspace


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x")).first()
    return row["n"], row["x"]


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (columns ``a`` and ``b``) that has a neighbour other than itself.

    ``label`` is the smallest node of the component.  Edges with a null end are ignored.
    """
    work = Workspace(edges.sparkSession, "components")
    pairs = work.save(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                      .filter("a is not null and b is not null and high != low").distinct(), "pairs-0")
    before, turn = _fingerprint(pairs), 0
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        best = both.groupBy("high").agg(F.min(F.least("high", "low")).alias("best"))
        stars = (both.filter("low > high").join(best, "high")
                 .select(F.col("low").alias("high"), F.col("best").alias("low")).distinct())
        stars = work.save(stars, f"stars-{turn}")
        least = stars.groupBy("high").agg(F.min("low").alias("best"))
        moved = stars.join(least, "high").filter("low != best").select(F.col("low").alias("high"), F.col("best").alias("low"))
        joined = least.select("high", F.col("best").alias("low")).unionByName(moved).distinct()
        work.drop(f"pairs-{turn}")
        turn += 1
        pairs = work.save(joined, f"pairs-{turn}")
        work.drop(f"stars-{turn - 1}")
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(roots)
