"""Caller-supplied override rules: canned menus and links for shops matched by name.

A shop matches a rule when its lower-cased name contains the rule's
``name_contains`` text (case-sensitive, so a rule with capitals never
matches); the smallest priority wins.  A substring test has no key to join on, so
each rule is filed under its first few characters.  A name looks up the runs of
characters that it has, and only the rules found there are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters under which a rule is filed; a shorter rule is filed under all it has.
KEY_CHARS = 4


def _runs(name: Column) -> Column:
    """Every run of at most KEY_CHARS characters of ``name``, the empty one included."""
    starts = F.sequence(F.lit(1), F.char_length(name) + 1)
    runs = F.transform(starts, lambda i: F.transform(F.sequence(F.lit(0), F.lit(KEY_CHARS)), lambda n: F.substr(name, i, n)))
    return F.array_distinct(F.flatten(runs))


def all_rule_matches(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (place, rule) pair where the rule matches the place name."""
    p = places.select("place_id", "name", F.lower("name").alias("_low"))
    p = p.select("*", F.explode(_runs(F.col("_low"))).alias("_run"))
    r = rules.select("priority", "name_contains", F.substr("name_contains", F.lit(1), F.lit(KEY_CHARS)).alias("_run"))
    return p.join(r, "_run").filter(F.col("_low").contains(F.col("name_contains"))).select("place_id", "name", "priority", "name_contains")


def override_matches(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule per matched place: place_id, name, priority, name_contains."""
    m = all_rule_matches(places, rules)
    best = m.groupBy("place_id").agg(F.min_by(F.struct("name", "priority", "name_contains"), "priority").alias("b"))
    return best.select("place_id", "b.name", "b.priority", "b.name_contains")


def override_rule_usage(places: DataFrame, rules: DataFrame) -> DataFrame:
    m = all_rule_matches(places, rules)
    matched = m.groupBy("priority").agg(F.count(F.lit(1)).alias("matched"))
    won = override_matches(places, rules).groupBy("priority").agg(F.count(F.lit(1)).alias("won"))
    out = rules.select("priority", "name_contains").join(matched, "priority", "left").join(won, "priority", "left")
    return out.select(
        "priority", "name_contains",
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("won", F.lit(0)).cast("bigint").alias("won"),
        (F.coalesce("matched", F.lit(0)) - F.coalesce("won", F.lit(0))).cast("bigint").alias("shadowed"),
    )
