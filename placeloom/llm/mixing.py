"""Mixing sources to target weights: how much of each document a training mixture takes.

Sources get blocks of equally many words by Sainte-Laguë apportionment: block after
block goes to the source with the highest quotient of its target and 2k + 1, where k
is the number of blocks that it has.  A source's documents are dealt into shards,
which share its blocks by the same rule.  Within a shard the documents lie end to end
in a seeded order, and its blocks are taken from there one after another, from the
start again when a source is to be repeated.  Blocks are never rows, so small ones
cost nothing, and all but the documents at the last block's end are taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.llm.joins import with_keys
from placeloom.session import Workspace

#: Words in a block.  A source's quota is within half a block of its exact share, or little more.
BLOCK_WORDS = 16
#: Words and documents, counted together, that a shard has about.
SHARD_SIZE = 500_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls from tab to carriage return; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: shares of all words in proportion to the weights.

    No target exceeds ``most_repeats`` times its source's size; what lies above goes to
    the other sources by weight.  There is one row for each source, so one window over
    all of them is small.
    """
    limit = F.col("source_size") * most_repeats
    order = Window.orderBy(limit / F.col("weight"), "place")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    # What a unit of weight gets if all sources before this one are at their limits.
    unit = sources.withColumn("unit", left / F.sum("weight").over(rest)).withColumn("free", F.col("unit") * F.col("weight") <= limit)
    level = F.min_by(F.when(F.col("free"), F.col("unit")), F.when(F.col("free"), F.struct(limit / F.col("weight"), F.col("place")))).over(Window.partitionBy())
    return unit.withColumn("target", F.least(limit.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))).drop("unit", "free")


def apportion(parties: DataFrame, blocks: Column, share: str, within: list[str], place: str, name: str) -> DataFrame:
    """``parties`` with a column ``name``: the whole blocks that each gets of its group's ``blocks``, by highest quotients.

    The groups are given by ``within`` and share out in proportion to ``share``; of equal
    quotients the party with the smaller ``place`` comes first.  Only the last blocks of
    a group are ranked, a few for each party.  The others follow from the shares: with n
    parties, one with a share s of the group gets at least s * (blocks - n / 2) - 1/2
    blocks and at most s * (blocks + n / 2) + 1/2.
    """
    group = Window.partitionBy(*within)
    part = F.when(F.col("total") > 0, F.col(share) / F.col("total")).otherwise(0.0)
    known = parties.withColumn("blocks", blocks).withColumn("total", F.sum(share).over(group)).withColumn("parties", F.count(F.lit(1)).over(group))
    known = known.withColumn("part", part)
    # One block more either way, for the rounding of the shares.
    sure = F.greatest(F.floor(F.col("part") * (F.col("blocks") - F.col("parties") / 2) - 0.5), F.lit(0))
    most = F.floor(F.col("part") * (F.col("blocks") + F.col("parties") / 2) + 1.5)
    known = known.withColumn("sure", sure).withColumn("most", most)
    known = known.withColumn("open", F.col("blocks") - F.sum("sure").over(group))
    ranked = (known.filter("most > sure and part > 0").select(*within, place, "part", "open", F.explode(F.sequence("sure", F.col("most") - 1)).alias("k"))
              .withColumn("at", F.row_number().over(Window.partitionBy(*within).orderBy((F.col("part") / (2 * F.col("k") + 1)).desc(), place))))
    won = ranked.filter("at <= open").groupBy(*within, place).agg(F.count(F.lit(1)).alias("won"))
    return known.join(won, [*within, place], "left").withColumn(name, F.col("sure") + F.coalesce("won", F.lit(0))).select(*parties.columns, name)


def mixture(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
            source_col: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of ``docs``.

    ``size`` counts the words of a document, ``source_size`` those of its source.  The
    sources, in code-point order and null last, have the given ``weights``, again and
    again.  They share as many words as there are in all; see ``targets``.  ``taken`` is
    the number of words that the mixture takes of the document: all of them so many
    times, and for one document or so of a shard a part of them once more.  It never
    exceeds ``most_repeats`` times the size.

    The same rows and seed always give the same mixture, however they are stored.  A
    null or empty text has no words, and nothing is taken of it.  Rows with equal ids
    are taken one by one.  Other columns aren't read; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "mixture")
    source = F.col(source_col).cast("string")
    sized = work.save(docs.select(F.col(id_col).alias("doc_id"), F.struct(source.isNull().alias("none"), F.coalesce(source, F.lit("")).alias("name")).alias("source"),
                                  word_count(F.col(text_col).cast("string")).alias("size")), "sizes")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy("source")))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights))
    sources = work.save(targets(sources.withColumn("weight", weight), most_repeats), "targets")
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)
    shards = F.ceil((F.col("source_size") + F.col("documents")) / SHARD_SIZE)
    sources = work.save(apportion(sources, blocks, "target", [], "place", "quota").withColumn("shards", shards), "sources")

    # A document's place depends on its id and the seed alone, not on the files.
    turn = F.xxhash64("doc_id", F.lit(seed))
    dealt = with_keys(sized, sources, "source", "inner").withColumn("turn", turn).withColumn("shard", F.pmod("turn", "shards"))
    dealt = dealt.select("doc_id", "size", "source_size", "target", "place", "quota", "turn", "shard")
    quotas = work.save(dealt.groupBy("place", "shard", "quota").agg(F.sum("size").alias("shard_size")), "shards")
    quotas = apportion(quotas, F.col("quota"), "shard_size", ["place"], "shard", "blocks")
    words = F.least(F.col("blocks") * BLOCK_WORDS, F.col("shard_size") * most_repeats)
    rounds = F.expr("case when shard_size > 0 then words div shard_size else 0 end")
    quotas = quotas.withColumn("words", words).withColumn("rounds", rounds).select("place", "shard", "rounds", (F.col("words") - F.col("rounds") * F.col("shard_size")).alias("rest"))
    quotas = work.save(quotas, "quotas")

    line = Window.partitionBy("place", "shard").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = with_keys(dealt.withColumn("end", F.sum("size").over(line)), quotas, ["place", "shard"], "inner")
    once_more = F.greatest(F.lit(0), F.least("end", "rest") - F.col("end") + F.col("size"))
    return laid.select("doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + once_more).cast("bigint").alias("taken"))
