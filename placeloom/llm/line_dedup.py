"""Removal of lines that an earlier line of the corpus has already said, word for word or all but one word.

In a short line a whole word is too much to differ, so its characters take the
place of words in all that follows.

Two lines are near if one word changed, added or left out makes them equal.  All
ways to leave out one word of a line are its deletion neighbourhood: near lines
have a member in common.  Members are compared as hashed keys that take one step
per word, however long the line.  Only lines that share their first or second
half with another line can be near one, so only those get neighbourhoods.
Everything runs as DataFrame expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.joins import with_keys
from placeloom.session import Workspace

#: Lines of fewer words are compared by character, and those of fewer characters as a whole only.
LEAST_WORDS = 10


def _words(line: Column) -> Column:
    """Words between ASCII white space; a plain space as separator needs no regular expression per line."""
    for space in "\t\r\v\f":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _units(words: Column) -> Column:
    """The words of a line, or the characters of a short one, each with a space, which no word has."""
    return F.when(F.size(words) >= LEAST_WORDS, words).otherwise(F.transform(F.split(F.array_join(words, " "), ""), lambda c: F.concat(c, F.lit(" "))))


def _halves() -> Column:
    """Keys of the first and the second half, for partners as long as this line or one word longer, and for those one word shorter."""
    keys = []
    for shorter in (F.size("units"), F.size("units") - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(shorter, F.lit(1), F.slice("units", F.lit(1), half)),
                 F.xxhash64(shorter, F.lit(2), F.slice("units", F.size("units") - (shorter - half) + 1, shorter - half))]
    return F.when(F.size("units") >= LEAST_WORDS, F.array(*keys))


def one_word_apart(a: str, b: str) -> Column:
    """Whether two arrays of words are equal but for one word changed, added or left out."""
    shift = F.size(a) - F.size(b)
    differ = lambda x, y: F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q))
    at = F.array_position(differ(F.col(a), F.col(b)), True).cast("int")
    rest = lambda x, start: F.slice(x, start, F.size(x))
    return (F.when(shift == 0, F.size(F.filter(differ(F.col(a), F.col(b)), lambda d: d)) <= 1)
            .when(shift == 1, rest(a, at + 1) == rest(b, at)).when(shift == -1, rest(a, at) == rest(b, at + 1)).otherwise(False))


def _xor(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda s, h: s.bitwiseXOR(h))


def _near_lines(near: DataFrame) -> DataFrame:
    """(l1, l2) of the distinct lines in ``near`` (l1, l2, first, words) that are near an earlier one."""
    hashed = near.select("first", F.size("words").alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("plain"),
                         F.transform("words", lambda w, i: F.xxhash64(w, i)).alias("placed"))
    hashed = hashed.select("*", _xor(F.col("plain")).alias("all_plain"), _xor(F.col("placed")).alias("all_placed"))
    # The same word place left open, all others equal: the earliest line of such a group is near every other.
    opened = hashed.select("first", "n", "all_placed", F.posexplode("placed").alias("i", "h")).select(
        "first", F.xxhash64("n", "i", F.col("all_placed").bitwiseXOR(F.col("h"))).alias("key"))
    groups = opened.groupBy("key").agg(F.min("first").alias("earliest"), F.count(F.lit(1)).alias("size")).filter("size > 1").drop("size")
    changed = opened.join(groups, "key").filter("first != earliest").select("first", F.col("earliest").alias("other"))
    # A whole line against longer lines with one word left out.
    left_out = hashed.select("first", (F.col("n") - 1).alias("n"), "all_plain", F.explode(F.array_distinct("plain")).alias("h")).select(
        "first", "n", F.col("all_plain").bitwiseXOR(F.col("h")).alias("key"))
    whole = hashed.select(F.col("first").alias("other"), "n", F.col("all_plain").alias("key"))
    added = left_out.join(whole, ["key", "n"]).select(F.greatest("first", "other").alias("first"), F.least("first", "other").alias("other"))
    pairs = changed.unionByName(added).distinct()
    earlier = near.select(F.col("first").alias("other"), F.col("words").alias("other_words"))
    return (pairs.join(near, "first").join(earlier, "other").filter(one_word_apart("words", "other_words")).select("l1", "l2").distinct())


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the texts; all columns and rows stay.

    Of lines with equal words, or near ones, the earliest stays: that of the smallest document id, then the first in its text.
    A line goes if any earlier line is near it, even one that goes as well.
    Lines without words stay, null and empty texts stay as they are, and rows
    without an id come before all others.  Copies of a row, id included, are one
    document and lose the same lines.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    text = F.col(f"row.{text_col}").cast("string")
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.select("row", F.xxhash64(f"row.{id_col}", text).alias("doc"), F.length(text).alias("chars"))
    every = rows.select(F.col(f"row.{id_col}").alias("id"), "doc", "chars", F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    hashed = every.withColumn("words", _words(F.col("line"))).withColumn("n", F.size("words")).withColumn("units", _units(F.col("words")))
    # Lines without words have no hashes, so that they never match, but they keep their places.
    has_words = F.col("n") > 0
    listed = work.save(hashed.select(F.struct("id", "doc", "chars", "pos").alias("place"), F.when(has_words, F.xxhash64("words")).alias("l1"),
                                     F.when(has_words, F.hash("words")).alias("l2"), _halves().alias("halves")), "lines")

    halves = listed.select("l1", F.explode("halves").alias("half"))
    crowded = halves.groupBy("half").agg(F.min("l1").alias("a"), F.max("l1").alias("b")).filter("a != b").select("half")
    maybe = work.save(with_keys(halves, work.save(crowded, "halves"), "half").select("l1").distinct(), "maybe")
    firsts = with_keys(listed, maybe, "l1").groupBy("l1", "l2").agg(F.min("place").alias("first"))
    firsts = work.save(firsts.select("first.doc", "first.chars", "first.pos", "first", "l1", "l2"), "maybe-firsts")
    near = with_keys(every.drop("id"), firsts, ["doc", "chars", "pos"], "inner").select("l1", "l2", "first", _words(F.col("line")).alias("words")).withColumn("words", _units(F.col("words")))
    later = work.save(_near_lines(work.save(near, "near")), "near-lines")

    # A repeated line stays at its first place; a line near an earlier one stays nowhere.
    known = listed.filter("l1 is not null").groupBy("l1", "l2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
    known = (known.join(later.withColumn("near", F.lit(True)), ["l1", "l2"], "left").filter("near or times > 1")
             .select("l1", "l2", F.lit(True).alias("again"), F.when(F.col("near").isNull(), F.col("first")).alias("first")))
    stays = F.col("again").isNull() | F.coalesce(F.col("place") == F.col("first"), F.lit(False))
    marked = with_keys(listed.select("place", "l1", "l2"), work.save(known, "known"), ["l1", "l2"], "left").select("place.*", stays.alias("stays"))
    stay = F.transform(F.array_sort(F.collect_set(F.struct("pos", "stays"))), lambda x: x["stays"])
    changed = marked.groupBy("doc", "chars").agg(stay.alias("stay")).filter(F.exists("stay", lambda x: ~x))
    changed = work.save(changed, "changed")
    work.drop("lines", "halves", "maybe", "maybe-firsts", "near", "near-lines", "known")
    left = F.filter(F.arrays_zip(F.split(text, "\n").alias("line"), F.col("stay").alias("stay")), lambda x: x["stay"])
    shorter = F.array_join(F.transform(left, lambda x: x["line"]), "\n")
    rows = with_keys(rows, changed, ["doc", "chars"], "left")
    return rows.select(F.col("row").withField(text_col, F.when(F.col("stay").isNull(), F.col(f"row.{text_col}")).otherwise(shorter)).alias("row")).select("row.*")
