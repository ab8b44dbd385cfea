"""Benchmark questions in a corpus, also with other numbers, names and units.

Texts are turned into templates: a number, a number with its unit and a run of
capitalised words inside a sentence become one typed placeholder each.  Runs of template words of every
benchmark item are joined by hash with those of the documents.  A hit says where the whole item
would lie in the document.  There the two are compared word by word, also past
words that only one of them has, and each value in the item's placeholders must
always become the same value in the document.
Everything runs as DataFrame expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.joins import with_keys
from placeloom.session import Workspace

SPACE = "[\\x20\\x09-\\x0D]+"
NUMBER, NAME, UNIT = "①", "②", "③"
#: Takes the place of a space inside a placeholder's value.
TIE = "⁀"
UNITS = ("mm|cm|m|km|mi|miles?|inch(?:es)?|ft|feet|yards?|mg|g|kg|lbs?|pounds?|tons?|ml|l|liters?|litres?|gallons?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?"
         "|%|percent|dollars?|cents?|euros?|usd|eur|kmh|km/h|mph")
#: Common runs of at least so many template words are always found.
WINDOW = 5
#: So many words in place make a leak, or all but a tenth of a shorter item.
LEAST_WORDS = 13
#: How the places of two texts may move against each other where a word differs.
MOVES = (1, -1, 2, -2, 3, -3)


def _tied(text: Column) -> Column:
    """The text with names of several words, and numbers and their units, made one word."""
    text = F.regexp_replace(text, f"(?<=[0-9]) (?=(?i:{UNITS})(?![\\p{{L}}\\p{{N}}]))", TIE)
    return F.regexp_replace(text, " (?=\\p{Lu})(?<=[\\p{L}\\p{N},;] \\p{Lu}[\\p{L}\\p{M}'’-]{0,40} )", TIE)


def _raw(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _template(text: Column) -> Column:
    """One template word for each word of ``_raw``, both of a tied text."""
    number = "[0-9]+(?:[.,:][0-9]+)*+"
    text = F.regexp_replace(text, f"{number}{TIE}?(?i:{UNITS})(?![\\p{{L}}\\p{{N}}])", UNIT)
    text = F.regexp_replace(text, number, NUMBER)
    name = "\\p{Lu}[\\p{L}\\p{M}'’-]*+"
    text = F.regexp_replace(text, f"(?<=[\\p{{L}}\\p{{N}},;] ){name}(?:{TIE}{name})*+", NAME)
    return _raw(F.lower(text))


def _value(word: Column) -> Column:
    """A placeholder's value without punctuation, and its unit without a plural's ending."""
    word = F.regexp_replace(F.lower(word), "[^\\p{L}\\p{N}.,%]|[.,]+$", "")
    return F.regexp_replace(F.regexp_replace(word, "(?<=[0-9])(inch)es$|(?<=[0-9])feet$", "$1"), "(?<=[0-9]\\p{L}{1,9})s$", "")


def _compared() -> Column:
    """Raw words of the item that the document has in place, and the distinct (item value, document value) of its placeholders.

    Where the words differ, the places may move if that makes two words in a row equal.
    """
    here = lambda i, shift: F.get("words", i) == F.get("doc_words", i + shift)

    def step(state: Column, i: Column) -> Column:
        shift = state["shift"]
        moved = F.coalesce(F.when(here(i, shift), shift), *(F.when(here(i, shift + m) & here(i + 1, shift + m), shift + m) for m in MOVES))
        return F.struct(F.coalesce(moved, shift).alias("shift"), F.when(moved.isNull(), state["at"]).otherwise(F.concat(state["at"], F.array(F.struct(i.alias("i"), moved.alias("j"))))).alias("at"))

    begin = F.struct(F.col("start").alias("shift"), F.array().cast("array<struct<i:int,j:int>>").alias("at"))
    places = F.aggregate(F.sequence(F.lit(0), F.size("words") - 1), begin, step)["at"]
    return F.transform(places, lambda x: F.struct(F.get("words", x["i"]).alias("w"), F.get("item_raw", x["i"]).alias("r"), F.get("doc_raw", x["i"] + x["j"]).alias("dr")))


def _length(raw: Column) -> Column:
    """Words of ``raw`` as they were before they were tied."""
    return F.aggregate(raw, F.lit(0), lambda n, w: n + F.size(F.split(w, TIE)))


def _windows(sizes: list[int]) -> Column:
    """(at, run): hashes of the runs of so many of ``words``."""
    runs = lambda size: F.when(F.size("words") >= size, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0))), lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("words", i + 1, size)).alias("run"))))
    return F.concat(*(F.coalesce(runs(size), F.array().cast("array<struct<at:int,run:bigint>>")) for size in sizes))


def leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as ``row``, and in ``items`` the sorted ids of the benchmark items in it, or null.

    ``benchmark`` has ``item_id`` and ``text``.  Items of fewer words than WINDOW,
    null and empty texts can't be told from chance and match nothing; the same
    goes for runs with fewer than two words outside placeholders.  Every copy of a
    document's text gets the same result, with or without an id.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    items = (benchmark.filter("item_id is not null").select("item_id", F.col("text").cast("string").alias("text")).distinct()
             .withColumn("text", _tied(F.col("text"))).select("item_id", _raw(F.col("text")).alias("item_raw"), _template(F.col("text")).alias("words")))
    items = work.save(items.withColumn("n", _length(F.col("item_raw"))).filter(F.col("n") >= WINDOW), "items")
    # Items with many names or units can have fewer template words than WINDOW: those are looked for as a whole.
    size = F.least(F.size("words"), F.lit(WINDOW))
    sizes = sorted(r[0] for r in items.select(size).distinct().collect()) or [WINDOW]
    telling = lambda words: F.size(F.filter(words, lambda w: ~w.rlike(f"[{NUMBER}{NAME}{UNIT}]"))) >= 2
    runs = items.select("item_id", "words", size.alias("size"), F.inline(F.concat(*(F.when(size == n, _windows([n])).otherwise(F.array().cast("array<struct<at:int,run:bigint>>")) for n in sizes))))
    runs = work.save(runs.filter(telling(F.slice("words", F.col("at") + 1, F.col("size")))).select("run", "item_id", F.col("at").alias("item_at")), "runs")

    text = F.col(f"row.{text_col}").cast("string")
    rows = docs.select(F.struct("*").alias("row")).select("row", text.alias("text"), F.xxhash64(text).alias("t1"), F.hash(text).alias("t2"))
    texts = rows.select("t1", "t2", "text")
    found = texts.select("t1", "t2", _template(_tied(F.col("text"))).alias("words")).select("t1", "t2", F.inline(_windows(sizes)))
    hits = with_keys(found, runs, "run", "inner").select("t1", "t2", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct()
    hits = work.save(hits, "hits")

    suspects = with_keys(texts, hits.select("t1", "t2").distinct(), ["t1", "t2"]).groupBy("t1", "t2").agg(F.first("text").alias("text"))
    suspects = suspects.withColumn("text", _tied(F.col("text"))).select("t1", "t2", _raw(F.col("text")).alias("doc_raw"), _template(F.col("text")).alias("doc_words"))
    placed = (with_keys(hits.join(suspects, ["t1", "t2"]), items, "item_id", "inner").select("t1", "t2", "item_id", "n", _compared().alias("same")))
    slots = F.array_distinct(F.transform(F.filter("same", lambda x: x["w"].rlike(f"[{NUMBER}{NAME}{UNIT}]")), lambda x: F.struct(_value(x["r"]).alias("r"), _value(x["dr"]).alias("d"))))
    leaked = (placed.withColumn("slots", slots)
              .filter((_length(F.col("same.r")) >= F.least(F.lit(LEAST_WORDS), F.ceil(F.col("n") * 0.9))) & (F.size("slots") == F.size(F.array_distinct("slots.r"))))
              .groupBy("t1", "t2").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    leaked = work.save(leaked, "leaked")
    work.drop("items", "runs", "hits")
    return with_keys(rows, leaked, ["t1", "t2"], "left").select("row", "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark item."""
    return leaks(docs, benchmark, text_col).filter("items is null").select("row.*")
