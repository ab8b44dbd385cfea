"""Phrases that say more than their words: collocations of two and three words, the best of each language.

A phrase is scored by how often its two parts occur together, for the cut that
speaks least for it.  Counting every run of three words isn't needed for the best:
if ``x y`` occurs p times and ``x`` f times, no phrase that begins with ``x y``
scores more than p / f.  The search therefore counts words and pairs, and then grows
pairs best bound first, a batch at a time, until each language has so many settled
phrases that no pair left could bring a better one or an equal.

Words are known by a 64-bit hash of word and language, runs by the hashes of all
their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.joins import with_keys
from placeloom.llm.word_tables import pick
from placeloom.llm.words import BASE, SPACES, find_words, mix, text_chunks
from placeloom.session import Workspace

SCORE_ONE = 1_000_000
#: Runs of words that a task gathers before it counts them and hands them on.
RUNS_AT_ONCE = 1 << 21
ROWS_AT_ONCE = 1 << 16

#: What ends a piece of text; no phrase reaches across.
ENDS = np.zeros(256, bool)
ENDS[list(b".,;:!?\n\v\f\r")] = True
GAPS = ENDS | SPACES
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32


def _counted(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(places, counts) of the distinct rows of ``columns``; a row may come up twice if hashes collide."""
    key = columns[0]
    for column in columns[1:]:
        key = key * np.uint64(BASE) + column
    order = np.argsort(key)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in columns:
        ranked = column[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order)))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text, lang, key -> lang, w, word, f."""
    for batch in batches:
        keys = batch.column(2).to_numpy().view(np.uint64)
        for row, data, offsets in text_chunks(batch.column(0)):
            words = find_words(data, offsets, lower=True, gaps=GAPS)
            text = words.text_of_word()
            hashes = mix(words.hashes ^ keys[row + text])
            at, counts = _counted([hashes])
            sizes = (words.ends - words.starts)[at]
            names = TO_LOWER[pick(data, words.starts[at], sizes)].tobytes()
            where = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            names = pa.StringArray.from_buffers(len(at), pa.py_buffer(where), pa.py_buffer(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(row + text[at])), pa.array(hashes[at].view(np.int64)), names, pa.array(counts)], ["lang", "w", "word", "f"])


def _runs(size: int):
    """text, lang, key -> w1, w2, ..., f: runs of ``size`` words within a piece."""
    names = [*(f"w{i + 1}" for i in range(size)), "f"]

    def emit(parts: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(p) for p in zip(*parts)]
        at, counts = _counted(columns)
        columns = [c[at].view(np.int64) for c in columns] + [counts]
        for i in range(0, len(at), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(c[i:i + ROWS_AT_ONCE]) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            keys = batch.column(2).to_numpy().view(np.uint64)
            for row, data, offsets in text_chunks(batch.column(0)):
                words = find_words(data, offsets, lower=True, gaps=GAPS)
                text = words.text_of_word()
                hashes = mix(words.hashes ^ keys[row + text])
                piece = np.cumsum(ENDS[data])[words.starts] + text if len(text) else text
                n = max(0, len(hashes) - size + 1)
                at = np.flatnonzero(piece[:n] == piece[size - 1:])
                parts.append([hashes[at + i] for i in range(size)])
                waiting += len(at)
                if waiting >= RUNS_AT_ONCE:
                    yield from emit(parts)
                    parts, waiting = [], 0
        if waiting:
            yield from emit(parts)
    return run


def _score(a: str, left: str, right: str) -> Column:
    """floor(SCORE_ONE * a * a / (left * right)), exactly for counts under 10**15."""
    wide = lambda c: f"cast({c} as decimal(15,0))"
    return F.expr(f"({wide(a)} * {wide(a)} * cast({SCORE_ONE} as decimal(7,0))) div ({wide(left)} * {wide(right)})")


def _bar(pairs: DataFrame, rank: int) -> DataFrame:
    """(lang, bar): the score of each language's pair number ``rank``, or 0 if it has fewer."""
    best = pairs.selectExpr("lang", "score", "row_number() over (partition by lang order by score desc) as at").filter(F.col("at") <= rank)
    return best.groupBy("lang").agg(F.when(F.count(F.lit(1)) < rank, 0).otherwise(F.min("score")).alias("bar"))


def phrases(docs: DataFrame, top: int = 2000, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of each language.

    Texts are read with A-Z in lower case.  Words are separated by spaces and tabs,
    and phrases of two or three words lie between marks of punctuation and line
    breaks.  A phrase that occurs ``a`` times, at least ``least``, is cut in two; with
    ``l`` and ``r`` occurrences of the parts its score is a * a / (l * r) in
    millionths.  The lowest cut counts, of equals the first.  ``n`` is the number of
    words in the language.  Pairs that lie inside a longer phrase in at least half of
    their places are left out.  Of equal scores the more frequent phrase comes first,
    then the smaller text.

    A null text is empty, and a null language is ``und``.  Repeated rows count each
    time.  Other columns aren't read; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "phrases")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text_col).cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("key"))

    words = texts.mapInArrow(_words, "lang string, w bigint, word string, f bigint")
    words = work.save(words.groupBy("lang", "w", "word").agg(F.sum("f").alias("f")), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.filter(F.col("f") >= least)

    pairs = texts.mapInArrow(_runs(2), "w1 bigint, w2 bigint, f bigint").groupBy("w1", "w2").agg(F.sum("f").alias("a")).filter(F.col("a") >= least)
    pairs = work.save(pairs, "frequent-pairs")
    pairs = (pairs.join(words.select(F.col("w").alias("w1"), "lang", F.col("f").alias("l")), "w1")
             .join(words.select(F.col("w").alias("w2"), F.col("f").alias("r")), "w2"))
    bound = F.expr(f"cast(a as decimal(15,0)) * {SCORE_ONE} div cast(l as decimal(15,0))")
    pairs = work.save(pairs.select("lang", "w1", "w2", "a", "l", "r", _score("a", "l", "r").alias("score"), bound.alias("bound")), "pairs")

    grown, triples, turn, rank = None, None, 0, 2 * top
    while True:
        bar = work.save(_bar(pairs, rank), f"bar-{turn}")
        open_pairs = pairs.join(F.broadcast(bar), "lang")
        # A pair is dropped for a longer phrase that may also begin one word earlier.
        inner = open_pairs.filter("score >= bar").groupBy("w1").agg(F.min("a").alias("least_inner"))
        frontier = (open_pairs.filter("bound >= bar").select("w1", "w2")
                    .unionByName(pairs.join(inner.withColumnRenamed("w1", "w2"), "w2").filter("2 * a >= least_inner").select("w1", "w2")).distinct())
        if grown is not None:
            frontier = frontier.join(grown, ["w1", "w2"], "left_anti")
        frontier = work.save(frontier, f"frontier-{turn}")
        runs = with_keys(texts.mapInArrow(_runs(3), "w1 bigint, w2 bigint, w3 bigint, f bigint"), frontier, ["w1", "w2"])
        found = work.save(runs.groupBy("w1", "w2", "w3").agg(F.sum("f").alias("a")).filter(F.col("a") >= least), f"triples-{turn}")
        found = work.save(_scored(found, pairs), f"scored-{turn}")
        grown = frontier if grown is None else grown.unionByName(frontier)
        triples = found if triples is None else triples.unionByName(found)

        longer = (triples.select("w1", "w2", "a").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
                  .groupBy("w1", "w2").agg(F.max("a").alias("longer")))
        whole = open_pairs.filter("score >= bar").join(longer, ["w1", "w2"], "left").filter("longer is null or 2 * longer < a")
        settled = (whole.select("lang", "w1", "w2", F.lit(None).cast("bigint").alias("w3"), "a", "l", "r", "score")
                   .unionByName(triples.join(F.broadcast(bar), "lang").filter("score >= bar").drop("bar")))
        settled = work.save(settled, f"settled-{turn}")
        enough = settled.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        if not bar.filter("bar > 0").join(enough, "lang", "left").filter(F.coalesce("found", F.lit(0)) < top).limit(1).count():
            break
        turn, rank = turn + 1, 4 * rank

    best = settled
    for i in (1, 2, 3):
        best = best.join(words.select(F.col("w").alias(f"w{i}"), F.col("word").alias(f"word{i}")), f"w{i}", "left")
    best = best.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "l", "r", "score")
    best = best.withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)").cast("bigint"))
    return best.filter(F.col("rank") <= top).join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scored(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with the parts and score of their lowest cut; every part is at least as frequent as the whole."""
    first = pairs.select("w1", "w2", "lang", F.col("l").alias("f1"), F.col("a").alias("f12"))
    last = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("r").alias("f3"), F.col("a").alias("f23"))
    cuts = triples.join(first, ["w1", "w2"]).join(last, ["w2", "w3"]).select(
        "lang", "w1", "w2", "w3", "a", F.struct(_score("a", "f1", "f23").alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), F.col("f23").alias("r")).alias("x"),
        F.struct(_score("a", "f12", "f3").alias("score"), F.lit(2).alias("k"), F.col("f12").alias("l"), F.col("f3").alias("r")).alias("y"))
    return cuts.withColumn("cut", F.least("x", "y")).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")
