"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard similarity of whole shingle sets.

Documents with equal sets are one node from the start.  Nodes that share a band
are candidates.  To link a group of thousands without all its pairs, each band
first compares its members with its most typical one.  Only members which that
leaves outside the typical member's component are then compared with the rest of
the band, and only where exact upper bounds on the similarity allow a link:

* shingles that occur in one candidate alone can't be in any intersection;
* the others are counted in 256 parts of the hash range, and an intersection has
  in each part at most the smaller of the two counts.

A link is only ever made by the sizes of the full intersection and union.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.joins import with_keys
from placeloom.llm.minhash import band_keys, signature
from placeloom.llm.words import find_words, mix, shingle_sets, text_chunks
from placeloom.operators.components import component_labels
from placeloom.session import Workspace

#: Two documents at a similarity of 0.85 share no band with a probability of 1e-6, at 0.8 of 7e-5.
BANDS, ROWS = 24, 5
PARTS = 256
#: Sets that are profiled before they are handed on.
ROWS_AT_ONCE = 256


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of a few texts at a time, as the sets take several times the room of the texts."""
    for row, data, offsets in text_chunks(batch.column(1)):
        found = list(shingle_sets(find_words(data, offsets, lower=True), words))
        yield batch.column(0).slice(row, len(found)), found


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in (part for batch in batches for part in _sets(batch, words)):
            names = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
            bands = [band_keys(signature(s, BANDS * ROWS), BANDS) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, sets), pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "bands"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in (part for batch in batches for part in _sets(batch, words)):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])
    return run


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node, shingles, lonely -> node, size, n_shared, shared, parts."""
    for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, len(whole), ROWS_AT_ONCE)):
        out = []
        for found, lonely in zip(batch.column(1), batch.column(2)):
            every = found.values.to_numpy()
            shared = np.setdiff1d(every, lonely.values.to_numpy()) if lonely.is_valid else every
            parts = np.bincount(mix(shared.view(np.uint64)) >> np.uint64(56), minlength=PARTS)
            out.append((len(every), len(shared), shared, parts))
        size, n, shared, parts = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(n, pa.int64()),
             pa.array(shared, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int32()))],
            ["node", "size", "n_shared", "shared", "parts"])


def _within(common, a: str, b: str, percent: int):
    """Whether an intersection of ``common`` shingles is similarity enough."""
    return F.lit(100) * common >= F.lit(percent) * (F.col(f"{a}.size") + F.col(f"{b}.size") - common)


def _confirmed(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    a = profiles.select(F.col("node").alias("a"), F.struct("size", "shared").alias("x"))
    b = profiles.select(F.col("node").alias("b"), F.struct("size", "shared").alias("y"))
    common = F.size(F.array_intersect("x.shared", "y.shared"))
    return pairs.join(a, "a").join(b, "b").filter(_within(common, "x", "y", percent)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    A document's set holds its distinct runs of ``words`` words, A-Z in lower
    case; a shorter document is one run.  Documents are linked if their
    intersection is at least ``percent`` per cent of their union.
    ``component_id`` is the smallest id that can be reached over links, and
    ``kept`` is true for the document of that id.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that share an id are one document.  A row without an id has a null
    component and is kept.  Other columns of ``docs`` aren't read.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = work.save(texts.mapInArrow(_signatures(words), f"doc_id {kind}, n_shingles bigint, set_id binary, bands array<bigint>"), "signatures")
    named = signed.filter("set_id is not null and doc_id is not null")

    firsts = named.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    copies = work.save(named.join(firsts, "set_id").select("doc_id", "first", F.when(F.col("doc_id") == F.col("first"), F.col("bands")).alias("bands")), "copies")
    bands = copies.select(F.col("first").alias("node"), F.explode("bands").alias("band")).distinct()
    crowded = bands.groupBy("band").count().filter("count > 1").select("band")
    members = work.save(bands.join(crowded, "band"), "members")

    sets = with_keys(texts.withColumnRenamed("doc_id", "node"), members.select("node").distinct(), "node").select("node", "text")
    sets = work.save(sets.mapInArrow(_full_sets(words), f"node {kind}, shingles array<bigint>"), "sets")
    lonely = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).filter("n = 1")
              .groupBy("node").agg(F.collect_list("shingle").alias("lonely")))
    profiles = sets.join(lonely, "node", "left").select("node", "shingles", "lonely").mapInArrow(
        _profiles, f"node {kind}, size bigint, n_shared bigint, shared array<bigint>, parts array<int>")
    profiles = work.save(profiles.filter(F.lit(100) * F.col("n_shared") >= F.lit(percent) * F.col("size")), "profiles")
    work.drop("sets")

    sized = members.join(profiles.select("node", "size", "n_shared"), "node")
    typical = (sized.groupBy("band").agg(F.min_by("node", F.struct(1 - F.col("n_shared") / F.col("size"), "node")).alias("hub"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select("band", "hub"))
    members = work.save(members.join(profiles.select("node"), "node", "left_semi").join(typical, "band"), "live-members")
    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]
    near_hub = members.withColumnRenamed("hub", "other").filter("node != other").select(*pair).distinct()
    links = work.save(_confirmed(near_hub, profiles, percent), "hub-links")

    groups = work.save(component_labels(links), "groups")
    member = (members.join(groups, "node", "left").withColumn("own", F.coalesce("label", "node")).drop("label")
              .join(groups.select(F.col("node").alias("hub"), "label"), "hub", "left").withColumn("main", F.coalesce("label", "hub")))
    outside = work.save(member.filter("own != main").select("band", "node", "own", "main"), "outside")
    open_bands = outside.select("band").distinct()
    detail = profiles.select("node", "size", "parts")
    x = outside.join(detail, "node").select("band", F.struct("node", "own", "size", "parts").alias("x"))
    y = (member.join(open_bands, "band", "left_semi").join(detail, "node")
         .select("band", F.struct("node", "own", "main", "size", "parts").alias("y")))
    most = F.aggregate(F.zip_with("x.parts", "y.parts", lambda p, q: F.least(p, q)), F.lit(0), lambda s, v: s + v)
    once = (F.col("y.own") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    # The sizes alone rule out most pairs, before the parts are looked at.
    sizes = F.lit(100) * F.least("x.size", "y.size") >= F.lit(percent) * F.greatest("x.size", "y.size")
    others = (x.alias("l").join(y.alias("r"), (F.col("l.band") == F.col("r.band")) & (F.col("x.own") != F.col("y.own")) & once & sizes & _within(most, "x", "y", percent))
              .select(F.col("x.node").alias("node"), F.col("y.node").alias("other")).select(*pair).distinct())
    more = _confirmed(others, profiles, percent)

    same = copies.filter("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = component_labels(links.unionByName(more).unionByName(same))
    work.drop("members", "live-members", "hub-links", "outside", "profiles", "copies", "groups")
    component = F.coalesce("label", "doc_id")
    return signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, that of the smallest id.

    Rows are told apart by id and text, so of different texts under one id each is judged
    by itself.  Rows without an id all stay.
    """
    text = F.col(text_col).cast("string")
    key = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")))
    work = Workspace(docs.sparkSession, "kept-documents")
    others = near_duplicates(docs.select(key.alias("doc_id"), text.alias("text")), percent, words).filter("not kept").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    again = work.save(rows.filter("key is not null").groupBy("key").count().filter("count > 1").select("key"), "repeated")
    left = with_keys(rows, work.save(others, "dropped"), "key", "left_anti")
    return with_keys(left, again, "key", "left_anti").select("row.*").unionByName(
        with_keys(left, again, "key").dropDuplicates(["key"]).select("row.*"))
