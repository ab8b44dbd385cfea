"""Hard negatives for contrastive training: rows of another label that an anchor finds almost as near as its positives.

Every anchor is compared with every row, exactly.  Rows and anchors are dealt into
blocks of bounded size, and a task multiplies one block of rows with one of anchors.
It keeps only the few best rows for each anchor, which are then merged.  The first
pass finds the positives.  Their scores bound the negatives that the second pass
looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.packed_products import products, whole_parts
from placeloom.session import Workspace

ROWS_IN_BLOCK, ANCHORS_IN_BLOCK = 16_384, 4_096
#: Anchors that are multiplied at once; the products of a block of rows then take some 30 MB.
ANCHORS_AT_ONCE = 256
MOST = (1 << 63) - 1


def _vectors(column: pa.ChunkedArray, length: int) -> np.ndarray:
    """Lists as the rows of a matrix; short ones end in zeros."""
    sizes = np.array([len(v) for v in column], np.int64)
    out = np.zeros((len(sizes), length))
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]) if len(sizes) else np.zeros(0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return whole_parts(out)


def _scored(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """(anchors, scores of all rows with these) of two blocks."""
    longest = max((len(v) for t in (rows, anchors) for v in t["vector"]), default=0)
    x, y = _vectors(rows["vector"], longest), _vectors(anchors["vector"], longest)
    for i in range(0, len(y), ANCHORS_AT_ONCE):
        yield slice(i, i + ANCHORS_AT_ONCE), products(y[i:i + ANCHORS_AT_ONCE], x)


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, of equal ones those with the smallest ids."""
    if len(scores) > n and scores.dtype != object:
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:n] if scores.dtype != object else np.array(
        sorted(at.tolist(), key=lambda i: (-scores[i], ids[i]))[:n], np.int64)


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*found)) if found else [()] * len(names)
    return pa.table({name: pa.array([min(max(int(v), -MOST - 1), MOST) for v in c], pa.int64()) for name, c in zip(names, columns)})


def _positives(n: int) -> Callable:
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
        names, own = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        for part, scores in _scored(rows, anchors):
            for j, (anchor, label) in enumerate(zip(names[part], own[part])):
                at = np.flatnonzero((labels == label) & (ids != anchor))
                found += [(anchor, ids[k], scores[k, j]) for k in at[_best(ids[at], scores[at, j], n)]]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(n: int, low: int, high: int) -> Callable:
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
        names, own, positives = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
        for part, scores in _scored(rows, anchors):
            for j, (anchor, label, wanted) in enumerate(zip(names[part], own[part], positives[part])):
                others = np.flatnonzero(labels != label)
                score = scores[others, j]
                for positive in wanted:
                    # The least and greatest whole scores within the two bounds.
                    least, most = -(-low * positive["positive_score"] // 100), high * positive["positive_score"] // 100
                    at = np.flatnonzero((score >= least) & (score <= most))
                    found += [(anchor, positive["positive_id"], positive["positive_score"], ids[others[k]], score[k]) for k in at[_best(ids[others[at]], score[at], n)]]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def hard_negatives(rows: DataFrame, anchors_every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    Components count as floor(256 * x), and a score is the inner product of these whole
    numbers.  Anchors are the rows whose id is divisible by ``anchors_every``.  An
    anchor's positives are the ``positives`` other rows of its label with the highest
    scores; its negatives for one of these are the ``negatives`` highest rows of other
    labels that score ``low`` to ``high`` per cent of the positive.  Equal scores are
    ordered by id, and ``rank`` counts the negatives from 1.

    Rows without an id, label or vector take no part, nor do those with a component that
    is null or not finite.  Of rows with one id, the one with the smallest label and
    vector counts.  Vectors of unequal length are compared as if the shorter ended in
    zeros.  Scores beyond 64 bits are returned as the nearest 64-bit number.  Other
    columns aren't read; an empty table gives no rows.
    """
    work = Workspace(rows.sparkSession, "hard-negatives")
    vector = F.col(vector_col).cast("array<double>")
    used = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), vector.alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    used = used.filter("id is not null and label is not null and vector is not null").filter(~broken)
    used = used.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    used = work.save(used, "rows")
    anchors = used.filter(F.col("id") % anchors_every == 0)
    row_blocks, anchor_blocks = 1 + used.count() // ROWS_IN_BLOCK, 1 + anchors.count() // ANCHORS_IN_BLOCK

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row of ``table`` in its own block, once for each block of the other side."""
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))))

    blocks = dealt(used, "r", row_blocks, "q", anchor_blocks).groupBy("r", "q")
    first = blocks.cogroup(dealt(anchors, "q", anchor_blocks, "r", row_blocks).groupBy("r", "q")).applyInArrow(
        _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    first = first.withColumn("at", F.expr("row_number() over (partition by anchor_id order by positive_score desc, positive_id)")).filter(F.col("at") <= positives)
    chosen = first.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    chosen = work.save(anchors.join(chosen, "id"), "positives")
    second = blocks.cogroup(dealt(chosen, "q", anchor_blocks, "r", row_blocks).groupBy("r", "q")).applyInArrow(
        _negatives(negatives, low, high), "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    order = "row_number() over (partition by anchor_id, positive_id order by negative_score desc, negative_id)"
    return second.withColumn("rank", F.expr(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
