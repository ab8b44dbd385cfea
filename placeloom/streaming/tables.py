"""Keyed tables for streaming jobs: an append-only change log merged on read, with periodic compaction.

Layout under a table path:

* ``log/b=<batch>-<id>/``: the rows a micro-batch changed, written once and
  never rewritten; a batch replayed after a failure writes another folder
  with the same batch number and the same content;
* ``base/b=<batch>-<id>/``: a compacted copy of the whole table as of a batch,
  written every ``compact_every`` batches.

A batch costs a write of its changes only.  Readers take the newest complete
base and the log folders after it, and keep one row per key: the row of the
highest batch (``latest`` tables, fed by streaming aggregates that emit the
whole new value of a changed key) or the smallest ``order`` value
(``first``-wins tables, whose batches each offer their own best row).  Old
folders are kept; nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BATCH = "_batch"


def _complete(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("b="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append((int(name[2:].split("-")[0]), name))
    return sorted(out)


def _folder(path: str, kind: str, batch_id: int) -> str:
    return f"{path}/{kind}/b={batch_id:012d}-{uuid.uuid4().hex[:8]}"


def append_changes(changes: DataFrame, batch_id: int, path: str, schema: StructType) -> None:
    """Write the rows a batch changed; cost grows with the batch, not the table."""
    changes.select(*[f.name for f in schema.fields]).write.parquet(_folder(path, "log", batch_id))


def read_merged(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                order: Column | None = None, upto: int | None = None) -> DataFrame:
    """The table: one row per key from the newest base and the later change log.

    Without ``order`` the row of the highest batch wins; with it, the row with
    the smallest ``order`` value.  ``upto`` limits the view to batches up to it.
    """
    cols = [f.name for f in schema.fields]
    bases = [(b, n) for b, n in _complete(spark, f"{path}/base") if upto is None or b <= upto]
    logs = [(b, n) for b, n in _complete(spark, f"{path}/log") if upto is None or b <= upto]
    start = bases[-1][0] if bases else -1
    parts = []
    if bases:
        parts.append(spark.read.schema(schema).parquet(f"{path}/base/{bases[-1][1]}")
                     .withColumn(_BATCH, F.lit(start).cast("bigint")))
    later = [f"{path}/log/{n}" for b, n in logs if b > start]
    if later:
        logged = spark.read.schema(schema).parquet(*later).withColumn(
            _BATCH, F.regexp_extract(F.input_file_name(), r"/b=([0-9]+)-", 1).cast("bigint"))
        parts.append(logged)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    payload = F.struct(*[c for c in cols if c not in keys])
    rank = order if order is not None else -F.col(_BATCH)
    merged = rows.groupBy(*keys).agg(F.min_by(payload, rank).alias("_p"))
    return merged.select(*keys, "_p.*").select(*cols)


def compact(spark: SparkSession, path: str, schema: StructType, keys: list[str], batch_id: int,
            order: Column | None = None) -> None:
    """Write the merged table as of ``batch_id`` as a new base."""
    merged = read_merged(spark, path, schema, keys, order, upto=batch_id)
    merged.write.parquet(_folder(path, "base", batch_id))


def upsert(batch: DataFrame, batch_id: int, path: str, keys: list[str], schema: StructType,
           compact_every: int = 10) -> None:
    """foreachBatch sink for streaming aggregates in update mode: the latest value per key wins."""
    append_changes(batch, batch_id, path, schema)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        compact(batch.sparkSession, path, schema, keys, batch_id)


def current(spark: SparkSession, path: str, schema: StructType, keys: list[str],
            order: Column | None = None) -> DataFrame:
    """The table as of the newest complete batch."""
    return read_merged(spark, path, schema, keys, order)
