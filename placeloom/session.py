"""Session helpers shared by the jobs: the checkpoint folder, intermediate tables, spreading of Python passes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write there, so the folder
    must be on storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session: its local disk is the storage every task shares.
        path = tempfile.mkdtemp(prefix="placeloom-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def spread(df, key: str):
    """Spread rows over the cluster's task slots before a CPU-heavy Python pass.

    When the scan yields fewer partitions than there are slots (few large
    files, one row group), the rows are hash-partitioned by ``key`` so the
    pass runs in parallel; otherwise the input partitioning is kept and no
    shuffle is added.  The check reads only the planned partition count.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        planned = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the input partitioning.
        return df
    if planned < slots:
        return df.repartition(slots, key)
    return df


@contextmanager
def _small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Python workers get 8 MB at once, not 64, in what runs meanwhile, unless the session has a limit of its own."""
    if spark.conf.get(ARROW_BYTES, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BYTES, str(8 << 20))
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BYTES)


def materialize(df, name: str):
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts lineage like ``checkpoint()`` but computes the data once (an
    eager reliable checkpoint computes it twice unless persisted), and the
    read-back scan keeps column pruning and filter pushdown for every
    consumer.  The folder is shared storage, so a lost executor costs only a
    re-read.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/placeloom-{name}-{uuid.uuid4().hex}"
    with _small_arrow_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Named intermediate tables of one job, kept as Parquet under ``spark.checkpoint.dir``.

    Every workspace has a folder of its own.  ``drop`` removes a table that
    the same workspace wrote, once nothing will read it again.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/placeloom-{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df, name: str):
        """Write ``df`` and return it as a table read back from storage."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._written:
                self._written.remove(name)
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
