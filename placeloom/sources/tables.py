"""Access to the input tables of a run, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened input tables of one folder, by name (``tables.web_captures``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def input_signature(spark: SparkSession, folder: str, names: tuple[str, ...]) -> tuple:
    """Size, file count and newest modification time of each named table: changes when the inputs change."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        files = fs.listFiles(path, True)
        newest = 0
        while files.hasNext():
            newest = max(newest, files.next().getModificationTime())
        out.append((name, summary.getLength(), summary.getFileCount(), newest))
    return tuple(out)
