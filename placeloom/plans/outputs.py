"""Writing and reading the run outputs: labelled datasets that keep their schema when empty.

An output path holds one version folder per run (``run=<UTC time>-<id>``),
each finished with Spark's ``_SUCCESS`` marker; readers take the newest
complete version, so a new run replaces what readers see without deleting
earlier runs' files.  A path without version folders is read as it is, which
is how curated inputs arrive.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_PREFIX = "run="


def labelled(df: DataFrame, columns: list[str], labels: list[str]) -> DataFrame:
    """Select ``columns`` renamed to the sheet ``labels``, in order."""
    return df.select(*[F.col(c).alias(lbl) for c, lbl in zip(columns, labels)])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, path: str, prefix: str = RUN_PREFIX) -> list[str]:
    """Names of the complete version folders under ``path``, oldest first."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


#: Text comes back as it was written: quotes doubled, line breaks inside quotes, edge spaces kept.  A missing value is
#: written as \\N, which tells it from an empty text.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_output(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``path``; an empty result still writes its schema."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = f"{path.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    w = df.write
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(target)
    else:
        w.format(fmt).save(target)
    return target


def read_output(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version under ``path``, or ``path`` itself when it has none."""
    versions = complete_versions(spark, path)
    target = f"{path.rstrip('/')}/{versions[-1]}" if versions else path
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(target)
    return spark.read.format(fmt).load(target)


def read_optional(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame | None:
    """A prior dataset, or None when it is absent or unreadable."""
    if not path:
        return None
    try:
        df = read_output(spark, path, fmt)
        df.schema  # resolves the files now, so a missing path fails here
        return df
    except Exception:
        return None


def run_counts(spark: SparkSession, outputs: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """(output, row_count) for each named dataset, counted from what was written."""
    parts = [read_output(spark, path, fmt).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("output"), "row_count") for name, path in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
