"""From raw documents to training pieces: filter, deduplicate, decontaminate, encode.

``run`` applies the stages to a folder's ``documents``.  Every stage's result is
written as Parquet before the next one begins, so a lost executor costs a stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeloom.llm.decontamination import decontaminate
from placeloom.llm.jobs import encoded_pieces
from placeloom.llm.line_dedup import dedup_lines
from placeloom.llm.near_duplicates import drop_near_duplicates
from placeloom.llm.quality import keep_good
from placeloom.session import Workspace
from placeloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly symbols."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier line has said already."""
    return dedup_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the folder's ``benchmark``."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left, and decode it again as a check."""
    return encoded_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("pieces", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents of ``folder`` after all stages."""
    work, docs = Workspace(spark, "corpus"), read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, folder), f"stage-{i}")
        work.drop(f"stage-{i - 1}")
    return docs
