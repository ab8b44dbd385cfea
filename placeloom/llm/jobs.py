"""Corpus reports over a folder of input tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.llm import hard_negatives as negatives
from placeloom.llm import mixing, passages, phrases
from placeloom.llm import near_duplicates as near
from placeloom.llm import personal_data as personal
from placeloom.llm import quality as rules
from placeloom.llm import token_counts as counts
from placeloom.llm import token_files as files
from placeloom.llm.decontamination import leaks
from placeloom.llm.line_dedup import dedup_lines
from placeloom.llm.pieces import decode_pieces, encode_pieces
from placeloom.llm.web_archives import read_archives, write_archives
from placeloom.session import checkpoint_dir
from placeloom.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/placeloom-{name}-{uuid.uuid4().hex}"


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets are at least 85 % alike."""
    return near.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and say where each document lies and what its ids' checksum is."""
    path = _new_folder(spark, "tokens")
    files.write_token_files(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and which have more than 2,048 tokens."""
    return counts.token_counts(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has e-mail and IP addresses, card and phone numbers, passwords and keys."""
    return personal.personal_data(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark items, and which items."""
    found = leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("row.doc_id", F.col("items").isNotNull().alias("leaked"), "items")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbols and repetition of each document, and whether it is good enough to keep."""
    return rules.quality(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that an earlier line has said already."""
    return dedup_lines(read_table(spark, folder, "documents")).select("doc_id", "text")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has as well."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as web archives, read them back, and list their records."""
    path = _new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_pieces(docs: DataFrame) -> DataFrame:
    """Each document as pieces under merge-dropout, and whether they decode to its very text."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(docs, model), model)
    return decoded.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as pieces of a merge-type vocabulary with merge-dropout."""
    return encoded_pieces(read_table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two and three words in each language."""
    return phrases.phrases(read_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of another label that score nearly as high as an anchor's positives; every seventh label is moved on by one first."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", label))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture takes in which the sources weigh 1, 2, 3, 1, 2, 3, and so on."""
    return mixing.mixture(read_table(spark, folder, "documents"))
