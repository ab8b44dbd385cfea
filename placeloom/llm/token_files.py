"""Token ids of a corpus in compact binary files, which many readers can decode at once.

A folder of token files holds ``table`` (how often each id occurs, as Parquet)
and ``ids`` (the files).  A file is a row of blocks, each followed by a line
feed.  A block holds whole documents and can be read on its own:

    4 bytes "TKB1", then little-endian: u32 bytes that follow, u32 crc32 of those,
    u32 documents, u64 ids, u32 checkpoints, u64 words,
    i64 document ids, u8 marks of null ids, u64 ids per document,
    u64 place in the words per checkpoint, u64 states per checkpoint, u32 words

All blocks are coded with the one table.  Documents are in ascending order of
their ids, within a file and from file to file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.llm.joins import with_keys
from placeloom.llm.range_coder import LANES, Coded, FrequencyTable, decode, encode
from placeloom.llm.token_counts import load_tokenizer, whole_tokens, word_table
from placeloom.llm.word_tables import batches_of_texts
from placeloom.llm.worker import forget, once
from placeloom.session import Workspace

MAGIC = b"TKB1"
HEAD, BODY = "<4sII", "<IQIQ"
HEAD_BYTES, BODY_BYTES = struct.calcsize(HEAD), struct.calcsize(BODY)
BLOCK_IDS = 1 << 19
FILE_IDS = 1 << 23


def _tokenize(definition: str, end_id: int):
    """doc_id, text -> doc_id, n, ids as little-endian u16 or, for larger vocabularies, u32."""
    kind, whole = _id_type(definition, end_id), whole_tokens(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = once(word_table, definition, whole)
        for batch in batches:
            for first, texts in batches_of_texts(batch.column(1)):
                flat, sizes = table.ids(texts)
                ends = np.cumsum(sizes)
                flat = np.insert(flat, ends, end_id).astype(kind)
                stops = (ends + np.arange(1, len(ends) + 1)).tolist()
                ids = [flat[a:b].tobytes() for a, b in zip([0, *stops], stops)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(sizes + 1, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n", "ids"])
    return run


def _id_type(definition: str, end_id: int) -> str:
    return "<u2" if max(load_tokenizer(definition).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def _count(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget(word_table)
        total = np.zeros(0, np.int64)
        for batch in batches:
            _, where, what = batch.column(0).buffers()
            ends = np.frombuffer(where, np.int32)[batch.column(0).offset:][[0, len(batch)]] if len(batch) else (0, 0)
            if ends[1] > ends[0]:
                found = np.bincount(np.frombuffer(what, "u1")[ends[0]:ends[1]].view(kind), minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])
    return run


def pack_block(doc_ids: list[int | None], parts: list[np.ndarray], table: FrequencyTable) -> bytes:
    coded = encode(np.concatenate(parts), table)
    body = b"".join([
        struct.pack(BODY, len(parts), coded.count, len(coded.at), len(coded.words)),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array([d is None for d in doc_ids], "u1").tobytes(),
        np.array([len(p) for p in parts], "<u8").tobytes(), coded.at.astype("<u8").tobytes(),
        coded.states.astype("<u8").tobytes(), coded.words.astype("<u4").tobytes()])
    return struct.pack(HEAD, MAGIC, len(body), zlib.crc32(body)) + body


def _pack(table: FrequencyTable, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget(word_table)
        docs, parts, size = [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                parts.append(np.frombuffer(ids.as_buffer().to_pybytes(), kind))
                size += len(parts[-1])
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([pack_block(docs, parts, table)], pa.binary())], ["block"])
                    docs, parts, size = [], [], 0
        if docs:
            yield pa.RecordBatch.from_arrays([pa.array([pack_block(docs, parts, table)], pa.binary())], ["block"])
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, append ``end_id`` to each and write them to the new folder ``folder``.

    A null text is empty and gives its end id alone.  Document ids are integers;
    null ones come first, and rows with equal ids follow each other.
    """
    definition = Path(tokenizer_file).read_text()
    kind, work = _id_type(definition, end_id), Workspace(docs.sparkSession, "token-files")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ids = work.save(texts.mapInArrow(_tokenize(definition, end_id), "doc_id bigint, n bigint, ids binary"), "ids")
    counts = ids.select("ids").mapInArrow(_count(kind), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{folder}/table")
    table = read_table(docs.sparkSession, folder)
    files = 1 + (ids.agg(F.sum("n")).first()[0] or 0) // FILE_IDS
    ordered = ids.repartitionByRange(int(files), "doc_id").sortWithinPartitions("doc_id", "ids").select("doc_id", "ids")
    # A text row is its bytes and a line feed; the cast leaves the bytes as they are.
    ordered.mapInArrow(_pack(table, kind), "block binary").select(F.col("block").cast("string")).write.text(f"{folder}/ids")
    work.drop("ids")


def read_table(spark: SparkSession, folder: str) -> FrequencyTable:
    """At most one row for each id of the vocabulary."""
    rows = spark.read.parquet(f"{folder}/table").toArrow()
    return FrequencyTable(rows["id"].to_numpy(), rows["n"].to_numpy())


def blocks(data: bytes) -> Iterator[tuple[int, memoryview]]:
    """(number of ids, body) of each block; bodies aren't checked or decoded here."""
    at, view = 0, memoryview(data)
    while at < len(data):
        magic, size, _ = struct.unpack_from(HEAD, data, at)
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        yield struct.unpack_from(BODY, data, at + HEAD_BYTES)[1], view[at:at + HEAD_BYTES + size]
        at += HEAD_BYTES + size + 1


def unpack_block(block: memoryview, table: FrequencyTable) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """(document ids, ids per document, all ids) of a block, after its checksum."""
    _, size, crc = struct.unpack_from(HEAD, block)
    body = block[HEAD_BYTES:HEAD_BYTES + size]
    if len(body) != size or zlib.crc32(body) != crc:
        raise ValueError("a token block is damaged")
    docs, count, points, words = struct.unpack_from(BODY, body)
    at, fields = BODY_BYTES, []
    for kind, n in (("<i8", docs), ("u1", docs), ("<u8", docs), ("<u8", points), ("<u8", points * LANES), ("<u4", words)):
        fields.append(np.frombuffer(body, kind, n, at))
        at += fields[-1].nbytes
    coded = Coded(count, fields[4].reshape(-1, LANES), fields[3], fields[5])
    return [None if gone else d for d, gone in zip(fields[0].tolist(), fields[1].tolist())], fields[2].astype(np.int64), decode(coded, table)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [sum(n for n, _ in blocks(data.as_buffer())) for data in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["path", "n"])


def _unpack(table: FrequencyTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data, start in zip(*batch.columns):
                start = start.as_py()
                for _, block in blocks(data.as_buffer()):
                    docs, sizes, ids = unpack_block(block, table)
                    ends = np.cumsum(sizes)
                    raw = ids.astype("<u4").tobytes()
                    parts = [raw[4 * a:4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes), pa.array(parts, pa.binary())],
                                                     ["doc_id", "start", "n_tokens", "ids"])
                    start += len(ids)
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from token files; ``ids`` are little-endian u32, ``start`` counts the ids of all documents before."""
    table = read_table(spark, folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/ids").select("path", "content")
    sizes = files.mapInArrow(_sizes, "path string, n bigint").withColumn("part", F.regexp_extract("path", r"part-(\d+)", 1).cast("int"))
    # One row per file, so the running sum is short.
    starts = sizes.selectExpr("path", "sum(n) over (order by part) - n as start")
    return with_keys(files, starts, "path", "inner").select("path", "content", "start").mapInArrow(
        _unpack(table), "doc_id bigint, start bigint, n_tokens bigint, ids binary")
