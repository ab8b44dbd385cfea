"""Texts as pieces of a merge-type vocabulary, with seeded merge-dropout, and back again without loss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.merge_dropout import Vocabulary, segment
from placeloom.llm.segmentations import Segmentations
from placeloom.llm.word_tables import WordTable, batches_of_texts, pick
from placeloom.llm.words import mix
from placeloom.llm.worker import once

#: No piece has a space after another character, or a line feed, so merges stay within these.
UNITS = re.compile(rb" *[^ \n]+| +|\n")
MOST_WORDS = 100_000
#: Segmentation takes about a kilobyte for each of the words that it works on at once.
WORDS_AT_ONCE = 20_000
#: Places whose dropout is drawn at once.
PLACES_AT_ONCE = 100_000
#: Texts that are decoded before they are handed on, and pieces whose bytes are copied at once.
ROWS_AT_ONCE, PIECES_AT_ONCE = 500, 100_000


def _units(text: bytes) -> list[bytes]:
    return UNITS.findall(b" " + text) if text else []


def _table(model: bytes) -> WordTable:
    """The model's own pieces of each word."""
    vocabulary = once(Vocabulary.load, model)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [segment(words[i:i + WORDS_AT_ONCE], vocabulary) for i in range(0, len(words), WORDS_AT_ONCE)]
        flat, sizes = map(np.concatenate, zip(*parts))
        return flat, sizes
    return WordTable(encode, MOST_WORDS, _units)


def _segmentations(model: bytes, rate: float) -> Segmentations:
    return Segmentations(once(Vocabulary.load, model), rate)


def _with_dropout(texts: list[bytes], keys: np.ndarray, known: Segmentations) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all texts, one after another, and how many each has; every word has a key of its text's and its place."""
    flat, sizes, waiting, words, owner = [], np.zeros(len(texts), np.int64), 0, [], []

    def work() -> None:
        nonlocal waiting
        if waiting:
            pieces, n = known.pieces(words, np.concatenate([mix(keys[i] ^ mix(place)) for i, place in owner]))
            flat.append(pieces)
            np.add.at(sizes, np.repeat([i for i, _ in owner], [len(place) for _, place in owner]), n)
        waiting = 0
        words.clear()
        owner.clear()

    for i, text in enumerate(texts):
        units, at = _units(text), 0
        while at < len(units):
            stop = min(len(units), at + PLACES_AT_ONCE - waiting)
            words += units[at:stop]
            owner.append((i, np.arange(at, stop, dtype=np.uint64)))
            waiting, at = waiting + stop - at, stop
            if waiting == PLACES_AT_ONCE:
                work()
    work()
    return np.concatenate([np.zeros(0, np.int32), *flat]), sizes


def encode_pieces(docs: DataFrame, model_file: str, rate: float = 0.1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, pieces) for each row of ``docs``; ``pieces`` are piece ids.

    A merge is skipped with probability ``rate``; the seed, the document's id, the
    word and its place in the text decide which, so no two places need be alike.  With a rate of 0 the pieces are the model's own.  Null
    and empty texts have no pieces, characters that the vocabulary lacks become
    bytes, and so does the character that it uses for a space.
    """
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2).to_numpy().view(np.uint64) ^ mix(np.array([seed % (1 << 64)], np.uint64))
            for first, texts in batches_of_texts(batch.column(1)):
                ids, sizes = _with_dropout(texts, keys[first:first + len(texts)], once(_segmentations, model, rate)) if rate else once(_table, model).ids(texts)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(k).slice(first, len(texts)) for k in (0, 1)] + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))],
                                                 ["doc_id", "text", "pieces"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.withColumn("key", F.xxhash64("doc_id")).mapInArrow(run, f"doc_id {kind}, text string, pieces array<int>")


def _spellings(model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all pieces, where each piece begins, how long it is)."""
    texts = once(Vocabulary.load, model).texts
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


def _decode(lists: pa.Array, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The text of each list of pieces, without the space that every text begins with."""
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    ids = ids if len(ids) else np.zeros(0, np.int64)
    parts = [pick(data, starts[some], sizes[some]) for some in (ids[i:i + PIECES_AT_ONCE] for i in range(0, len(ids), PIECES_AT_ONCE))]
    flat = np.concatenate([np.zeros(0, np.uint8), *parts])
    ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))]
    filled = np.diff(ends) > 0
    offsets = ends - np.append(0, np.cumsum(filled))
    flat = np.delete(flat, ends[:-1][filled])
    # The cast checks that the bytes are UTF-8.
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)]).cast(pa.string())


def decode_pieces(encoded: DataFrame, model_file: str, pieces_col: str = "pieces") -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the text of its pieces.  Null pieces give an empty text.

    A column of that name that it has already, in any case, is replaced.
    """
    encoded = encoded.drop("decoded")
    model = Path(model_file).read_bytes()
    place = encoded.columns.index(pieces_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spellings = once(_spellings, model)
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, max(1, b.num_rows), ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([*batch.columns, _decode(batch.column(place), *spellings)], [*batch.schema.names, "decoded"])
    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)
