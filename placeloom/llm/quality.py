"""Quality rules on repetition: how much of a text lies inside phrases and lines that it says more than once.

Runs of several lengths are hashed for a whole chunk of texts at once.  A run
found twice in a text marks all its words, so overlapping runs count once, and
the marked characters are measured against all characters in words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.words import BYTE_CODES, SPACES, Words, _hash, find_words, mix, text_chunks, windows

#: The largest share of characters, in per cent, that a kept text may have inside repeated runs of so many words.
MOST_REPEATED = {5: 30, 10: 20}
#: The same for lines that repeat an earlier line.
MOST_IN_LINES = 30
#: Symbols per 100 words that a kept text may have.
MOST_SYMBOLS = 25
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          + ", ".join(f"chars_in_{n}_word_repeats bigint" for n in MOST_REPEATED) + ", chars_in_dup_lines bigint")
NAMES = [column.split()[0] for column in SCHEMA.split(", ")]


def repeated(keys: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which keys occur more than once; with ``later_only``, without the first of each."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def _in_repeats(words: Words, text: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that its text has twice or more."""
    n = len(text)
    marks = np.zeros(n + 1, np.int64)
    if n >= size:
        at = np.flatnonzero(text[:n - size + 1] == text[size - 1:])
        keys = windows(words.hashes, size)[at] ^ mix(text[at].astype(np.uint64))
        at = at[repeated(keys)]
        marks[at] += 1
        marks[at + size] -= 1
    return np.cumsum(marks[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of SCHEMA for one chunk of texts."""
    words, texts = find_words(data, offsets), len(offsets) - 1
    text = words.text_of_word()
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    size = chars[words.ends] - chars[words.starts]
    per_text = lambda of, values: np.bincount(of, values, texts).astype(np.int64)

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_text = np.searchsorted(offsets[:-1], starts, "right") - 1
    # A line break that ends a text opens one more line of it, at the place where the next text begins.
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[line_text + 1])
    solid = np.concatenate([[0], np.cumsum(~SPACES[data])])
    with_word = solid[ends] > solid[starts]
    starts, ends, line_text = starts[with_word], ends[with_word], line_text[with_word]
    ends = ends - (data[ends - 1] == 10)
    again = repeated(_hash(data, starts, ends, BYTE_CODES) ^ mix(line_text.astype(np.uint64)), later_only=True)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    return [np.diff(words.first), per_text(text, size), np.diff(symbols[offsets]), per_text(line_text, again), per_text(text, _in_repeats(words, text, 3)),
            *(per_text(text, size * _in_repeats(words, text, n)) for n in MOST_REPEATED), per_text(line_text, again * (chars[ends] - chars[starts]))]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text -> doc_id and the columns of SCHEMA."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            columns = [pa.array(c, pa.int64()) for c in measure(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), *columns], ["doc_id", *NAMES])


def _measures(texts: pa.Array) -> pa.Array:
    """A struct of the columns of SCHEMA for each text."""
    parts = [measure(data, offsets) for _, data, offsets in text_chunks(texts)]
    columns = map(np.concatenate, zip(*parts)) if parts else [()] * len(NAMES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], NAMES)


def _verdict(of: Callable[[str], Column]) -> tuple[Column, Column]:
    """``base_failed`` and ``kept``, from a text's measures by name."""
    within = F.lit(100) * of("chars_in_dup_lines") <= F.lit(MOST_IN_LINES) * of("word_chars")
    within = within & (F.lit(100) * of("n_symbols") <= F.lit(MOST_SYMBOLS) * of("n_words"))
    for n, most in MOST_REPEATED.items():
        within = within & (F.lit(100) * of(f"chars_in_{n}_word_repeats") <= F.lit(most) * of("word_chars"))
    failed = (of("n_words") < 50) | (F.lit(100) * of("n_repeat_words") > F.lit(50) * of("n_words"))
    return failed, ~failed & within


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, measures and a verdict for each row of ``docs``.

    ``base_failed``: under 50 words, or over half of them in repeated three-word
    runs.  ``kept``: not so, and no more repetition than MOST_REPEATED and
    MOST_IN_LINES allow, nor more symbols than MOST_SYMBOLS.  A null or empty text
    has no words and fails.  Ids may be null or repeated, and other columns aren't
    read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    failed, kept = _verdict(F.col)
    return texts.mapInArrow(_measure, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {SCHEMA}").withColumn("base_failed", failed).withColumn("kept", kept)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``quality`` keeps, with all their columns."""
    # Only the text goes to Python, and only numbers come back.
    return docs.filter(_verdict(F.arrow_udf(_measures, SCHEMA)(F.col(text_col).cast("string")).getField)[1])
