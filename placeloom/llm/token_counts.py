"""Token counts of whole texts under a byte-pair vocabulary, with a shortcut for words that are one token.

Before any text is counted, every string of the vocabulary is encoded alone.
Those that come out as one token are whole tokens: wherever such a string is cut
out as a piece to be merged, it counts one, and no merge has to run.  Only other
pieces go through the merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.word_tables import WordTable, batches_of_texts
from placeloom.llm.worker import once

#: Printable Latin characters: lower-casing is all that the vocabulary's normalizer does to them.
PLAIN = re.compile("[!-~¡-ɏ]+")
PLAIN_WORDS = re.compile("[ -~¡-ɏ]+")
#: The letters that stand for bytes in a byte-level vocabulary: a printable byte for itself, the others for 256 and on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = np.zeros(256, "<u4")
BYTE_LETTERS[PRINTABLE] = PRINTABLE
BYTE_LETTERS[BYTE_LETTERS == 0] = 256 + np.arange(256 - len(PRINTABLE))
#: White space never is part of a piece, so a space can part them.
BYTE_LETTERS[32] = 32
#: What stands for the id of a space between words, and of a piece that isn't a whole token.
SPACE, UNKNOWN = -2, -1


def load_tokenizer(definition: str):
    """The tokenizer of a definition's text, set to work in this thread only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(definition: str) -> tuple[tuple[str, int], ...]:
    """The vocabulary's strings that encode alone as a single token, each with its id."""
    tokenizer = load_tokenizer(definition)
    strings = list({s.removesuffix("</w>") for s in tokenizer.get_vocab(with_added_tokens=False)} - {""})
    return tuple((s, e.ids[0]) for s, e in zip(strings, tokenizer.encode_batch_fast(strings, add_special_tokens=False))
                 if len(e.ids) == 1 and PLAIN.fullmatch(s) and s == s.lower())


def _lengths(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


def _merged(which: np.ndarray, chosen: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and their numbers for all places, from those of the places in ``which`` and those of the others."""
    sizes = np.empty(len(which), np.int64)
    sizes[which], sizes[~which] = chosen[1], others[1]
    of_chosen, flat = np.repeat(which, sizes), np.empty(int(sizes.sum()), np.int64)
    flat[of_chosen], flat[~of_chosen] = chosen[0], others[0]
    return flat, sizes


def _merger(rules: dict) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from pieces to the ids that the vocabulary's merges give them, and how many each has."""
    from tokenizers import Tokenizer
    from tokenizers.models import BPE
    from tokenizers.pre_tokenizers import CharDelimiterSplit

    options = {k: v for k, v in rules.items() if k not in ("type", "vocab", "merges") and v is not None}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in rules["merges"]]
    # Most pieces come once, so a cache would only cost time.
    model = BPE(rules["vocab"], merges, cache_capacity=0, **options)
    at_once = Tokenizer(model)
    at_once.pre_tokenizer = CharDelimiterSplit(" ")
    suffix = rules.get("end_of_word_suffix")
    last = np.zeros(1 + max(rules["vocab"].values(), default=0), bool)
    last[[i for s, i in rules["vocab"].items() if suffix and s.endswith(suffix)]] = True

    def merge(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters = BYTE_LETTERS[np.frombuffer(" ".join(pieces).encode(), np.uint8)].tobytes().decode("utf-32-le")
        if suffix and pieces:
            ids = np.array(at_once.encode_batch_fast([letters], add_special_tokens=False)[0].ids, np.int64)
            ends = np.flatnonzero(last[ids]) + 1
            # A piece whose last letter the vocabulary lacks has no end to be cut at.
            if len(ends) == len(pieces):
                return ids, np.diff(ends, prepend=0)
        return _lengths([[t.id for t in model.tokenize(piece)] for piece in letters.split(" ")] if pieces else [])
    return merge


def word_encoder(definition: str, whole: tuple[tuple[str, int], ...]) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from words to their ids and how many each has, which merges only what isn't a whole token.

    Words with other than printable Latin characters, and those with a special
    string inside, go through all steps of the library.
    """
    tokenizer = load_tokenizer(definition)
    rules = json.loads(definition)
    steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [])
    known = [s["type"] for s in steps] == ["Split", "ByteLevel"] and rules["model"]["type"] == "BPE"
    # The spaces between words are pieces too, so that all words can be cut at once.
    cut = regex.compile(f"{steps[0]['pattern']['Regex']}| ").findall if known else None
    merge = _merger(rules["model"]) if known else None
    single = {**dict(whole), " ": SPACE}
    special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)").search

    def encode_plain(text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
        pieces = cut(text.lower())
        ids = np.fromiter(map(single.get, pieces, repeat(UNKNOWN)), np.int64, len(pieces))
        new = ids == UNKNOWN
        flat, sizes = _merged(new, merge([pieces[i] for i in np.flatnonzero(new)]), (ids[ids >= 0], (ids[~new] >= 0).astype(np.int64)))
        return flat, np.bincount(np.cumsum(ids == SPACE), sizes, words).astype(np.int64)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = " ".join(words)
        if known and PLAIN_WORDS.fullmatch(text) and not special(text):
            return encode_plain(text, len(words))
        plain = np.fromiter((known and PLAIN.fullmatch(w) is not None and not special(w) for w in words), bool, len(words))
        rest = tokenizer.encode_batch_fast([words[i] for i in np.flatnonzero(~plain)], add_special_tokens=False)
        chosen = encode_plain(" ".join([words[i] for i in np.flatnonzero(plain)]), int(plain.sum())) if plain.any() else _lengths([])
        return _merged(plain, chosen, _lengths([e.ids for e in rest]))
    return encode


def word_table(definition: str, whole: tuple[tuple[str, int], ...]) -> WordTable:
    return WordTable(word_encoder(definition, whole))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs``; a null text counts as an empty one.

    ``tokenizer_file`` defines a tokenizer that lower-cases, drops white space
    and merges within words.  Special tokens are neither added nor truncated;
    their strings inside a text count as the library has them by default.
    ``over_limit`` tells whether a text has more than ``limit`` tokens.  Ids may
    be null or repeated, and other columns aren't read.
    """
    definition = Path(tokenizer_file).read_text()
    whole = whole_tokens(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = once(word_table, definition, whole)
        for batch in batches:
            for first, texts in batches_of_texts(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([len(t) for t in texts], pa.int64()), pa.array(table.counts(texts), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)
