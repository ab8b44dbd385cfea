"""Per-word results kept between texts, so that frequent words are encoded once in each Python worker.

Words are split at the six ASCII white-space characters.  No tokenizer used
here joins text across them, so a text's tokens are those of its words in turn.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: About 125 MB; a fuller table keeps only words that came again, before the next batch.
MOST_WORDS = 500_000


class _Numbers(dict):
    """Gives every new word the next number."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = n = len(self)
        return n


def pick(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that begin at ``starts`` and have ``sizes`` elements, one after another."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class WordTable:
    """The ids of each word, by ``encode``, which takes words and returns all their ids and how many each has.

    ``split`` cuts a text into words, if not white space does.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_words: int = MOST_WORDS, split: Callable[[bytes], list[bytes]] = bytes.split) -> None:
        self.encode, self.most_words, self.split = encode, most_words, split
        self.numbers = _Numbers()
        self.sizes, self.starts, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.uses = np.zeros(0, np.int64)

    def _thin(self) -> None:
        """Keep the words used most since the last time, half of ``most_words`` at most and none that came once."""
        order = np.argsort(-self.uses, kind="stable")[:self.most_words // 2]
        kept = np.sort(order[self.uses[order] > 1])
        words = np.array(list(self.numbers), object)[kept]
        self.numbers = _Numbers()
        self.numbers.update(zip(words, range(len(words))))
        self.flat, self.sizes = pick(self.flat, self.starts[kept], self.sizes[kept]), self.sizes[kept]
        self.starts, self.uses = np.cumsum(self.sizes) - self.sizes, np.zeros(len(kept), np.int64)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        if new:
            flat, sizes = self.encode([w.decode("utf-8", "replace") for w in new])
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])

    def _look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and how many each text has."""
        if len(self.numbers) > self.most_words:
            self._thin()
        get, parts = self.numbers.__getitem__, []
        for text in texts:
            words = self.split(text)
            parts.append(np.fromiter(map(get, words), np.int64, len(words)))
        self._learn()
        numbers = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        uses = np.bincount(numbers, minlength=len(self.numbers))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return numbers, np.fromiter(map(len, parts), np.int64, len(parts))

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        numbers, words = self._look_up(texts)
        sizes = self.sizes[numbers]
        return pick(self.flat, self.starts[numbers], sizes), _sums(sizes, words)

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """How many ids each text has."""
        numbers, words = self._look_up(texts)
        return _sums(self.sizes[numbers], words)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def batches_of_texts(column, limit: int = 1 << 20):
    """(first row, texts as bytes) of an Arrow string column, about ``limit`` bytes at a time; null is empty."""
    texts, size, first = [], 0, 0
    for row, value in enumerate(column):
        data = value.as_buffer().to_pybytes() if value.is_valid else b""
        texts.append(data)
        size += len(data)
        if size >= limit:
            yield first, texts
            texts, size, first = [], 0, row + 1
    if texts:
        yield first, texts
