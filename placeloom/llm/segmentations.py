"""Segmentations under merge-dropout, kept by word and by the merges that were skipped.

Skipping a candidate changes a word's pieces only if the word would have made that
merge.  So each known segmentation lists its merges in order, and a place in a text
that skips none of them has just these pieces.  One that does skip some goes on, from
the first of these, to the segmentation without that merge as well, and so on.
Every place still draws its own dropout, but only segmentations that are new are
worked out, and kept if more than one place at hand needs them.
"""

from __future__ import annotations

from itertools import compress, repeat

import numpy as np

from placeloom.llm.merge_dropout import LONG, Vocabulary, dropped, keyed, merge, place_hashes, segment, word_hashes
from placeloom.llm.word_tables import pick

#: About 50 MB; a fuller table is emptied before the next words.
MOST = 100_000
#: Marks for words met before; two words may share one.
MARKS = 1 << 22
#: Segmentation takes about a kilobyte for each of the words that it works on at once.
WORDS_AT_ONCE = 20_000
#: Bits for a place in a word, whose length is LONG at most.
BITS = 6


class _Lists:
    """A growing row of lists, one after another in one array."""

    def __init__(self, kind: type) -> None:
        self.flat, self.starts, self.sizes = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat.astype(self.flat.dtype)])


class Segmentations:
    def __init__(self, vocabulary: Vocabulary, rate: float, most: int = MOST) -> None:
        self.vocabulary, self.rate, self.most = vocabulary, rate, most
        self.met = np.zeros(MARKS, bool)  # by hash: words met so far, which are kept from the second time on
        self._clear()

    def _clear(self) -> None:
        self.first: dict[bytes, int] = {}  # each word's segmentation without dropout
        self.after: dict[int, int] = {}  # by segmentation and the merge that is skipped first
        self.words: list[str] = []
        self.skipped: list[tuple[int, ...]] = []
        self.ids, self.merges, self.places = _Lists(np.int32), _Lists(np.int64), _Lists(np.uint64)
        self.hashes = np.zeros(0, np.uint64)

    def _learn(self, words: list[str], skipped: list[tuple[int, ...]]) -> None:
        """Work out the segmentations of ``words`` without the merges in ``skipped``."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            some, sets = words[i:i + WORDS_AT_ONCE], skipped[i:i + WORDS_AT_ONCE]
            # The last number is one that no merge has.
            out = np.array([*sorted((n << 3 * BITS) + code for n, codes in enumerate(sets) for code in codes), -1], np.int64)

            def skip(word: np.ndarray, *places: np.ndarray) -> np.ndarray:
                code = (word.astype(np.int64) << 3 * BITS) + _code(*places)
                return out[np.searchsorted(out[:-1], code)] == code

            pieces, sizes, merges = merge(some, self.vocabulary, skip)
            n = np.bincount(merges[0], minlength=len(some))
            self.ids.add(pieces, sizes)
            self.merges.add(_code(*merges[1:]), n)
            self.places.add(place_hashes(*merges[1:]), n)
            self.hashes = np.concatenate([self.hashes, word_hashes(some)])
            self.words += some
            self.skipped += sets

    def _without_dropout(self, words: list[bytes]) -> np.ndarray:
        """Each word's segmentation without dropout; -1 for a long word, and for one never met before, now or earlier."""
        at = np.fromiter(map(self.first.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.array([i for i in np.flatnonzero(at < 0).tolist() if len(words[i]) <= LONG], np.int64)
        some = [words[i] for i in unknown.tolist()]
        marks, back, times = np.unique(np.fromiter(map(hash, some), np.int64, len(some)) % MARKS, return_inverse=True, return_counts=True)
        new = dict.fromkeys(compress(some, (self.met[marks] | (times > 1))[back].tolist()))
        self.met[marks] = True
        self.first.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self._learn([w.decode("utf-8", "replace") for w in new], [()] * len(new))
        at[unknown] = np.fromiter(map(self.first.get, some, repeat(-1)), np.int64, len(some))
        return at

    def _next(self, at: np.ndarray, merge_no: np.ndarray) -> np.ndarray:
        """The segmentations that also skip the merge with that number; -1 for a new one that only one place needs."""
        steps, back, places = np.unique((at << BITS) + merge_no, return_inverse=True, return_counts=True)
        new = [s for s, n in zip(steps.tolist(), places.tolist()) if n > 1 and s not in self.after]
        origins = [(s >> BITS, s & (1 << BITS) - 1) for s in new]
        self.after.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self._learn([self.words[i] for i, _ in origins], [(*self.skipped[i], int(self.merges.flat[self.merges.starts[i] + k])) for i, k in origins])
        return np.array([self.after.get(s, -1) for s in steps.tolist()], np.int64)[back]

    def pieces(self, words: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``segment`` gives for these words and keys."""
        if len(self.words) > self.most:
            self._clear()
        if np.count_nonzero(self.met) > MARKS // 4:
            self.met[:] = False
        at = self._without_dropout(words)
        live = np.flatnonzero(at >= 0)
        names = np.zeros(len(words), np.uint64)
        names[live] = keyed(self.hashes[at[live]], keys[live])
        while len(live):
            now = at[live]
            sizes = self.places.sizes[now]
            owner = np.repeat(np.arange(len(now)), sizes)
            out = np.flatnonzero(dropped(names[live][owner], pick(self.places.flat, self.places.starts[now], sizes), self.rate))
            out = out[np.diff(owner[out], prepend=-1) > 0]
            who = owner[out]
            live = live[who]
            at[live] = self._next(now[who], out - (np.cumsum(sizes) - sizes)[who])
            live = live[at[live] >= 0]

        flat, starts, sizes = [self.ids.flat], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        known, rest, total = at >= 0, np.flatnonzero(at < 0), len(self.ids.flat)
        starts[known], sizes[known] = self.ids.starts[at[known]], self.ids.sizes[at[known]]
        for i in range(0, len(rest), WORDS_AT_ONCE):
            some = rest[i:i + WORDS_AT_ONCE]
            ids, n = segment([words[j].decode("utf-8", "replace") for j in some.tolist()], self.vocabulary, self.rate, keys[some])
            starts[some], sizes[some] = total + np.cumsum(n) - n, n
            flat.append(ids)
            total += len(ids)
        return pick(np.concatenate(flat), starts, sizes), sizes


def _code(start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (start << 2 * BITS) + (middle << BITS) + end
