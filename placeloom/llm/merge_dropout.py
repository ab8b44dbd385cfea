"""Byte-pair segmentation with merge-dropout that a key decides, for many words at once.

The agenda of a word holds a candidate for each two neighbouring pieces that make
up a longer piece of the vocabulary.  The best-scored candidate, of equals the
leftmost, is merged first.  A candidate is skipped for good if the keyed hash of
the word and of the places that it joins falls under the dropout rate, so the same
key always gives the same segmentation.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from placeloom.llm.word_tables import pick
from placeloom.llm.words import BASE, mix

MARK = "▁"
NONE = np.iinfo(np.int32).max
#: Bits of the hash by which pairs of pieces are looked up.
SLOT_BITS = 19
#: Longer words are merged one by one, with a heap for their agenda.
LONG = 48


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


@dataclass
class Vocabulary:
    """Pieces of a merge-type model with a piece for every byte; ``MARK`` stands for a space.

    ``pairs`` are in order of their slots, the first of each slot at ``begins``.
    """

    texts: list[bytes]
    byte_ids: np.ndarray
    char_ids: np.ndarray
    pairs: np.ndarray
    begins: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(size)]
        byte_ids = np.zeros(256, np.int32)
        texts, plain = [], {}
        for i, name in enumerate(names):
            if processor.is_byte(i):
                byte_ids[int(name[3:5], 16)] = i
                texts.append(bytes([int(name[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i):
                texts.append(b"")
            else:
                plain[name] = i
                texts.append(name.replace(MARK, " ").encode())
        char_ids = np.full(0x110000, -1, np.int32)
        for name, i in plain.items():
            if len(name) == 1:
                char_ids[ord(name)] = i
        char_ids[32], char_ids[ord(MARK)] = char_ids[ord(MARK)], -1
        joins = {plain[a] * size + plain[b]: i for name, i in plain.items() for k in range(1, len(name)) if (a := name[:k]) in plain and (b := name[k:]) in plain}
        pairs = np.array(sorted(joins), np.int64)
        slots = _slots(pairs)
        pairs = pairs[np.argsort(slots, kind="stable")]
        begins = np.append(0, np.cumsum(np.bincount(slots, minlength=1 << SLOT_BITS))).astype(np.int32)
        order = {s: r for r, s in enumerate(sorted({-processor.get_score(i) for i in range(size)}))}
        return cls(texts, byte_ids, char_ids, pairs, begins, np.array([joins[p] for p in pairs.tolist()], np.int64),
                   np.array([order[-processor.get_score(i)] for i in range(size)], np.int64))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two pieces make up, or -1."""
        pair = left * np.int64(len(self.texts)) + right
        pair[(left | right) < 0] = -1
        slot, out = _slots(pair), np.full(len(pair), -1)
        at, stop = self.begins[slot], self.begins[slot + 1]
        live = np.flatnonzero(at < stop)
        while len(live):
            place = at[live]
            found = self.pairs[place] == pair[live]
            out[live[found]] = self.merged[place[found]]
            at[live] += 1
            live = live[~found & (place + 1 < stop[live])]
        return out


#: Whether each candidate is skipped, given its word's number and the places where its two pieces begin, meet and end.
Skip = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def place_hashes(start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((start.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ end.astype(np.uint64))


def dropped(names: np.ndarray, places: np.ndarray, rate: float) -> np.ndarray:
    """Whether the candidate at each of ``places`` (hashes) is skipped in a word of that name."""
    return (mix(names ^ places) >> np.uint64(11)).astype(float) < rate * 2.0 ** 53


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(characters of all words, where each word begins, how long it is)."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), np.cumsum(sizes) - sizes, sizes


def word_hashes(words: list[str]) -> np.ndarray:
    """A hash of each word's characters and their places."""
    chars, starts, sizes = _characters(words)
    if not words:
        return np.zeros(0, np.uint64)
    start = (np.arange(len(chars)) - np.repeat(starts, sizes)).astype(np.uint64)
    hashes = np.bitwise_xor.reduceat(np.append(mix((start << np.uint64(32)) ^ chars), np.uint64(0)), starts)
    return np.where(sizes > 0, hashes, 0).astype(np.uint64)


def keyed(hashes: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The names under which words with these hashes draw their dropout."""
    return mix(hashes ^ mix(key))


def _by_agenda(pieces: list[int], word: int, vocabulary: Vocabulary, skip: Skip) -> tuple[list[int], list[int]]:
    """(pieces, first character of each) of the word with that number."""
    n = len(pieces)
    after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(at: list[int]) -> None:
        at = [i for i in at if i >= 0 and after[i] < n]
        if at:
            right = [after[i] for i in at]
            joined = vocabulary.join(np.array([pieces[i] for i in at], np.int64), np.array([pieces[j] for j in right], np.int64))
            skipped = skip(np.full(len(at), word), np.array(at), np.array(right), np.array([end[j] for j in right]))
            for i, j, piece, out in zip(at, right, joined.tolist(), skipped.tolist()):
                if piece >= 0 and not out:
                    heapq.heappush(agenda, (int(vocabulary.ranks[piece]), i, j, end[j], piece))

    propose(list(range(n)))
    gone = [False] * n
    while agenda:
        _, i, j, stop, piece = heapq.heappop(agenda)
        if gone[i] or gone[j] or after[i] != j or end[j] != stop:
            continue
        pieces[i], end[i], after[i], gone[j] = piece, stop, after[j], True
        if after[j] < n:
            before[after[j]] = i
        propose([before[i], i])
    left = [i for i in range(n) if not gone[i]]
    return [pieces[i] for i in left], left


def segment(words: list[str], vocabulary: Vocabulary, rate: float = 0.0, key: int | np.ndarray = 0) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all words, one after another, and how many each has.  Words have spaces as they are.

    ``key`` is one for all words, or an array of unsigned numbers with one for each.
    """
    if not rate:
        return merge(words, vocabulary, lambda word, *_: np.zeros(len(word), bool))[:2]
    names = keyed(word_hashes(words), key if isinstance(key, np.ndarray) else np.array([key % (1 << 64)], np.uint64))
    return merge(words, vocabulary, lambda word, *places: dropped(names[word], place_hashes(*places), rate))[:2]


def merge(words: list[str], vocabulary: Vocabulary, skip: Skip) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pieces, how many each word has, merges) under the dropout that ``skip`` decides.

    Merges are the columns word, start, middle and end, in the order in which each word makes
    them; those of words longer than ``LONG`` are left out.
    """
    chars, starts, sizes = _characters(words)
    word = np.repeat(np.arange(len(words)), sizes)
    start = np.arange(len(chars)) - starts[word]

    piece = vocabulary.char_ids[chars]
    done: list[tuple[np.ndarray, np.ndarray]] = []  # (piece, place of its first character among all)
    for i in np.flatnonzero(sizes > LONG).tolist():
        got, at = _by_agenda(piece[starts[i]:starts[i] + sizes[i]].tolist(), i, vocabulary, skip)
        done.append((np.array(got, np.int64), starts[i] + np.array(at, np.int64)))
    live = sizes[word] <= LONG
    # Half as wide as usual, as moving these arrays is most of the work.
    piece, start, word = piece[live], start[live].astype(np.int32), word[live].astype(np.int32)
    end = start + 1

    def offers(i: np.ndarray) -> np.ndarray:
        """The agenda's key of the candidate that begins at each ``i``: rank, then place; NONE without one."""
        i = i[i + 1 < len(piece)]
        i = i[word[i] == word[i + 1]]
        joined = vocabulary.join(piece[i], piece[i + 1])
        i, joined = i[joined >= 0], joined[joined >= 0]
        stay = ~skip(word[i], start[i], start[i + 1], end[i + 1])
        return i[stay], vocabulary.ranks[joined[stay]] * (LONG + 1) + start[i[stay]], joined[stay]

    steps = [np.zeros((4, 0), np.int32)]
    offer, result = np.full(len(piece), NONE, np.int32), np.zeros(len(piece), np.int32)
    i, value, joined = offers(np.arange(len(piece)))
    offer[i], result[i] = value, joined
    while len(piece):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(offer, first)
        length = np.diff(np.append(first, len(piece)))
        best = np.repeat(best, length)
        over = np.flatnonzero(best == NONE)
        if len(over):
            done.append((piece[over], starts[word[over]] + start[over]))
            best[over] = -1
        at = np.flatnonzero(offer == best)
        piece[at], end[at] = result[at], end[at + 1]
        steps.append(np.stack([word[at], start[at], start[at + 1], end[at]]))
        stay = np.ones(len(piece), bool)
        stay[over] = stay[at + 1] = False
        left = np.flatnonzero(stay)
        moved = np.searchsorted(left, at)
        piece, start, end, word, offer, result = (x.take(left) for x in (piece, start, end, word, offer, result))
        touched = np.zeros(len(piece), bool)
        touched[moved] = touched[moved[start[moved] > 0] - 1] = True
        again = np.flatnonzero(touched)
        offer[again] = NONE
        i, value, joined = offers(again)
        offer[i], result[i] = value, joined

    piece, place = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
    order = np.argsort(place)
    piece, place = piece[order], place[order]
    owner = np.repeat(np.arange(len(words)), sizes)[place]
    # Characters that the vocabulary lacks are spelled in bytes.
    unknown = np.flatnonzero(piece < 0)
    spelled = [vocabulary.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in chars[place[unknown]].tolist()]
    counts = np.ones(len(piece), np.int64)
    counts[unknown] = [len(s) for s in spelled]
    flat = np.concatenate([piece, *spelled]) if spelled else piece
    begin = np.arange(len(piece))
    begin[unknown] = len(piece) + np.cumsum(counts[unknown]) - counts[unknown]
    merges = np.concatenate(steps, axis=1)
    merges = merges[:, np.argsort(merges[0], kind="stable")]
    return pick(flat, begin, counts).astype(np.int32), np.bincount(owner, counts, len(words)).astype(np.int64), merges
