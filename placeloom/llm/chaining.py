"""Collinear chaining of seed matches between two texts, and alignment of the chains."""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np

#: What a word between two seeds costs, on either side, against what a seed's word gains.
GAP_COST = 0.1
#: Words past the ends of a chain that are compared, the words left out at once on either side, and the loss that ends the search.
REACH = 64
SKIPS = [(1, 1), (0, 1), (1, 0), (2, 2), (1, 2), (2, 1), (0, 2), (2, 0), (3, 3)]
MOST_LOSS = 8


class _PrefixMax:
    """A Fenwick tree that holds the best (score, index) of all places up to a given one."""

    def __init__(self, size: int) -> None:
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self.best):
            if entry > self.best[place]:
                self.best[place] = entry
            place += place & -place

    def get(self, place: int) -> tuple[float, int]:
        entry = (0.0, -1)
        while place:
            entry = max(entry, self.best[place])
            place &= place - 1
        return entry


def chains(matches: list[tuple[int, int]], seed: int) -> list[list[tuple[int, int]]]:
    """The best chains of matches (place, source place), both places rising, each match in one chain at most.

    A match goes on with the chain that gains most after the words in between are
    paid for, or begins a new one if none gains.  Time is n log n.
    """
    matches = sorted(set(matches))
    rank = {q: i + 1 for i, q in enumerate(sorted({q for _, q in matches}))}
    tree, scores, before, waiting = _PrefixMax(len(rank)), [], [], []
    for i, (p, q) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < p:
            for j in waiting:
                tree.put(rank[matches[j][1]], (scores[j] + GAP_COST * sum(matches[j]), j))
            waiting = []
        best, j = tree.get(rank[q] - 1)
        gain = best - GAP_COST * (p + q)
        scores.append(seed + (gain if j >= 0 and gain > 0 else 0.0))
        before.append(j if j >= 0 and gain > 0 else -1)
        waiting.append(i)
    out, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: (-scores[i], i)):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """Equal words of two short stretches, in order; a word or two apart in the same place needs no search."""
    if len(x) == len(y) and (in_place := int(np.count_nonzero(x == y))) >= len(x) - 2:
        return in_place
    return sum(m.size for m in SequenceMatcher(None, x.tolist(), y.tolist(), autojunk=False).get_matching_blocks())


def _beyond(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """(words of a, words of b, equal words) up to each place where a passage that goes on past unequal words may end.

    An equal word gains one and an unequal one costs two, so that a common word
    here and there doesn't lengthen a passage.
    """
    ends, i, j, equal, score, most = [(0, 0, 0)], 0, 0, 0, 0, 0
    while score > most - MOST_LOSS:
        best = None
        for x, y in SKIPS:
            n = 0
            while i + x + n < len(a) and j + y + n < len(b) and a[i + x + n] == b[j + y + n]:
                n += 1
            if n and (best is None or n - 2 * max(x, y) > best[0]):
                best = n - 2 * max(x, y), x + n, y + n, n
        if best is None:
            break
        score, i, j, equal = score + best[0], i + best[1], j + best[2], equal + best[3]
        if score >= most:
            most = score
            ends.append((i, j, equal))
    return ends


def align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], least_equal: int) -> tuple[int, int, int, int, int]:
    """(start, end, source start, source end, equal words) of a chain between the words ``a`` and ``b``.

    The ends reach past unequal words as long as ``least_equal`` per cent of all words are equal.
    """
    (p, q), (p_last, q_last) = chain[0], chain[-1]
    back = _equal_run(a[:p][::-1], b[:q][::-1])
    on = _equal_run(a[p_last:], b[q_last:])
    start, end, source_start, source_end = p - back, p_last + on, q - back, q_last + on
    if all(x - y == p - q for x, y in chain):
        equal = int(np.count_nonzero(a[start:end] == b[source_start:source_end]))
    else:
        equal = back + on
        for (p1, q1), (p2, q2) in zip(chain, chain[1:]):
            run = min(_equal_run(a[p1:p2], b[q1:q2]), p2 - p1, q2 - q1)
            equal += run + _common(a[p1 + run:p2], b[q1 + run:q2])
    before = _beyond(a[max(0, start - REACH):start][::-1].tolist(), b[max(0, source_start - REACH):source_start][::-1].tolist())
    after = _beyond(a[end:end + REACH].tolist(), b[source_end:source_end + REACH].tolist())
    pairs = ((x, y) for x in before for y in after
             if 100 * (equal + x[2] + y[2]) >= least_equal * max(end - start + x[0] + y[0], source_end - source_start + x[1] + y[1]))
    x, y = max(pairs, key=lambda e: e[0][2] + e[1][2], default=(before[0], after[0]))
    return start - x[0], end + y[0], source_start - x[1], source_end + y[1], equal + x[2] + y[2]
