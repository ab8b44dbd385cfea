"""Circulant MinHash: every coordinate of a signature from two permutations, one of them circularly shifted.

The first permutation scatters the elements of a set over the places of a
circle; the second writes a random rank at every place.  Coordinate ``k`` is the
smallest rank found ``k`` places after an element.  The ranks after an element
are one stretch of memory, so a signature is the minimum of a few such stretches.
"""

from __future__ import annotations

import numpy as np

from placeloom.llm.words import mix
from placeloom.llm.worker import once

#: Places on the circle.
PLACES_BITS = 21
ROWS_AT_ONCE = 1024


def _ranks(coordinates: int) -> np.ndarray:
    """Row ``p``: the ranks at places p, p + 1, ... around the circle, as a view of one table."""
    table = np.random.Generator(np.random.PCG64(7)).permutation(1 << PLACES_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([table, table[:coordinates]]), coordinates)


def signature(elements: np.ndarray, coordinates: int) -> np.ndarray:
    ranks = once(_ranks, coordinates)
    places = (mix(elements) >> np.uint64(64 - PLACES_BITS)).astype(np.int64)
    lowest = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(places), ROWS_AT_ONCE):
        np.minimum(lowest, ranks[places[i:i + ROWS_AT_ONCE]].min(axis=0), out=lowest)
    return lowest


def band_keys(sig: np.ndarray, bands: int) -> np.ndarray:
    """One key per band; the coordinates of a band lie ``bands`` places apart.  A key also tells its band."""
    keys = np.arange(bands, dtype=np.uint64)
    for row in sig.reshape(-1, bands).astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)
