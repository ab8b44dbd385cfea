"""Exact inner products of whole-number vectors, several for each multiplication.

Components of a few vectors are added up in one wide number, each in a field of its
own.  One multiplication with an anchor's component then serves all of them, and the
sum over the components holds each vector's product in its field.  The fields are as
wide as the lengths of the vectors demand, so they never run into each other.  Wide
numbers are doubles, which hold 53 bits exactly and multiply fast; vectors too long
for these go through whole numbers without a limit.
"""

from __future__ import annotations

import math

import numpy as np

EXACT_BITS = 53


def whole_parts(vectors: np.ndarray, scale: int = 256) -> np.ndarray:
    """floor(scale * x) for finite components."""
    return np.floor(vectors.astype(np.float64) * scale)


def fields(bound: float) -> tuple[int, int]:
    """(fields in a double, bits of each) for products of at most ``bound`` either way; no fields if none fits."""
    bits = max(2, math.ceil(math.log2(bound + 1)) + 1) if bound < 2.0 ** EXACT_BITS else EXACT_BITS + 1
    return max(0, (EXACT_BITS - bits + 1) // bits + (1 if bits <= EXACT_BITS else 0)), bits


def products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The product of each vector (rows) with each anchor (columns), whole numbers without an error.

    The result has 64-bit numbers, or Python's own where those might not do.
    """
    if not len(anchors) or not len(vectors):
        return np.zeros((len(vectors), len(anchors)), np.int64)
    longest = lambda x: math.sqrt(float((x * x).sum(axis=1).max())) if x.shape[1] else 0.0
    with np.errstate(over="ignore"):
        # A little more than Cauchy-Schwarz allows, for the rounding of the lengths; it holds for partial sums too.
        bound = longest(anchors) * longest(vectors) * (1 + 1e-9)
    n, bits = fields(bound)
    if not n:
        exact = lambda x: np.array([[int(v) for v in row] for row in x.tolist()], object).reshape(x.shape)
        return exact(vectors) @ exact(anchors).T
    rows = -(-len(vectors) // n)
    padded = np.zeros((n * rows, vectors.shape[1]))
    padded[:len(vectors)] = vectors
    wide = np.zeros((rows, vectors.shape[1]))
    for field in range(n):
        wide += padded[field * rows:(field + 1) * rows] * 2.0 ** (bits * field)
    total = (wide @ anchors.T).astype(np.int64)
    out = np.empty((n * rows, len(anchors)), np.int64)
    half = 1 << (bits - 1)
    for field in range(n):
        out[field * rows:(field + 1) * rows] = low = ((total + half) & ((1 << bits) - 1)) - half
        total = (total - low) >> bits
    return out[:len(vectors)]
