"""Static range asymmetric numeral system: ids to bits by one shared table of frequencies, many lanes at once.

Id ``i`` of a block belongs to lane ``i % LANES``.  The lanes are coded side by
side with array operations and share one stream of 32-bit words.  Encoding runs
backwards, so that decoding runs forwards.  At every checkpoint the state of all
lanes and the place in the stream are kept, and decoding can begin at any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 2048
#: Rows of LANES ids between checkpoints.
CHECKPOINT_ROWS = 128
LOW, WORD = np.uint64(1 << 31), np.uint64(32)


class FrequencyTable:
    """Shares of 2**bits for the ids that occur, each at least one and near its true share."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.int64), counts[order].astype(np.float64)
        self.bits = max(12, int(4 * max(1, len(ids))).bit_length())
        total = 1 << self.bits
        share = 1 + np.floor(counts / max(1.0, counts.sum()) * (total - len(counts))).astype(np.int64)
        if len(share):
            share[np.argmax(share)] += total - share.sum()
        self.share = share.astype(np.uint64)
        self.before = (np.cumsum(share) - share).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(share), dtype=np.int32), share)
        self.limit = self.share << np.uint64(63 - self.bits)
        self.place = np.zeros(int(self.ids[-1]) + 1 if len(ids) else 0, np.int32)
        self.place[self.ids] = np.arange(len(ids))


@dataclass
class Coded:
    """Row ``k`` of ``states`` and ``at`` is the checkpoint before row ``k * CHECKPOINT_ROWS`` of the ids."""

    count: int
    states: np.ndarray
    at: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray, table: FrequencyTable) -> Coded:
    symbols, bits = table.place[ids], np.uint64(table.bits)
    state = np.full(LANES, LOW, np.uint64)
    rows, out, written = -(-len(ids) // LANES), [], 0
    states, at = [], []
    for row in range(rows - 1, -1, -1):
        s = symbols[row * LANES:(row + 1) * LANES]
        share, x = table.share[s], state[:len(s)]
        full = x >= table.limit[s]
        if full.any():
            out.append(x[full].astype(np.uint32))
            written += len(out[-1])
            x = np.where(full, x >> WORD, x)
        times = x // share
        state[:len(s)] = (times << bits) + (x - times * share) + table.before[s]
        if row % CHECKPOINT_ROWS == 0:
            states.append(state.copy())
            at.append(written)
    words = np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)
    return Coded(len(ids), np.array(states[::-1], np.uint64).reshape(-1, LANES), written - np.array(at[::-1], np.int64), words)


def decode(coded: Coded, table: FrequencyTable, checkpoint: int = 0) -> np.ndarray:
    """The ids from ``checkpoint`` on."""
    first, bits, mask = checkpoint * CHECKPOINT_ROWS * LANES, np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    out = np.empty(max(0, coded.count - first), np.int32)
    if not len(out):
        return out
    state, at = coded.states[checkpoint].copy(), int(coded.at[checkpoint])
    for i in range(0, len(out), LANES):
        x = state[:min(LANES, len(out) - i)]
        slot = x & mask
        s = table.slots[slot]
        out[i:i + len(x)] = s
        x = table.share[s] * (x >> bits) + slot - table.before[s]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << WORD) | coded.words[at:at + len(short)]
        at += len(short)
        state[:len(x)] = x
    return table.ids[out].astype(np.int32)
