"""Interleaved range asymmetric numeral system over a static frequency table.

Token ``i`` of a block belongs to lane ``i % lanes``.  All lanes share one
stream of 32-bit words, and NumPy codes one row of lanes at a time.  A
checkpoint holds the lanes' states and the place in the stream before a row,
so decoding can start there as well as at the block's beginning.
"""

from __future__ import annotations

import numpy as np

SLOT_BITS = 20  # the frequencies sum to 2**SLOT_BITS
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SLOTS = np.uint64(SLOT_BITS)
_MASK = np.uint64((1 << SLOT_BITS) - 1)
_FULL = np.uint64(31 - SLOT_BITS + 32)
LANES = 4096
CHECKPOINT_ROWS = 256


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to 2**SLOT_BITS slots, with one at least for every id of the vocabulary."""
    free = (1 << SLOT_BITS) - len(counts)
    if free < 0:
        raise ValueError(f"a vocabulary of {len(counts)} ids does not fit {1 << SLOT_BITS} slots")
    share = counts.astype(np.float64) / max(1, counts.sum())
    scaled = 1 + np.floor(share * free).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << SLOT_BITS) - scaled.sum()
    return scaled


class Coder:
    def __init__(self, frequency: np.ndarray):
        self.frequency = frequency.astype(np.uint64)
        self.first = np.cumsum(self.frequency) - self.frequency
        self.token = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)

    def encode(self, ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Lanes, the states at each checkpoint, the word at which each one reads on, and the words."""
        lanes = int(np.clip(len(ids) // CHECKPOINT_ROWS, 1, LANES))
        rows = -(-len(ids) // lanes)
        state = np.full(lanes, _LOW)
        words, sizes, saved = [], np.zeros(rows, np.int64), []
        for row in range(rows - 1, -1, -1):
            token = ids[row * lanes : (row + 1) * lanes]
            frequency, x = self.frequency[token], state[: len(token)]
            over = x >= frequency << _FULL
            words.append(x[over].astype(np.uint32))
            sizes[row] = len(words[-1])
            x = np.where(over, x >> _WORD, x)
            whole = x // frequency
            state[: len(token)] = (whole << _SLOTS) + (x - whole * frequency) + self.first[token]
            if row % CHECKPOINT_ROWS == 0:
                saved.append(state.copy())
        before = np.cumsum(sizes) - sizes
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        states = np.concatenate(saved[::-1]) if saved else state[:0]
        return lanes, states, before[::CHECKPOINT_ROWS], stream

    def decode(self, n: int, lanes: int, states: np.ndarray, at: np.ndarray, words: np.ndarray, checkpoint: int = 0) -> np.ndarray:
        """The ids from ``checkpoint`` to the end of a block of ``n`` ids."""
        first = checkpoint * CHECKPOINT_ROWS * lanes
        out = np.empty(max(0, n - first), np.uint32)
        if not len(out):
            return out
        state, place = states[checkpoint * lanes : (checkpoint + 1) * lanes].copy(), int(at[checkpoint])
        for begin in range(0, len(out), lanes):
            x = state[: len(out) - begin]
            slot = x & _MASK
            token = self.token[slot]
            x = self.frequency[token] * (x >> _SLOTS) + slot - self.first[token]
            under = np.flatnonzero(x < _LOW)
            x[under] = (x[under] << _WORD) | words[place : place + len(under)]
            place += len(under)
            state[: len(x)] = x
            out[begin : begin + len(x)] = token
        return out
