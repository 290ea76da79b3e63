"""Words of many texts at once: NumPy finds them by their bytes, Arrow numbers the distinct ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PORTION_BYTES = 16 << 20

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def bytes_in(characters: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def portions(texts: pa.Array, size: int = _PORTION_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into stretches of about ``size`` bytes: each one's first row and its texts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // size
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield a, texts.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a ``large_string`` column, and where each text starts, with the end of the last."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def stretches(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of every stretch of true values that lies within one text."""
    first, last = inside.copy(), inside.copy()
    if len(inside):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        opening, closing = ends[:-1], ends[1:] - 1
        filled = ends[1:] > ends[:-1]
        first[opening[filled]] = inside[opening[filled]]
        last[closing[filled]] = inside[closing[filled]]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) - starts + 1


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Values of the given lengths that lie side by side in ``data``."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of all runs, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, int(starts.max(initial=0))) < 2**31 else np.int64
    out = np.repeat((starts - (ends - lengths)).astype(kind), lengths)
    out += np.arange(total, dtype=kind)
    return out
