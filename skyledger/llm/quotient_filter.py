"""Counting quotient filters over sequences of up to three word ids, without loss.

A sequence ``(a, b, c)`` of ids below ``2**bits`` (``c`` is 0 for two words)
is permuted to the number ``(a + mix(b, c)) mod 2**bits`` followed by ``b``
and ``c``.  The ids can be read back from it, and its leading bits are even
however frequent a word is.  The leading bits of the sorted numbers are the
quotients: entry ``i`` with quotient ``q`` sets bit ``q + i``, so they take
about two bits an entry.  The rest is stored in full as the remainder, in
whole bytes, with a counter of one byte; larger counts follow apart.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 32  # two ids fill 64 bits
_HALF = np.uint64(32)


def _mix(rest: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` well spread bits of a 64-bit number."""
    x = rest * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> _HALF
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x >> np.uint64(64 - bits)


def permute(a: np.ndarray, b: np.ndarray, c: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading and trailing part of the permuted sequences."""
    rest = (b.astype(np.uint64) << np.uint64(bits)) | c.astype(np.uint64)
    return (a.astype(np.uint64) + _mix(rest, bits)) & np.uint64((1 << bits) - 1), rest


def restore(lead: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word ids of permuted sequences."""
    a = (lead - _mix(rest, bits)) & np.uint64((1 << bits) - 1)
    return a.astype(np.int64), (rest >> np.uint64(bits)).astype(np.int64), (rest & np.uint64((1 << bits) - 1)).astype(np.int64)


def summed(lead: np.ndarray, rest: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by the whole permuted number and add up the counts of equal ones."""
    order = np.lexsort((rest, lead))
    lead, rest, counts = lead[order], rest[order], counts[order]
    new = np.ones(len(lead), bool)
    new[1:] = (lead[1:] != lead[:-1]) | (rest[1:] != rest[:-1])
    first = np.flatnonzero(new)
    return lead[first], rest[first], np.add.reduceat(counts, first) if len(first) else counts


def pack(lead: np.ndarray, rest: np.ndarray, counts: np.ndarray, lead_bits: int, bits: int) -> dict:
    """A filter over sorted distinct entries, of whose ``lead`` only the last ``lead_bits`` bits differ from 0."""
    quotient_bits = min(lead_bits, max(1, len(lead).bit_length()))
    low = lead_bits - quotient_bits
    slots = np.zeros((1 << quotient_bits) + len(lead), bool)
    slots[(lead >> np.uint64(low)).astype(np.int64) + np.arange(len(lead))] = True
    # The end of the lead goes in front of the rest: one number of up to 96 bits in two words.
    end = lead & np.uint64((1 << low) - 1)
    remainder = np.empty((len(lead), 2), "<u8")
    remainder[:, 0], remainder[:, 1] = rest | (end << np.uint64(2 * bits)), end >> np.uint64(64 - 2 * bits)
    large = counts > 255
    return {
        "entries": len(lead),
        "quotient_bits": quotient_bits,
        "slots": np.packbits(slots).tobytes(),
        "remainders": remainder.view(np.uint8)[:, : _width(low, bits)].tobytes(),
        "counters": np.where(large, 0, counts).astype(np.uint8).tobytes(),
        "large_counters": counts[large].astype("<u8").tobytes(),
    }


def _width(low: int, bits: int) -> int:
    """Bytes of a remainder."""
    return -(-(low + 2 * bits) // 8)


def unpack(stored: dict, lead_bits: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a filter made by ``pack``."""
    n, low = stored["entries"], lead_bits - stored["quotient_bits"]
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(stored["slots"], np.uint8))) - np.arange(n)
    remainder = np.zeros((n, 16), np.uint8)
    width = _width(low, bits)
    remainder[:, :width] = np.frombuffer(stored["remainders"], np.uint8).reshape(n, width)
    first, second = remainder.view("<u8").T
    end = ((first >> np.uint64(2 * bits)) | (second << np.uint64(64 - 2 * bits))) & np.uint64((1 << low) - 1)
    rest = first & np.uint64((1 << (2 * bits)) - 1)
    counts = np.frombuffer(stored["counters"], np.uint8).astype(np.int64)
    counts[counts == 0] = np.frombuffer(stored["large_counters"], "<u8")
    return (quotient.astype(np.uint64) << np.uint64(low)) | end, rest, counts
