"""Token ids of whole texts, with the work for repeated words done once.

A byte-pair tokenizer splits a text into words, marks and white space before
it merges, so a text can be cut at such places and the ids of its pieces
joined.  Arrow finds the distinct pieces of a batch; only those not seen
before by this worker go through the tokenizer.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.words import binary_array, bytes_in, runs, text_bytes

#: White space beyond ASCII next to a place where texts are cut: there the cut could change how the tokenizer groups it.
_RARE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NO_CUT = f"{_RARE_SPACE}[ \n]|[ \n]{_RARE_SPACE}"
_WHITE = bytes_in(b" \t\n\v\f\r\x1c\x1d\x1e\x1f")
_LETTER = bytes_in(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("A"), ord("Z") + 1)))
_MARK = bytes_in(b",.")
#: Pieces that a worker remembers; frequent words come early, so the first ones stay.
_KEPT_PIECES = 700_000
_SPLIT_BYTES = 16 << 20

#: Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_VISIBLE = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTED)}

_encoders: dict[str, "Encoder"] = {}


def encoder(path: str) -> "Encoder":
    """The worker's encoder for the tokenizer file at ``path``; it outlives the task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where texts can be cut: before each one, before a single space, around a single line end, and before , or . after a letter.

    The letters are ASCII's and Latin-1's; other places stay uncut, which is always right.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[ends] = True
    if len(data) > 2:
        white = _WHITE[data]
        single = np.zeros(len(data), bool)
        single[1:-1] = white[1:-1] & ~white[:-2] & ~white[2:]
        line_ends = single & (data == ord("\n"))
        starts[:-1] |= line_ends | (single & (data == ord(" ")))
        starts[1:] |= line_ends
        letter = _LETTER[data]
        # In UTF-8 the letters of Latin-1 are C3 and a second byte; 97 and B7 are the signs for times and divided by.
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        starts[1:-1] |= letter[:-1] & _MARK[data[1:]]
    return np.flatnonzero(starts[:-1])


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spaced = bool(self._ids(" "))  # whether white space has ids of its own
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each (none for null)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts, size = [], pc.binary_length(texts).to_numpy(zero_copy_only=False)
        group = np.cumsum(size) // _SPLIT_BYTES  # bounds the memory for the pieces of long texts
        for g in np.unique(group):
            first, last = np.searchsorted(group, [g, g + 1])
            parts.append(self._encode(texts.slice(first, last - first)))
            self._forget_latest()
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.match_substring_regex(texts, _NO_CUT)
        some_whole = pc.any(whole).as_py()
        data, ends = text_bytes(pc.if_else(whole, "", texts) if some_whole else texts)
        at = _piece_starts(data, ends)
        pieces = binary_array(data, np.diff(np.append(at, len(data)))).dictionary_encode()
        entry = self._look_up(pieces.dictionary.cast(pa.large_string()).to_pylist())[pieces.indices.to_numpy()]
        lengths = self.lengths[entry]
        ids = self.ids[runs(self.starts[entry], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(at, ends)]
        counts = np.diff(ends)
        if some_whole:
            rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
            each = np.split(ids, ends[1:-1])
            for row in rows:
                each[row] = np.array(self._ids(texts[row].as_py()), np.uint32)
                counts[row] = len(each[row])
            ids = np.concatenate(each)
        return ids, counts

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _tokenise(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece.  A word of letters alone goes straight to the merges."""
        words = [piece.removeprefix(" ") for piece in pieces]
        letters = [i for i, word in enumerate(words) if word.isalpha()]
        if self.tokenizer.normalizer is not None and letters:
            normal = self.tokenizer.normalizer.normalize_str(" ".join([words[i] for i in letters])).split(" ")
            # Normalising can turn a letter into a letter and a combining mark, where the tokenizer cuts.
            plain = [(i, word) for i, word in zip(letters, normal, strict=True) if word.isalpha()]
        else:
            plain = [(i, words[i]) for i in letters]
        found: list[list[int] | None] = [None] * len(pieces)
        merge, spaced = self.model.tokenize, self.spaced
        for i, word in plain:
            visible = word if word.isascii() else word.encode().decode("latin-1").translate(_VISIBLE)
            found[i] = [token.id for token in merge("\u0120" + visible if spaced and pieces[i][0] == " " else visible)]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            found[i] = encoding.ids
        return found

    def _forget_latest(self) -> None:
        while len(self.known) > _KEPT_PIECES:
            self.known.popitem()
        last = len(self.known)
        self.used = int(self.starts[last - 1] + self.lengths[last - 1]) if last else 0

    def _look_up(self, words: list[str]) -> np.ndarray:
        known = self.known
        new = [w for w in words if w not in known]
        for k in range(0, len(new), 4096):
            some = new[k : k + 4096]
            found = self._tokenise(some)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            n = len(known)
            while self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while n + len(some) > len(self.starts):
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
                self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
            self.ids[self.used : self.used + len(flat)] = flat
            self.starts[n : n + len(some)] = self.used + np.cumsum(lengths) - lengths
            self.lengths[n : n + len(some)] = lengths
            self.used += len(flat)
            known.update(zip(some, range(n, n + len(some))))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def with_end(ids: np.ndarray, counts: np.ndarray, end: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Append the id ``end`` to every document."""
    out = np.full(len(ids) + len(counts), end, np.uint32)
    before = np.cumsum(counts) - counts
    out[runs(before + np.arange(len(counts)), counts)] = ids
    return out, counts + 1


def binary_slices(ids: np.ndarray, counts: np.ndarray, kind: str = "<u4") -> pa.Array:
    """Each document's ids as bytes, by default as little-endian unsigned 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * np.dtype(kind).itemsize
    data = pa.py_buffer(ids.astype(kind, copy=False).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), data]).cast(pa.binary())
