"""Stretches of a document in which the same words come round again and again.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart
are equal) that no neighbouring word extends.  Tasks find the runs of many
documents at once with an enhanced suffix array:

1. Suffixes are sorted by prefix doubling.  The ranks of every doubling are
   kept, since they tell whether two stretches of that length are equal.
2. For each interval of the longest-common-prefix array, of depth ``d``, the
   suffixes ``i`` of its smaller child test by their ranks whether ``i + d``
   or ``i - d`` lies in the other child.  Then the ``2 * d`` words from the
   smaller of the two are a square that the next word ends.
3. Squares are rotated to the left as far as the words go on repeating, and
   the squares of one stretch merge into one run with the smallest period.

Only documents in which enough words in a row come twice can have a run, so
the others leave after a few doublings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.words import binary_array, bytes_in, portions, stretches, text_bytes
from skyledger.llm.words import runs as indices

_WORD = ~bytes_in(b" \t\n\v\f\r")
_PORTION_BYTES = 8 << 20
_SPACE = ord(" ")

_RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def repeated_runs(docs: DataFrame, least_words: int = 6, least_times: int = 4) -> DataFrame:
    """Every document's runs and its text without their repetitions.

    ``docs`` has ``doc_id`` and ``text``; words are separated by ASCII white
    space.  Runs have at least ``least_words`` words and ``least_times`` times
    their period; ``start`` counts words from 0, and they come by start, then
    period.  ``collapsed`` has the words that no run repeats (each run keeps its
    first period), joined by one space.  A null or empty text has no words, no
    runs and an empty ``collapsed``; repeated rows and null ids are kept.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in portions(batch["text"], _PORTION_BYTES):
                yield _documents(batch["doc_id"].slice(row, len(texts)), texts, least_words, least_times)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(find, _RESULT)


def _documents(ids: pa.Array, texts: pa.Array, least_words: int, least_times: int) -> pa.RecordBatch:
    data, ends = text_bytes(texts)
    inside = _WORD[data]
    starts, lengths = stretches(inside, ends)
    words = binary_array(data[inside], lengths)
    first_words = np.searchsorted(starts, ends)
    code = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    doc, start, length, period = find_runs(code, first_words, least_words, least_times)

    kept = np.ones(len(code), bool)
    kept[indices(first_words[doc] + start + period, length - period)] = False
    # The kept words, each with a space behind it that the last one of a text loses.
    size = np.where(kept, lengths + 1, 0)
    before = np.concatenate([[0], np.cumsum(size)])
    joined = np.full(before[-1], _SPACE, np.uint8)
    letters = np.repeat(kept, lengths)
    joined[indices(before[:-1][kept], lengths[kept])] = data[inside][letters]
    text_ends = before[first_words]
    sizes = np.diff(text_ends)
    trimmed = np.ones(len(joined), bool)
    trimmed[text_ends[1:][sizes > 0] - 1] = False
    collapsed = binary_array(joined[trimmed], sizes - (sizes > 0))

    found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
    of_doc = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "doc_id": ids,
        "n_words": pa.array(np.diff(first_words), pa.int64()),
        "runs": pa.ListArray.from_arrays(pa.array(of_doc), found),
        "collapsed": collapsed.cast(pa.binary()).cast(pa.string()),
    })


def find_runs(words: np.ndarray, ends: np.ndarray, least_words: int = 6, least_times: int = 4) -> tuple[np.ndarray, ...]:
    """Document, start, length and period of all runs, in this order.

    ``words`` has the word numbers of all documents and ``ends`` the place at
    which each one starts, with the end of the last.  Work is in proportion to
    the number of words and the logarithm of the longest repetition.
    """
    # A run repeats this many words in a row at least.
    repeated = max(1, -(-least_words * (least_times - 1) // least_times))
    length = np.diff(ends)
    doc = np.repeat(np.arange(len(length)), length)
    # Each document has its own words and one of its own at the end, so no repetition crosses two documents.
    key = doc * (int(words.max(initial=0)) + 2) + words + 1
    key = np.insert(key, ends[1:], np.arange(len(length)) * (int(words.max(initial=0)) + 2))
    doc = np.insert(doc, ends[1:], np.arange(len(length)))
    key, doc = _with_repetitions(key, doc, repeated)
    if not len(key):
        return (np.zeros(0, np.int64),) * 4
    order, ranks = _sorted_suffixes(key)
    place, period = _squares(order, ranks)
    rotated = _common(ranks, place - 1, place + period - 1, backwards=True)
    place, total = place - rotated, rotated + 2 * period
    enough = total >= np.maximum(least_words, least_times * period)
    place, total, period = place[enough], total[enough], period[enough]
    by_stretch = np.lexsort((period, total, place))
    place, total, period = place[by_stretch], total[by_stretch], period[by_stretch]
    smallest = np.ones(len(place), bool)
    smallest[1:] = (place[1:] != place[:-1]) | (total[1:] != total[:-1])
    place, total, period = place[smallest], total[smallest], period[smallest]
    start = place - np.searchsorted(doc, doc[place])
    final = np.lexsort((period, start, doc[place]))
    return doc[place][final], start[final], total[final], period[final]


def _with_repetitions(key: np.ndarray, doc: np.ndarray, repeated: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents in which so many words in a row occur twice (up to the next lower power of two)."""
    number, width = key + 1, 1
    places = np.arange(len(key))
    while True:
        distinct, back, counts = np.unique(number[places], return_inverse=True, return_counts=True)
        twice = counts[back] > 1
        number = np.zeros(len(key), np.int64)
        places = places[twice]
        number[places] = back[twice] + 1
        if 2 * width > repeated or not len(places):
            break
        # Twice the width: both halves must occur twice themselves.
        places = places[number[np.minimum(places + width, len(key) - 1)] > 0]
        longer = number[places] * (len(distinct) + 1) + number[np.minimum(places + width, len(key) - 1)]
        number[places] = longer
        width *= 2
    some = np.zeros(int(doc.max(initial=-1)) + 1, bool)
    some[doc[places]] = True
    return key[some[doc]], doc[some[doc]]


def _sorted_suffixes(key: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All suffixes in order, and each place's rank by its first 1, 2, 4, ... words; the last ranks differ all."""
    order = np.argsort(key, kind="stable")
    groups = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) > 0]))
    sizes = np.diff(np.append(groups, len(key)))
    rank = np.empty(len(key), np.int32 if len(key) < 2**31 else np.int64)
    rank[order] = np.repeat(groups, sizes)
    ranks, open_places, width = [rank], indices(groups[sizes > 1], sizes[sizes > 1]), 1
    while len(open_places):
        # Only places in groups of several suffixes are sorted again, by the rank of what follows.
        rank = ranks[-1].copy()
        some = order[open_places]
        group, follows = rank[some], ranks[-1][some + width]
        again = np.lexsort((follows, group))
        some, group, follows = some[again], group[again], follows[again]
        order[open_places] = some
        new = np.ones(len(some), bool)
        new[1:] = (group[1:] != group[:-1]) | (follows[1:] != follows[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(some)))
        rank[some] = np.repeat(open_places[first], sizes)
        ranks.append(rank)
        open_places = open_places[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order, ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words in a row are equal from the places ``a`` and ``b`` on, or from there backwards."""
    n, found = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        width, rank = 1 << level, ranks[level]
        x, y = (a - found - width + 1, b - found - width + 1) if backwards else (a + found, b + found)
        valid = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        equal = valid & (rank[np.where(valid, x, 0)] == rank[np.where(valid, y, 0)])
        found += np.where(equal, width, 0)
    return found


def _squares(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Place and period of every square that the word behind it ends."""
    n, final = len(order), ranks[-1]
    depth = np.zeros(n + 1, np.int64)  # of the prefix that a suffix shares with the one before it
    depth[1:-1] = _common(ranks, order[:-1], order[1:])
    split = np.flatnonzero(depth)
    if not len(split):
        return split, split
    left, right = _intervals(depth)
    left, right = left[split], right[split]
    # The suffixes left..split-1 and split..right-1 share depth words and no more.
    on_left = split - left <= right - split
    begin, size = np.where(on_left, left, split), np.where(on_left, split - left, right - split)
    other, other_end = np.where(on_left, split, left), np.where(on_left, right, split)
    places, periods = [], []
    for a in range(0, len(split), 1 << 20):
        some = slice(a, a + (1 << 20))
        node = np.repeat(np.arange(len(split))[some], size[some])
        i, d = order[indices(begin[some], size[some])], depth[split[node]]
        for partner in (i + d, i - d):
            valid = (partner >= 0) & (partner < n)
            rank = final[np.where(valid, partner, 0)]
            square = valid & (rank >= other[node]) & (rank < other_end[node])
            places.append(np.minimum(i, partner)[square])
            periods.append(d[square])
    return np.concatenate(places), np.concatenate(periods)


def _intervals(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each split, the bounds of the suffixes around it that share its depth; equal depths nest from the left."""
    values, n = depth.tolist(), len(depth) - 1
    left, right, stack = [0] * (n + 1), [n] * (n + 1), [0]
    for k in range(1, n + 1):
        value = values[k]
        while len(stack) > 1 and values[stack[-1]] > value:
            right[stack.pop()] = k
        left[k] = stack[-1]
        if value:
            stack.append(k)
        else:
            stack = [k]
    return np.array(left), np.array(right)
