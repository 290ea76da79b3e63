"""Best-fit packing of tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so documents of one
length are interchangeable, and so are sequences with the same gap.  The
packing therefore runs over sorted *runs* of equal documents and equal gaps:

1. Spark tokenises every document, cuts those longer than a sequence, and
   numbers the pieces of each length without moving them: a piece's number is
   its place within its task plus the pieces of that length in earlier tasks.
2. In supersteps from the longest length to the shortest, every piece of the
   length looks for its successor among the sorted gaps, the smallest one it
   fits.  Pieces that want the same gaps take them in the order of their
   numbers; then the gaps are updated.  As whole runs are matched at once, the
   work depends on the sequence length and not on the number of documents.
3. Spark gives every piece its sequence and offset from its length and number.

The outcome is exactly that of best-fit decreasing over single documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common import broadcast_if_small, stage
from skyledger.llm.tokens import binary_slices, encoder, with_end

_PIECES = "doc_id long, piece int, start long, length int, ids binary, _task int, _nth long"
_LAYOUT = "length int, _first long, _last long, _sequence long, _each int, _offset int"


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best-fit finds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The
    tokenizer file's ids are followed by one id 0 per document.  Returns one row
    per piece: doc_id, piece, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit integers), sequence_id, offset.

    A null or empty text is a document of the end id alone.  Repeated rows are
    packed as often as they occur, null ids are kept, and an empty table gives
    no rows.
    """
    pieces = stage(_cut(docs, tokenizer, capacity), "pieces")
    counts = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stage(counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "piece-counts")
    lengths = counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # at most one row per length
    layout = docs.sparkSession.createDataFrame(best_fit({r["length"]: r["n"] for r in lengths}, capacity), _LAYOUT)
    number = F.col("_before") + F.col("_nth")
    nth = number - F.col("_first")
    return (
        pieces.join(broadcast_if_small(counts.drop("_n")), ["_task", "length"])
        .join(F.broadcast(layout.withColumnRenamed("length", "_length")),
              (F.col("length") == F.col("_length")) & number.between(F.col("_first"), F.col("_last")))
        .select(
            "doc_id", "piece", "start", F.col("length").cast("long"), "ids",
            (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
        )
    )


def best_fit(pieces: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``pieces`` (length -> how many) and return the runs of pieces that lie alike.

    A run (length, first, last, sequence, each, offset) holds the pieces with
    numbers first to last of that length, ``each`` of them one behind the other
    in every sequence from ``sequence`` on, beginning at ``offset``.
    """
    layout: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> runs of sequences: the first, how many
    opened = 0
    for length in sorted(pieces, reverse=True):
        placed, total = 0, pieces[length]
        fitting = iter(sorted(g for g in gaps if g >= length and gaps[g]))
        gap = next(fitting, None)
        while placed < total:
            if gap is not None and not gaps[gap]:
                gap = next(fitting, None)
                continue
            size = gap or capacity
            each = size // length
            wanted = -(-(total - placed) // each)
            if gap is None:
                first, there = opened, wanted
                opened += wanted
            else:
                first, there = gaps[gap].pop()
            used = min(there, wanted)
            taken = min(used * each, total - placed)
            layout.append((length, placed, placed + taken - 1, first, each, capacity - size))
            placed += taken
            full, rest = divmod(taken, each)
            for left, start, n in (
                (size - each * length, first, full),
                (size - rest * length, first + full, min(rest, 1)),
                (size, first + used, there - used),
            ):
                if n and left:
                    gaps[left].append((start, n))
    return layout


def _cut(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids, counts = with_end(*encode(batch["text"]))
            parts = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), parts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            length = np.minimum(counts[row] - piece * capacity, capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = seen[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=capacity + 1)
            columns = [
                batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                pa.array(length, pa.int32()), binary_slices(ids, length), pa.array(np.full(len(row), task), pa.int32()),
                pa.array(nth, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "_task", "_nth"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)
