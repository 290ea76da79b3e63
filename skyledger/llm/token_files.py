"""Compressed token files: every document's ids in order of document id.

A corpus folder holds two Parquet tables that any Spark reader can open:

``frequencies``  one row per id of the vocabulary: its share of 2**20 slots
``blocks``       one row per block of whole documents: ``part`` and ``first``
                 (the file part and the ids before the block in it), the
                 documents' ids and token counts, and the tokens as an
                 interleaved rANS stream with checkpoints and a CRC-32

All blocks share the frequency table, so each can be decoded by itself, on
any executor, from any of its checkpoints.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import part_starts, stage
from skyledger.llm.rans import Coder, frequencies
from skyledger.llm.tokens import binary_slices, encoder, with_end

#: A block is closed at this many tokens; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 22

_TOKENS = "part int, first long, doc_id long, ids binary"
_BLOCKS = (
    "part int, first long, doc_ids array<long>, doc_tokens array<long>, lanes int, states binary, "
    "words_before array<long>, words binary, crc32 long"
)
_DOCUMENTS = "part int, first long, doc_id long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write them to ``folder`` in ascending doc_id order.

    Each document ends with the id 0; a null or empty text has that id only.
    Null doc_ids come first and repeated ones lie side by side.  The texts are
    tokenised once: their ids are staged, and the table needs the counts of all.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(partitions, "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
    )
    size = max(encoder(tokenizer).tokenizer.get_vocab().values()) + 1
    kind = "<u2" if size <= 1 << 16 else "<u4"
    staged = stage(ordered.mapInArrow(_tokenise(tokenizer, kind), _TOKENS), "token-ids")

    counts = np.zeros(size, np.int64)
    totals = staged.select("ids").mapInArrow(_count(size, kind), "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for row in totals.collect():  # at most the vocabulary
        counts[row["id"]] = row["n"]
    frequency = frequencies(counts)
    table = spark.createDataFrame(list(enumerate(frequency.tolist())), "id int, frequency int")
    table.coalesce(1).write.parquet(f"{folder}/frequencies")
    staged.mapInArrow(_encode(frequency, kind), _BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder: one row per document with doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it and ``ids`` are
    little-endian unsigned 32-bit integers with the end id.  A block whose
    tokens do not match its checksum raises an error.
    """
    table = spark.read.parquet(f"{folder}/frequencies").orderBy("id").collect()  # the vocabulary
    frequency = np.array([row["frequency"] for row in table], np.int64)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = part_starts(blocks.groupBy("part").agg(F.sum(tokens).alias("_n")), "part", "_n")
    return (
        blocks.mapInArrow(_decode(frequency), _DOCUMENTS)
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("_start") + F.col("first")).alias("start"), "n_tokens", "ids")
    )


def _tokenise(tokenizer: str, kind: str):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, counts = with_end(*encode(batch["text"]))
            first = before + np.cumsum(counts) - counts
            before += len(ids)
            columns = [pa.array(np.full(len(counts), part, np.int32)), pa.array(first), batch["doc_id"], binary_slices(ids, counts, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "first", "doc_id", "ids"])

    return tokenise


def _count(size: int, kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(_flat(batch["ids"], kind)[0], minlength=size)
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(found[there])], ["id", "n"])

    return count


def _flat(slices: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a column of slices in one array, and how many each row has."""
    joined = np.frombuffer(b"".join(slices.to_pylist()), kind)
    return joined, pc.binary_length(slices).to_numpy().astype(np.int64) // joined.itemsize


def _encode(frequency: np.ndarray, kind: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequency)
        for batch in batches:
            ids, counts = _flat(batch["ids"], kind)
            part, first = batch["part"].to_numpy(), batch["first"].to_numpy()
            ends = np.cumsum(counts)
            follows = (part[1:] == part[:-1]) & (first[1:] == first[:-1] + counts[:-1])
            new = ~follows | (np.diff((ends - counts) // BLOCK_TOKENS) > 0)
            bounds = [0, *(np.flatnonzero(new) + 1), len(counts)]
            for a, b in zip(bounds, bounds[1:]):
                if a == b:
                    continue
                tokens = ids[ends[a] - counts[a] : ends[b - 1]]
                lanes, states, before, words = coder.encode(tokens)
                row = {
                    "part": part[a], "first": first[a], "doc_ids": batch["doc_id"][a:b].to_pylist(),
                    "doc_tokens": counts[a:b], "lanes": lanes, "states": states.tobytes(), "words_before": before,
                    "words": words.tobytes(), "crc32": zlib.crc32(tokens.astype("<u4").tobytes()),
                }
                yield pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

    return encode


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("lanes", pa.int32()), ("states", pa.binary()), ("words_before", pa.list_(pa.int64())), ("words", pa.binary()),
    ("crc32", pa.int64()),
])


def _decode(frequency: np.ndarray):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequency)
        for block in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            counts = np.array(block["doc_tokens"], np.int64)
            states, words = np.frombuffer(block["states"], np.uint64), np.frombuffer(block["words"], np.uint32)
            ids = coder.decode(int(counts.sum()), block["lanes"], states, np.array(block["words_before"]), words)
            if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
                raise ValueError(f"part {block['part']}: the block at token {block['first']} is damaged")
            first = block["first"] + np.cumsum(counts) - counts
            columns = [
                pa.array(np.full(len(counts), block["part"], np.int32)), pa.array(first),
                pa.array(block["doc_ids"], pa.int64()), pa.array(counts), binary_slices(ids, counts),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "first", "doc_id", "n_tokens", "ids"])

    return decode
