"""Quality rules: repetition inside a document and lines that a host repeats across documents.

A line that many different documents of a host share is boilerplate.  The lines
are normalised and hashed, the distinct documents of each are counted per host,
and lines above the limit are removed.  A document that loses almost all of its
words this way is rejected.

Copies of one text share every line with each other, which does not make those
lines boilerplate.  Equal texts count once.  Others are told apart by six least
hashes over their words: near copies mostly have the same ones, while documents
that share a passage but have a tenth of their words to themselves often differ.
So a line whose texts have few different sketches for their number belongs to a
group of near copies and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.common import broadcast_if_small, stage

WINDOW = 5
SKETCH = 6  # least hashes that tell documents apart
NEAR_COPIES = 0.25  # texts with fewer different sketches for their number are near copies
_SPACE = " \t\n\x0b\x0c\r"
_MEASURES = "n_words long, word_chars long, n_repeat_words long, content long"
_BATCH_BYTES = 16 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def judged_documents(
    docs: DataFrame, host: str = "source", max_documents: int = 50, min_own_share: float = 0.2, max_share: float = 0.02
) -> DataFrame:
    """Measure and judge every document of ``docs`` (``doc_id``, ``text`` and the column ``host``).

    Returns one row per row of ``docs``: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, own_words (words outside lines that
    over ``max_documents`` different documents and over ``max_share`` of the host's
    different documents share), removed_lines (hashes of those lines) and kept.  ``base_failed`` means under 10 words, or over
    a fifth of the words in repeated windows of five.  ``kept`` also needs own
    words of at least ``min_own_share`` of all.

    Null texts have no words and fail.  A null host is a host of its own.
    Repeated rows are judged alike, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    measured = docs.select(
        "doc_id",
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
        _text_key(text).alias("_key"),
        _measure(text).alias("_m"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform(lines, lambda line: F.struct(line_hash(line).alias("line"), _words(line).alias("n"))).alias("_lines"),
    )
    measured = stage(measured.select("*", "_m.*").drop("_m"), "measured-documents")

    # Copies in one host have the same lines: each text is looked at once.
    texts = measured.groupBy("_host", "_key").agg(F.first("_lines").alias("_lines"), F.first("content").alias("content"))
    hosts = texts.groupBy("_host").agg(F.count(F.lit(1)).alias("_all"))
    common = (
        texts.select("_host", "content", F.explode(F.array_distinct("_lines.line")).alias("line"))
        .groupBy("_host", "line", "content").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_host", "line").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_sketches"))
        .filter((F.col("_n") > max_documents) & (F.col("_sketches") > NEAR_COPIES * F.col("_n")))
        .join(hosts, "_host").filter(F.col("_n") > max_share * F.col("_all")).select("_host", "line")
    )
    common = stage(common, "common-lines")
    removed = (
        texts.select("_host", "_key", F.explode("_lines").alias("_l")).select("_host", "_key", "_l.line", "_l.n")
        .join(broadcast_if_small(common), ["_host", "line"])
        .groupBy("_host", "_key").agg(F.sum("n").alias("_removed"), F.collect_set("line").alias("removed_lines"))
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    own = F.col("n_words") - F.coalesce(F.col("_removed"), F.lit(0))
    return (
        measured.drop("_lines", "content")
        .join(removed, ["_host", "_key"], "left")
        .withColumns({"base_failed": base_failed, "own_words": own})
        .withColumn("kept", ~F.col("base_failed") & (F.col("own_words") >= min_own_share * F.col("n_words")))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "own_words", "removed_lines", "kept", "_host", "_key",
        )
    )


def clean_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that ``judged_documents`` keeps, without the lines that it removes.

    All columns stay; ``n_chars``, if there is one, is the length of the new text.
    """
    judged = judged_documents(docs, host, **limits).filter("kept").groupBy("_host", "_key").agg(
        F.first("removed_lines").alias("_removed")
    )
    keyed = docs.withColumns({
        "_host": F.coalesce(F.col(host).cast("string"), F.lit("")),
        "_key": _text_key(F.coalesce(F.col("text").cast("string"), F.lit(""))),
    })
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_removed", line_hash(line))), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left)
    kept = keyed.join(judged, ["_host", "_key"]).withColumn("text", text)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case, with every digit as 0 and white space as single spaces."""
    plain = F.translate(F.lower(F.btrim(line, F.lit(_SPACE))), "123456789", "000000000")
    return F.xxhash64(F.regexp_replace(plain, r"\s+", " "))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.crc32(text).alias("b"))


def _words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))


def _measure(text: Column) -> Column:
    @F.arrow_udf(_MEASURES)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.cast(pa.large_string())
            size = np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(size)) + 1), len(texts)]
            yield pa.concat_arrays([_measured(texts[a:b]) for a, b in zip(bounds, bounds[1:])])

    return measure(text)


def _measured(texts: pa.Array) -> pa.Array:
    """Words, their characters, the words in repeated windows, and a hash of the sketch of each text."""
    parts = pc.ascii_split_whitespace(texts)
    row = pc.list_parent_indices(parts).to_numpy()
    words = parts.flatten()
    there = pc.not_equal(words, "")
    row, words = row[there.to_numpy(zero_copy_only=False)], words.filter(there).dictionary_encode()
    code = words.indices.to_numpy()
    n = np.bincount(row, minlength=len(texts))
    chars = np.bincount(row, pc.utf8_length(words.dictionary).to_numpy()[code], len(texts)).astype(np.int64)

    distinct = words.dictionary.to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))[code]
    content = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(n)
    first = (np.cumsum(n) - n)[filled]
    for k in range(SKETCH if len(filled) else 0):
        mixed = (hashes ^ np.uint64(k)) * _MIX
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum.reduceat(mixed * _MIX, first)
        content[filled] = (content[filled] ^ least) * _MIX
    repeated = np.zeros(len(code), bool)
    last = len(code) - WINDOW + 1
    if last > 0:
        window = np.zeros(last, np.uint64)
        for k in range(WINDOW):
            window = window * _MIX + hashes[k : k + last]
            window ^= window >> np.uint64(29)
        inside = np.flatnonzero(row[:last] == row[WINDOW - 1 :])
        window, of = window[inside], row[inside]
        order = np.lexsort((window, of))
        same = (window[order][1:] == window[order][:-1]) & (of[order][1:] == of[order][:-1])
        twice = np.zeros(len(order), bool)
        twice[1:] |= same
        twice[:-1] |= same
        found = inside[order[twice]]
        for k in range(WINDOW):
            repeated[found + k] = True
    again = np.bincount(row, repeated, len(texts)).astype(np.int64)
    columns = [pa.array(n), pa.array(chars), pa.array(again), pa.array(content.view(np.int64))]
    return pa.StructArray.from_arrays(columns, ["n_words", "word_chars", "n_repeat_words", "content"])
