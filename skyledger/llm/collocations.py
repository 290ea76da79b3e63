"""Phrases of two or three words that occur together more often than their parts would by chance.

1. Tasks cut the texts into chunks of bounded length, number each chunk's
   distinct words and count them.
2. Word counts of all chunks are summed; words frequent enough for a phrase
   get ids without gaps, one for each language that has the word.
3. Each chunk receives the ids of its own distinct words (never the whole
   vocabulary) and counts its sequences in counting quotient filters, one for
   each range of quotients.
4. The filters of a range are merged over all chunks, and the frequent
   sequences are scored, compared with the longer ones and ranked.

A frequent word costs one entry a chunk and a frequent phrase one entry a
filter, whatever share of the text they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common import broadcast_if_small, part_starts, stage
from skyledger.llm.quotient_filter import MAX_BITS, pack, permute, restore, summed, unpack
from skyledger.llm.words import LOWER, binary_array, bytes_in, portions, stretches, text_bytes

_BREAKS = bytes_in(b".,;:!?\n\v\f\r")
_WORD = ~(_BREAKS | bytes_in(b" \t"))

#: Most words of a chunk: three of its word numbers fit 64 bits.
CHUNK_WORDS = 2_000_000
#: A range of quotients is meant to hold about this many entries of all chunks together.
_RANGE_ENTRIES = 1 << 22

_CHUNKS = "chunk long, number int, lang string, word string, n long, earlier int, words binary"
_NUMBERED = "lang string, word string, chunk long, number int, f long, part int, place long, first boolean"
_FILTERS = (
    "range int, entries int, quotient_bits int, slots binary, remainders binary, counters binary, large_counters binary"
)


def collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The best-scoring phrases of each language.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null
    language is ``und``.  A-Z are lower-cased.  Phrases of two or three words
    run within the stretches between ``.,;:!?`` and line ends, and count when
    they occur ``least`` times.  A phrase cut in two scores a million times
    ``a * a / (l * r)`` of its own count and its parts' counts, rounded down;
    its worst cut decides, the first of equal ones.  A phrase is left out if a
    longer one around it has ``inside_percent`` of its count.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score for the first ``top`` of each language by score, count and phrase.
    Repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    chunks = stage(texts.mapInArrow(_number_words, _CHUNKS), "word-chunks")
    listed = chunks.filter("word is not null")
    totals = listed.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = _frequent_words(listed, least)
    vocabulary = stage(frequent.filter("first").select("id", "lang", "word", "f"), "vocabulary")
    grams = _frequent_sequences(chunks, frequent, vocabulary, least)
    scored = _scored(grams, vocabulary, inside_percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: a row for each distinct word of a language, then one with the words' numbers in text order.

    Number 0 ends a stretch.  ``earlier`` of the words repeat the end of the chunk before.
    """
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        coded = pc.fill_null(batch["lang"], "und").dictionary_encode()
        langs, lang_of_row = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        for row, texts in portions(batch["text"]):
            data, ends = text_bytes(texts)
            inside = _WORD[data]
            starts, lengths = stretches(inside, ends)
            words = binary_array(LOWER[data[inside]], lengths).dictionary_encode()
            opens = np.zeros(len(starts) + 1, bool)  # the first word of a stretch
            opens[np.searchsorted(starts, np.flatnonzero(_BREAKS[data]))] = True
            first_words = np.searchsorted(starts, ends)
            opens[first_words] = True
            lang = np.repeat(lang_of_row[row : row + len(texts)], np.diff(first_words))
            code = lang * len(words.dictionary) + words.indices.to_numpy()
            for a in range(0, len(code), CHUNK_WORDS):
                earlier = min(a, 2)
                part = slice(a - earlier, a + CHUNK_WORDS)
                distinct, number = np.unique(code[part], return_inverse=True)
                yield _chunk(chunk, distinct, number, opens[:-1][part], earlier, langs, words.dictionary)
                chunk += 1


def _chunk(chunk, distinct, number, opens, earlier, langs, words) -> pa.RecordBatch:
    n = len(distinct)
    counts = np.bincount(number[earlier:], minlength=n)
    order = np.argsort(-counts)  # frequent words get small numbers, whose upper bytes are 0
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    distinct, counts, number = distinct[order], counts[order], place[number]
    places = np.arange(len(number)) + np.cumsum(opens)
    sequence = np.zeros(len(number) + int(opens.sum()), "<u4")
    sequence[places] = number + 1
    lang, word = np.divmod(distinct, max(1, len(words)))
    blank = pa.nulls(1)
    columns = {
        "chunk": pa.array(np.full(n + 1, chunk)),
        "number": pa.array(np.arange(1, n + 2), pa.int32()),
        "lang": pa.concat_arrays([langs.take(pa.array(lang)).cast(pa.string()), blank.cast(pa.string())]),
        "word": pa.concat_arrays([words.take(pa.array(word)).cast(pa.binary()).cast(pa.string()), blank.cast(pa.string())]),
        "n": pa.concat_arrays([pa.array(counts, pa.int64()), blank.cast(pa.int64())]),
        # The places of the repeated words, with the ends among them.
        "earlier": pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array([places[earlier] if earlier else 0], pa.int32())]),
        # First all lowest bytes, then all second ones and so on, as they compress better.
        "words": pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array([sequence.view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary())]),
    }
    return pa.RecordBatch.from_pydict(columns)


def _frequent_words(listed: DataFrame, least: int) -> DataFrame:
    """The chunks' words that occur ``least`` times in all, with their count ``f`` and an ``id`` from 1 without gaps.

    The words are shuffled once: that brings a word's chunks together, which
    suffices for its count, and puts it in order for its number.
    """
    partitions = int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one_word = Window.partitionBy("lang", "word")
    counted = (
        listed.select("lang", "word", "chunk", "number", "n").repartition(partitions, "lang", "word")
        .withColumn("f", F.sum("n").over(one_word)).filter(F.col("f") >= least).drop("n")
    )
    numbered = stage(counted.mapInArrow(_number_in_order, _NUMBERED), "frequent-words")
    starts = part_starts(numbered.groupBy("part").agg(F.max("place").alias("words")), "part", "words")
    return numbered.join(F.broadcast(starts.select("part", "_start")), "part").withColumn("id", F.col("_start") + F.col("place"))


def _number_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct words of a partition in which equal ones lie side by side."""
    part, place, before = TaskContext.get().partitionId(), 0, (None, None)
    for batch in batches:
        if not len(batch):
            continue
        new = np.ones(len(batch), bool)
        new[0] = (batch["lang"][0].as_py(), batch["word"][0].as_py()) != before
        same = pc.and_(pc.equal(batch["lang"][1:], batch["lang"][:-1]), pc.equal(batch["word"][1:], batch["word"][:-1]))
        new[1:] = ~same.to_numpy(zero_copy_only=False)
        places = place + np.cumsum(new)
        place, before = int(places[-1]), (batch["lang"][-1].as_py(), batch["word"][-1].as_py())
        columns = {name: batch[name] for name in ("lang", "word", "chunk", "number", "f")}
        columns |= {"part": pa.array(np.full(len(batch), part, np.int32)), "place": pa.array(places), "first": pa.array(new)}
        yield pa.RecordBatch.from_pydict(columns)


def _frequent_sequences(chunks: DataFrame, frequent: DataFrame, vocabulary: DataFrame, least: int) -> DataFrame:
    """Sequences of two (``c`` = 0) or three word ids ``a, b, c`` that occur ``least`` times or more, with their count ``f``."""
    size = vocabulary.agg(F.count(F.lit(1)).alias("ids"), F.sum("f").alias("words")).first()
    bits = max(1, size["ids"].bit_length())
    if bits > MAX_BITS:
        raise ValueError(f"{size['ids']} frequent words do not fit {MAX_BITS} bits")
    range_bits = min(bits, max(0, (2 * (size["words"] or 0) // _RANGE_ENTRIES).bit_length()))
    partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = frequent.select(F.col("chunk").alias("of_chunk"), "number", "id").repartition(partitions, "of_chunk").groupBy("of_chunk")
    sequences = chunks.filter("words is not null").select("chunk", "earlier", "words").repartition(partitions, "chunk")
    filters = sequences.groupBy("chunk").cogroup(numbers).applyInArrow(_count_sequences(bits, range_bits), _FILTERS)
    merged = filters.groupBy("range").applyInArrow(_merge(bits, range_bits, least), "a long, b long, c long, f long")
    return stage(merged, "frequent-sequences")


def _count_sequences(bits: int, range_bits: int):
    def count(chunk: pa.Table, numbers: pa.Table) -> pa.Table:
        if not len(chunk) or not len(numbers):
            return _filter_rows([])
        parts = np.frombuffer(chunk["words"][0].as_py(), np.uint8).reshape(4, -1)
        words = np.ascontiguousarray(parts.T).view("<u4").ravel().astype(np.int64)
        found, ids = numbers["number"].to_numpy(), numbers["id"].to_numpy()
        # Frequent words are numbered anew from 1; others end a stretch.
        new = np.zeros(max(int(words.max()), int(found.max())) + 1, np.uint64)
        new[found] = np.arange(1, len(found) + 1, dtype=np.uint64)
        word, base = new[words], np.uint64(len(found) + 1)
        own = np.arange(len(word)) >= chunk["earlier"][0].as_py()  # sequences ending in an earlier word are counted there
        two = (word[:-1] > 0) & (word[1:] > 0)
        three = two[:-1] & two[1:] & own[2:]
        pair = word[:-1] * base + word[1:]
        keys = np.concatenate([pair[two & own[1:]] * base, pair[:-1][three] * base + word[2:][three]])
        keys, counts = np.unique(keys, return_counts=True)
        pairs, c = np.divmod(keys, base)
        a, b = np.divmod(pairs, base)
        ids = np.concatenate([[0], ids])
        lead, rest, counts = summed(*permute(ids[a], ids[b], ids[c], bits), counts)
        low = bits - range_bits
        places = np.searchsorted(lead, np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(low))
        inner = lead & np.uint64((1 << low) - 1)
        return _filter_rows([
            {"range": r, **pack(inner[x:y], rest[x:y], counts[x:y], low, bits)}
            for r, (x, y) in enumerate(zip(places[:-1], places[1:])) if y > x
        ])

    return count


def _filter_rows(rows: list[dict]) -> pa.Table:
    kinds = [pa.int32()] * 3 + [pa.binary()] * 4
    return pa.Table.from_pylist(rows, pa.schema(list(zip([part.split()[0] for part in _FILTERS.split(", ")], kinds))))


def _merge(bits: int, range_bits: int, least: int):
    def merge(filters: pa.Table) -> pa.Table:
        low = bits - range_bits
        parts = [unpack(row, low, bits) for batch in filters.to_batches(1000) for row in batch.to_pylist()]
        lead, rest, counts = summed(*(np.concatenate(column) for column in zip(*parts)))
        often = counts >= least
        lead = lead[often] | np.uint64(filters["range"][0].as_py() << low)
        return pa.table(dict(zip("abcf", (*restore(lead, rest[often], bits), counts[often]))))

    return merge


def _scored(grams: DataFrame, vocabulary: DataFrame, inside_percent: int) -> DataFrame:
    """Phrases not left out, with the counts and score of their worst cut."""
    two, three = grams.filter("c = 0").select("a", "b", "f"), grams.filter("c > 0")
    around = (
        three.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("p"), "f")
        .groupBy("p").agg(F.max("f").alias("longer")).select("p.*", "longer")
    )
    pairs = two.join(around, ["a", "b"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("f"))
    ).select("a", "b", F.lit(0).cast("long").alias("c"), "f", F.lit(None).cast("long").alias("ab"), F.lit(None).cast("long").alias("bc"))
    triples = three.join(two.withColumnRenamed("f", "ab"), ["a", "b"]).join(
        two.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("f").alias("bc")), ["b", "c"]
    ).select("a", "b", "c", "f", "ab", "bc")
    phrases = pairs.unionByName(triples)
    words = broadcast_if_small(vocabulary)
    for part in "abc":
        named = words.select(F.col("id").alias(part), F.col("word").alias(f"word_{part}"), F.col("f").alias(f"f_{part}"), F.col("lang").alias(f"lang_{part}"))
        phrases = phrases.join(named, part, "left")

    def cut(left, right):
        # Products of counts may pass 64 bits, so they are decimals.
        score = F.expr(f"(cast(f as decimal(15)) * cast(f as decimal(15)) * 1000000) div (cast({left} as decimal(15)) * cast({right} as decimal(15)))")
        return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    first, second = F.when(F.col("c") == 0, cut("f_a", "f_b")).otherwise(cut("f_a", "bc")), cut("ab", "f_c")
    worst = F.when((F.col("c") == 0) | (first["score"] <= second["score"]), first).otherwise(second)
    return phrases.withColumn("cut", worst).select(
        F.col("lang_a").alias("lang"), F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "cut.score"
    )
