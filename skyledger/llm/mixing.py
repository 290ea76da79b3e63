"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed up to one cell per combination of source, language and
topic.  Raking scales the cells' token weights to each target in turn until all
of them hold at once.  A document is then sampled with its cell's rate, so the
expected tokens of the sample are the targets.

Everything here is built from DataFrame functions; only sums per cell are iterated on.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from skyledger.llm.common import broadcast_if_small, stage
from skyledger.sources.workspace import shared_dir

#: Sweeps over all targets between two checkpoints.
_SWEEPS = 4
#: Scripts without spaces between words, from Thai to Khmer, and kana and Chinese characters.
_UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
#: A word or such a character.  The two ranges in front only spare most characters the long test.
_TOKEN = rf"[!-~\x{{A1}}-\x{{DFF}}[^\s\x{{85}}\p{{Z}}{_UNSPACED}]]+|[{_UNSPACED}]"


def raked_rates(cells: DataFrame, targets: dict[str, str], weight: str = "tokens", tolerance: float = 1e-6) -> DataFrame:
    """Add ``rate`` (at most 1) to ``cells``: what to multiply ``weight`` by so that every target holds.

    ``targets`` maps a column of ``cells`` to the column with its value's target
    weight.  A cell whose rate would pass 1 is held at 1, and the others of its value
    are raked to what is left of the target.  The loop ends when no sweep changes a
    weight by more than ``tolerance`` of itself.  Targets that contradict each other
    (because cells are missing) have no exact solution; then it ends when the changes
    no longer shrink.
    """
    shared_dir(cells.sparkSession)
    full = F.col(weight)
    cells = cells.withColumn("_w", full.cast("double")).checkpoint()
    before = None
    for block in count():
        fitted = cells
        for sweep in range(_SWEEPS):
            fitted = fitted.withColumn("_old", F.least("_w", full))
            for column, target in targets.items():
                there = Window.partitionBy(column)
                held = F.coalesce(F.sum(F.when(F.col("_w") >= full, full)).over(there), F.lit(0))
                free = F.coalesce(F.sum(F.when(F.col("_w") < full, F.col("_w"))).over(there), F.lit(0.0))
                # Neither step can go past the target, however many cells it holds or lets go.
                up = (free > 0) & (F.col(target) > held + free)
                step = F.when(up, (F.col(target) - held) / F.when(up, free)).otherwise(F.col(target) / (held + free))
                fitted = fitted.withColumn("_w", F.col("_w") * step)
        seen = Observation(f"raking_{block}")
        change = F.max(F.abs(F.least("_w", full) / F.col("_old") - 1)).alias("change")
        cells = fitted.observe(seen, change).drop("_old").checkpoint()
        moved = seen.get["change"] or 0.0
        if moved <= tolerance or (before is not None and moved > 0.999 * before):
            return cells.withColumn("rate", F.least(F.col("_w") / full, F.lit(1.0))).drop("_w")
        before = moved


def tempered_targets(cells: DataFrame, column: str, exponent: float, token_share: float) -> DataFrame:
    """Each value of ``column`` with its ``target``: tokens in proportion to its own to the power of ``exponent``.

    The targets sum to ``token_share`` of all tokens.  No value can give more than it
    has: small ones that would have to are taken whole, and the others share the rest.
    """
    values = cells.groupBy(column).agg(F.sum("tokens").alias("_n"))
    tempered = F.pow("_n", F.lit(exponent))
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.desc(tempered / F.col("_n")), column)
    values = values.withColumns({
        "_total": token_share * F.sum("_n").over(every),
        "_before": F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_after": F.sum(tempered).over(order.rowsBetween(0, Window.unboundedFollowing)),
    })
    whole = (F.col("_total") - F.col("_before")) * tempered >= F.col("_n") * F.col("_after")
    values = values.withColumn("_whole", whole)
    left = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_whole"), F.col("_n"))).over(every), F.lit(0))
    part = tempered / F.sum(F.when(~F.col("_whole"), tempered)).over(every)
    return values.select(column, F.when(F.col("_whole"), F.col("_n")).otherwise(left * part).alias("target"))


def mixed_documents(
    docs: DataFrame, topic: str = "mix_topic", exponents: dict[str, float] | None = None, token_share: float = 0.7, seed: int = 17
) -> DataFrame:
    """Rake the documents to tempered source, language and topic shares, and draw a sample.

    The sample is expected to hold ``token_share`` of all tokens.  A value's target is
    in proportion to its present tokens to the power of the column's exponent: 1 leaves
    the shares alone and 0 makes them equal.  Returns ``docs`` with ``mix_tokens``
    (words and one end token), ``mix_factor`` (the cell's share of the sample over its
    present share), ``mix_probability`` and ``mix_sampled``.  In scripts without spaces
    between words each character counts as a word.

    Cells too small for their target are taken whole, which leaves the rate of
    the others as it is.  The draw hashes the row's id and text with ``seed``: it is
    the same in every run and alike for repeated rows.  Null sources, languages and
    topics are values of their own; null and empty texts weigh one token.
    """
    exponents = exponents or {"source": 0.9, "lang": 0.9, "topic": 0.9}
    keys = {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col(topic)}
    text = F.coalesce(F.col("text"), F.lit(""))
    known = docs.withColumns({
        **{f"_{name}": F.coalesce(key.cast("string"), F.lit("\0")) for name, key in keys.items()},
        "mix_tokens": F.regexp_count(text, F.lit(_TOKEN)).cast("long") + 1,
    })
    known = stage(known, "mixture-documents")  # words are counted once
    columns = [f"_{name}" for name in keys]
    cells = stage(known.groupBy(*columns).agg(F.sum("mix_tokens").alias("tokens")), "mixture-cells")
    aimed = cells
    for name, exponent in exponents.items():
        targets = tempered_targets(cells, f"_{name}", exponent, token_share)
        aimed = aimed.join(targets.withColumnRenamed("target", f"_t_{name}"), f"_{name}")
    raked = raked_rates(aimed, {f"_{name}": f"_t_{name}" for name in exponents})
    rated = raked.select(*columns, (F.col("rate") / token_share).alias("mix_factor"), F.col("rate").alias("mix_probability"))
    draw = F.xxhash64(F.lit(seed), "doc_id", text).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    return (
        known.join(broadcast_if_small(rated), columns)
        .withColumn("mix_sampled", draw < F.col("mix_probability"))
        .drop(*columns)
    )


def topic_words(docs: DataFrame, topics: int = 12, letters: int = 8) -> dict[str | None, list[str]]:
    """For each language the words of at least ``letters`` letters that most of its documents contain.

    Topics are counted off within a language, so that they do not stand for languages,
    whose shares have a target of their own.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{{letters},}})"), F.lit(1))
    found = docs.select("lang", F.explode(F.array_distinct(words)).alias("word")).groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    chosen: dict[str | None, list[str]] = {}
    for row in found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= topics).orderBy("lang", "n").collect():
        chosen.setdefault(row["lang"], []).append(row["word"])
    return chosen


def with_topic(docs: DataFrame, words: dict[str | None, list[str]], name: str = "mix_topic") -> DataFrame:
    """Add a column ``name``: the number (from 1) of the language's word that a text holds most often, as a whole word.

    The smaller number wins a tie; a text with none of the words has topic 0.
    """
    topic, nothing = F.lit(0), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("topic"))
    for language, own in words.items():
        counted = [F.struct(_occurrences(F.col("_words"), f" {word} ").alias("n"), F.lit(-n).alias("topic")) for n, word in enumerate(own, 1)]
        most = F.array_max(F.array(nothing, *counted))
        topic = F.when(F.col("lang").eqNullSafe(F.lit(language)), -most["topic"]).otherwise(topic)
    # Only words as long as the shortest one are looked at, each between spaces of its own.
    letters = min((len(word) for own in words.values() for word in own), default=1)
    long = F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{{letters},}})"), F.lit(1))
    # A column of its own, as each branch above would read the text again.
    return docs.withColumn("_words", F.concat(F.lit(" "), F.array_join(long, "  "), F.lit(" "))).withColumn(name, topic).drop("_words")


def _occurrences(text: Column, part: str) -> Column:
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part.encode())).cast("long")
