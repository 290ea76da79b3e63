"""Columns with few known values, packed into whole numbers while rows are shuffled.

A surrogate key or a departure time takes eight bytes or more in a shuffled
row, although it has few values.  Here neighbouring columns are written as the
digits of one number.  Its order is that of the columns, NULLs last, so rows
can be sorted by it, and every value is restored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW_TEXTS = 2_000  # of all text columns together; more are shuffled as they are
Values = dict[str, range | list[str]]  # column -> the whole numbers or the sorted texts that it can have besides NULL


def few_texts(rows: DataFrame, columns: Sequence[str]) -> Values:
    """The texts of ``columns``, or nothing if they have more than ``FEW_TEXTS``."""
    if not columns:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("text")) for c in columns]))
    found = rows.select(pairs.alias("pair")).select("pair.*").filter("text IS NOT NULL").distinct().limit(FEW_TEXTS + 1).collect()
    if len(found) > FEW_TEXTS:
        return {}
    return {c: sorted(r["text"] for r in found if r["name"] == c) for c in columns}


def pack(rows: DataFrame, values: Values) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``rows`` with runs of the columns in ``values`` as one number each, and a function that restores the columns."""
    columns, types = rows.columns, {f.name: f.dataType for f in rows.schema.fields}
    runs: list[list[str]] = []
    room = 0
    for before, column in zip([None, *columns], columns):
        if column not in values:
            continue
        size = len(values[column]) + 1
        if before in values and room >= size:
            runs[-1].append(column)
        else:
            runs.append([column])
            room = 1 << 62
        room //= size
    for column, known in values.items():
        if isinstance(known, list):
            codes = rows.sparkSession.createDataFrame(list(enumerate(known)), "__code long, __text string")
            coded = rows.join(F.broadcast(codes), rows[column] == codes["__text"], "left")
            rows = coded.drop(column, "__text").withColumnRenamed("__code", column)

    numbers, digits = {}, {}
    for i, run in enumerate(runs):
        name, number, unit = f"__packed{i}", F.lit(0).cast("long"), 1
        for column in run:
            known = values[column]
            digit = F.col(column).cast("long") - (known.start if isinstance(known, range) else 0)
            number = number * (len(known) + 1) + F.coalesce(digit, F.lit(len(known)))
        for column in reversed(run):
            size = len(values[column]) + 1
            digits[column] = F.expr(f"({name} div {unit}L) % {size}L")
            unit *= size
        numbers[run[0]] = number.alias(name)
    narrow = rows.select(*[numbers.get(c, F.col(c)) for c in columns if c in numbers or c not in values])

    def value(column: str):
        known, digit = values[column], digits[column]
        if not len(known):
            return F.lit(None).cast(types[column]).alias(column)
        there = F.element_at(F.lit(known), (digit + 1).cast("int")) if isinstance(known, list) else digit + known.start
        return F.when(digit < len(known), there).cast(types[column]).alias(column)

    def restore(packed: DataFrame) -> DataFrame:
        added = [c for c in packed.columns if c not in narrow.columns]
        kept = [c for c in columns if c in values or c in packed.columns]
        return packed.select(*[value(c) if c in values else c for c in kept], *added)

    return narrow, restore
