"""Shards in Hilbert-curve order, for pruning files by several columns.

Each column is quantised into bins of equally many distinct values.  A row's
bins are a cell of a grid, and the Hilbert curve visits the cells so that
neighbours on the curve are neighbours in the grid.  Rows sorted by the curve
and cut into runs of equal length give files with narrow ranges in every
column, so a filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.common import staged_in_order


def hilbert_shards(docs: DataFrame, columns: list[str], shards: int, bits: int = 4) -> DataFrame:
    """Deal the rows of ``docs`` out to ``shards`` runs of the Hilbert curve over ``columns``.

    Adds ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).
    The shards' row counts differ by one at most.  Rows of one cell are in order of the
    columns' values and then of all others', so only identical rows tie.  Nulls are in
    the first bin.  Other columns may have any names; a ``shard`` or ``slot`` that
    ``docs`` has already is replaced.
    """
    bins = [_bin(docs, column, bits) for column in columns]
    row = F.col("row")  # keeps the columns apart from those that the sorting adds
    order = [F.col("curve"), *(row[c].asc_nulls_first() for c in columns), F.xxhash64(*(row[c] for c in docs.columns))]
    curved = docs.select(F.struct(*docs.columns).alias("row"), hilbert_index(bins, bits).alias("curve"))
    placed = staged_in_order(curved, "hilbert-order", *order)
    shard = f"((position + 1) * {shards} - 1) div total"
    return placed.select(
        *(row[c].alias(c) for c in docs.columns if c not in ("shard", "slot")),
        F.expr(shard).cast("int").alias("shard"), F.expr(f"position - ({shard}) * total div {shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of ``hilbert_shards`` with one folder per shard, each in curve order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def _bin(docs: DataFrame, column: str, bits: int) -> Column:
    """The number of the column's cut points that a value reaches; there are fewer than 2**bits."""
    values = docs.select(column).filter(F.col(column).isNotNull()).distinct()
    ranges = values.repartitionByRange(1 << bits, column).groupBy(F.spark_partition_id()).agg(F.min(column).alias("least"))
    cuts = sorted(row["least"] for row in ranges.collect())[1:]
    reached = [F.coalesce((F.col(column) >= F.lit(cut)).cast("int"), F.lit(0)) for cut in cuts]
    return sum(reached, F.lit(0))


def hilbert_index(bins: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with these coordinates (each under 2**bits)."""

    @F.pandas_udf("long")
    def index(*axes: pd.Series) -> pd.Series:
        return pd.Series(hilbert_distance(np.stack([a.to_numpy(np.int64) for a in axes]), bits))

    return index(*bins)


def hilbert_distance(axes: np.ndarray, bits: int) -> np.ndarray:
    """Skilling's transform of coordinates (one row per axis) to places on the curve."""
    x = axes.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> level) & 1
    return place
