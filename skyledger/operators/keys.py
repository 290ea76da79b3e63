"""Gap-free surrogate keys 1..n in a given order, computed in parallel.

``row_number() over (order by ...)`` without ``partition by`` makes Spark move
every row into a single task, which does not survive a large table.
``monotonically_increasing_id`` is parallel but leaves gaps.  The operator
here gives exactly 1..n in sort order while every step stays distributed:

1. Range-partition and sort by all columns, then by a remainder of the row's
   position in the input, so any hot key or group of equal rows can be split
   across tasks.
2. Number rows inside each partition with ``monotonically_increasing_id``
   (partition index in the high bits, position in the low bits).
3. Write the numbered rows to the shared folder, so the numbering is fixed even
   if executors are lost later.  That is the only shuffle and the only write.
4. Count rows per partition (one small row per partition), turn the counts
   into prefix offsets on the driver and add them as a literal array.

Rows that tie on every column are identical, so the order among them does not
change the result.  Their position must not change when a lost task runs again:
where rows pass a join before they are numbered, take it from the source table
with ``with_row_position`` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.workspace import shared_dir

ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits
ROW_POSITION = "_position"
COPIES_APART = 1 << 10  # equal rows are told apart by this many remainders of their position, which are shorter to shuffle


def _sort_columns(df: DataFrame, order_by: Sequence[str]) -> list[str]:
    return list(order_by) + [c for c in df.columns if c not in order_by]


def with_row_position(source: DataFrame) -> DataFrame:
    """Add each row's position in a source table, which later keys use to tell equal rows apart."""
    return source.withColumn(ROW_POSITION, F.monotonically_increasing_id())


def numbered_in_order(
    df: DataFrame, order_by: Sequence[str], partitions: int | None = None, groups: dict[str, Column] | None = None
) -> DataFrame:
    """Sort across range partitions and add ``_row``: partition index and position, as described above.

    Every sort column is ascending with NULLs last; ``order_by`` comes first, then the other columns.
    ``groups`` adds columns that never fall while the first sort column rises; they are worked out after the shuffle.
    """
    if ROW_POSITION not in df.columns:
        df = with_row_position(df)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in df.columns if c not in order_by and c != ROW_POSITION]
    ordering = [F.col(c).asc_nulls_last() for c in (*order_by, *rest)] + [F.col(ROW_POSITION).asc()]
    groups = groups or {}
    apart = df.withColumn(ROW_POSITION, F.pmod(ROW_POSITION, F.lit(COPIES_APART)))
    ranged = apart.repartitionByRange(max(1, partitions), *ordering).withColumns(groups).sortWithinPartitions(*groups, *ordering)
    return ranged.withColumn("_row", F.monotonically_increasing_id()).drop(ROW_POSITION)


def with_surrogate_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Prepend ``key`` = 1..n following ``order_by`` and then all other columns.

    Every sort column is ascending with NULLs last.  The numbered rows are
    checkpointed, so keys never change when the result is re-read.
    """
    shared_dir(df.sparkSession)
    columns = [c for c in df.columns if c != ROW_POSITION]
    staged = numbered_in_order(df, order_by, partitions).checkpoint(eager=True)

    part = F.shiftright(F.col("_row"), ROW_BITS)
    counts = staged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return staged.select(F.lit(None).cast("long").alias(key), *columns)
    by_part = {r["p"]: r["n"] for r in counts}
    offsets, running = [], 0
    for p in range(max(by_part) + 1):
        offsets.append(running)
        running += by_part.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    position = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return staged.select((offset + position + 1).alias(key), *columns)


def with_bounded_row_number(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Prepend ``key`` = 1..n with a plain global window.

    Only for inputs whose size has a fixed bound (a calendar, a daily summary):
    the window runs in one task.
    """
    sort_cols = _sort_columns(df, order_by)
    window = Window.orderBy(*[F.col(c).asc_nulls_last() for c in sort_cols])
    return df.select(F.row_number().over(window).cast("long").alias(key), *df.columns)
