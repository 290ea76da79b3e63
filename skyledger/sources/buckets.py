"""Tables with ordered, gap-free keys, stored so that an insert rewrites only its own range.

A key that numbers all rows in order changes for every later row when one is
inserted.  So the stored rows carry only their place within a bucket, a range
of the leading sort column, and a list of segments says where each bucket's
numbers begin.  Readers add the two.  An insert writes its bucket anew and
shifts the others through the list::

    <root>/<table>/version=<v>/bucket=<b>/part-*.parquet    rows with their place ``_row``

A write range-shuffles its rows once by all sort columns, so that a large
bucket, or a group of equal rows, is spread over several tasks.  Each task
leaves one segment for each bucket that it holds a part of.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skyledger.operators.codes import Values, pack
from skyledger.operators.keys import ROW_BITS, numbered_in_order
from skyledger.sources.tables import note_written

LAST_BUCKET = (1 << 63) - 1  # of rows without a value
TASK_ROWS = 500_000  # sorted by one task in memory
Segment = list  # [bucket, part, version, first place, rows], kept in the commit note


def bucket_width(rows: DataFrame, column: str, bucket_rows: int) -> int:
    """The range of ``column`` that holds about ``bucket_rows`` rows, if they are spread evenly."""
    size = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n")).first()
    return max(1, (size["hi"] - size["lo"] + 1) * bucket_rows // size["n"]) if size["n"] else 1


def bucket_of(column: str, width: int) -> Column:
    """The bucket of a whole number; buckets follow each other as the numbers do."""
    return F.coalesce(F.expr(f"{column} div {int(width)}L"), F.lit(LAST_BUCKET)).cast("long")


def write_buckets(
    rows: DataFrame, root: str, version: str, width: int, order_by: Sequence[str], size: int = 0, values: Values | None = None
) -> list[Segment]:
    """Store ``rows`` as the buckets they fall into; return their segments.

    ``order_by`` starts with the column that decides the bucket; the remaining
    columns follow it, NULLs last.  ``size`` is about the number of rows: the
    more there are, the more tasks sort them, so that none spills.  ``values``
    has what is known of columns with few values, which are shuffled packed.
    """
    spark = rows.sparkSession
    folder = f"{root}/version={version}"
    narrow, restore = pack(rows, values or {})
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_ROWS))
    numbered = numbered_in_order(narrow, order_by, partitions, {"bucket": bucket_of(order_by[0], width)})
    restore(numbered).write.option("compression", "zstd").partitionBy("bucket").parquet(folder)
    stored = spark.read.schema("_row long, bucket long").parquet(folder)
    segments = stored.groupBy("bucket", F.shiftright("_row", ROW_BITS).alias("part")).agg(
        F.min(F.col("_row").bitwiseAND((1 << ROW_BITS) - 1)).alias("first"), F.count(F.lit(1)).alias("rows")
    )
    found = [[r["bucket"], r["part"], version, r["first"], r["rows"]] for r in segments.collect()]
    for bucket in {s[0] for s in found}:
        note_written(f"{folder}/bucket={bucket}")
    return found


def replace_buckets(old: list[Segment], new: list[Segment], buckets: set[int] | None) -> list[Segment]:
    """The segments after ``buckets`` (None: all) were written anew; those without rows are gone."""
    kept = [] if buckets is None else [s for s in old if s[0] not in buckets]
    return sorted(kept + new)


def read_buckets(spark: SparkSession, root: str, segments: list[Segment], schema: StructType, key: str) -> DataFrame:
    """The table with its ``key`` from 1 to the number of rows."""
    if not segments:
        return spark.createDataFrame([], StructType([StructField(key, LongType()), *schema.fields]))
    starts, before = [], 0
    for bucket, part, _, first, rows in sorted(segments):
        starts.append((bucket, part, before - first + 1))
        before += rows
    offsets = spark.createDataFrame(starts, "bucket long, _part long, _start long")
    folders = sorted({f"{root}/version={s[2]}/bucket={s[0]}" for s in segments})
    stored = StructType([*schema.fields]).add("_row", LongType()).add("version", StringType()).add("bucket", LongType())
    place = F.col("_row").bitwiseAND((1 << ROW_BITS) - 1)
    return (
        spark.read.schema(stored).option("basePath", root).parquet(*folders)
        .withColumn("_part", F.shiftright("_row", ROW_BITS))
        .join(F.broadcast(offsets), ["bucket", "_part"])  # one row for each bucket and each task that wrote
        .select((F.col("_start") + place).alias(key), *schema.names)
    )
