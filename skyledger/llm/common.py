"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.sources.workspace import shared_dir

#: Tables of at most this many rows may be broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 200_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the position within a partition in the low 33 bits


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and readers do not repeat the work above.  The folder goes when the
    session's JVM ends.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.mode("append").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared checkpoint folder, which goes when the session's JVM ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return path.toString()


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting when it has at most ``rows`` rows, else leave the join to Spark.

    ``df`` should be staged or checkpointed and have narrow rows, as it is counted first.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def staged_in_order(df: DataFrame, name: str, *order) -> DataFrame:
    """Sort ``df`` across range partitions, stage it, and add each row's ``position`` (from 0) and the ``total``.

    No task sees more than its own range.  Only one row per partition meets in
    one place: the row count, from which the partition's first position follows.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    staged = stage(ordered, name).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    starts = part_starts(staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")), "_part", "_n")
    return (
        staged.join(F.broadcast(starts), "_part")
        .withColumn("position", F.col("_start") + F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1))
        .withColumnRenamed("_total", "total")
        .drop("_part", "_row", "_start", "_n")
    )


def part_starts(parts: DataFrame, part: str, size: str) -> DataFrame:
    """Per partition the sum of ``size`` over all earlier ones (``_start``) and over all (``_total``).

    ``parts`` has one row per partition of an earlier stage, so it is as small as Spark's own task list.
    """
    every = Window.orderBy(part)
    before = F.coalesce(F.sum(size).over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum(size).over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return parts.withColumns({"_start": before, "_total": total})
