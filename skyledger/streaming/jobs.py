"""Streaming jobs over the booking sources.

Sources are read as file streams with their declared schemas.  Progress and
state live in a checkpoint folder per job, and every sink is either the
exactly-once file sink or a ``foreachBatch`` that publishes an idempotent
version, so a stopped job restarts where it stopped without losing or
doubling rows.  ``run`` drives a query until the currently available input is
consumed (``availableNow``); a long-running deployment would use a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import rows
from skyledger.sources.catalog import source_schema
from skyledger.sources.tables import publish


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of table ``name`` in ``source_dir`` as a file stream with its declared schema.

    The stream takes ``<name>.parquet``, a file or a folder of files, and every
    file that arrives later in that folder or as ``<name>-<anything>.parquet``.
    """
    reader = spark.readStream.schema(source_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def read_stream_path(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of files holding rows of source table ``name``, as a stream."""
    reader = spark.readStream.schema(source_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run(writer) -> None:
    """Start a configured stream writer and wait until the available input is consumed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table_dir).outputMode("append"))


def publish_each_batch(stream: DataFrame, root: str, name: str, checkpoint: str, mode: str = "complete") -> None:
    """Keep ``name`` under ``root`` equal to the stream's latest complete result.

    Each micro-batch publishes a new version; re-running a batch after a
    restart publishes the same rows again, which is idempotent.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, root, {name: batch}, note={"batch_id": batch_id})

    run(stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink))


# --------------------------------------------------------------------------- jobs


def ingest(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Append every streamed row, unchanged, exactly once; return the table read back."""
    append_to_table(stream, table_dir, checkpoint)
    return spark.read.parquet(table_dir)


def dedup(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Write one copy of each distinct row (all columns, NULL equals NULL).

    Streaming de-duplication without a watermark keeps every row key in the
    state store, so a copy arriving much later is still recognised; the state
    is as large as the distinct rows, which is why it lives in the
    checkpoint folder (a RocksDB state store keeps it off the heap).
    """
    append_to_table(stream.dropDuplicates(), table_dir, checkpoint)
    return spark.read.parquet(table_dir)


def booking_streams(flights: DataFrame, stays: DataFrame, flight_cols: dict, stay_cols: dict) -> DataFrame:
    """Union of the two booking streams, projected and tagged with booking_type."""
    f = flights.select(*[v.alias(k) for k, v in flight_cols.items()], F.lit("flight").alias("booking_type"))
    s = stays.select(*[v.alias(k) for k, v in stay_cols.items()], F.lit("hotel").alias("booking_type"))
    return f.unionByName(s)


def hour_start(ts: F.Column) -> F.Column:
    """The whole hour a zone-less timestamp falls in, computed from its fields (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_bookings(both: DataFrame) -> DataFrame:
    """Bookings and revenue per hour of booking time; every row counts however late it comes."""
    return (
        both.filter(F.col("booked_at").isNotNull())
        .groupBy(hour_start(F.col("booked_at")).alias("window_start"), "booking_type")
        .agg(rows().alias("bookings"), F.sum("price").cast("long").alias("revenue"))
    )


def daily_travel_counts(both: DataFrame) -> DataFrame:
    """Rows, revenue and priced rows per travel day and booking type (NULL day is a group)."""
    return both.groupBy("travel_date", "booking_type").agg(
        rows().alias("total_bookings"),
        F.sum("price").cast("long").alias("total_revenue"),
        F.count("price").alias("priced_rows"),
    )


SESSION_GAP = "30 minutes"  # rows exactly 30 minutes apart stay in one session


def booking_sessions(both: DataFrame) -> DataFrame:
    """Sessions of a customer's bookings separated by more than 30 quiet minutes.

    Without a watermark the session state is never evicted, so late rows still
    merge into the right session and the result does not depend on arrival
    order.
    """
    known = both.filter(F.col("customer_id").isNotNull() & F.col("booked_at").isNotNull())
    return known.groupBy("customer_id", F.session_window("booked_at", SESSION_GAP).alias("s")).agg(
        F.min("booked_at").alias("session_start"),
        F.max("booked_at").alias("session_end"),
        rows().alias("bookings"),
        F.count(F.when(F.col("booking_type") == "flight", 1)).alias("flight_rows"),
    )
