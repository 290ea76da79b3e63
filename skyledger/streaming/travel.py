"""The booking streams of the travel warehouse, as ``(spark, source_dir)`` jobs.

Each job keeps its output, checkpoint and state under the shared folder, so
calling it again resumes from its checkpoint: input already consumed is not
read again, and rows are never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import history as hist
from skyledger.sources.catalog import CUSTOMER_COLUMNS, read_source, source_schema
from skyledger.sources.tables import new_version, read_published
from skyledger.sources.workspace import job_root
from skyledger.streaming import jobs as sj


def _area(spark: SparkSession, source_dir: str, job: str) -> tuple[str, str]:
    root = job_root(spark, source_dir, "streams") + "/" + job
    return root + "/output", root + "/checkpoint"


def _both(spark: SparkSession, source_dir: str, flight_cols: dict, stay_cols: dict) -> DataFrame:
    return sj.booking_streams(
        sj.read_stream(spark, source_dir, "flight_bookings"),
        sj.read_stream(spark, source_dir, "hotel_bookings"),
        flight_cols,
        stay_cols,
    )


def streaming_ingest_flight_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the flight booking stream to a staging table, exactly once."""
    out, ck = _area(spark, source_dir, "ingest_flight_bookings")
    return sj.ingest(spark, sj.read_stream(spark, source_dir, "flight_bookings"), out, ck)


def streaming_dedup_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of every distinct flight booking row in the stream."""
    out, ck = _area(spark, source_dir, "dedup_flight_bookings")
    return sj.dedup(spark, sj.read_stream(spark, source_dir, "flight_bookings"), out, ck)


def streaming_hourly_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and revenue per booking hour for both streams, late rows included."""
    out, ck = _area(spark, source_dir, "hourly_bookings")
    cols = {"booked_at": F.col("booked_at"), "price": F.col("price")}
    sj.publish_each_batch(sj.hourly_bookings(_both(spark, source_dir, cols, cols)), out, "hourly_bookings", ck)
    return read_published(spark, out, "hourly_bookings")


def streaming_daily_travel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per travel day and booking type: rows, revenue and priced rows, kept current."""
    out, ck = _area(spark, source_dir, "daily_travel_counts")
    both = _both(
        spark,
        source_dir,
        {"travel_date": F.col("departure_date"), "price": F.col("price")},
        {"travel_date": F.col("check_in_date"), "price": F.col("price")},
    )
    sj.publish_each_batch(sj.daily_travel_counts(both), out, "daily_travel_counts", ck)
    return read_published(spark, out, "daily_travel_counts")


def streaming_booking_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer activity sessions over both booking streams (30 quiet minutes split them)."""
    out, ck = _area(spark, source_dir, "booking_sessions")
    cols = {"customer_id": F.col("customer_id"), "booked_at": F.col("booked_at")}
    sessions = sj.booking_sessions(_both(spark, source_dir, cols, cols)).select(
        "customer_id", "session_start", "session_end", "bookings", "flight_rows"
    )
    sj.publish_each_batch(sessions, out, "booking_sessions", ck)
    return read_published(spark, out, "booking_sessions")


def streaming_customer_snapshot(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply customer extracts to a history as they stream in.

    Stream batches land in an inbox (one folder per micro-batch id, rewritten
    whole on a replay, so a restart cannot double them).  When the available
    input is consumed, the history is replayed from all extracts received so
    far, so rows of one extract may arrive in any order and in several batches.
    """
    area = job_root(spark, source_dir, "streams") + "/customer_snapshot"
    inbox, ck = area + "/inbox", area + "/checkpoint"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{inbox}/batch_id={batch_id}")

    stream = sj.read_stream(spark, source_dir, "customer_extracts", max_files_per_trigger)
    sj.run(stream.writeStream.option("checkpointLocation", ck).foreachBatch(sink))
    received = spark.read.schema(source_schema("customer_extracts")).parquet(f"{inbox}/batch_id=*")
    batches = [
        (t, received.filter(F.col("extracted_at") == F.lit(t).cast("timestamp_ntz")).select(*CUSTOMER_COLUMNS))
        for t in hist.extract_times(received)
    ]
    first = (hist.FIRST_LOAD_TIME, read_source(spark, source_dir, "customers").select(*CUSTOMER_COLUMNS))
    history_root = f"{area}/history/{new_version()}"
    return hist.apply_batches(spark, history_root, [first, *batches])
