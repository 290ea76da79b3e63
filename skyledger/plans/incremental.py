"""Incremental warehouse refresh: process only booking files that arrived since the last run.

Booking files land in ``<landing_dir>/flight_bookings/`` and
``<landing_dir>/hotel_bookings/``; the reference sources (airports,
aircrafts, airlines, hotel, customers, customer_extracts) are read from
``reference_dir`` on every run.

Each run:

1. lists the landed files and keeps those not yet recorded as processed;
2. appends their rows, unchanged, to the received bookings, which lie in the
   same buckets of trip ids as the facts; earlier rows are never rewritten;
3. brings the customer history up to date (only new extracts are applied);
4. merges per-day partial totals of the new rows into the stored ones; when the
   airlines changed (which can change how many fact rows a booking yields) they
   are recomputed from all rows instead;
5. writes the facts' buckets that have new bookings, reading only those buckets
   of the received ones (see ``plans.facts``), and
6. publishes the nine tables and the new processing state in one commit.

A run that stops before its commit leaves the previous state; the next run
sees the same files as new again, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from skyledger.plans import facts
from skyledger.plans import history as hist
from skyledger.plans.refresh import PARTIALS, publish_warehouse
from skyledger.plans.warehouse import booking_partials, merge_partials
from skyledger.sources.buckets import bucket_of, bucket_width
from skyledger.sources.catalog import read_sources, source_schema
from skyledger.sources.tables import latest_entry, new_version, table_path

BOOKING_TABLES = ("flight_bookings", "hotel_bookings")
REFERENCE_TABLES = ("airports", "aircrafts", "airlines", "hotel", "customers", "customer_extracts")


def landed_files(spark: SparkSession, landing_dir: str, table: str) -> list[str]:
    """Parquet files currently in the landing folder of ``table`` (listing only)."""
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(f"{landing_dir}/{table}")
            .select("path")
        )
        return sorted(r["path"] for r in listing.collect())
    except AnalysisException:
        return []


def received_bookings(spark: SparkSession, root: str, table: str, runs: list[str]) -> DataFrame:
    """The bookings that ``runs`` received, with their ``run`` and ``bucket``; filters on these skip whole folders."""
    schema = source_schema(table)
    if not runs:
        return spark.createDataFrame([], StructType([*schema.fields]).add("run", StringType()).add("bucket", LongType()))
    stored = StructType([*schema.fields]).add("run", StringType()).add("bucket", LongType())
    return spark.read.schema(stored).parquet(f"{root}/bookings/{table}").filter(F.col("run").isin(runs))


def incremental_refresh(
    spark: SparkSession, reference_dir: str, landing_dir: str, root: str, bucket_rows: int = facts.BUCKET_ROWS
) -> dict[str, DataFrame]:
    """Run one incremental refresh; return the nine published tables."""
    state = latest_entry(spark, root)
    note = state["note"] if state else {t: {"processed": [], "runs": []} for t in BOOKING_TABLES}
    run = new_version()
    src = read_sources(spark, reference_dir, REFERENCE_TABLES)
    new, changes = {}, {}
    for fact_name, fact in facts.FACTS.items():
        table = fact.source
        done = set(note[table]["processed"])
        files = [f for f in landed_files(spark, landing_dir, table) if f not in done]
        if files:
            landed = spark.read.schema(source_schema(table)).parquet(*files)
            # The first run with bookings decides the width of the buckets for good.
            width = note[table].setdefault("width", bucket_width(landed, "trip_id", bucket_rows))
            landed.withColumn("bucket", bucket_of("trip_id", width)).write.partitionBy("bucket").parquet(
                f"{root}/bookings/{table}/run={run}"
            )
            note[table]["processed"].extend(files)
            note[table]["runs"].append(run)
        received = received_bookings(spark, root, table, note[table]["runs"])
        new[table] = received.filter(F.col("run") == run)
        new_buckets = {r["bucket"] for r in new[table].select("bucket").distinct().collect()}
        src[table] = received.drop("run", "bucket")

        def touched(buckets: set[int] | None, received: DataFrame = received) -> DataFrame:
            some = received if buckets is None else received.filter(F.col("bucket").isin(sorted(buckets)))
            return some.drop("run", "bucket")

        changes[fact_name] = facts.Changes(new_buckets, touched, note[table].get("width", 1))

    history = hist.replay_customer_history(spark, f"{root}/history", src["customers"], src["customer_extracts"])
    airlines = facts.table_digests({"airlines": src["airlines"]})
    if state and note["airlines"] == airlines:
        old = spark.read.parquet(table_path(root, PARTIALS, state["version"]))
        partials = merge_partials(old, booking_partials(new["flight_bookings"], new["hotel_bookings"], src["airlines"]))
    else:
        partials = booking_partials(src["flight_bookings"], src["hotel_bookings"], src["airlines"])
    note["airlines"] = airlines
    return publish_warehouse(spark, root, src, history, partials, note, bucket_rows, changes)
