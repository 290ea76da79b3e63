"""Transaction facts that a refresh keeps up to date bucket by bucket.

A bucket is a range of trip ids (see ``sources.buckets``).  It is written again
only when its bookings changed, when a dimension that the fact refers to
changed (its keys may have moved), or when the calendar grew and the bucket has
dates that lay outside it.  Surrogate keys still equal those of a full build,
because the segments' offsets number all buckets in order.

The state of a fact is kept in the commit note: the buckets' width, a digest of
each bucket's bookings and of each dimension, and the segments.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.codes import Values, few_texts
from skyledger.operators.keys import with_row_position
from skyledger.plans import warehouse
from skyledger.sources.buckets import bucket_of, bucket_width, read_buckets, replace_buckets, write_buckets

BUCKET_ROWS = 5_000_000
Bounds = tuple[_dt.date | None, _dt.date | None]


@dataclass(frozen=True)
class Fact:
    source: str
    key: str
    order_by: tuple[str, ...]
    dimensions: tuple[str, ...]
    dates: tuple[str, ...]
    rows: Callable[..., DataFrame]
    ddl: str
    keys: dict[str, str]  # key column -> its dimension
    texts: tuple[str, ...] = ()  # columns with few values


@dataclass(frozen=True)
class Changes:
    """What is known of new bookings: their buckets, a reader of whole buckets (None: of all), and the buckets' width."""

    buckets: set[int]
    read: Callable[[set[int] | None], DataFrame]
    width: int


FACTS = {
    "fct_flight_bookings": Fact(
        "flight_bookings", "flight_booking_key", ("trip_id", "flight_number", "seat_number"),
        ("dim_customer", "dim_airline", "dim_aircraft", "dim_airport"), ("departure_date",), warehouse.flight_fact_rows,
        "trip_id BIGINT, flight_number STRING, seat_number STRING, customer_key BIGINT, airline_key BIGINT, "
        "aircraft_key BIGINT, airport_src_key BIGINT, airport_dst_key BIGINT, departure_date_key INT, "
        "departure_time STRING, flight_duration STRING, travel_class STRING, price INT",
        {"customer_key": "dim_customer", "airline_key": "dim_airline", "aircraft_key": "dim_aircraft", "airport_src_key": "dim_airport",
         "airport_dst_key": "dim_airport", "departure_date_key": "dim_date"},
        ("departure_time", "flight_duration", "travel_class"),
    ),
    "fct_hotel_bookings": Fact(
        "hotel_bookings", "hotel_booking_key", ("trip_id",), ("dim_customer", "dim_hotel"), ("check_in_date", "check_out_date"),
        warehouse.hotel_fact_rows,
        "trip_id BIGINT, customer_key BIGINT, hotel_key BIGINT, check_in_date_key INT, check_out_date_key INT, "
        "price INT, breakfast_included BOOLEAN, stay_duration_days INT",
        {"customer_key": "dim_customer", "hotel_key": "dim_hotel", "check_in_date_key": "dim_date", "check_out_date_key": "dim_date"},
    ),
}


def _digest(df: DataFrame) -> list[Column]:
    """Row count and two sums over row hashes: equal for equal rows in any order."""
    row = F.xxhash64(*df.columns)
    half = (1 << 32) - 1
    return [
        F.count(F.lit(1)).alias("n"), F.sum(row.bitwiseAND(half)).alias("low"), F.sum(F.shiftrightunsigned(row, 32)).alias("high")
    ]


def table_digests(tables: dict[str, DataFrame]) -> dict[str, list[int]]:
    """A digest of each table's rows, in one job."""
    parts = [df.agg(*_digest(df)).withColumn("name", F.lit(name)) for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["name"]: [r["n"], r["low"], r["high"]] for r in union.collect()}


def bucket_digests(bookings: DataFrame, fact: Fact, width: int, bounds: Bounds) -> dict[str, list]:
    """Per bucket a digest of its bookings, and whether they have dates outside the calendar."""
    lo, hi = (F.lit(b).cast("date") for b in bounds)
    outside = F.lit(False)
    for date in fact.dates:
        outside = outside | F.coalesce((F.col(date) < lo) | (F.col(date) > hi), F.lit(False))
    found = bookings.groupBy(bucket_of("trip_id", width).alias("bucket")).agg(*_digest(bookings), F.max(outside).alias("outside"))
    return {str(r["bucket"]): [r["n"], r["low"], r["high"], r["outside"]] for r in found.collect()}


def known_values(fact: Fact, rows: DataFrame, digests: dict[str, list[int]], bounds: Bounds) -> Values:
    """The values that the fact's keys can have, by the rows of their dimensions, and those of its short texts."""
    first, last = (int(f"{b:%Y%m%d}") if b else 0 for b in bounds)
    days = range(first, last + 1) if all(bounds) else range(0)
    keys = {column: days if d == "dim_date" else range(1, digests[d][0] + 1) for column, d in fact.keys.items()}
    return {**keys, **few_texts(rows, fact.texts)}


def refresh_fact(
    spark: SparkSession,
    root: str,
    name: str,
    version: str,
    bookings: DataFrame,
    dims: dict[str, DataFrame],
    digests: dict[str, list[int]],
    bounds: Bounds,
    state: dict | None,
    bucket_rows: int = BUCKET_ROWS,
    changes: Changes | None = None,
) -> dict:
    """Write the changed buckets of fact ``name`` as ``version`` and return its new state.

    Without ``changes`` the bookings' digests tell which buckets changed.  With
    them, ``bookings`` is not read as a whole.
    """
    fact = FACTS[name]
    dimensions = {d: digests[d] for d in fact.dimensions}
    days = [str(b) for b in bounds]
    if changes:
        width = changes.width
    else:
        width = state["width"] if state else bucket_width(bookings, "trip_id", bucket_rows)
    everything = state is None or state["dimensions"] != dimensions
    old = {} if everything else state["buckets"]
    moved = {b for b, d in old.items() if d[3]} if not everything and state["calendar"] != days else set()
    if changes is None:
        now = bucket_digests(bookings, fact, width, bounds)
        changed = {b for b in now.keys() | old.keys() if now.get(b) != old.get(b)} | moved
        chosen = None if everything else {int(b) for b in changed}
        rows = bookings if everything else bookings.filter(bucket_of("trip_id", width).isin(sorted(chosen)))
    else:
        chosen = None if everything else changes.buckets | {int(b) for b in moved}
        rows = changes.read(chosen)
        now = {b: d for b, d in old.items() if int(b) not in (chosen or ())} | bucket_digests(rows, fact, width, bounds)
    segments = []
    if chosen is None or chosen:
        tables = [dims[d] for d in (*fact.dimensions, "dim_date")]
        size = sum(d[0] for b, d in now.items() if chosen is None or int(b) in chosen)
        values = known_values(fact, rows, digests, bounds)
        segments = write_buckets(fact.rows(with_row_position(rows), *tables), f"{root}/{name}", version, width, fact.order_by, size, values)
    segments = replace_buckets(state["segments"] if state else [], segments, chosen)
    return {"width": width, "buckets": now, "dimensions": dimensions, "calendar": days, "segments": segments}


def read_fact(spark: SparkSession, root: str, name: str, state: dict) -> DataFrame:
    """The fact with its surrogate key."""
    fact = FACTS[name]
    return read_buckets(spark, f"{root}/{name}", state["segments"], StructType.fromDDL(fact.ddl), fact.key)


def row_count(state: dict) -> int:
    return sum(segment[4] for segment in state["segments"])


def stored_folders(root: str, name: str, state: dict) -> set[str]:
    """The bucket folders that a state of the fact reads."""
    return {f"{root}/{name}/version={version}/bucket={bucket}" for bucket, _, version, _, _ in state["segments"]}
