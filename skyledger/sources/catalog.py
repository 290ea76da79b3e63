"""Declared schemas of the operational source tables and their readers.

Sources are always read with these declared schemas, never with an inferred
one: a source file whose types drift from the declaration fails the read
instead of silently changing the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column names, order and types of the operational booking system's tables.
SOURCE_DDL: dict[str, str] = {
    "airports": "airport_id BIGINT, airport_name STRING, city STRING, latitude DOUBLE, longitude DOUBLE",
    "aircrafts": "aircraft_id STRING, aircraft_name STRING, aircraft_iata STRING, aircraft_icao STRING",
    "airlines": (
        "airline_id BIGINT, airline_name STRING, country STRING, airline_iata STRING, "
        "airline_icao STRING, alias STRING"
    ),
    "hotel": (
        "hotel_id BIGINT, hotel_name STRING, hotel_address STRING, city STRING, country STRING, "
        "hotel_score DOUBLE"
    ),
    "customers": (
        "customer_id BIGINT, customer_first_name STRING, customer_family_name STRING, "
        "customer_gender STRING, customer_birth_date DATE, customer_country STRING, "
        "customer_phone_number BIGINT"
    ),
    "customer_extracts": (
        "customer_id BIGINT, customer_first_name STRING, customer_family_name STRING, "
        "customer_gender STRING, customer_birth_date DATE, customer_country STRING, "
        "customer_phone_number BIGINT, extracted_at TIMESTAMP_NTZ"
    ),
    "flight_bookings": (
        "trip_id BIGINT, flight_number STRING, seat_number STRING, customer_id BIGINT, "
        "airline_id BIGINT, aircraft_id STRING, airport_src BIGINT, airport_dst BIGINT, "
        "departure_time STRING, departure_date DATE, flight_duration STRING, travel_class STRING, "
        "price INT, booked_at TIMESTAMP_NTZ"
    ),
    "hotel_bookings": (
        "trip_id BIGINT, customer_id BIGINT, hotel_id BIGINT, check_in_date DATE, "
        "check_out_date DATE, price INT, breakfast_included BOOLEAN, booked_at TIMESTAMP_NTZ"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# Tables that describe the sources: capacities, the source's own catalogue and the log of its loads.
COMPANION_DDL: dict[str, str] = {
    "hotel_rooms": "hotel_id BIGINT, room_count INT",
    "aircraft_seats": "aircraft_id STRING, seat_capacity INT",
    "source_columns": (
        "table_name STRING, column_name STRING, ordinal_position INT, data_type STRING, "
        "character_maximum_length INT, is_nullable STRING"
    ),
    "booking_arrivals": "trip_id BIGINT, booking_type STRING, booked_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ",
}

# The customer attributes tracked by the history, in source order.
CUSTOMER_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "customer_first_name",
    "customer_family_name",
    "customer_gender",
    "customer_birth_date",
    "customer_country",
    "customer_phone_number",
)
CUSTOMER_ATTRIBUTES: tuple[str, ...] = CUSTOMER_COLUMNS[1:]

FLIGHT_SEAT_KEY: tuple[str, ...] = ("trip_id", "flight_number", "seat_number")


def source_schema(name: str) -> StructType:
    """The declared schema of source table ``name``."""
    return StructType.fromDDL(SOURCE_DDL.get(name) or COMPANION_DDL[name])


def source_path(source_dir: str, name: str) -> str:
    """Location of source table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(source_schema(name)).parquet(source_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several source tables, keyed by name."""
    return {name: read_source(spark, source_dir, name) for name in names}


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read source table ``name`` from a database over JDBC, typed as declared.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that executors run in parallel; rows
    stream in batches of ``fetchsize`` and never pass through the driver.
    Columns are selected by name and cast to the declared types, so a
    missing column fails the read.
    """
    options = dict(properties or {})
    options["fetchsize"] = str(fetchsize)
    reader = spark.read.options(**options)
    if partition_column is not None:
        df = reader.jdbc(
            url,
            name,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )
    else:
        df = reader.jdbc(url, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in source_schema(name).fields])
