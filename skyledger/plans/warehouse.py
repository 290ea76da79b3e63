"""Star schema of the travel warehouse: six dimensions and three facts.

Every builder is a pure function of DataFrames; the job layer decides where
results are written.  Surrogate keys are gap-free and ordered (see
``operators.keys``), so they are not stable between runs: a new low id shifts
every later key, which is why a refresh rebuilds and publishes dimensions and
facts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import rows
from skyledger.operators.dimensions import calendar_dimension, type1_dimension, type2_dimension
from skyledger.operators.keys import ROW_POSITION, with_bounded_row_number, with_row_position, with_surrogate_key
from skyledger.operators.lookups import lookup_growing_key, lookup_key
from skyledger.sources.catalog import CUSTOMER_ATTRIBUTES

WAREHOUSE_TABLES: tuple[str, ...] = (
    "dim_date",
    "dim_customer",
    "dim_airline",
    "dim_aircraft",
    "dim_airport",
    "dim_hotel",
    "fct_flight_bookings",
    "fct_hotel_bookings",
    "fct_daily_bookings",
)


def dim_aircraft(aircrafts: DataFrame) -> DataFrame:
    """Aircraft types keyed in binary text order of ``aircraft_id`` ('10' < '9' < 'A')."""
    src = aircrafts.select("aircraft_id", "aircraft_name", "aircraft_iata", "aircraft_icao")
    return type1_dimension(src, "aircraft_key", ["aircraft_id"])


def dim_airline(airlines: DataFrame) -> DataFrame:
    """Airlines keyed by ``airline_id``; repeated ids stay separate rows."""
    src = airlines.select("airline_id", "airline_name", "country", "airline_iata", "airline_icao", "alias")
    return type1_dimension(src, "airline_key", ["airline_id"])


def dim_airport(airports: DataFrame) -> DataFrame:
    src = airports.select("airport_id", "airport_name", "city", "latitude", "longitude")
    return type1_dimension(src, "airport_key", ["airport_id"])


def dim_hotel(hotel: DataFrame) -> DataFrame:
    src = hotel.select("hotel_id", "hotel_name", "hotel_address", "city", "country", "hotel_score")
    return type1_dimension(src, "hotel_key", ["hotel_id"])


def booking_date_bounds(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """One row (lo, hi): the earliest departure or check-in, the latest departure or check-out.

    Check-out never lowers the range and check-in never raises it.  Both tables
    feed one aggregate, which Spark computes partially per task.
    """
    ends = flights.select(F.col("departure_date").alias("lo"), F.col("departure_date").alias("hi")).unionByName(
        stays.select(F.col("check_in_date").alias("lo"), F.col("check_out_date").alias("hi"))
    )
    return ends.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def dim_date(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Gap-free calendar over the booking dates, keyed by yyyymmdd."""
    return calendar_dimension(booking_date_bounds(flights, stays))


def dim_customer(history: DataFrame) -> DataFrame:
    """Type 2 customer dimension over the customer history."""
    return type2_dimension(history, "customer_key", "customer_id", CUSTOMER_ATTRIBUTES)


def current_customers(dim_customer_df: DataFrame) -> DataFrame:
    return dim_customer_df.filter(F.col("is_current"))


FLIGHT_FACT_COLUMNS = (
    "trip_id",
    "flight_number",
    "seat_number",
    "customer_key",
    "airline_key",
    "aircraft_key",
    "airport_src_key",
    "airport_dst_key",
    "departure_date_key",
    "departure_time",
    "flight_duration",
    "travel_class",
    "price",
)


def flight_fact_rows(
    flights: DataFrame,
    dim_customer_df: DataFrame,
    dim_airline_df: DataFrame,
    dim_aircraft_df: DataFrame,
    dim_airport_df: DataFrame,
    dim_date_df: DataFrame,
) -> DataFrame:
    """Flight bookings with natural ids swapped for surrogate keys, not yet numbered."""
    f = lookup_key(flights, dim_airline_df, "airline_id", "airline_id", "airline_key", "airline_key")
    f = lookup_key(f, dim_aircraft_df, "aircraft_id", "aircraft_id", "aircraft_key", "aircraft_key")
    f = lookup_key(f, dim_airport_df, "airport_src", "airport_id", "airport_key", "airport_src_key")
    f = lookup_key(f, dim_airport_df, "airport_dst", "airport_id", "airport_key", "airport_dst_key")
    f = lookup_key(f, dim_date_df, "departure_date", "full_date", "date_key", "departure_date_key")
    # Customers come last: their number grows, and rows that have to be shuffled for them are narrower by now.
    f = lookup_growing_key(f, flights, current_customers(dim_customer_df), "customer_id", "customer_key")
    return f.select(*FLIGHT_FACT_COLUMNS, *(c for c in f.columns if c == ROW_POSITION))


def fct_flight_bookings(flights, dim_customer_df, dim_airline_df, dim_aircraft_df, dim_airport_df, dim_date_df):
    """One row per booked seat (repeats kept), numbered by seat key then all columns."""
    rows_ = flight_fact_rows(with_row_position(flights), dim_customer_df, dim_airline_df, dim_aircraft_df, dim_airport_df, dim_date_df)
    return with_surrogate_key(rows_, "flight_booking_key", ["trip_id", "flight_number", "seat_number"])


HOTEL_FACT_COLUMNS = (
    "trip_id",
    "customer_key",
    "hotel_key",
    "check_in_date_key",
    "check_out_date_key",
    "price",
    "breakfast_included",
    "stay_duration_days",
)


def hotel_fact_rows(stays: DataFrame, dim_customer_df: DataFrame, dim_hotel_df: DataFrame, dim_date_df: DataFrame):
    s = lookup_key(stays, dim_date_df, "check_in_date", "full_date", "date_key", "check_in_date_key")
    s = lookup_key(s, dim_date_df, "check_out_date", "full_date", "date_key", "check_out_date_key")
    s = lookup_growing_key(s, stays, dim_hotel_df, "hotel_id", "hotel_key")
    s = lookup_growing_key(s, stays, current_customers(dim_customer_df), "customer_id", "customer_key")
    s = s.withColumn("stay_duration_days", F.datediff("check_out_date", "check_in_date").cast("int"))
    return s.select(*HOTEL_FACT_COLUMNS, *(c for c in s.columns if c == ROW_POSITION))


def fct_hotel_bookings(stays, dim_customer_df, dim_hotel_df, dim_date_df):
    """One row per stay (repeats kept) with the nights stayed, numbered by trip id then all columns."""
    rows_ = hotel_fact_rows(with_row_position(stays), dim_customer_df, dim_hotel_df, dim_date_df)
    return with_surrogate_key(rows_, "hotel_booking_key", ["trip_id"])


def booking_partials(flights: DataFrame, stays: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per travel day and booking type: fact rows, revenue, priced rows and the latest date that the bookings reach.

    A flight yields one fact row per airline row with its id (at least one), so
    its contribution is weighted by that number and no fact has to be built.  A
    stay counts on its check-in day.  Partials of different rows can be merged.
    """
    copies = airlines.groupBy("airline_id").agg(rows().alias("_m"))
    f = flights.join(copies, "airline_id", "left").select(
        F.col("departure_date").alias("travel_date"), F.lit("flight").alias("booking_type"),
        F.coalesce("_m", F.lit(1)).alias("_m"), "price", F.col("departure_date").alias("last_date"),
    )
    h = stays.select(
        F.col("check_in_date").alias("travel_date"), F.lit("hotel").alias("booking_type"),
        F.lit(1).cast("long").alias("_m"), "price", F.col("check_out_date").alias("last_date"),
    )
    return f.unionByName(h).groupBy("travel_date", "booking_type").agg(
        F.sum("_m").cast("long").alias("fact_rows"),
        F.sum(F.col("price") * F.col("_m")).cast("long").alias("revenue"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("_m"))).cast("long").alias("priced_rows"),
        F.max("last_date").alias("last_date"),
    )


def merge_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("travel_date", "booking_type").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("fact_rows", "revenue", "priced_rows")], F.max("last_date").alias("last_date")
    )


def partials_date_bounds(partials: DataFrame) -> DataFrame:
    """The calendar's bounds as ``booking_date_bounds`` gives them, without reading the bookings again."""
    return partials.agg(F.min("travel_date").alias("lo"), F.max("last_date").alias("hi"))


def fct_daily_bookings(partials: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Bookings, revenue and mean price per travel day and booking type.

    Days outside the calendar share a NULL key.  The size is bounded by the
    calendar, so a plain window numbers the rows.
    """
    keyed = partials.join(dim_date_df.select(F.col("full_date").alias("travel_date"), "date_key"), "travel_date", "left")
    daily = keyed.groupBy("date_key", "booking_type").agg(
        F.sum("fact_rows").cast("long").alias("total_bookings"),
        F.sum("revenue").cast("long").alias("total_revenue"),
        F.try_divide(F.sum("revenue").cast("double"), F.sum("priced_rows")).cast("double").alias("avg_price"),
    )
    return with_bounded_row_number(daily, "daily_booking_key", ["date_key", "booking_type"])
