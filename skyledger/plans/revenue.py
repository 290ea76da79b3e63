"""Where reported revenue comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import rows
from skyledger.sources.catalog import FLIGHT_SEAT_KEY


def reported_revenue_bridge(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per departure month, the flight fact's revenue split into real sales and three kinds of copies.

    The fact repeats a booking for each airline row with its id.  Further copies
    of an equal row, and a seat's earlier fares, are no sales either.  A seat's
    current row has the latest booking time, then the highest price, then the
    latest departure, NULLs lowest.  A NULL price counts as 0.
    """
    copies = airlines.groupBy("airline_id").agg(rows().alias("airline_rows"))
    distinct = flights.groupBy(*flights.columns).agg(rows().alias("copies"))  # equal rows meet before any shuffle
    latest = Window.partitionBy(*FLIGHT_SEAT_KEY).orderBy(*[F.col(c).desc_nulls_last() for c in ("booked_at", "price", "departure_date")])
    priced = distinct.withColumn("current", F.row_number().over(latest) == 1).join(copies, "airline_id", "left").select(
        F.year("departure_date").alias("year"), F.month("departure_date").alias("month"), "current", "copies",
        F.coalesce("airline_rows", F.lit(1)).alias("airline_rows"), F.coalesce("price", F.lit(0)).cast("long").alias("price"),
    )
    price, times = F.col("price"), F.col("copies") * F.col("airline_rows")
    return priced.groupBy("year", "month").agg(
        F.sum(times).alias("reported_bookings"),
        F.sum(price * times).alias("reported_revenue"),
        F.sum(price * F.col("copies") * (F.col("airline_rows") - 1)).alias("airline_copies_revenue"),
        F.sum(price * (F.col("copies") - 1)).alias("repeated_rows_revenue"),
        F.sum(F.when(F.col("current"), 0).otherwise(price)).alias("superseded_revenue"),
        F.sum(F.when(F.col("current"), price).otherwise(0)).alias("sold_revenue"),
        F.count_if("current").alias("seats_sold"),
    )
