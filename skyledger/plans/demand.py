"""Demand: how months fill up, which airports connect flights, and where customers may fly next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import rows
from skyledger.functions.parsing import duration_minutes
from skyledger.sources.catalog import FLIGHT_SEAT_KEY

PACE_WEEKS = 26
_HOUR = 3600
_DAY = 24 * _HOUR
_SCORES_AT_ONCE = 2_000_000  # of customers and airports, in one task's memory


def booking_pace(flights: DataFrame) -> DataFrame:
    """Seats of each departure month booked 0 to 26 weeks before it begins, against the same month a year earlier.

    A seat counts from its earliest booking time, so repeated and re-priced rows
    change nothing.  Rows without a departure date or booking time are left out.
    """
    seats = flights.filter("departure_date is not null and booked_at is not null").groupBy(
        F.trunc("departure_date", "month").alias("departure_month"), *FLIGHT_SEAT_KEY
    ).agg(F.min("booked_at").alias("booked_at"))
    # A seat booked d days before the month counts at every week w with 7 * w < d.
    weeks = F.floor((F.datediff("departure_month", F.to_date("booked_at")) - 1) / 7)
    by_week = seats.groupBy("departure_month", F.least(weeks, F.lit(PACE_WEEKS)).alias("first_week")).agg(rows().alias("n"))
    pace = (
        by_week.withColumn("weeks_before", F.explode(F.sequence(F.lit(0), F.lit(PACE_WEEKS))))
        .groupBy("departure_month", "weeks_before")
        .agg(
            F.sum(F.when(F.col("first_week") >= F.col("weeks_before"), F.col("n")).otherwise(0)).alias("seats_booked"),
            F.sum("n").alias("final_seats"),
        )
    )
    year_before = pace.select(
        F.add_months("departure_month", 12).alias("departure_month"), "weeks_before", F.col("seats_booked").alias("seats_year_before")
    )
    return pace.join(year_before, ["departure_month", "weeks_before"], "left").select(
        "departure_month", "weeks_before", "seats_booked", "final_seats",
        (F.col("seats_booked") / F.col("final_seats")).alias("fill_share"), "seats_year_before",
        F.try_divide(F.col("seats_booked").cast("double"), F.col("seats_year_before")).alias("pace"),
    )


def airport_connections(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Pairs of flights at each airport that a passenger can change between, 60 to 360 minutes after arriving.

    A flight back to where the first one began is no connection.  Flights are
    counted within ranges of time, never paired: departures lie in the day of an
    arrival or the next one, so each is put into two days and a busy airport's
    flights are spread over its days.
    """
    clock = F.split("departure_time", ":")
    of_day = clock[0].cast("long") * _HOUR + clock[1].cast("long") * 60 + clock[2].cast("long")
    departure = F.datediff("departure_date", F.lit("1970-01-01").cast("date")).cast("long") * _DAY + of_day
    flown = flights.select(
        "flight_number", "airport_src", "airport_dst", departure.alias("leaves"), duration_minutes("flight_duration").alias("minutes")
    ).dropna(subset=["leaves", "minutes"]).distinct()
    arrivals = flown.select(
        F.col("airport_dst").alias("airport_id"), F.col("airport_src").alias("other"),
        (F.col("leaves") + F.col("minutes") * 60).cast("long").alias("at"), F.lit(0).cast("long").alias("departs"),
    ).withColumn("day", F.floor(F.col("at") / _DAY))
    departures = flown.select(
        F.col("airport_src").alias("airport_id"), F.col("airport_dst").alias("other"), F.col("leaves").alias("at"), F.lit(1).cast("long").alias("departs")
    )
    day = F.floor(F.col("at") / _DAY)
    events = arrivals.unionByName(departures.withColumn("day", F.explode(F.array(day - 1, day))))
    soon = Window.partitionBy("airport_id", "day").orderBy("at").rangeBetween(_HOUR, 6 * _HOUR)
    back = Window.partitionBy("airport_id", "day", "other").orderBy("at").rangeBetween(_HOUR, 6 * _HOUR)
    onward = F.coalesce(F.sum("departs").over(soon), F.lit(0)) - F.coalesce(F.sum("departs").over(back), F.lit(0))
    arriving = events.withColumn("onward", onward).filter("departs = 0").groupBy("airport_id").agg(
        rows().alias("arriving_flights"), F.sum("onward").alias("connections"), F.count_if(F.col("onward") == 0).alias("stranded_arrivals")
    )
    leaving = departures.groupBy("airport_id").agg(rows().alias("departing_flights"))
    counts = ("arriving_flights", "departing_flights", "connections", "stranded_arrivals")
    found = airports.select("airport_id").join(arriving, "airport_id", "left").join(leaving, "airport_id", "left")
    return found.select("airport_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def destination_recommendations(flights: DataFrame, airports: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` airports that each customer has not flown to and that customers with the same destinations fly to most.

    Two airports are alike by the customers who visited both, over the root of
    the product of each one's visitors.  An airport's score is the sum of its
    likeness to all that the customer visited.  The likeness table has at most
    one row for two airports, whatever the number of customers, so every task
    gets it whole.  A customer stays one row until the best airports are
    chosen: the scores of all others are never shuffled or sorted.
    """
    visited = flights.select("customer_id", F.col("airport_dst").alias("airport_id")).dropna().distinct().join(
        F.broadcast(airports.select("airport_id").distinct()), "airport_id", "left_semi"
    )
    lists = visited.groupBy("customer_id").agg(F.sort_array(F.collect_list("airport_id")).alias("seen"))  # at most all airports
    pairs = lists.select(F.explode("seen").alias("a"), "seen").select("a", F.explode("seen").alias("b"))
    ids, likeness = _likeness(pairs.groupBy("a", "b").agg(rows().alias("n")).toArrow())

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, _SCORES_AT_ONCE // max(1, len(ids)))
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                yield _best_unseen(batch.slice(first, at_once), ids, likeness, k)

    return lists.mapInArrow(best, "customer_id long, rank int, airport_id long, score double")


def _likeness(both: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The visited airports' ids, ascending, and the likeness of each two; ``both`` has the visitors ``n`` of ``a`` and ``b``."""
    ids = np.unique(both["a"].to_numpy())
    shared = np.zeros((len(ids), len(ids)))
    shared[np.searchsorted(ids, both["a"].to_numpy()), np.searchsorted(ids, both["b"].to_numpy())] = both["n"].to_numpy()
    visitors = shared.diagonal()
    return ids, shared / np.sqrt(np.outer(visitors, visitors))


def _best_unseen(customers: pa.RecordBatch, ids: np.ndarray, likeness: np.ndarray, k: int) -> pa.RecordBatch:
    """Up to ``k`` rows for each customer: the airports not in ``seen`` with the highest scores, ties to the smaller id."""
    seen = np.zeros((customers.num_rows, len(ids)))
    row = np.repeat(np.arange(customers.num_rows), customers["seen"].value_lengths().to_numpy())
    seen[row, np.searchsorted(ids, customers["seen"].flatten().to_numpy())] = 1
    millionths = np.floor(seen @ likeness * 1e6 + 0.5)
    millionths[seen > 0] = 0
    everyone = np.arange(customers.num_rows)
    found = []
    for rank in range(1, min(k, len(ids)) + 1):
        airport = millionths.argmax(axis=1)  # the first of equal ones
        score = millionths[everyone, airport]
        there = score > 0
        found.append((everyone[there], np.full(there.sum(), rank, np.int32), ids[airport[there]], score[there] / 1e6))
        millionths[everyone, airport] = 0
    customer, rank, airport, score = (np.concatenate(column) for column in zip(*found))
    columns = [customers["customer_id"].take(pa.array(customer)), pa.array(rank), pa.array(airport), pa.array(score)]
    return pa.RecordBatch.from_arrays(columns, ["customer_id", "rank", "airport_id", "score"])
