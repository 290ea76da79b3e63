"""Sold capacity against what exists: hotel rooms per night, aircraft seats per departure, double-booked guests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import rows
from skyledger.plans.analytics import hotel_nightly_occupancy


def hotel_capacity_utilisation(stays: DataFrame, hotel_rooms: DataFrame) -> DataFrame:
    """Occupied rooms per hotel night against the hotel's room count.

    Copies of a stay count once.  Hotels without a room count keep their
    nights, with NULL measures; a closed hotel (0 rooms) is overbooked by any
    stay but has no utilisation.
    """
    nights = hotel_nightly_occupancy(stays.dropDuplicates(["trip_id"]))
    occupied, rooms = F.col("rooms_occupied"), F.col("room_count")
    return nights.join(hotel_rooms.select("hotel_id", "room_count"), "hotel_id", "left").select(
        "hotel_id",
        "night",
        "rooms_occupied",
        "room_count",
        F.when(rooms > 0, occupied / rooms).alias("utilisation"),
        (occupied > rooms).alias("is_overbooked"),
    )


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Pairs of different stays of one customer that share at least one night.

    Two stays overlap when the later one begins on a night of the earlier one,
    so each stay's nights are joined to the check-in dates of the customer's
    other stays.  The join meets only pairs that do overlap, however many
    stays one customer has.
    """
    valid = (
        stays.filter(F.col("customer_id").isNotNull() & (F.col("check_out_date") > F.col("check_in_date")))
        .dropDuplicates(["trip_id"])
        .select("customer_id", "trip_id", "hotel_id", "check_in_date", "check_out_date")
    )
    earlier = valid.select(
        "customer_id",
        F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("first_shared_night"),
        F.struct("trip_id", "hotel_id", "check_in_date", "check_out_date").alias("a"),
    )
    later = valid.select(
        "customer_id",
        F.col("check_in_date").alias("first_shared_night"),
        F.struct("trip_id", "hotel_id", "check_out_date").alias("b"),
    )
    # stays that begin on the same day meet twice; the smaller trip counts as the earlier one
    in_order = (F.col("a.check_in_date") < F.col("first_shared_night")) | (F.col("a.trip_id") < F.col("b.trip_id"))
    end = F.least("a.check_out_date", "b.check_out_date")
    return (
        earlier.join(later, ["customer_id", "first_shared_night"])
        .filter(in_order)
        .select(
            "customer_id",
            F.least("a.trip_id", "b.trip_id").alias("first_trip_id"),
            F.greatest("a.trip_id", "b.trip_id").alias("second_trip_id"),
            "first_shared_night",
            F.datediff(end, "first_shared_night").alias("shared_nights"),
            (F.col("a.hotel_id") == F.col("b.hotel_id")).alias("same_hotel"),
        )
    )


def route_load_factor(flights: DataFrame, aircraft_seats: DataFrame) -> DataFrame:
    """Seats sold against seats offered per directed airport route.

    A departure sells each (trip, seat) once, however often the row is
    repeated or re-priced.  Its capacity is the largest of its rows' aircraft;
    a departure without a known capacity is counted as unrated and kept out
    of the sums.
    """
    departure = ["flight_number", "departure_date", "airport_src", "airport_dst"]
    capacities = aircraft_seats.filter("seat_capacity > 0").select("aircraft_id", "seat_capacity")
    seats = (
        flights.filter("departure_date IS NOT NULL")
        .join(capacities, "aircraft_id", "left")
        .groupBy(*departure, "trip_id", "seat_number")
        .agg(F.max("seat_capacity").alias("capacity"))
    )
    departures = seats.groupBy(*departure).agg(rows().alias("sold"), F.max("capacity").alias("capacity"))
    rated = F.col("capacity").isNotNull()
    per_route = departures.groupBy("airport_src", "airport_dst").agg(
        F.count(F.when(rated, 1)).alias("rated_departures"),
        F.count(F.when(~rated, 1)).alias("unrated_departures"),
        F.coalesce(F.sum(F.when(rated, F.col("sold"))), F.lit(0)).cast("long").alias("seats_sold"),
        F.coalesce(F.sum("capacity"), F.lit(0)).cast("long").alias("seats_offered"),
        F.max(F.col("sold") / F.col("capacity")).alias("peak_load_factor"),
        F.count(F.when(F.col("sold") > F.col("capacity"), 1)).alias("oversold_departures"),
    )
    return per_route.select(
        "airport_src",
        "airport_dst",
        "rated_departures",
        "unrated_departures",
        "seats_sold",
        "seats_offered",
        F.try_divide("seats_sold", "seats_offered").alias("load_factor"),
        "peak_load_factor",
        "oversold_departures",
    )
