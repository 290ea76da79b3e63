"""Capacity, churn, price mix, key audit, late rows and constrained loads over made-up rows, worked out by hand."""

import datetime as dt

import pytest

from compare import rows_of
from skyledger import jobs
from skyledger.plans import arrivals, capacity, customers, key_audit, reports
from skyledger.sources.catalog import COMPANION_DDL, SOURCE_TABLES, source_schema
from skyledger.sources.constraints import load_under_constraints
from skyledger.sources.staging import staging_table


def day(n):
    return dt.date(2024, 1, n)


def stay(trip, customer, hotel, start, end, booked=None):
    return (trip, customer, hotel, start and day(start), end and day(end), 10, None, booked)


def test_hotel_nights_against_rooms(spark):
    stays = spark.createDataFrame(
        [stay(1, 1, 7, 1, 3), stay(1, 1, 7, 1, 3), stay(2, 2, 7, 2, 3), stay(3, 3, 8, 1, 2), stay(4, 4, 9, 1, 2),
         stay(5, 5, None, 1, 2), stay(6, 5, 7, 3, 3), stay(7, 5, 7, None, 3)],
        source_schema("hotel_bookings"),
    )
    rooms = spark.createDataFrame([(7, 1), (8, 0)], source_schema("hotel_rooms"))
    got = capacity.hotel_capacity_utilisation(stays, rooms)
    assert rows_of(got) == rows_of(spark.createDataFrame(
        [(7, day(1), 1, 1, 1.0, False), (7, day(2), 2, 1, 2.0, True), (8, day(1), 1, 0, None, True), (9, day(1), 1, None, None, None)],
        got.schema,
    ))


def test_overlapping_stays(spark):
    stays = spark.createDataFrame(
        [stay(5, 1, 7, 1, 5), stay(5, 1, 7, 1, 5), stay(2, 1, 8, 3, 9), stay(3, 1, None, 3, 4), stay(4, 1, 7, 9, 10),
         stay(6, 2, 7, 1, 5), stay(8, None, 7, 1, 5), stay(9, None, 7, 1, 5), stay(10, 2, 7, 4, 4)],
        source_schema("hotel_bookings"),
    )
    got = [tuple(r) for r in capacity.overlapping_stays(stays).orderBy("first_trip_id", "second_trip_id").collect()]
    assert got == [(1, 2, 3, day(3), 1, None), (1, 2, 5, day(3), 2, False), (1, 3, 5, day(3), 1, None)]


def seat(trip, number, aircraft, flight="F1", date=1, dst=2):
    return (trip, flight, number, 1, 1, aircraft, 1, dst, None, date and day(date), None, None, 5, None)


def test_route_load_factor(spark):
    flights = spark.createDataFrame(
        [seat(1, "1A", "A"), seat(1, "1A", "B"), seat(1, "1B", None), seat(2, "1A", "A"), seat(3, "1A", "A", date=2),
         seat(4, "1A", "?", date=3), seat(5, "1A", "A", date=None), seat(6, "1A", "Z", dst=3)],
        source_schema("flight_bookings"),
    )
    seats = spark.createDataFrame([("A", 1), ("B", 2), ("Z", 0)], source_schema("aircraft_seats"))
    got = {r["airport_dst"]: tuple(r)[2:] for r in capacity.route_load_factor(flights, seats).collect()}
    assert got == {2: (2, 1, 4, 3, 4 / 3, 1.5, 1), 3: (0, 1, 0, 0, None, None, 0)}


def test_churn(spark):
    people = spark.createDataFrame(
        [(1, "NO", dt.date(1990, 2, 28)), (2, "NO", None), (3, None, dt.date(2030, 1, 1)), (4, "NO", None)],
        "customer_id long, customer_country string, customer_birth_date date",
    )
    booked = "customer_id long, booked_at timestamp_ntz"
    flights = spark.createDataFrame([(1, dt.datetime(2023, 2, 28, 23)), (2, dt.datetime(2023, 3, 1)), (None, dt.datetime(2024, 2, 29, 1))], booked)
    stays = spark.createDataFrame([(3, None)], booked)
    flags = customers.customer_churn(people, flights, stays)
    assert rows_of(flags) == [(1, "NO", "30-44", True, False), (2, "NO", None, False, False), (3, None, "0-17", True, False), (4, "NO", None, True, True)]
    totals = {tuple(r)[:2]: tuple(r)[2:] for r in customers.churn_by_group(flags).collect()}
    assert totals[("NO", None)] == (2, 1, 1, 0.5)


def test_price_mix(spark):
    dates = spark.createDataFrame([(1, 2023, 12, "December"), (2, 2024, 1, "January"), (3, 2024, 3, "March")], "date_key int, year int, month int, month_name string")
    fact = spark.createDataFrame(
        [(1, " A", 100), (1, "a", 100), (1, "b", 300), (1, "b", 300), (2, "a", 110), (2, None, 50), (2, "b", None), (3, "a", 1)],
        "departure_date_key int, travel_class string, price int",
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.monthly_price_mix_effect(fact, dates).collect()}
    assert got[(2023, 12)] == (200.0, None, None, None) and got[(2024, 3)] == (1.0, None, None, None)
    # shares: a 0.5 to 0.5, b 0.5 to 0, no class 0 to 0.5
    assert got[(2024, 1)] == pytest.approx((80.0, -120.0, -0.5 * 300 + 0.5 * 50 + 0.0, 0.5 * 10 + 0.0))


def test_late_arrivals(spark):
    at = dt.datetime(2024, 1, 3, 12)
    log = [(1, "flight", at - dt.timedelta(hours=24), at), (2, "flight", at - dt.timedelta(hours=48), at), (3, "flight", None, at), (4, "hotel", at, at)]
    got = arrivals.late_arrivals(spark.createDataFrame(log, source_schema("booking_arrivals")))
    assert rows_of(got) == [(day(3), "flight", 3, 1, 1, 48.0, 48.0), (day(3), "hotel", 1, 0, 0, None, None)]


def test_unique_and_foreign_keys(spark):
    dim = spark.createDataFrame([(1, 7), (2, 7), (3, None)], "hotel_key long, hotel_id long")
    fact = spark.createDataFrame([(1, 1), (2, 9), (3, 9), (4, None)], "booking_key long, hotel_key int")
    assert rows_of(key_audit.unique_key(dim, "dim_hotel", "natural", ["hotel_id"])) == [("dim_hotel", "natural", "hotel_id", 3, 1, 2)]
    tables = {"dim_hotel": dim, "fct": fact}
    assert [tuple(r) for r in key_audit.foreign_keys(tables, "fct").collect()] == [("fct", "foreign", "hotel_key", 4, 1, 2)]
    tables["fct"] = fact.limit(0)
    assert [tuple(r) for r in key_audit.foreign_keys(tables, "fct").collect()] == [("fct", "foreign", "hotel_key", 0, 0, 0)]


def test_all_documented_keys_are_audited(spark, data_dir):
    audit = jobs.warehouse_key_audit(spark, f"{data_dir}/odd").collect()
    assert len(audit) == len({tuple(r)[:3] for r in audit}) == 27
    assert all(r["broken_rows"] == r["null_rows"] == 0 for r in audit if r["key_type"] == "primary")


def test_tables_that_break_the_catalogue_keep_their_staging_rows(spark, scratch_dir):
    source, root = f"{scratch_dir}/source", f"{scratch_dir}/staging"
    for name in SOURCE_TABLES:
        spark.createDataFrame([], source_schema(name)).write.parquet(f"{source}/{name}.parquet")
    airlines = spark.createDataFrame([(1, "Ab   ", None, None, None, None)], source_schema("airlines"))
    airlines.write.mode("overwrite").parquet(f"{source}/airlines.parquet")
    rules = [("airlines", "airline_name", 2, "character varying", 3, "NO"), ("airlines", "country", 3, "character varying", None, "YES")]
    catalogue = spark.createDataFrame(rules, COMPANION_DDL["source_columns"])
    report = {tuple(r)[:2]: tuple(r)[2:] for r in load_under_constraints(spark, source, root, catalogue).collect()}
    assert report[("airlines", "airline_name")] == ("varchar(3)", True, 0, 0, True)
    assert report[("airlines", "country")] == ("varchar", False, 0, 0, True)
    assert report[("airlines", "alias")] == (None, False, 0, 0, True)
    assert staging_table(spark, root, "airlines").first()["airline_name"] == "Ab "

    broken = spark.createDataFrame([(2, "Abcd", None, None, None, None), (3, None, None, None, None, None)], source_schema("airlines"))
    broken.write.mode("overwrite").parquet(f"{source}/airlines.parquet")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in load_under_constraints(spark, source, root, catalogue).collect()}
    assert report[("airlines", "airline_name")] == ("varchar(3)", True, 1, 1, False)
    assert report[("hotel", "hotel_id")][-1]
    assert [r["airline_id"] for r in staging_table(spark, root, "airlines").collect()] == [1]
