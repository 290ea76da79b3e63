"""Published report rows reproduced from a small hand-made booking set.

The daily volumes of January and February 2010 and the first customer
snapshot are known; the bookings below are made up for the test so that the
per-day totals add up to those published numbers.
"""

import datetime as dt

import pytest

from skyledger.plans import history as hist
from skyledger.plans import reports, warehouse
from skyledger.sources.catalog import CUSTOMER_ATTRIBUTES, source_schema

# (date, booking type, bookings, revenue) of the first twenty published daily rows
PUBLISHED_DAILY = [
    ("2010-01-02", "flight", 1, 131), ("2010-01-07", "flight", 1, 467), ("2010-01-08", "flight", 1, 30),
    ("2010-01-11", "flight", 1, 122), ("2010-01-16", "flight", 1, 73), ("2010-01-21", "flight", 1, 531),
    ("2010-01-26", "flight", 3, 1069), ("2010-01-27", "flight", 2, 1203), ("2010-01-28", "flight", 2, 103),
    ("2010-02-07", "flight", 1, 48), ("2010-02-10", "flight", 1, 255), ("2010-02-12", "flight", 1, 673),
    ("2010-02-20", "flight", 1, 444), ("2010-02-20", "hotel", 1, 3120), ("2010-02-23", "flight", 1, 696),
    ("2010-02-25", "flight", 1, 128), ("2010-02-26", "flight", 2, 1555), ("2010-02-28", "flight", 1, 363),
    ("2010-03-02", "flight", 1, 48), ("2010-03-05", "flight", 1, 511),
]
FIRST_SNAPSHOT_IDS = [12801, 16419, 39098, 40241, 44330, 59700, 73552, 86899, 92645, 111049]


def _split(total, n):
    return [total - (n - 1) * (total // n)] + [total // n] * (n - 1)


@pytest.fixture(scope="module")
def tables(spark):
    flights, stays, trip = [], [], 1
    for day, kind, n, revenue in PUBLISHED_DAILY:
        d = dt.date.fromisoformat(day)
        for price in _split(revenue, n):
            if kind == "flight":
                flights.append((trip, f"PX{trip}", "12A", FIRST_SNAPSHOT_IDS[trip % 10], 7, "A1", 1, 2, "08:00:00", d, "2h 05m", "economy", price, None))
            else:
                stays.append((trip, FIRST_SNAPSHOT_IDS[0], 5, d, d + dt.timedelta(days=3), price, True, None))
            trip += 1
    # made-up people for the first snapshot
    people = [(cid, f"Zoë{i}", f"Nuñez{i}", "F", dt.date(1990, 1, 1 + i), "Nørway", None) for i, cid in enumerate(FIRST_SNAPSHOT_IDS)]
    src = {
        "flight_bookings": spark.createDataFrame(flights, source_schema("flight_bookings")),
        "hotel_bookings": spark.createDataFrame(stays, source_schema("hotel_bookings")),
        "customers": spark.createDataFrame(people, source_schema("customers")),
        "airlines": spark.createDataFrame([(7, "Made-up Air", "Nørway", "MA", "MAD", None)], source_schema("airlines")),
        "aircrafts": spark.createDataFrame([("A1", "Jet", None, None)], source_schema("aircrafts")),
        "airports": spark.createDataFrame([(1, "One", "Oslo", 0.0, 0.0), (2, "Two", "Bergen", 1.0, 1.0)], source_schema("airports")),
        "hotel": spark.createDataFrame([(5, "Inn", None, "Oslo", "Nørway", 8.0)], source_schema("hotel")),
    }
    history = hist.initial_history(src["customers"], "customer_id", CUSTOMER_ATTRIBUTES, dt.datetime(2024, 1, 1))
    d_date = warehouse.dim_date(src["flight_bookings"], src["hotel_bookings"])
    d_customer = warehouse.dim_customer(history)
    f = warehouse.fct_flight_bookings(
        src["flight_bookings"], d_customer, warehouse.dim_airline(src["airlines"]), warehouse.dim_aircraft(src["aircrafts"]),
        warehouse.dim_airport(src["airports"]), d_date,
    )
    partials = warehouse.booking_partials(src["flight_bookings"], src["hotel_bookings"], src["airlines"])
    return {"dim_date": d_date, "dim_customer": d_customer, "fct_flight_bookings": f, "fct_daily_bookings": warehouse.fct_daily_bookings(partials, d_date)}


def test_first_twenty_daily_rows(tables):
    rows = reports.daily_booking_volumes_first(tables["fct_daily_bookings"], tables["dim_date"], 20).collect()
    got = [(r.full_date.isoformat(), r.booking_type, r.total_bookings, r.total_revenue) for r in rows]
    assert got == [(d, k, n, rev) for d, k, n, rev in PUBLISHED_DAILY]
    assert all(abs(r.avg_price - r.total_revenue / r.total_bookings) < 1e-9 for r in rows)


def test_monthly_averages_of_january_and_february(tables):
    months = {(r.year, r.month): r for r in reports.monthly_ticket_price(tables["fct_flight_bookings"], tables["dim_date"]).collect()}
    assert months[(2010, 1)].total_bookings == 13 and round(months[(2010, 1)].avg_ticket_price, 2) == 286.85
    assert months[(2010, 2)].total_bookings == 9 and round(months[(2010, 2)].avg_ticket_price, 2) == 462.44
    assert months[(2010, 1)].month_name == "January  "


def test_first_snapshot_keys(tables):
    rows = reports.customer_history_first(tables["dim_customer"], 10).collect()
    assert [r.customer_id for r in rows] == FIRST_SNAPSHOT_IDS
    assert [r.customer_key for r in rows] == list(range(1, 11))
    assert len({r.effective_date for r in rows}) == 1
    assert all(r.expiry_date is None and r.is_current for r in rows)
