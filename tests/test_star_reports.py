"""Reports over a small made-up star schema with missing keys, ties, shared names and repeated rows; results worked out by hand."""

import pytest

from skyledger.plans import reports


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def star(spark):
    dates = [(20240131, 2024, 1, "January  "), (20240229, 2024, 2, "February ")]
    airlines = [(1, "Air", "NO"), (2, "Air", "SE"), (3, None, "NO")]
    airports = [(1, "Oslo"), (2, "Oslo"), (3, None), (4, "Bergen")]
    flights = [
        (1, 1, 4, 20240131, 100), (2, 2, 4, 20240131, 200), (2, 2, 4, 20240131, 200), (3, 4, 1, 20240131, None), (1, 3, 4, 20240229, 50),
        (None, 1, 4, 20240229, 70), (1, 1, None, 20240229, 10), (1, 4, 2, None, 999), (1, 1, 2, 20240229, 30),
    ]
    hotels = [(1, "Inn", "Rome", "IT", 8.5), (2, "Inn", "Rome", "IT", 8.5), (3, "Bed", None, None, None), (4, "Cot", "Oslo", "NO", 7.0), (5, "Ale", "Oslo", "NO", 7.0)]
    stays = [
        (1, 20240131, 100, 2), (2, 20240131, 50, 4), (2, 20240131, 50, 4), (3, 20240229, None, 1), (4, 20240229, 70, None), (5, 20240229, 70, 0),
        (None, None, 900, 1),
    ]
    tables = {
        "dates": (dates, "date_key int, year int, month int, month_name string"),
        "airlines": (airlines, "airline_key long, airline_name string, country string"),
        "airports": (airports, "airport_key long, city string"),
        "flights": (flights, "airline_key long, airport_src_key long, airport_dst_key long, departure_date_key int, price int"),
        "hotels": (hotels, "hotel_key long, hotel_name string, city string, country string, hotel_score double"),
        "stays": (stays, "hotel_key long, check_in_date_key int, price int, stay_duration_days int"),
    }
    return {name: spark.createDataFrame(rows, ddl) for name, (rows, ddl) in tables.items()}


def test_monthly_ticket_price_by_airline(star):
    assert rows_of(reports.monthly_ticket_price_by_airline(star["flights"], star["dates"], star["airlines"])) == [
        (2024, "January  ", "Air", 500 / 3, 3), (2024, "January  ", None, None, 1), (2024, "February ", "Air", 30.0, 3)
    ]


def test_top_routes_join_the_airports_in_two_roles(star):
    routes = [("Oslo", "Bergen", 4, 142.5), ("Bergen", "Oslo", 2, 999.0), ("Oslo", "Oslo", 1, 30.0), (None, "Bergen", 1, 50.0)]
    assert rows_of(reports.top_routes(star["flights"], star["airports"])) == routes
    assert rows_of(reports.top_routes(star["flights"], star["airports"], k=3)) == routes[:3]


def test_top_hotels_put_unknown_revenue_first(star):
    hotels = [
        ("Bed", None, None, None, 1, None, 1.0), ("Inn", "Rome", "IT", 8.5, 3, 200, 10 / 3),
        ("Ale", "Oslo", "NO", 7.0, 1, 70, 0.0), ("Cot", "Oslo", "NO", 7.0, 1, 70, None),
    ]
    assert rows_of(reports.top_hotels(star["stays"], star["hotels"])) == hotels
    assert rows_of(reports.top_hotels(star["stays"], star["hotels"], k=3)) == hotels[:3]


def test_monthly_hotel_price(star):
    assert rows_of(reports.monthly_hotel_price(star["stays"], star["dates"])) == [
        (2024, 1, "January  ", 3, 200 / 3, 25.0), (2024, 2, "February ", 3, 70.0, None)
    ]


def test_monthly_price_range_takes_the_earliest_of_equal_months(spark):
    months = [(2024, 1, "January", 10.0), (2024, 2, "February", 30.0), (2024, 3, "March", 10.0), (2023, 12, "December", 30.0), (2023, 11, "November", None)]
    table = spark.createDataFrame(months, "year int, month int, month_name string, avg_ticket_price double")
    assert rows_of(reports.monthly_price_range(table)) == [(10.0, "January", 2024, 30.0, "December", 2023)]
    assert rows_of(reports.monthly_price_range(table.filter("month = 11"))) == [(None,) * 6]
