"""Reports and staging over a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from skyledger import jobs
from skyledger.sources.catalog import SOURCE_TABLES, source_schema
from skyledger.streaming import travel

DAY = dt.date(2024, 2, 29)


def seat(trip, price, travel_class="economy", airline=1, src=1, dst=2, customer=1, booked=dt.datetime(2024, 1, 1, 12)):
    return (trip, "AB1", f"{trip}A", customer, airline, "A", src, dst, "10:00:00", DAY, "1h 00m", travel_class, price, booked)


@pytest.fixture()
def folder(spark, scratch_dir):
    """Made-up tables, each stored as a folder of files."""
    rows = {
        "airports": [(1, "One", "Oslo", 0.0, 0.0), (2, "Two", None, 0.0, 1.0)],
        "aircrafts": [("A", "Plane", None, None)],
        "airlines": [(1, "Air", "NO", "AA", "AAA", None), (2, "Bee", None, "BB", "BBB", None)],
        "hotel": [(7, "Inn", "Street", "Rome", "IT", 8.5)],
        "customers": [(1, "Ann ", "Bo", "F", dt.date(1990, 1, 1), "NO", 5), (2, "Cy\n", "Di", None, dt.date(2025, 1, 1), "NO", None)],
        "customer_extracts": [(1, "Ann ", "Bo", "F", dt.date(1990, 1, 1), "SE", 5, dt.datetime(2024, 3, 1))],
        "flight_bookings": [seat(1, 100), seat(2, 300), seat(3, None, "first", 2), seat(4, 50, None, 2, 2, 1, customer=2)],
        "hotel_bookings": [(1, 1, 7, DAY, dt.date(2024, 3, 2), 90, True, dt.datetime(2024, 1, 1, 12, 30)), (9, 1, 7, DAY, DAY, 10, None, dt.datetime(2024, 1, 1, 13, 0, 0, 1))],
    }
    for name in SOURCE_TABLES:
        spark.createDataFrame(rows[name], source_schema(name)).repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_reports(spark, folder):
    assert [r[:4] for r in rows_of(jobs.daily_booking_volumes(spark, folder))] == [(DAY, "flight", 4, 450), (DAY, "hotel", 2, 100)]
    airlines = jobs.top_airlines(spark, folder).collect()
    assert sorted(r[0] for r in airlines) == ["Air", "Bee"] and {r["total_bookings"] for r in airlines} == {2}
    assert {r["travel_class"]: r["total_bookings"] for r in jobs.travel_class_summary(spark, folder).collect()} == {"economy": 2, "first": 1, None: 1}
    ages = {r["age_band"]: r["seats"] if "seats" in r.asDict() else None for r in jobs.customer_demographics(spark, folder).collect()}
    assert set(ages) == {"30-44", "0-17"}  # a birth after the flight is in the first band
    padded = {r["column_name"]: r["padded_count"] for r in jobs.source_profile(spark, folder).collect() if r["column_name"] == "customer_first_name"}
    assert set(padded.values()) <= {1}  # a final line break is no blank


def test_staging_jobs_and_row_counts(spark, folder):
    flights = jobs.extract_table(spark, folder)
    assert flights.schema == source_schema("flight_bookings") and sorted(r["price"] or 0 for r in flights.collect()) == [0, 50, 100, 300]
    views = {"airports": 2, "aircrafts": 1, "airlines": 2, "hotel": 1, "customers": 2, "customer_extracts": 1, "flight_bookings": 4, "hotel_bookings": 2}
    assert dict(rows_of(jobs.staging_views(spark, folder))) == views
    assert sorted(r["customer_first_name"] for r in spark.table("customers").collect()) == ["Ann ", "Cy\n"]
    daily = [(DAY, "flight", 4, 450, 150.0), (DAY, "hotel", 2, 100, 50.0)]
    for _ in range(2):  # the second call replaces the table
        assert sorted(rows_of(jobs.materialize_table(spark, folder))) == daily
    assert dict(rows_of(jobs.table_row_counts(spark, folder))) == {
        "dim_aircraft": 1, "dim_airline": 2, "dim_airport": 2, "dim_hotel": 1, "dim_customer": 3, "dim_date": 3,
        "fct_flight_bookings": 4, "fct_hotel_bookings": 2, "fct_daily_bookings": 2,
    }


def test_customer_versions(spark, folder):
    # Ann moves with the extract of March 2024; Cy is missing from it and stays as before.
    moved, first = dt.datetime(2024, 3, 1), dt.datetime(2019, 1, 1)
    assert rows_of(jobs.customer_change_log(spark, folder)) == [(1, moved, "customer_country", "NO", "SE")]
    then = jobs.customer_as_of(spark, folder).select("customer_key", "customer_id", "customer_country")
    assert sorted(rows_of(then)) == [(1, 1, "NO"), (3, 2, "NO")]
    # rows, new, changed, unchanged and absent customers of each batch
    assert sorted(rows_of(jobs.customer_versions_per_extract(spark, folder))) == [(first, 2, 2, 0, 0, 0), (moved, 1, 0, 1, 0, 1)]
    booked = jobs.point_in_time_flight_customer(spark, folder).select("trip_id", "customer_key", "customer_country")
    assert sorted(rows_of(booked)) == [(1, 1, "NO"), (2, 1, "NO"), (3, 1, "NO"), (4, 3, "NO")]


def test_streams_read_tables_stored_as_folders(spark, folder):
    assert travel.streaming_ingest_flight_bookings(spark, folder).count() == 4
    sessions = travel.streaming_booking_sessions(spark, folder).filter("customer_id = 1").orderBy("session_start").collect()
    assert [r["bookings"] for r in sessions] == [4, 1]  # 30 minutes apart stay together, a microsecond more does not
    history = travel.streaming_customer_snapshot(spark, folder)
    assert history.count() == 3


@pytest.mark.parametrize("change", ["missing", "extra", "renamed", "retyped"])
def test_a_changed_source_is_refused_and_staging_stays(spark, folder, change):
    before = sorted(rows_of(jobs.truncate_and_load(spark, folder)), key=str)
    table = spark.read.parquet(f"{folder}/flight_bookings.parquet")
    changed = {
        "missing": table.drop("price"), "extra": table.selectExpr("*", "1 as more"),
        "renamed": table.withColumnRenamed("price", "cost"), "retyped": table.withColumn("price", table.price.cast("string")),
    }[change]
    rows = spark.createDataFrame(changed.collect(), changed.schema)
    rows.write.mode("overwrite").parquet(f"{folder}/flight_bookings.parquet")
    with pytest.raises(ValueError, match="schema"):
        jobs.truncate_and_load(spark, folder)
    from skyledger.sources.staging import staging_table
    from skyledger.sources.workspace import job_root

    kept = staging_table(spark, job_root(spark, folder, "staging"), "flight_bookings")
    assert sorted(rows_of(kept), key=str) == before
