"""Plan checks: no Python UDFs, no single-task windows over facts, pruned and filtered scans."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators.keys import with_surrogate_key
from skyledger.plans import analytics, estimates, quality, warehouse
from skyledger.sources.catalog import read_source


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_job_plans(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    fb = read_source(spark, src, "flight_bookings")
    for df in (
        analytics.seat_fill_per_flight(fb),
        analytics.price_percentiles_by_class(fb),
        estimates.approx_price_quantiles_by_class(fb),
        quality.duplicate_seats(fb),
        jobs.monthly_ticket_price(spark, src),
    ):
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_fact_keys_do_not_use_a_single_partition(spark, data_dir):
    fb = read_source(spark, f"{data_dir}/sf0.001", "flight_bookings")
    rows = fb.select("trip_id", "flight_number", "seat_number", "price")
    keyed = with_surrogate_key(rows, "k", ["trip_id", "flight_number", "seat_number"])
    assert "SinglePartition" not in plan_text(keyed)


def test_scans_are_pruned_and_filtered(spark, data_dir):
    fb = read_source(spark, f"{data_dir}/sf0.001", "flight_bookings")
    text = plan_text(analytics.booking_lead_time_stats(fb))
    assert "ReadSchema: struct<departure_date:date,travel_class:string,booked_at:timestamp_ntz>" in text
    assert "PushedFilters: [IsNotNull(departure_date), IsNotNull(booked_at)]" in text
    ext = read_source(spark, f"{data_dir}/sf0.001", "customer_extracts")
    batch = ext.filter(F.col("extracted_at") == F.lit(dt.datetime(2019, 7, 1)).cast("timestamp_ntz"))
    assert "EqualTo(extracted_at" in plan_text(batch)


def test_small_dimensions_are_broadcast_into_the_fact_lookups(spark, data_dir):
    w = jobs.warehouse_tables(spark, f"{data_dir}/sf0.001")
    fb = read_source(spark, f"{data_dir}/sf0.001", "flight_bookings")
    rows = warehouse.flight_fact_rows(fb, w["dim_customer"], w["dim_airline"], w["dim_aircraft"], w["dim_airport"], w["dim_date"])
    assert "BroadcastHashJoin" in plan_text(rows)
