"""Booking pace, connections, recommendations, the revenue bridge, history repair and plain reports over made-up rows, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of
from skyledger import jobs
from skyledger.plans import demand, history, network, reports, revenue
from skyledger.sources.catalog import read_source, source_schema

T0 = dt.datetime(2024, 1, 1)


def flight(trip, seat="1A", customer=1, airline=1, src=1, dst=2, time="10:00:00", date=dt.date(2024, 3, 5), duration="2h 00m", price=10, booked=T0, number="F1"):
    return (trip, number, seat, customer, airline, "A", src, dst, time, date, duration, None, price, booked)


def flights(spark, *rows):
    return spark.createDataFrame(list(rows), source_schema("flight_bookings"))


def test_booking_pace(spark):
    table = flights(
        spark, flight(1, booked=dt.datetime(2024, 2, 22, 23)), flight(1, booked=dt.datetime(2024, 2, 28), price=99),  # re-priced: still 8 days before
        flight(2, booked=dt.datetime(2024, 2, 23)), flight(3, booked=dt.datetime(2024, 3, 2)), flight(4, booked=None), flight(5, date=None),
        flight(6, date=dt.date(2023, 3, 9), booked=dt.datetime(2022, 1, 1)),
    )
    got = {(r.departure_month.year, r.weeks_before): tuple(r)[2:] for r in demand.booking_pace(table).collect()}
    assert len(got) == 54
    assert got[2024, 0] == (2, 3, 2 / 3, 1, 2.0) and got[2024, 1] == (1, 3, 1 / 3, 1, 1.0) and got[2024, 2] == (0, 3, 0.0, 1, 0.0)
    assert got[2023, 26] == (1, 1, 1.0, None, None)


def test_airport_connections(spark):
    table = flights(
        spark, flight(1), flight(1), flight(2, seat="9Z"),  # one flight, arriving at 12:00
        flight(3, number="F2", src=2, dst=3, time="13:00:00"), flight(4, number="F3", src=2, dst=3, time="18:00:00"),
        flight(5, number="F4", src=2, dst=3, time="12:59:59"), flight(6, number="F5", src=2, dst=3, time="18:00:01"),
        flight(7, number="F6", src=2, dst=1, time="14:00:00"), flight(8, number="F7", src=2, dst=3, time=None),
        flight(9, number="F8", src=5, dst=2, time="22:30:00", duration="60 min"), flight(10, number="F9", src=2, dst=5, time="01:00:00", date=dt.date(2024, 3, 6)),
    )
    airports = spark.createDataFrame([(i, "x", None, None, None) for i in (1, 2, 3, 4)], source_schema("airports"))
    got = {r.airport_id: tuple(r)[1:] for r in demand.airport_connections(table, airports).collect()}
    assert got == {1: (1, 1, 0, 1), 2: (2, 6, 2, 1), 3: (4, 0, 0, 4), 4: (0, 0, 0, 0)}


def test_destination_recommendations(spark):
    visits = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (4, 4), (None, 1), (5, 99)]
    table = flights(spark, *[flight(i, customer=c, dst=a) for i, (c, a) in enumerate(visits)])
    airports = spark.createDataFrame([(i, "x", None, None, None) for i in (1, 2, 3, 4)], source_schema("airports"))
    got = sorted(tuple(r) for r in demand.destination_recommendations(table, airports).collect())
    assert got == [(1, 1, 3, round(3**-0.5 + 2**-0.5, 6)), (3, 1, 2, round(2 / 6**0.5, 6)), (3, 2, 3, round(3**-0.5, 6))]


def test_recommendations_keep_one_row_for_each_customer(spark):
    visits = [(c, a) for c in range(1, 41) for a in range(1, 31) if (c * a) % 7 < 3]
    table = flights(spark, *[flight(i, customer=c, dst=a) for i, (c, a) in enumerate(visits)])
    airports = spark.createDataFrame([(i, "x", None, None, None) for i in range(1, 31)], source_schema("airports"))
    found = demand.destination_recommendations(table, airports)
    seen = {c: {a for d, a in visits if d == c} for c, _ in visits}
    by = {a: {c for c in seen if a in seen[c]} for a in range(1, 31)}
    expected = set()
    for c, own in seen.items():
        scores = {b: round(sum(len(by[a] & by[b]) / (len(by[a]) * len(by[b])) ** 0.5 for a in own), 6) for b in by if b not in own and by[b]}
        best = sorted((-s, b) for b, s in scores.items() if s > 0)[:3]
        expected |= {(c, rank, b, -s) for rank, (s, b) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    # Scores of single airports pass no shuffle: the only ones are of visits and of the customers' lists.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan


def test_reported_revenue_bridge(spark):
    table = flights(
        spark, flight(1, price=10), flight(1, price=10), flight(1, price=7, booked=None),  # a copy and an older fare
        flight(2, airline=2, price=5), flight(3, price=None), flight(4, airline=None, price=3, date=None),
    )
    airlines = spark.createDataFrame([(2, "a", *[None] * 4), (2, "b", *[None] * 4)], source_schema("airlines"))
    got = revenue.reported_revenue_bridge(table, airlines)
    assert rows_of(got) == rows_of(spark.createDataFrame([(2024, 3, 6, 37, 5, 10, 7, 15, 3), (None, None, 1, 3, 0, 0, 0, 3, 1)], got.schema))


def test_missed_batch_repairs_the_history(spark, scratch_dir):
    def batch(*rows):
        return spark.createDataFrame([(i, name, *[None] * 5) for i, name in rows], source_schema("customers"))

    times = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
    parts = [batch((1, "a"), (2, "x")), batch((1, "b"), (3, "new")), batch((1, "a"), (2, "y"))]
    both = history.apply_batches(spark, scratch_dir, [(times[0], parts[0]), (times[2], parts[2])])
    old = rows_of(both)
    batches = parts[0].withColumn("batch_time", F.lit(times[0]).cast("timestamp_ntz"))
    for time, part in zip(times[1:], parts[1:]):
        batches = batches.unionByName(part.withColumn("batch_time", F.lit(time).cast("timestamp_ntz")))
    repaired = history.repair_history(spark, scratch_dir, times[1], batches)
    changes = {(r.change, r.customer_id, r.customer_first_name, r.valid_from.month, r.valid_to and r.valid_to.month) for r in history.history_changes(both, repaired).collect()}
    assert changes == {("removed", 1, "a", 1, None), ("added", 1, "a", 1, 2), ("added", 1, "b", 2, 3), ("added", 1, "a", 3, None), ("added", 3, "new", 2, None)}
    assert rows_of(history.repair_history(spark, scratch_dir, times[1], batches)) == rows_of(repaired) != old
    assert history.applied_batches(spark, scratch_dir) == [t.isoformat() for t in times]


def test_busiest_origin_counts_flights_to_unknown_airports(spark):
    airports = spark.createDataFrame([(i, "x", None, None, None) for i in (1, 2)], source_schema("airports"))
    table = flights(spark, flight(1, src=1, dst=2), flight(2, src=2, dst=99), flight(3, src=2, dst=99), flight(4, src=99), flight(5, src=99), flight(6, src=99))
    assert network.busiest_origin(table, airports) == 2


def test_reports_by_name_and_route(spark):
    fact = spark.createDataFrame(
        [(1, 1, 2, 20240105, 10), (1, 1, 2, 20240106, 20), (2, 2, 1, 20240201, None), (None, None, 1, 20240201, 5), (1, 3, 1, None, 7)],
        "airline_key long, airport_src_key long, airport_dst_key long, departure_date_key int, price int",
    )
    airports = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "airport_key long, city string")
    top = [tuple(r) for r in reports.top_routes(fact, airports).collect()]
    assert ("A", "B") == top[0][:2] and top[0][2] == 2


def test_staging_and_counts_without_reading_tables(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    assert rows_of(jobs.extract_table(spark, src)) == rows_of(read_source(spark, src, "flight_bookings"))
    shown = {r.view_name: r.row_count for r in jobs.staging_views(spark, src).collect()}
    assert shown == {name: read_source(spark, src, name).count() for name in shown} and len(shown) == 8
    counts = jobs.table_row_counts(spark, src)
    assert "Scan parquet" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r.table_name: r.row_count for r in counts.collect()} == {n: t.count() for n, t in jobs.warehouse_tables(spark, src).items()}
