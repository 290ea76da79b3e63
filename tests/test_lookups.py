"""Key lookups with frequent and missing ids."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from skyledger.operators import lookups
from skyledger.operators.lookups import frequent_ids, lookup_key
from skyledger.plans import warehouse
from skyledger.sources.catalog import source_schema


def test_frequent_and_missing_ids_are_spread_over_tasks(spark):
    # A third of the rows share one id, a third have none, and whole rows repeat but for their position.
    fact = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).cast("long").alias("customer"), F.col("id").alias("position")
    )
    dim = spark.range(20_000).select(F.col("id").alias("customer_id"), (F.col("id") * 10).alias("customer_key"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        frequent = frequent_ids(fact, "customer")
        assert {r[0] for r in frequent.collect()} == {7, None}
        got = lookup_key(fact, dim, "customer", "customer_id", "customer_key", "key", frequent)
        rows = got.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got.columns == ["customer", "position", "key"]
    assert sorted(r.position for r in rows) == list(range(30_000))
    assert all(r.key == (r.customer * 10 if r.customer is not None and r.customer < 20_000 else None) for r in rows)
    sizes = sorted(Counter(r.task for r in rows).values())
    assert sizes[-1] <= 2 * sizes[len(sizes) // 2]


def test_a_repeated_dimension_id_repeats_the_row_once_per_match(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4), (None, 5)], "code string, n int")
    dim = spark.createDataFrame([("a", 10), ("a", 11), ("c", 12), (None, 13)], "code string, k int")
    for frequent in (None, frequent_ids(fact, "code")):
        got = lookup_key(fact, dim, "code", "code", "k", "key", frequent).collect()
        assert Counter((r.n, r.key) for r in got) == Counter([(n, k) for n in (1, 2, 3) for k in (10, 11)] + [(4, None), (5, None)])


def test_a_fact_is_not_sorted_to_look_up_a_large_dimension(spark, monkeypatch):
    fact = spark.createDataFrame([(i % 5 if i % 3 else None, i) for i in range(60)], "customer long, n int")
    dim = spark.createDataFrame([(i, i * 10) for i in range(4)], "customer_id long, customer_key long")
    assert not lookups.is_large(dim)
    monkeypatch.setattr(lookups, "HASHED_ROWS", 3)
    assert lookups.is_large(dim)
    for frequent in (None, frequent_ids(fact, "customer")):
        got = lookup_key(fact, dim, "customer", "customer_id", "customer_key", "key", frequent, large=True)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
        assert Counter(tuple(r) for r in got.collect()) == Counter(
            (c, n, c * 10 if c is not None and c < 4 else None) for n in range(60) for c in [n % 5 if n % 3 else None]
        )


def test_flights_are_shuffled_for_their_customers_only_after_the_small_lookups(spark, monkeypatch):
    monkeypatch.setattr(lookups, "HASHED_ROWS", 3)
    day = dt.date(2024, 5, 1)
    flights = spark.createDataFrame(
        [(i, "A1", f"{i}C", i % 7 if i % 3 else None, 1, "320", 5, 6, "08:00:00", day, "1h 00m", "economy", i, None) for i in range(60)],
        source_schema("flight_bookings"),
    )
    people = spark.range(5).selectExpr("id AS customer_id", "id * 10 AS customer_key", "true AS is_current")
    airlines = spark.sql("SELECT * FROM VALUES (1L, 11L), (2L, 21L) AS t(airline_id, airline_key)")
    aircraft = spark.sql("SELECT * FROM VALUES ('320', 12L), ('321', 22L) AS t(aircraft_id, aircraft_key)")
    airports = spark.sql("SELECT * FROM VALUES (5L, 13L), (6L, 14L) AS t(airport_id, airport_key)")
    dates = spark.sql("SELECT * FROM VALUES (DATE'2024-05-01', 20240501), (DATE'2024-05-02', 20240502) AS t(full_date, date_key)")
    fact = warehouse.flight_fact_rows(flights, people, airlines, aircraft, airports, dates)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Exchange hashpartitioning(customer_id")[2].count("BroadcastHashJoin") >= 5
    keys = ("customer_key", "airline_key", "aircraft_key", "airport_src_key", "airport_dst_key", "departure_date_key")
    assert {r.trip_id: tuple(r[k] for k in keys) for r in fact.collect()} == {
        i: (i % 7 * 10 if i % 3 and i % 7 < 5 else None, 11, 12, 13, 14, 20240501) for i in range(60)
    }


def test_large_dimensions_with_neighbouring_ids_are_packed_and_rows_stay_in_place(spark, monkeypatch):
    monkeypatch.setattr(lookups, "HASHED_ROWS", 100)
    # Every third id from below zero on; some have earlier versions, so keys have gaps.
    ids = range(-900, 2_100, 3)
    keys = {i: 5_000_000_000 + n + n // 7 for n, i in enumerate(ids)}
    dim = spark.createDataFrame(list(keys.items()), "customer_id long, customer_key long").checkpoint()
    asked = [*range(-1_000, 2_200), None, None, 7_000_000_000]
    fact = spark.createDataFrame([(i, n) for n, i in enumerate(asked)], "customer_id long, n int")
    got = lookups.lookup_growing_key(fact, fact, dim, "customer_id", "customer_key")
    assert got.columns == ["customer_id", "n", "customer_key"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" not in plan and "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 1
    assert sorted((r.n, r.customer_key) for r in got.collect()) == [(n, keys.get(i)) for n, i in enumerate(asked)]


def test_dimensions_that_cannot_be_packed_are_still_looked_up(spark, monkeypatch):
    monkeypatch.setattr(lookups, "HASHED_ROWS", 10)
    near = [(i, i) for i in range(100)]
    repeated, scattered, far_keys, many = near + [(5, 500)], [(i * 10_000, i) for i in range(100)], [(i, i * 1_000) for i in range(100)], range(400)
    for rows in (repeated, scattered, far_keys, [(i, i) for i in many]):
        dim = spark.createDataFrame(rows, "customer_id long, customer_key long").checkpoint()
        assert lookups.packed_keys(dim, "customer_id", "customer_key") is None
        fact = spark.createDataFrame([(i,) for i in (5, 10_000, 99, None)], "customer_id long")
        got = lookups.lookup_growing_key(fact, fact, dim, "customer_id", "customer_key").collect()
        wanted = [(i, k) for i in (5, 10_000, 99, None) for k in ([k for d, k in rows if d == i] or [None])]
        assert Counter(tuple(r) for r in got) == Counter(wanted)


def test_stays_are_not_shuffled_for_dimensions_that_fit_into_memory(spark):
    day = dt.date(2024, 5, 1)
    stays = spark.createDataFrame([(i, i % 7 if i % 3 else None, i % 2, day, day, i, True, None) for i in range(60)], source_schema("hotel_bookings"))
    people = spark.range(500).selectExpr("id AS customer_id", "id * 10 AS customer_key", "true AS is_current")
    hotels = spark.range(500).selectExpr("id AS hotel_id", "id + 100 AS hotel_key")
    dates = spark.sql("SELECT * FROM VALUES (DATE'2024-05-01', 20240501), (DATE'2024-05-02', 20240502) AS t(full_date, date_key)")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
        fact = warehouse.hotel_fact_rows(stays, people, hotels, dates)
        assert "Exchange hashpartitioning" not in fact._jdf.queryExecution().executedPlan().toString()
        rows = fact.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.trip_id: (r.customer_key, r.hotel_key) for r in rows} == {i: (i % 7 * 10 if i % 3 else None, i % 2 + 100) for i in range(60)}


def test_no_rows_have_no_frequent_ids(spark):
    assert frequent_ids(spark.range(0), "id") is None
