"""Jobs without a single exact answer, checked against brute force and their stated bounds."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from skyledger import jobs
from skyledger.plans import estimates, learning, network
from skyledger.sources.catalog import read_source


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_within_two_percent(spark, small):
    got = {(r["year"], r["month"]): r for r in jobs.approx_distinct_customers_per_month(spark, small).collect()}
    fb = read_source(spark, small, "flight_bookings").filter("customer_id is not null and departure_date is not null")
    exact = fb.groupBy(F.year("departure_date").alias("y"), F.month("departure_date").alias("m")).agg(
        F.count_distinct("customer_id").alias("d"), F.count(F.lit(1)).alias("n")
    )
    for r in exact.collect():
        g = got[(r["y"], r["m"])]
        assert abs(g["approx_customers"] - r["d"]) <= 0.02 * r["d"]
        assert g["exact_rows"] == r["n"]


def test_approx_quantiles_rank_error(spark, small):
    prices = collections.defaultdict(list)
    for r in read_source(spark, small, "flight_bookings").filter("price is not null").select("travel_class", "price").collect():
        prices[r[0]].append(r[1])
    for r in jobs.approx_price_quantiles_by_class(spark, small).collect():
        values = sorted(prices[r["travel_class"]])
        n = len(values)
        assert r["priced_rows"] == n
        for p, v in ((0.5, r["approx_p50"]), (0.9, r["approx_p90"]), (0.99, r["approx_p99"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(pos / n - p) for pos in positions) <= 0.01


def test_heavy_routes_on_a_skewed_table(spark):
    rows = [(1, 2)] * 50 + [(2, 3)] * 5 + [(i, i + 1) for i in range(10, 1010)]
    df = spark.createDataFrame(rows, "airport_src long, airport_dst long")
    got = {(r[0], r[1]): r[2] for r in estimates.heavy_routes(df).collect()}
    n = len(rows)
    assert got == {(1, 2): 50}
    assert all(abs(v - 50) <= 0.001 * n for v in got.values())


def test_stratified_sample_bounds_and_reproducibility(spark, small):
    fb = read_source(spark, small, "flight_bookings")
    sample = jobs.stratified_booking_sample(spark, small)
    assert rows_of(sample) == rows_of(jobs.stratified_booking_sample(spark, small))
    key = [F.year("departure_date").alias("y"), F.col("travel_class")]
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")  # other tasks, the same sample
    assert rows_of(sample) == rows_of(jobs.stratified_booking_sample(spark, small))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    total = {(r[0], r[1]): r[2] for r in fb.groupBy(*key).count().collect()}
    chosen = {(r[0], r[1]): r[2] for r in sample.groupBy(*key).count().collect()}
    for k, n in total.items():
        assert abs(chosen.get(k, 0) - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 3


def _graph(spark, small):
    fb = read_source(spark, small, "flight_bookings")
    ap = read_source(spark, small, "airports")
    nodes = sorted(r[0] for r in ap.select("airport_id").collect())
    node_set = set(nodes)
    edges = collections.Counter(
        (r[0], r[1]) for r in fb.select("airport_src", "airport_dst").collect() if r[0] in node_set and r[1] in node_set
    )
    return nodes, edges


def test_components_match_union_find(spark, small):
    nodes, edges = _graph(spark, small)
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: min(u for u in nodes if find(u) == find(v)) for v in nodes}
    sizes = collections.Counter(comp.values())
    got = {r["airport_id"]: (r["component_id"], r["component_size"]) for r in jobs.route_connected_components(spark, small).collect()}
    assert got == {v: (comp[v], sizes[comp[v]]) for v in nodes}


def test_hop_distance_matches_bfs(spark, small):
    nodes, edges = _graph(spark, small)
    out = collections.Counter(a for (a, b), n in edges.items() for _ in range(n))
    origin = min(out, key=lambda v: (-out[v], v))
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist, frontier = {origin: 0}, [origin]
    while frontier:
        nxt = []
        for v in frontier:
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    nxt.append(w)
        frontier = nxt
    got = {r["airport_id"]: r["hops"] for r in jobs.airport_hop_distance(spark, small).collect()}
    assert got == {v: dist.get(v) for v in nodes}


def test_pagerank_matches_dense_solution(spark, small):
    nodes, edges = _graph(spark, small)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in edges.items():
        if a != b:
            w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = out == 0
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (p.T @ r + r[dangling].sum() / n)
    got = {row["airport_id"]: row["rank"] for row in jobs.airport_pagerank(spark, small).collect()}
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]


def test_price_model_beats_class_median_baseline(spark, small):
    fb = read_source(spark, small, "flight_bookings").filter("price is not null and departure_date is not null")
    pred = jobs.ticket_price_model(spark, small)
    test_rows = fb.filter("departure_date >= date'2025-01-01'")
    assert pred.count() == test_rows.count()
    train = fb.filter("departure_date < date'2025-01-01'")
    medians = {r[0]: r[1] for r in train.groupBy("travel_class").agg(F.median("price")).collect()}
    overall = train.agg(F.median("price")).first()[0]
    base = [abs(r["price"] - medians.get(r["travel_class"], overall)) for r in test_rows.collect()]
    model = [abs(r["price"] - r["predicted_price"]) for r in pred.collect()]
    assert sum(model) / len(model) <= 0.85 * sum(base) / len(base)


def test_forecast_beats_seasonal_copy(spark, small):
    fb = read_source(spark, small, "flight_bookings").filter("departure_date is not null")
    counts = {r[0]: r[1] for r in fb.groupBy("departure_date").count().collect()}
    fc = {r[0]: r[1] for r in jobs.booking_demand_forecast(spark, small).collect()}
    assert len(fc) == 184
    import datetime as dt

    ours = [abs(fc[d] - counts.get(d, 0)) for d in fc]
    base = [abs(counts.get(d - dt.timedelta(days=364), 0) - counts.get(d, 0)) for d in fc]
    assert sum(ours) <= sum(base)


def test_segments_cover_every_customer(spark, small):
    seg = jobs.customer_segments(spark, small)
    customers = read_source(spark, small, "customers")
    assert seg.count() == customers.count()
    assert seg.select("segment").distinct().count() == 4


def test_late_arrival_report_counts_every_row(spark, small):
    rep = jobs.late_arrival_report(spark, small)
    total = read_source(spark, small, "flight_bookings").count() + read_source(spark, small, "hotel_bookings").count()
    counted = rep.agg(F.sum("rows_arrived")).first()[0]
    assert counted == total
    assert rep.agg(F.sum("late_rows")).first()[0] > 0


def test_export_round_trip(spark, small):
    parts = jobs.export_partitioned_facts(spark, small)
    fact = jobs.warehouse_tables(spark, small)["fct_flight_bookings"]
    assert parts.agg(F.sum("row_count")).first()[0] == fact.count()


def test_upsert_is_idempotent(spark, small):
    first = rows_of(jobs.upsert_flight_seats(spark, small))
    second = rows_of(jobs.upsert_flight_seats(spark, small))
    assert first == second
    fb = read_source(spark, small, "flight_bookings")
    assert len(first) == fb.select("trip_id", "flight_number", "seat_number").distinct().count()


def test_busiest_origin_breaks_ties_on_lowest_id(spark):
    flights = spark.createDataFrame([(2, 1), (1, 2), (3, 1)], "airport_src long, airport_dst long")
    airports = spark.createDataFrame([(1,), (2,), (3,)], "airport_id long")
    assert network.busiest_origin(flights, airports) == 1


def test_duration_parser(spark):
    df = spark.createDataFrame([("2h 05m",), ("125 min",), ("x",), (None,)], "d string")
    from skyledger.functions.parsing import duration_minutes

    assert [r[0] for r in df.select(duration_minutes(F.col("d"))).collect()] == [125, 125, None, None]
    assert learning.PRICE_TEST_FROM.year == 2025


def test_components_on_long_chains_and_isolated_nodes(spark):
    from skyledger.operators.graph import connected_components

    # two chains laid out in scrambled id order, plus isolated nodes
    chain_a = [7, 3, 11, 2, 19, 5, 23, 13]
    chain_b = [40, 31, 37, 30, 33]
    edges = [(chain_a[i], chain_a[i + 1]) for i in range(len(chain_a) - 1)]
    edges += [(chain_b[i + 1], chain_b[i]) for i in range(len(chain_b) - 1)]
    nodes = spark.createDataFrame([(n,) for n in chain_a + chain_b + [50, 51]], "id long")
    got = {r["id"]: r["component_id"] for r in connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}
    expected = {n: min(chain_a) for n in chain_a} | {n: min(chain_b) for n in chain_b} | {50: 50, 51: 51}
    assert got == expected
