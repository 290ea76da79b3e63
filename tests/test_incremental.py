"""Refreshes rewrite only the buckets that new bookings touch, and still equal a full build."""

from pyspark.sql import functions as F

from compare import rows_of
from skyledger import jobs
from skyledger.plans.incremental import incremental_refresh, landed_files
from skyledger.plans.refresh import expire_refreshes
from skyledger.plans.warehouse import WAREHOUSE_TABLES
from skyledger.sources.catalog import read_source
from skyledger.sources.tables import latest_entry


def bucket_versions(spark, root, fact="fct_flight_bookings"):
    """Bucket -> version that wrote it."""
    return {s[0]: s[2] for s in latest_entry(spark, root)["note"]["facts"][fact]["segments"]}


def land(spark, src, landing, name, condition):
    for table in ("flight_bookings", "hotel_bookings"):
        read_source(spark, src, table).filter(condition).write.parquet(f"{landing}/{table}/{name}")


def test_landings_equal_full_rebuild_and_touch_only_their_buckets(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    assert landed_files(spark, landing, "flight_bookings") == []
    last = read_source(spark, src, "flight_bookings").agg(F.percentile_approx("trip_id", 0.95)).first()[0]
    land(spark, src, landing, "first", F.col("trip_id") < last)
    first = incremental_refresh(spark, src, landing, state, bucket_rows=300)
    assert first["fct_flight_bookings"].count() > 0
    before = bucket_versions(spark, state)
    land(spark, src, landing, "second", F.col("trip_id") >= last)
    second = incremental_refresh(spark, src, landing, state, bucket_rows=300)
    after = bucket_versions(spark, state)
    assert len(before) > 5 and sum(after.get(b) == v for b, v in before.items()) >= len(before) - 1
    again = incremental_refresh(spark, src, landing, state, bucket_rows=300)
    assert bucket_versions(spark, state) == after
    full = jobs.warehouse_tables(spark, src)
    for name in WAREHOUSE_TABLES:
        assert rows_of(second[name]) == rows_of(full[name]), name
        assert rows_of(again[name]) == rows_of(full[name]), name


def test_daily_refresh_rewrites_changed_buckets_only(spark, data_dir, scratch_dir):
    names = ("airports", "aircrafts", "airlines", "hotel", "customers", "customer_extracts", "flight_bookings", "hotel_bookings")
    src, changed = f"{data_dir}/sf0.001", f"{scratch_dir}/sources"
    for name in names:
        read_source(spark, src, name).write.parquet(f"{changed}/{name}.parquet")
    jobs.run_refresh(spark, changed, bucket_rows=300)
    root = jobs.job_root(spark, changed, "warehouse")
    before = bucket_versions(spark, root)
    # One more seat on the first trip, made up for the test: every later key moves, its bucket alone is written.
    flights = read_source(spark, src, "flight_bookings")
    flights.orderBy("trip_id").limit(1).withColumn("seat_number", F.lit("0A")).write.mode("append").parquet(f"{changed}/flight_bookings.parquet")
    tables = jobs.run_refresh(spark, changed, bucket_rows=300)
    after = bucket_versions(spark, root)
    assert sorted(b for b in after if after[b] != before.get(b)) == [min(before)]
    jobs.run_refresh(spark, changed, bucket_rows=300)
    assert bucket_versions(spark, root) == after
    from skyledger.plans import warehouse

    wanted = warehouse.fct_flight_bookings(
        read_source(spark, changed, "flight_bookings"), *(tables[d] for d in ("dim_customer", "dim_airline", "dim_aircraft", "dim_airport", "dim_date"))
    )
    assert rows_of(tables["fct_flight_bookings"]) == rows_of(wanted)
    removed = expire_refreshes(spark, root, keep=1)
    assert removed and rows_of(jobs.warehouse_tables(spark, changed)["fct_flight_bookings"]) == rows_of(wanted)
    assert expire_refreshes(spark, root, keep=1) == []
