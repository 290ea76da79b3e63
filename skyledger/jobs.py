"""Entry points: one function of ``(spark, source_dir)`` per job.

``source_dir`` is the folder holding the source tables as ``<name>.parquet``.
Jobs that persist data write under the shared folder named by the session's
``spark.checkpoint.dir`` (see ``sources.workspace``), in an area derived from
``source_dir``:

* ``staging``   -- the mirrored source tables, one committed log per table
* ``history``   -- the customer history, one version per applied batch
* ``warehouse`` -- the nine star-schema tables, published together
* ``models``    -- single models written by their own jobs
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.dimensions import calendar_dimension
from skyledger.plans import analytics, arrivals, capacity, demand, estimates, key_audit, learning, network, quality, reports, revenue, warehouse
from skyledger.plans import customers as cust
from skyledger.plans import history as hist
from skyledger.plans.facts import BUCKET_ROWS
from skyledger.plans.refresh import expire_refreshes, publish_warehouse, published_row_counts, read_warehouse, stored_versions
from skyledger.sources import staging
from skyledger.sources.catalog import CUSTOMER_COLUMNS, SOURCE_TABLES, read_source, read_sources, source_path
from skyledger.sources.constraints import load_under_constraints
from skyledger.sources.staging import mirror_sources
from skyledger.sources.tables import expire_versions, latest_entry, materialize, publish, read_published, run_concurrently, table_path
from skyledger.sources.workspace import job_root

FIRST_MERGE_TIME = _dt.datetime(2019, 7, 1)  # the first customer extract applied by the merge job
AS_OF_REPORT_TIME = _dt.datetime(2022, 1, 1)  # the point in time reconstructed by the as-of job


# --------------------------------------------------------------------------- helpers


def source_fingerprint(spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> str:
    """Hash of the source files' paths, sizes and modification times (file listing only)."""
    listing = (
        spark.read.format("binaryFile")
        .load([source_path(source_dir, n) for n in names])
        .select("path", "length", "modificationTime")
        .orderBy("path")
        .collect()
    )
    text = json.dumps([(r["path"], r["length"], str(r["modificationTime"])) for r in listing])
    return hashlib.sha1(text.encode()).hexdigest()


def customer_history_table(spark: SparkSession, source_dir: str, customers=None, extracts=None) -> DataFrame:
    """The persisted customer history, brought up to date with all batches."""
    customers = customers if customers is not None else read_source(spark, source_dir, "customers")
    extracts = extracts if extracts is not None else read_source(spark, source_dir, "customer_extracts")
    root = job_root(spark, source_dir, "history")
    return hist.replay_customer_history(spark, root, customers, extracts)


def run_refresh(spark: SparkSession, source_dir: str, bucket_rows: int = BUCKET_ROWS) -> dict[str, DataFrame]:
    """Mirror sources, update history, build what changed and publish all nine tables together."""
    fingerprint = source_fingerprint(spark, source_dir)
    staged, _ = mirror_sources(spark, source_dir, job_root(spark, source_dir, "staging"))
    history = customer_history_table(spark, source_dir, staged["customers"], staged["customer_extracts"])
    partials = warehouse.booking_partials(staged["flight_bookings"], staged["hotel_bookings"], staged["airlines"])
    root = job_root(spark, source_dir, "warehouse")
    return publish_warehouse(spark, root, staged, history, partials, {"sources": fingerprint}, bucket_rows)


def refresh_and_expire(spark: SparkSession, source_dir: str, keep: int = 2) -> None:
    """The daily job, after which only the ``keep`` newest versions of staging and warehouse stay stored.

    The customer history, which cannot be rebuilt, never expires.
    """
    run_refresh(spark, source_dir)
    for name in SOURCE_TABLES:
        expire_versions(spark, f"{job_root(spark, source_dir, 'staging')}/{name}", keep)
    expire_refreshes(spark, job_root(spark, source_dir, "warehouse"), keep)


def stored_row_counts(spark: SparkSession, source_dir: str, keep: int = 2) -> DataFrame:
    """Rows of every warehouse table in each of the ``keep`` newest versions, read from their files; refreshes count from 1."""
    root = job_root(spark, source_dir, "warehouse")
    entries = stored_versions(spark, root)
    counted = [
        reports.table_row_counts(read_warehouse(spark, root, entry)).select(F.lit(len(entries) - age).alias("refresh"), "table_name", "row_count")
        for age, entry in enumerate(entries[:keep])
    ]
    return reduce(DataFrame.unionByName, counted)


# warehouse root -> (source fingerprint, log entry) of the last version seen by this process
_SEEN: dict[str, tuple[str, dict]] = {}


def warehouse_entry(spark: SparkSession, source_dir: str) -> dict:
    """The log entry of the warehouse for the current sources, which is refreshed first if it is stale.

    A version published for the same source files stays valid (tables are
    never changed in place), so the last one seen is reused without
    re-reading the commit log.
    """
    root = job_root(spark, source_dir, "warehouse")
    fingerprint = source_fingerprint(spark, source_dir)
    seen = _SEEN.get(root)
    if seen and seen[0] == fingerprint:
        return seen[1]
    entry = latest_entry(spark, root)
    if entry is None or entry["note"].get("sources") != fingerprint:
        run_refresh(spark, source_dir)
        entry = latest_entry(spark, root)
    _SEEN[root] = (fingerprint, entry)
    return entry


def warehouse_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The published warehouse for the current sources."""
    return read_warehouse(spark, job_root(spark, source_dir, "warehouse"), warehouse_entry(spark, source_dir))


def _model(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    return materialize(spark, job_root(spark, source_dir, "models"), name, df)


# --------------------------------------------------------------------------- warehouse models


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job; returns (table_name, row_count) of the nine tables after the run."""
    run_refresh(spark, source_dir)
    return published_row_counts(spark, latest_entry(spark, job_root(spark, source_dir, "warehouse")))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_row_counts(spark, warehouse_entry(spark, source_dir))


def dim_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_aircraft", warehouse.dim_aircraft(read_source(spark, source_dir, "aircrafts")))


def dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_airline", warehouse.dim_airline(read_source(spark, source_dir, "airlines")))


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_airport", warehouse.dim_airport(read_source(spark, source_dir, "airports")))


def dim_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_hotel", warehouse.dim_hotel(read_source(spark, source_dir, "hotel")))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ("flight_bookings", "hotel_bookings"))
    return _model(spark, source_dir, "dim_date", warehouse.dim_date(src["flight_bookings"], src["hotel_bookings"]))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_customer", warehouse.dim_customer(customer_history_table(spark, source_dir)))


def fct_flight_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the five dimensions it needs in the same run, then the fact."""
    src = read_sources(spark, source_dir)
    history = customer_history_table(spark, source_dir)
    builders = {
        "customer": lambda: warehouse.dim_customer(history),
        "airline": lambda: warehouse.dim_airline(src["airlines"]),
        "aircraft": lambda: warehouse.dim_aircraft(src["aircrafts"]),
        "airport": lambda: warehouse.dim_airport(src["airports"]),
    }
    names = list(builders)
    d = dict(zip(names, run_concurrently(lambda n: builders[n](), names)))
    d_date = warehouse.dim_date(src["flight_bookings"], src["hotel_bookings"])
    fact = warehouse.fct_flight_bookings(
        src["flight_bookings"], d["customer"], d["airline"], d["aircraft"], d["airport"], d_date
    )
    return _model(spark, source_dir, "fct_flight_bookings", fact)


def fct_hotel_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir)
    history = customer_history_table(spark, source_dir)
    d_date = warehouse.dim_date(src["flight_bookings"], src["hotel_bookings"])
    fact = warehouse.fct_hotel_bookings(
        src["hotel_bookings"], warehouse.dim_customer(history), warehouse.dim_hotel(src["hotel"]), d_date
    )
    return _model(spark, source_dir, "fct_hotel_bookings", fact)


def fct_daily_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Built from the bookings' daily totals; neither transaction fact is needed."""
    src = read_sources(spark, source_dir, ("flight_bookings", "hotel_bookings", "airlines"))
    partials = warehouse.booking_partials(src["flight_bookings"], src["hotel_bookings"], src["airlines"]).checkpoint()
    calendar = calendar_dimension(warehouse.partials_date_bounds(partials))
    return _model(spark, source_dir, "fct_daily_bookings", warehouse.fct_daily_bookings(partials, calendar))


# --------------------------------------------------------------------------- reports


def daily_booking_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.daily_booking_volumes(w["fct_daily_bookings"], w["dim_date"])


def daily_booking_volumes_first20(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.daily_booking_volumes_first(w["fct_daily_bookings"], w["dim_date"], 20)


def monthly_ticket_price(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.monthly_ticket_price(w["fct_flight_bookings"], w["dim_date"])


def monthly_ticket_price_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.monthly_ticket_price_by_airline(w["fct_flight_bookings"], w["dim_date"], w["dim_airline"])


def top_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.top_airlines(w["fct_flight_bookings"], w["dim_airline"])


def top_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.top_hotels(w["fct_hotel_bookings"], w["dim_hotel"])


def travel_class_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.travel_class_summary(warehouse_tables(spark, source_dir)["fct_flight_bookings"])


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.top_routes(w["fct_flight_bookings"], w["dim_airport"])


def monthly_price_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_price_range(monthly_ticket_price(spark, source_dir))


def monthly_hotel_price(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.monthly_hotel_price(w["fct_hotel_bookings"], w["dim_date"])


def customer_history_first10(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_history_first(warehouse_tables(spark, source_dir)["dim_customer"], 10)


# --------------------------------------------------------------------------- customer history


def scd2_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First snapshot of the customers; written only if this history does not exist yet."""
    root = job_root(spark, source_dir, "history_first_load")
    customers = read_source(spark, source_dir, "customers")
    return hist.apply_batches(spark, root, [(hist.FIRST_LOAD_TIME, customers)])


def scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first snapshot followed by the extract taken at 2019-07-01."""
    root = job_root(spark, source_dir, "history_first_merge")
    customers = read_source(spark, source_dir, "customers")
    extracts = read_source(spark, source_dir, "customer_extracts")
    batch = extracts.filter(F.col("extracted_at") == F.lit(FIRST_MERGE_TIME).cast("timestamp_ntz"))
    return hist.apply_batches(
        spark, root, [(hist.FIRST_LOAD_TIME, customers), (FIRST_MERGE_TIME, batch.select(*CUSTOMER_COLUMNS))]
    )


def customer_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_history_table(spark, source_dir)


def customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customers_as_of(warehouse_tables(spark, source_dir)["dim_customer"], AS_OF_REPORT_TIME)


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customer_change_log(customer_history_table(spark, source_dir))


def point_in_time_flight_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    flights = read_source(spark, source_dir, "flight_bookings")
    return cust.point_in_time_customer(flights, warehouse_tables(spark, source_dir)["dim_customer"])


def customer_versions_per_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ("customers", "customer_extracts"))
    return cust.versions_per_batch(hist.batches_table(src["customers"], src["customer_extracts"]))


# --------------------------------------------------------------------------- staging


def extract_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "flight_bookings")


def discover_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.discover_schema(spark, source_dir)


def create_staging_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create missing staging tables and list every staging column."""
    root = job_root(spark, source_dir, "staging")
    rows_ = []
    for name in SOURCE_TABLES:
        schema = staging.create_staging_table(spark, root, name, staging.stored_schema(spark, source_dir, name))
        rows_ += [r[:4] for r in staging.schema_rows(name, schema)]
    return spark.createDataFrame(rows_, "table_name STRING, column_position INT, column_name STRING, data_type STRING")


def truncate_and_load(spark: SparkSession, source_dir: str) -> DataFrame:
    table, _ = staging.load_source(spark, source_dir, job_root(spark, source_dir, "staging"), "flight_bookings")
    return table


def mirror_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, report = mirror_sources(spark, source_dir, job_root(spark, source_dir, "staging"))
    return report


def constrained_staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load staging under the source catalogue's lengths and NOT NULL rules; violations per column."""
    root = job_root(spark, source_dir, "constrained_staging")
    return load_under_constraints(spark, source_dir, root, read_source(spark, source_dir, "source_columns"))


# --------------------------------------------------------------------------- data quality


def warehouse_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that break each documented key of the nine warehouse tables."""
    return key_audit.key_audit(warehouse_tables(spark, source_dir))


def booking_orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine flight rows with missing or dangling references into their own table."""
    src = read_sources(spark, source_dir)
    customer_ids = src["customers"].select("customer_id").unionByName(src["customer_extracts"].select("customer_id"))
    orphans = quality.orphan_flights(
        src["flight_bookings"], customer_ids, src["airlines"], src["aircrafts"], src["airports"]
    )
    return _model(spark, source_dir, "quarantined_flight_bookings", orphans)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_tables(read_sources(spark, source_dir))


def duplicate_seat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_seats(read_source(spark, source_dir, "flight_bookings"))


def upsert_flight_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the flight rows into the seat table: one current row per seat key."""
    root = job_root(spark, source_dir, "seats")
    incoming = read_source(spark, source_dir, "flight_bookings")
    current = read_published(spark, root, "flight_seats")
    merged_input = incoming if current is None else current.unionByName(incoming)
    version = publish(spark, root, {"flight_seats": quality.latest_seat_rows(merged_input)})
    return spark.read.parquet(table_path(root, "flight_seats", version))


# --------------------------------------------------------------------------- analytics over sources


def _flights(spark, source_dir):
    return read_source(spark, source_dir, "flight_bookings")


def _stays(spark, source_dir):
    return read_source(spark, source_dir, "hotel_bookings")


def bookings_made_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.bookings_made_per_day(_flights(spark, source_dir), _stays(spark, source_dir))


def booking_lead_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.booking_lead_time_stats(_flights(spark, source_dir))


def seat_fill_per_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seat_fill_per_flight(_flights(spark, source_dir))


def class_mix_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.class_mix_by_airline(_flights(spark, source_dir))


def airline_monthly_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.airline_monthly_market_share(_flights(spark, source_dir))


def price_percentiles_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_percentiles_by_class(_flights(spark, source_dir))


def route_distance_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.route_distance_price(_flights(spark, source_dir), read_source(spark, source_dir, "airports"))


def route_monthly_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.route_monthly_price_trend(_flights(spark, source_dir))


def airport_monthly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.airport_monthly_traffic(_flights(spark, source_dir), read_source(spark, source_dir, "airports"))


def trip_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.trip_packages(_flights(spark, source_dir), _stays(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_lifetime_value(_flights(spark, source_dir), _stays(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(_flights(spark, source_dir))


def customer_rebooking_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rebooking_gaps(_flights(spark, source_dir))


def customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = warehouse_tables(spark, source_dir)["dim_customer"]
    return analytics.customer_demographics(_flights(spark, source_dir), warehouse.current_customers(dim))


def hotel_nightly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hotel_nightly_occupancy(_stays(spark, source_dir))


def booking_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.booking_pace(_flights(spark, source_dir))


def airport_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.airport_connections(_flights(spark, source_dir), read_source(spark, source_dir, "airports"))


def destination_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.destination_recommendations(_flights(spark, source_dir), read_source(spark, source_dir, "airports"))


def reported_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.reported_revenue_bridge(_flights(spark, source_dir), read_source(spark, source_dir, "airlines"))


# --------------------------------------------------------------------------- analytics over the warehouse


def top_airlines_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_airlines_per_month(monthly_ticket_price_by_airline(spark, source_dir))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return analytics.revenue_rollup(reports.daily_booking_volumes(w["fct_daily_bookings"], w["dim_date"]), w["dim_date"])


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_revenue_running_total(daily_booking_volumes(spark, source_dir))


def weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    daily = reports.daily_booking_volumes(w["fct_daily_bookings"], w["dim_date"])
    return analytics.weekend_vs_weekday(daily, w["dim_date"])


def stay_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stay_length_histogram(warehouse_tables(spark, source_dir)["fct_hotel_bookings"])


def export_partitioned_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the flight fact partitioned by departure year and month; rows per written partition."""
    fact = warehouse_tables(spark, source_dir)["fct_flight_bookings"]
    key = F.col("departure_date_key")
    parted = fact.withColumn("year", F.floor(key / 10000).cast("int")).withColumn(
        "month", (F.floor(key / 100) % 100).cast("int")
    ).hint("rebalance", "year", "month")  # few files per month; large months are split
    root = job_root(spark, source_dir, "exports")
    version = publish(spark, root, {"fct_flight_bookings": parted}, partition_by={"fct_flight_bookings": ["year", "month"]})
    back = spark.read.parquet(table_path(root, "fct_flight_bookings", version))
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


# --------------------------------------------------------------------------- estimates, samples, network, models


def approx_distinct_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers_per_month(_flights(spark, source_dir))


def approx_price_quantiles_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_price_quantiles_by_class(_flights(spark, source_dir))


def approx_heavy_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.heavy_routes(_flights(spark, source_dir))


def stratified_booking_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.stratified_booking_sample(_flights(spark, source_dir))


def route_connected_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.route_connected_components(_flights(spark, source_dir), read_source(spark, source_dir, "airports"))


def airport_hop_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.airport_hop_distance(_flights(spark, source_dir), read_source(spark, source_dir, "airports"))


def airport_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.airport_pagerank(_flights(spark, source_dir), read_source(spark, source_dir, "airports"))


def ticket_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.ticket_price_model(_flights(spark, source_dir))


def booking_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.forecast_daily_seats(_flights(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.customer_segments(
        _flights(spark, source_dir), _stays(spark, source_dir), read_source(spark, source_dir, "customers")
    )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking rows that arrived more than a day after they were booked, per arrival day."""
    return arrivals.late_arrivals(read_source(spark, source_dir, "booking_arrivals"))


def staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror the sources and expose each staging table as a view under its own name.

    Returns one row per view with the rows it shows, counted through the view.
    """
    tables, _ = mirror_sources(spark, source_dir, job_root(spark, source_dir, "staging"), register_views=True)
    return reports.table_row_counts({name: spark.table(name) for name in tables}).withColumnRenamed(
        "table_name", "view_name"
    )


def materialize_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily booking volumes report as a table, replacing the previous one, and read it back."""
    return _model(spark, source_dir, "daily_booking_volumes", daily_booking_volumes(spark, source_dir))


def airline_route_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.airline_route_share(_flights(spark, source_dir))


def daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_active_customers(_flights(spark, source_dir), _stays(spark, source_dir))


# --------------------------------------------------------------------------- capacity and customers


def hotel_capacity_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.hotel_capacity_utilisation(_stays(spark, source_dir), read_source(spark, source_dir, "hotel_rooms"))


def route_load_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.route_load_factor(_flights(spark, source_dir), read_source(spark, source_dir, "aircraft_seats"))


def overlapping_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.overlapping_stays(_stays(spark, source_dir))


def customer_churn_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each customer's churn flag, then count them per country and age band."""
    people = warehouse.current_customers(warehouse_tables(spark, source_dir)["dim_customer"])
    churn = cust.customer_churn(people, _flights(spark, source_dir), _stays(spark, source_dir))
    return cust.churn_by_group(_model(spark, source_dir, "customer_churn", churn))


def monthly_price_mix_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_tables(spark, source_dir)
    return reports.monthly_price_mix_effect(w["fct_flight_bookings"], w["dim_date"])
