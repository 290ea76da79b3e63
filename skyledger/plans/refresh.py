"""Build and publish the nine warehouse tables together, writing only what changed of the large facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.dimensions import calendar_dimension
from skyledger.plans import facts, warehouse
from skyledger.sources.tables import latest_entry, new_version, publish, read_log, remove_written, run_concurrently, table_path

PARTIALS = "daily_partials"
PUBLISHED = (*(t for t in warehouse.WAREHOUSE_TABLES if t not in facts.FACTS), PARTIALS)


def reference_dimensions(src: dict[str, DataFrame], history: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions that do not depend on bookings; numbering them is eager, so they are built concurrently."""
    builders = {
        "dim_customer": lambda: warehouse.dim_customer(history),
        "dim_airline": lambda: warehouse.dim_airline(src["airlines"]),
        "dim_aircraft": lambda: warehouse.dim_aircraft(src["aircrafts"]),
        "dim_airport": lambda: warehouse.dim_airport(src["airports"]),
        "dim_hotel": lambda: warehouse.dim_hotel(src["hotel"]),
    }
    return dict(zip(builders, run_concurrently(lambda build: build(), list(builders.values()))))


def publish_warehouse(
    spark: SparkSession,
    root: str,
    src: dict[str, DataFrame],
    history: DataFrame,
    partials: DataFrame,
    note: dict,
    bucket_rows: int = facts.BUCKET_ROWS,
    changes: dict[str, facts.Changes] | None = None,
) -> dict[str, DataFrame]:
    """Publish a new version of the warehouse under ``root`` and return its tables.

    ``partials`` has the daily totals of all bookings (``booking_partials``);
    the calendar and the daily fact come from it.  ``changes`` names, for each
    fact, the buckets with new bookings and a reader of whole buckets; without
    it the bookings in ``src`` are compared with those of the last version.
    """
    state = latest_entry(spark, root)
    old = state["note"]["facts"] if state else {}
    dims = reference_dimensions(src, history)
    digests = facts.table_digests(dims)
    partials = partials.checkpoint()
    bounds = warehouse.partials_date_bounds(partials)
    dims["dim_date"] = calendar_dimension(bounds)
    days = tuple(bounds.first())
    version = new_version()

    def refresh(name: str) -> dict:
        bookings, known = src[facts.FACTS[name].source], (changes or {}).get(name)
        return facts.refresh_fact(spark, root, name, version, bookings, dims, digests, days, old.get(name), bucket_rows, known)

    states = dict(zip(facts.FACTS, run_concurrently(refresh, list(facts.FACTS))))
    daily = warehouse.fct_daily_bookings(partials, dims["dim_date"])
    tables = {**dims, "fct_daily_bookings": daily, PARTIALS: partials}
    counts = {name: facts.row_count(s) for name, s in states.items()}
    publish(spark, root, tables, note={**note, "facts": states}, version=version, row_counts=counts)
    return read_warehouse(spark, root, {"version": version, "note": {"facts": states}})


def read_warehouse(spark: SparkSession, root: str, entry: dict) -> dict[str, DataFrame]:
    """The nine tables of one published version."""
    return {
        name: facts.read_fact(spark, root, name, entry["note"]["facts"][name]) if name in facts.FACTS
        else spark.read.parquet(table_path(root, name, entry["version"]))
        for name in warehouse.WAREHOUSE_TABLES
    }


def published_row_counts(spark: SparkSession, entry: dict) -> DataFrame:
    """(table_name, row_count) as counted when the version was written; no table is read."""
    counts = [(name, entry["row_counts"][name]) for name in warehouse.WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def stored_versions(spark: SparkSession, root: str) -> list[dict]:
    """The log's entries under ``root``, newest first (one small row per refresh)."""
    log = read_log(spark, root)
    versions = [] if log is None else [r["version"] for r in log.select("version").orderBy("version").collect()]
    return [latest_entry(spark, root, version) for version in reversed(versions)]


def expire_refreshes(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Remove what only versions older than the ``keep`` newest need; return the removed folders.

    Buckets of the facts that a newer version still reads stay.  Only folders
    that this process wrote are removed.
    """
    entries = stored_versions(spark, root)

    def folders(entry: dict) -> set[str]:
        tables = {table_path(root, name, entry["version"]) for name in entry["tables"]}
        return tables.union(*(facts.stored_folders(root, name, s) for name, s in entry["note"]["facts"].items()))

    needed = set().union(*(folders(e) for e in entries[:keep]))
    return remove_written(spark, sorted(set().union(*(folders(e) for e in entries[keep:])) - needed))
