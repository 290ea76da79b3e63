"""Data-quality jobs over the booking sources: orphans, duplicates, profiles, seat upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyledger.sources.catalog import FLIGHT_SEAT_KEY

ORPHAN_CHECKS = ("customer", "airline", "aircraft", "airport_src", "airport_dst")  # order of reported reasons

ORPHAN_COLUMNS = (
    "trip_id",
    "flight_number",
    "seat_number",
    "customer_id",
    "airline_id",
    "aircraft_id",
    "airport_src",
    "airport_dst",
    "departure_date",
    "price",
    "booked_at",
)


def _flag_known(df: DataFrame, col: str, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Left-join a distinct id set to mark whether ``col`` refers to a known row."""
    known = ids.select(F.col(id_col).alias("_id")).distinct().withColumn(flag, F.lit(True))
    return df.join(known, df[col] == known["_id"], "left").drop("_id")


def orphan_flights(
    flights: DataFrame,
    customer_ids: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Flight rows with at least one missing or dangling reference, with the failing checks.

    ``customer_ids`` is every known customer id (first load and extracts).
    Each reference table is reduced to its distinct ids before the join, so no
    booking is multiplied; ids are compared exactly (aircraft ids as text).
    """
    f = flights.select(*ORPHAN_COLUMNS)
    f = _flag_known(f, "customer_id", customer_ids, "customer_id", "_ok_customer")
    f = _flag_known(f, "airline_id", airlines, "airline_id", "_ok_airline")
    f = _flag_known(f, "aircraft_id", aircrafts, "aircraft_id", "_ok_aircraft")
    f = _flag_known(f, "airport_src", airports, "airport_id", "_ok_airport_src")
    f = _flag_known(f, "airport_dst", airports, "airport_id", "_ok_airport_dst")
    reasons = F.filter(
        F.array(*[F.when(F.col("_ok_" + c).isNull(), F.lit(c)) for c in ORPHAN_CHECKS]), lambda r: r.isNotNull()
    )
    return f.withColumn("reasons", reasons).filter(F.size("reasons") > 0).select(*ORPHAN_COLUMNS, "reasons")


def duplicate_seats(flights: DataFrame) -> DataFrame:
    """Seat keys with more than one row: occurrences, distinct full-row versions, distinct prices.

    Rows per seat key are counted first on the three key columns (partial
    aggregation); only rows of repeated keys are then grouped on all columns,
    where exact copies collapse before the shuffle.
    """
    cols = flights.columns
    counts = flights.groupBy(*FLIGHT_SEAT_KEY).agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1
    )
    f, c = flights.alias("f"), counts.alias("c")
    on = [F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}")) for k in FLIGHT_SEAT_KEY]
    repeated = f.join(c, on, "inner").select(*[F.col(f"f.{x}") for x in cols], F.col("c.occurrences"))
    versions = repeated.groupBy(*cols, "occurrences").agg(F.lit(1).alias("_one"))
    return versions.groupBy(*FLIGHT_SEAT_KEY).agg(
        F.first("occurrences").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.count_distinct("price").alias("distinct_prices"),
    )


def latest_seat_rows(flights: DataFrame) -> DataFrame:
    """One row per seat key: greatest booked_at, then greatest price (NULL lowest in both).

    ``max`` over a struct ordered (booked_at, price, other columns) aggregates
    partially before the shuffle and is idempotent, so merging a batch twice
    or in any order gives the same table.
    """
    others = [c for c in flights.columns if c not in FLIGHT_SEAT_KEY and c not in ("booked_at", "price")]
    best = F.max(F.struct("booked_at", "price", *others)).alias("_best")
    merged = flights.groupBy(*FLIGHT_SEAT_KEY).agg(best)
    return merged.select(*[F.col(c) if c in FLIGHT_SEAT_KEY else F.col(f"_best.{c}").alias(c) for c in flights.columns])


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values, blank-padded texts and min/max (as text) per column.

    Counts, NULLs, padding and extremes come from one wide aggregate.
    Distinct counts come from an unpivot to (column, value) that is
    de-duplicated with partial aggregation, so no per-column distinct expands
    the input.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"))
        aggs.append(F.min(c).cast("string").alias(f"_lo{i}"))
        aggs.append(F.max(c).cast("string").alias(f"_hi{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count(F.when(c.startswith(" ") | c.endswith(" "), 1)).alias(f"_p{i}"))
    wide = df.agg(*aggs)
    stats = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(i).alias("pos"),
                        F.col("_rows").alias("row_count"),
                        F.col(f"_n{i}").alias("null_count"),
                        (F.col(f"_p{i}") if isinstance(f.dataType, StringType) else F.lit(None).cast("long")).alias(
                            "padded_count"
                        ),
                        F.col(f"_lo{i}").alias("min_value"),
                        F.col(f"_hi{i}").alias("max_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("s")
    ).select("s.*")
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v")) for f in fields])
        ).alias("p")
    ).select("p.*")
    distinct = (
        pairs.filter(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return (
        stats.join(distinct, "column_name", "left")
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("row_count").cast("long"),
            F.col("null_count").cast("long"),
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
            F.col("padded_count").cast("long"),
            "min_value",
            "max_value",
        )
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [profile_table(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
