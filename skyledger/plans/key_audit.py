"""Test the documented keys of the warehouse tables, which nothing enforces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import rows

# The source ids that identify a row beside its surrogate key.
NATURAL_KEYS = {
    "dim_airline": ["airline_id"],
    "dim_aircraft": ["aircraft_id"],
    "dim_airport": ["airport_id"],
    "dim_hotel": ["hotel_id"],
    "dim_customer": ["customer_id"],
    "fct_hotel_bookings": ["trip_id"],
    "fct_flight_bookings": ["trip_id", "flight_number", "seat_number"],
}


def referenced_dimension(column: str) -> str:
    """The dimension that a fact's key column refers to."""
    for kind in ("date", "airport"):
        if kind in column:
            return f"dim_{kind}"
    return "dim_" + column.removesuffix("_key")


def _total(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def unique_key(table: DataFrame, name: str, key_type: str, key: list[str]) -> DataFrame:
    """Rows, NULL keys and rows that share their key with another row."""
    groups = table.groupBy(*key).agg(rows().alias("n"))
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return groups.agg(
        _total("n").alias("rows_checked"),
        _total(F.when(missing, F.col("n"))).alias("null_rows"),
        _total(F.when(~missing & (F.col("n") > 1), F.col("n"))).alias("broken_rows"),
    ).select(F.lit(name).alias("table_name"), F.lit(key_type).alias("key_type"), F.lit(",".join(key)).alias("key_columns"), "*")


def foreign_keys(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """All references of fact ``name``, counted per distinct value before they meet the dimensions."""
    fact = tables[name]
    columns = [c for c in fact.columns[1:] if c.endswith("_key")]
    refs = F.array(
        *[
            F.struct(F.lit(c).alias("key_columns"), F.lit(referenced_dimension(c)).alias("dimension"), F.col(c).cast("long").alias("value"))
            for c in columns
        ]
    )
    used = fact.select(F.explode(refs).alias("r")).groupBy("r.key_columns", "r.dimension", "r.value").agg(rows().alias("n"))
    known = [
        tables[d].select(F.lit(d).alias("dimension"), F.col(tables[d].columns[0]).cast("long").alias("value"))
        for d in sorted({referenced_dimension(c) for c in columns})
    ]
    existing = reduce(DataFrame.unionByName, known).distinct().withColumn("found", F.lit(True))
    # a row of no weight per key keeps the keys of an empty fact in the report
    listed = fact.sparkSession.createDataFrame([(c,) for c in columns], "key_columns STRING").withColumn("n", F.lit(0).cast("long"))
    checked = used.join(existing, ["dimension", "value"], "left").unionByName(listed, allowMissingColumns=True)
    missing = F.col("value").isNull()
    return checked.groupBy("key_columns").agg(
        _total("n").alias("rows_checked"),
        _total(F.when(missing, F.col("n"))).alias("null_rows"),
        _total(F.when(~missing & F.col("found").isNull(), F.col("n"))).alias("broken_rows"),
    ).select(F.lit(name).alias("table_name"), F.lit("foreign").alias("key_type"), "*")


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per primary, natural and foreign key with the rows that break it.

    The first column of each table is its primary key; every later ``_key``
    column of a fact refers to a dimension.  Customers are unique among the
    current versions only.
    """
    checks = [unique_key(t, name, "primary", [t.columns[0]]) for name, t in tables.items()]
    for name, key in NATURAL_KEYS.items():
        table = tables[name].filter("is_current") if name == "dim_customer" else tables[name]
        checks.append(unique_key(table, name, "natural", key))
    checks += [foreign_keys(tables, name) for name in tables if name.startswith("fct_")]
    return reduce(DataFrame.unionByName, checks)
