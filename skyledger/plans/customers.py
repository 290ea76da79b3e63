"""Questions answered from the customer history and the Type 2 dimension."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import age_in_years
from skyledger.functions.measures import rows
from skyledger.plans.analytics import age_band
from skyledger.sources.catalog import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS


def customers_as_of(dim_customer: DataFrame, ts: _dt.datetime) -> DataFrame:
    """Each customer's version valid at ``ts`` (half-open ranges: closed exactly at ``ts`` is excluded)."""
    t = F.lit(ts).cast("timestamp_ntz")
    valid = (F.col("effective_date") <= t) & (F.col("expiry_date").isNull() | (t < F.col("expiry_date")))
    return dim_customer.filter(valid).select("customer_key", *CUSTOMER_COLUMNS)


def _as_text(col: str, dtype: str) -> F.Column:
    c = F.col(col)
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def customer_change_log(history: DataFrame) -> DataFrame:
    """One row per attribute that differs between consecutive versions of a customer.

    The per-customer window holds that customer's versions (at most one per
    batch).  Values are rendered as text: numbers in plain decimal, dates as
    yyyy-MM-dd; NULL stays NULL.
    """
    types = dict(history.dtypes)
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = history.select(
        "customer_id",
        "valid_from",
        *[F.col(a) for a in CUSTOMER_ATTRIBUTES],
        *[F.lag(a).over(w).alias("_prev_" + a) for a in CUSTOMER_ATTRIBUTES],
        F.lag("valid_from").over(w).alias("_prev_from"),
    ).filter(F.col("_prev_from").isNotNull())
    changes = F.array(
        *[
            F.when(
                ~F.col(a).eqNullSafe(F.col("_prev_" + a)),
                F.struct(
                    F.lit(a).alias("column_name"),
                    _as_text("_prev_" + a, types[a]).alias("old_value"),
                    _as_text(a, types[a]).alias("new_value"),
                ),
            )
            for a in CUSTOMER_ATTRIBUTES
        ]
    )
    exploded = prev.select(
        "customer_id", F.col("valid_from").alias("changed_at"), F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")
    )
    return exploded.select("customer_id", "changed_at", "c.column_name", "c.old_value", "c.new_value")


def point_in_time_customer(flights: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Attach to each booking the customer version valid when the seat was booked.

    Equi-join on customer_id plus the validity range as a join condition;
    versions of a customer never overlap, so no booking is multiplied, and a
    left join keeps bookings without a match.
    """
    versions = dim_customer.select(
        F.col("customer_id").alias("_cid"),
        "customer_key",
        "customer_country",
        "effective_date",
        "expiry_date",
    )
    cond = (
        (F.col("customer_id") == F.col("_cid"))
        & (F.col("effective_date") <= F.col("booked_at"))
        & (F.col("expiry_date").isNull() | (F.col("booked_at") < F.col("expiry_date")))
    )
    joined = flights.select("trip_id", "flight_number", "seat_number", "customer_id", "booked_at").join(
        versions, cond, "left"
    )
    return joined.select(
        "trip_id", "flight_number", "seat_number", "customer_id", "booked_at", "customer_key", "customer_country"
    )


def versions_per_batch(batches: DataFrame, batch_time: str = "batch_time") -> DataFrame:
    """Audit of a history replay: per batch, rows and customers inserted, changed, unchanged, absent.

    Computed in one pass from the batches: a key is new when it appeared in
    no earlier batch, changed when its attributes differ from its previous
    appearance (that is its open version), unchanged otherwise.  Absent keys
    are those seen before but missing from the batch.
    """
    distinct = batches.select(*CUSTOMER_COLUMNS, batch_time).distinct()
    attrs = F.struct(*[F.col(a) for a in CUSTOMER_ATTRIBUTES])
    w = Window.partitionBy("customer_id").orderBy(batch_time)
    marked = distinct.select(
        "customer_id",
        batch_time,
        F.lag(attrs).over(w).alias("_prev"),
        F.lag(batch_time).over(w).alias("_prev_t"),
        attrs.alias("_now"),
    )
    per_batch = marked.groupBy(batch_time).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(F.col("_prev_t").isNull(), 1)).alias("new_customers"),
        F.count(F.when(F.col("_prev_t").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_now")), 1)).alias(
            "changed_customers"
        ),
        F.count(F.when(F.col("_prev_t").isNotNull() & F.col("_prev").eqNullSafe(F.col("_now")), 1)).alias(
            "unchanged_customers"
        ),
    )
    # keys known before each batch = running sum of new keys of earlier batches
    order = Window.orderBy(batch_time).rowsBetween(Window.unboundedPreceding, -1)
    known_before = F.coalesce(F.sum("new_customers").over(order), F.lit(0))
    return per_batch.select(
        F.col(batch_time).alias("batch_time"),
        F.col("batch_rows").cast("long"),
        F.col("new_customers").cast("long"),
        F.col("changed_customers").cast("long"),
        F.col("unchanged_customers").cast("long"),
        (known_before - F.col("changed_customers") - F.col("unchanged_customers")).cast("long").alias("absent_customers"),
    )


def customer_churn(customers: DataFrame, flights: DataFrame, stays: DataFrame) -> DataFrame:
    """One row per customer: country, age band, and whether they have stopped booking.

    The data ends on the date of the latest ``booked_at``.  A customer has
    churned without a booking made after the same day one year earlier; a
    booking without a time is never recent.
    """
    bookings = flights.select("customer_id", "booked_at").unionByName(stays.select("customer_id", "booked_at"))
    last_day = F.to_date(bookings.agg(F.max("booked_at")).scalar())
    last_booking = (
        bookings.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.to_date(F.max("booked_at")).alias("last_booked"), F.lit(True).alias("has_booked"))
    )
    recent = F.col("last_booked") > F.add_months(F.col("data_end"), -12)
    return (
        customers.select("customer_id", "customer_country", "customer_birth_date")
        .withColumn("data_end", last_day)
        .join(last_booking, "customer_id", "left")
        .select(
            "customer_id",
            "customer_country",
            age_band(age_in_years(F.col("customer_birth_date"), F.col("data_end"))).alias("age_band"),
            (~F.coalesce(recent, F.lit(False))).alias("churned"),
            F.col("has_booked").isNull().alias("never_booked"),
        )
    )


def churn_by_group(churn: DataFrame) -> DataFrame:
    """Customers, churned customers and the churn rate per country and age band."""
    return (
        churn.groupBy("customer_country", "age_band")
        .agg(
            rows().alias("customers"),
            F.count_if("churned").alias("churned_customers"),
            F.count_if("never_booked").alias("never_booked_customers"),
        )
        .withColumn("churn_rate", F.col("churned_customers") / F.col("customers"))
    )
