"""Reports over the published warehouse tables.

Each takes the warehouse tables it needs and returns a lazy DataFrame.
Averages are exact integer sums divided by counts, unrounded.  Sort orders
state their NULL placement explicitly, and top-k cuts break ties on the
grouping columns, so every report is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import mean_of, rows, sum_of
from skyledger.functions.parsing import travel_class_norm


def daily_booking_volumes(fct_daily_bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily volumes per travel day and booking type, in date order; NULL dates drop out."""
    days = dim_date.select("date_key", "full_date")
    return (
        fct_daily_bookings.join(days, "date_key", "inner")
        .select("full_date", "booking_type", "total_bookings", "total_revenue", "avg_price")
        .orderBy(F.col("full_date").asc_nulls_last(), F.col("booking_type").asc_nulls_last())
    )


def daily_booking_volumes_first(fct_daily_bookings: DataFrame, dim_date: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the daily volumes report (full_date, booking_type pairs are unique)."""
    return daily_booking_volumes(fct_daily_bookings, dim_date).limit(n)


def _flights_by_month(fct_flight_bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = dim_date.select(
        F.col("date_key").alias("departure_date_key"), "year", "month", "month_name"
    )
    return fct_flight_bookings.join(dates, "departure_date_key", "inner")


def monthly_ticket_price(fct_flight_bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean ticket price and seats per departure month, in time order."""
    return (
        _flights_by_month(fct_flight_bookings, dim_date)
        .groupBy("year", "month", "month_name")
        .agg(mean_of("price").alias("avg_ticket_price"), rows().alias("total_bookings"))
        .select("year", "month_name", "month", "avg_ticket_price", "total_bookings")
        .orderBy("year", "month")
    )


def monthly_ticket_price_by_airline(
    fct_flight_bookings: DataFrame, dim_date: DataFrame, dim_airline: DataFrame
) -> DataFrame:
    """Monthly mean price and seats per airline name (ids sharing a name form one group)."""
    airlines = dim_airline.select("airline_key", "airline_name")
    grouped = (
        _flights_by_month(fct_flight_bookings, dim_date)
        .join(airlines, "airline_key", "inner")
        .groupBy("year", "month", "month_name", "airline_name")
        .agg(mean_of("price").alias("avg_ticket_price"), rows().alias("total_bookings"))
    )
    return grouped.orderBy("year", "month", F.col("airline_name").asc_nulls_last()).select(
        "year", "month_name", "airline_name", "avg_ticket_price", "total_bookings"
    )


def top_airlines(fct_flight_bookings: DataFrame, dim_airline: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (airline_name, country) pairs with the most seats."""
    airlines = dim_airline.select("airline_key", "airline_name", "country")
    return (
        fct_flight_bookings.join(airlines, "airline_key", "inner")
        .groupBy("airline_name", "country")
        .agg(rows().alias("total_bookings"), mean_of("price").alias("avg_price"))
        .orderBy(
            F.col("total_bookings").desc(),
            F.col("airline_name").asc_nulls_last(),
            F.col("country").asc_nulls_last(),
        )
        .limit(k)
    )


def top_hotels(fct_hotel_bookings: DataFrame, dim_hotel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hotel groups (name, city, country, score) with the most revenue, NULL revenue first."""
    hotels = dim_hotel.select("hotel_key", "hotel_name", "city", "country", "hotel_score")
    keys = ["hotel_name", "city", "country", "hotel_score"]
    return (
        fct_hotel_bookings.join(hotels, "hotel_key", "inner")
        .groupBy(*keys)
        .agg(
            rows().alias("total_bookings"),
            sum_of("price").alias("total_revenue"),
            mean_of("stay_duration_days").alias("avg_stay_days"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in keys])
        .limit(k)
    )


def travel_class_summary(fct_flight_bookings: DataFrame) -> DataFrame:
    """Seats and price statistics per exact travel_class value, largest class first."""
    return (
        fct_flight_bookings.groupBy("travel_class")
        .agg(
            rows().alias("total_bookings"),
            mean_of("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .orderBy(F.col("total_bookings").desc(), F.col("travel_class").asc_nulls_last())
    )


def top_routes(fct_flight_bookings: DataFrame, dim_airport: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed city pairs by seat rows."""
    src = dim_airport.select(F.col("airport_key").alias("airport_src_key"), F.col("city").alias("source_city"))
    dst = dim_airport.select(F.col("airport_key").alias("airport_dst_key"), F.col("city").alias("destination_city"))
    return (
        fct_flight_bookings.join(src, "airport_src_key", "inner")
        .join(dst, "airport_dst_key", "inner")
        .groupBy("source_city", "destination_city")
        .agg(rows().alias("total_flights"), mean_of("price").alias("avg_price"))
        .orderBy(
            F.col("total_flights").desc(),
            F.col("source_city").asc_nulls_last(),
            F.col("destination_city").asc_nulls_last(),
        )
        .limit(k)
    )


def customer_history_first(dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` customer versions by (customer_id, customer_key)."""
    return (
        dim_customer.select(
            "customer_key",
            "customer_id",
            "customer_first_name",
            "customer_family_name",
            "customer_country",
            "effective_date",
            "expiry_date",
            "is_current",
        )
        .orderBy("customer_id", "customer_key")
        .limit(n)
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per warehouse table; each count is one aggregate over its table."""
    parts = [df.agg(F.lit(name).alias("table_name"), rows().alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_price_range(monthly: DataFrame) -> DataFrame:
    """Lowest and highest monthly mean price with their month; ties go to the earliest month.

    ``monthly`` is the monthly ticket price report.  Exactly one row; all NULL
    when no month has a price.
    """
    priced = monthly.filter(F.col("avg_ticket_price").isNotNull())
    # Order structs put the earliest (year, month) first among equal prices.
    lo = F.struct(F.col("avg_ticket_price"), F.col("year"), F.col("month"))
    hi = F.struct((-F.col("avg_ticket_price")).alias("neg"), F.col("year"), F.col("month"))
    return priced.agg(
        F.min(lo).alias("_lo"),
        F.min_by(F.col("month_name"), lo).alias("min_month_name"),
        F.min(hi).alias("_hi"),
        F.min_by(F.col("month_name"), hi).alias("max_month_name"),
    ).select(
        F.col("_lo.avg_ticket_price").alias("min_avg_price"),
        "min_month_name",
        F.col("_lo.year").alias("min_year"),
        (-F.col("_hi.neg")).alias("max_avg_price"),
        "max_month_name",
        F.col("_hi.year").alias("max_year"),
    )


def monthly_hotel_price(fct_hotel_bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean stay price, mean nightly rate and stays per check-in month, in time order."""
    dates = dim_date.select(F.col("date_key").alias("check_in_date_key"), "year", "month", "month_name")
    nightly = F.when(
        F.col("price").isNotNull() & (F.col("stay_duration_days") > 0),
        F.col("price").cast("double") / F.col("stay_duration_days"),
    )
    return (
        fct_hotel_bookings.join(dates, "check_in_date_key", "inner")
        .groupBy("year", "month", "month_name")
        .agg(
            rows().alias("total_stays"),
            mean_of("price").alias("avg_stay_price"),
            F.avg(nightly).alias("avg_nightly_rate"),
        )
        .select("year", "month", "month_name", "total_stays", "avg_stay_price", "avg_nightly_rate")
        .orderBy("year", "month")
    )


def monthly_price_mix_effect(fct_flight_bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each month's change in mean ticket price, split into price changes and shifts between classes.

    Every class counts with its share of the month's priced seats and its mean
    price.  A class missing from one of the two months has share 0 there and
    the other month's price.  The two effects add up to the change; all three
    are NULL when the month before has no priced seats.
    """
    priced = _flights_by_month(fct_flight_bookings, dim_date).filter("price IS NOT NULL")
    month = F.col("year") * 12 + F.col("month") - 1
    classes = priced.groupBy(month.alias("m"), travel_class_norm(F.col("travel_class")).alias("travel_class")).agg(
        rows().alias("n"), mean_of("price").alias("p"), F.sum("price").alias("revenue")
    )
    months = classes.groupBy("m").agg(F.sum("n").alias("seats"), (F.sum("revenue") / F.sum("n")).alias("avg_price"))
    shares = classes.join(months, "m").select("m", "travel_class", (F.col("n") / F.col("seats")).alias("s"), "p")

    # each class month counts once as "this month" and once as the month before the next
    role = F.explode(F.array(F.lit(0), F.lit(1)))
    sides = shares.select("*", role.alias("before")).groupBy((F.col("m") + F.col("before")).alias("m"), "travel_class")
    paired = sides.agg(
        *[
            F.max(F.when(F.col("before") == before, F.col(c))).alias(f"{c}{1 - before}")
            for before in (0, 1)
            for c in ("s", "p")
        ]
    )
    s0, s1 = F.coalesce("s0", F.lit(0.0)), F.coalesce("s1", F.lit(0.0))
    p0, p1 = F.coalesce("p0", "p1"), F.coalesce("p1", "p0")
    effects = paired.groupBy("m").agg(
        F.sum((s1 - s0) * (p0 + p1) / 2).alias("mix"), F.sum((p1 - p0) * (s0 + s1) / 2).alias("price")
    )
    previous = months.select((F.col("m") + 1).alias("m"), F.col("avg_price").alias("previous_price"))
    known = F.col("previous_price").isNotNull()
    return (
        months.join(effects, "m")
        .join(previous, "m", "left")
        .select(
            F.floor(F.col("m") / 12).cast("int").alias("year"),
            (F.col("m") % 12 + 1).cast("int").alias("month"),
            F.col("avg_price").alias("avg_ticket_price"),
            (F.col("avg_price") - F.col("previous_price")).alias("price_change"),
            F.when(known, F.col("mix")).alias("mix_effect"),
            F.when(known, F.col("price")).alias("price_effect"),
        )
    )
