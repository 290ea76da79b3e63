"""Analytics over the booking sources and the warehouse.

All are grouped aggregates, joins and windows planned by Catalyst.  Windows
are always partitioned by a key whose groups are bounded (a month, a route, a
customer's distinct dates), never by nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import age_in_years, month_index
from skyledger.functions.geo import haversine_km
from skyledger.functions.measures import mean_of, rows, sum_of


def _year_month(d: str) -> list:
    return [F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")]


# --------------------------------------------------------------------------- booking activity


def bookings_made_per_day(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Bookings by the calendar day they were made (``booked_at``), per booking type."""
    made = flights.select("booked_at", "price", F.lit("flight").alias("booking_type")).unionByName(
        stays.select("booked_at", "price", F.lit("hotel").alias("booking_type"))
    )
    return (
        made.filter(F.col("booked_at").isNotNull())
        .groupBy(F.to_date("booked_at").alias("booking_date"), "booking_type")
        .agg(rows().alias("total_bookings"), sum_of("price").alias("total_revenue"), mean_of("price").alias("avg_price"))
    )


def booking_lead_time_stats(flights: DataFrame) -> DataFrame:
    """Days between booking and departure per exact travel class (negative = booked after departure)."""
    lead = F.datediff("departure_date", F.to_date("booked_at")).cast("int")
    return (
        flights.filter(F.col("departure_date").isNotNull() & F.col("booked_at").isNotNull())
        .withColumn("lead_days", lead)
        .groupBy("travel_class")
        .agg(
            rows().alias("bookings"),
            mean_of("lead_days").alias("avg_lead_days"),
            F.min("lead_days").alias("min_lead_days"),
            F.max("lead_days").alias("max_lead_days"),
            F.count(F.when(F.col("lead_days") < 0, 1)).alias("booked_after_departure"),
        )
    )


def seat_fill_per_flight(flights: DataFrame) -> DataFrame:
    """Seats, distinct seats, trips and revenue per (flight_number, departure_date)."""
    return (
        flights.filter(F.col("departure_date").isNotNull())
        .groupBy("flight_number", "departure_date")
        .agg(
            rows().alias("booking_rows"),
            F.count_distinct("seat_number").alias("distinct_seats"),
            F.count_distinct("trip_id").alias("trips"),
            sum_of("price").alias("revenue"),
        )
    )


def class_mix_by_airline(flights: DataFrame) -> DataFrame:
    """Seats per airline id in each normalised travel class, side by side."""
    cls = F.lower(F.trim(F.col("travel_class")))

    def seats(name):
        return F.count(F.when(cls == name, 1)).alias(name.replace(" ", "_") + "_seats")

    known = ["economy", "premium economy", "business", "first"]
    return flights.groupBy("airline_id").agg(
        *[seats(c) for c in known],
        F.count(F.when(~F.coalesce(cls.isin(*known), F.lit(False)), 1)).alias("other_seats"),
    )


def airline_monthly_market_share(flights: DataFrame) -> DataFrame:
    """Each airline id's share of the month's seats and its rank (ties share a rank)."""
    per_airline = (
        flights.filter(F.col("departure_date").isNotNull())
        .groupBy(*_year_month("departure_date"), "airline_id")
        .agg(rows().alias("seats"))
    )
    month = Window.partitionBy("year", "month")
    ranked = Window.partitionBy("year", "month").orderBy(F.col("seats").desc())
    return per_airline.select(
        "year",
        "month",
        "airline_id",
        "seats",
        (F.col("seats") / F.sum("seats").over(month)).cast("double").alias("share"),
        F.rank().over(ranked).cast("int").alias("rank_in_month"),
    )


def price_percentiles_by_class(flights: DataFrame, percentiles=(0.5, 0.9)) -> DataFrame:
    """Exact nearest-rank percentiles of price per exact travel class.

    Prices are first counted per (class, price), which aggregates partially
    before the shuffle; the window then runs over distinct prices of a class.
    """
    priced = flights.filter(F.col("price").isNotNull())
    counts = priced.groupBy("travel_class", "price").agg(rows().alias("n"))
    by_class = Window.partitionBy("travel_class")
    running = by_class.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        "travel_class",
        "price",
        F.sum("n").over(running).alias("upto"),
        (F.sum("n").over(running) - F.col("n")).alias("before"),
        F.sum("n").over(by_class).alias("total"),
    )

    def pick(p):
        # nearest rank: the value at position ceil(p * n), counting from 1
        rank = F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("total")))
        return F.max(F.when((F.col("before") < rank) & (rank <= F.col("upto")), F.col("price")))

    return cum.groupBy("travel_class").agg(
        F.first("total").cast("long").alias("priced_rows"),
        pick(percentiles[0]).cast("int").alias("median_price"),
        pick(percentiles[1]).cast("int").alias("p90_price"),
    )


# --------------------------------------------------------------------------- routes and airports


def route_distance_price(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Haversine length, seats, mean price and price per km of each flown airport pair.

    Bookings are aggregated per pair first, so the airport lookups join one row
    per route instead of one per seat.
    """
    per_route = flights.groupBy("airport_src", "airport_dst").agg(
        rows().alias("seats"), mean_of("price").alias("avg_price")
    )
    located = airports.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    src = located.select(F.col("airport_id").alias("airport_src"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    dst = located.select(F.col("airport_id").alias("airport_dst"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    dist = haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return (
        per_route.join(src, "airport_src", "inner")
        .join(dst, "airport_dst", "inner")
        .withColumn("distance_km", dist)
        .select(
            "airport_src",
            "airport_dst",
            "distance_km",
            "seats",
            "avg_price",
            F.when(F.col("distance_km") != 0, F.col("avg_price") / F.col("distance_km")).alias("price_per_km"),
        )
    )


def route_monthly_price_trend(flights: DataFrame) -> DataFrame:
    """Mean price per route and month, with the change from the route's previous calendar month."""
    monthly = (
        flights.filter(F.col("departure_date").isNotNull())
        .groupBy("airport_src", "airport_dst", *_year_month("departure_date"), month_index(F.col("departure_date")).alias("_m"))
        .agg(rows().alias("seats"), mean_of("price").alias("avg_price"))
    )
    route = Window.partitionBy("airport_src", "airport_dst").orderBy("_m")
    prev_m = F.lag("_m").over(route)
    prev_price = F.lag("avg_price").over(route)
    change = F.when(prev_m == F.col("_m") - 1, F.col("avg_price") - prev_price)
    return monthly.select(
        "airport_src", "airport_dst", "year", "month", "seats", "avg_price", change.cast("double").alias("price_change")
    )


def airport_monthly_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departing and arriving seats per known airport and departure month."""
    dated = flights.filter(F.col("departure_date").isNotNull())
    deps = dated.groupBy(F.col("airport_src").alias("airport_id"), *_year_month("departure_date")).agg(
        rows().alias("departures")
    )
    arrs = dated.groupBy(F.col("airport_dst").alias("airport_id"), *_year_month("departure_date")).agg(
        rows().alias("arrivals")
    )
    known = airports.select("airport_id").distinct()
    both = deps.join(arrs, ["airport_id", "year", "month"], "full_outer").join(known, "airport_id", "left_semi")
    return both.select(
        "airport_id",
        "year",
        "month",
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
    )


# --------------------------------------------------------------------------- trips and customers


def trip_packages(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Trips with both flights and a stay, with the spend on each part.

    Both sides are aggregated per trip_id, so the join meets two tables that
    are already hash-partitioned on the same key.
    """
    f = flights.groupBy("trip_id").agg(
        rows().alias("seats"),
        sum_of("price").alias("flight_revenue"),
        F.min("departure_date").alias("first_departure"),
        F.min("customer_id").alias("_fmin"),
        F.max("customer_id").alias("_fmax"),
    )
    h = stays.groupBy("trip_id").agg(
        rows().alias("stays"),
        sum_of("price").alias("hotel_revenue"),
        F.min("check_in_date").alias("first_check_in"),
        F.min("customer_id").alias("_hmin"),
        F.max("customer_id").alias("_hmax"),
    )
    lo = F.least("_fmin", "_hmin")
    hi = F.greatest("_fmax", "_hmax")
    return f.join(h, "trip_id", "inner").select(
        "trip_id",
        "seats",
        "flight_revenue",
        "first_departure",
        "stays",
        "hotel_revenue",
        "first_check_in",
        F.when(lo.isNotNull(), lo == hi).alias("same_customer"),
    )


def customer_lifetime_value(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Seats, stays, spend and first/last travel date per customer id across both booking kinds."""
    both = flights.select(
        "customer_id", "price", F.col("departure_date").alias("travel_date"), F.lit(1).alias("_f"), F.lit(0).alias("_h")
    ).unionByName(
        stays.select(
            "customer_id", "price", F.col("check_in_date").alias("travel_date"), F.lit(0).alias("_f"), F.lit(1).alias("_h")
        )
    )
    return (
        both.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("_f").cast("long").alias("seats"),
            F.sum("_h").cast("long").alias("stays"),
            sum_of("price").alias("total_spend"),
            F.min("travel_date").alias("first_travel_date"),
            F.max("travel_date").alias("last_travel_date"),
        )
    )


def customer_cohort_retention(flights: DataFrame) -> DataFrame:
    """Customers by month of first flight, and how many fly in each later month."""
    active = (
        flights.filter(F.col("customer_id").isNotNull() & F.col("departure_date").isNotNull())
        .select("customer_id", month_index(F.col("departure_date")).alias("m"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(rows().alias("cohort_size"))
    retained = (
        active.join(first, "customer_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).cast("int").alias("months_since"))
        .agg(rows().alias("active_customers"))
    )
    cohort_month = F.make_date((F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return retained.join(sizes, "cohort").select(
        cohort_month.alias("cohort_month"), "months_since", "active_customers", "cohort_size"
    )


def customer_rebooking_gaps(flights: DataFrame) -> DataFrame:
    """Days between a customer's consecutive distinct departure dates.

    The window holds one customer's distinct dates, which the calendar bounds.
    """
    days = (
        flights.filter(F.col("customer_id").isNotNull() & F.col("departure_date").isNotNull())
        .select("customer_id", "departure_date")
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("departure_date")
    prev = F.lag("departure_date").over(w)
    return (
        days.select("customer_id", "departure_date", prev.alias("previous_departure_date"))
        .filter(F.col("previous_departure_date").isNotNull())
        .withColumn("gap_days", F.datediff("departure_date", "previous_departure_date").cast("int"))
    )


AGE_BANDS = ((0, 17, "0-17"), (18, 29, "18-29"), (30, 44, "30-44"), (45, 64, "45-64"))  # then '65+'


def age_band(age) -> F.Column:
    expr = None
    for _, hi, label in AGE_BANDS:
        cond = age <= hi  # the bands are in order, and a negative age is in the first
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(age >= 65, "65+")


def customer_demographics(flights: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Seats and mean price by customer country and age band at departure."""
    people = current_customers.select("customer_id", "customer_country", "customer_birth_date")
    joined = flights.join(people, "customer_id", "inner")
    age = age_in_years(F.col("customer_birth_date"), F.col("departure_date"))
    return (
        joined.withColumn("age_band", age_band(age))
        .groupBy("customer_country", "age_band")
        .agg(rows().alias("seats"), mean_of("price").alias("avg_price"))
    )


def hotel_nightly_occupancy(stays: DataFrame) -> DataFrame:
    """Rooms occupied per hotel and night: a stay covers check-in up to the night before check-out."""
    valid = stays.filter(
        F.col("hotel_id").isNotNull()
        & F.col("check_in_date").isNotNull()
        & F.col("check_out_date").isNotNull()
        & (F.col("check_out_date") > F.col("check_in_date"))
    )
    nights = valid.select(
        "hotel_id", F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("night")
    )
    return nights.groupBy("hotel_id", "night").agg(rows().alias("rooms_occupied"))


# --------------------------------------------------------------------------- over the warehouse


def top_airlines_per_month(monthly_by_airline: DataFrame, k: int = 3) -> DataFrame:
    """Airline names ranked by seats within each month; every group with rank <= k (ties kept)."""
    w = Window.partitionBy("year", "month_name").orderBy(F.col("total_bookings").desc())
    return (
        monthly_by_airline.select(
            "year", "month_name", "airline_name", "total_bookings", F.rank().over(w).cast("int").alias("rank")
        )
        .filter(F.col("rank") <= k)
    )


def revenue_rollup(daily_volumes: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Bookings and revenue by (year, quarter, booking_type) with subtotals and a grand total."""
    dated = daily_volumes.join(dim_date.select("full_date", "year", "quarter"), "full_date", "inner")
    rolled = dated.rollup("year", "quarter", "booking_type").agg(
        F.sum("total_bookings").cast("long").alias("total_bookings"),
        F.sum("total_revenue").cast("long").alias("total_revenue"),
        (F.grouping("year") + F.grouping("quarter") + F.grouping("booking_type")).cast("int").alias("level"),
    )
    return rolled.select("level", "year", "quarter", "booking_type", "total_bookings", "total_revenue")


def daily_revenue_running_total(daily_volumes: DataFrame) -> DataFrame:
    """Running revenue and 7-day moving average of bookings per booking type.

    One window partition per booking type, bounded by the calendar.
    """
    day = F.datediff(F.col("full_date"), F.lit("1970-01-01").cast("date"))
    by_type = Window.partitionBy("booking_type").orderBy(day)
    return daily_volumes.select(
        "full_date",
        "booking_type",
        "total_bookings",
        F.sum(F.coalesce("total_revenue", F.lit(0)))
        .over(by_type.rangeBetween(Window.unboundedPreceding, 0))
        .cast("long")
        .alias("running_revenue"),
        (F.sum("total_bookings").over(by_type.rangeBetween(-6, 0)) / 7.0).alias("moving_avg_bookings_7d"),
    )


def weekend_vs_weekday(daily_volumes: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Days with bookings, bookings and revenue on weekend vs weekday travel days, per type."""
    dated = daily_volumes.join(dim_date.select("full_date", "is_weekend"), "full_date", "inner")
    return dated.groupBy("booking_type", "is_weekend").agg(
        rows().alias("days"),
        F.sum("total_bookings").cast("long").alias("total_bookings"),
        F.sum("total_revenue").cast("long").alias("total_revenue"),
        (F.sum("total_bookings") / rows()).cast("double").alias("avg_bookings_per_day"),
    )


def stay_length_histogram(fct_hotel_bookings: DataFrame) -> DataFrame:
    """Stays and mean price per stay length in nights, NULL length last."""
    return (
        fct_hotel_bookings.groupBy("stay_duration_days")
        .agg(rows().alias("stays"), mean_of("price").alias("avg_price"))
        .orderBy(F.col("stay_duration_days").asc_nulls_last())
    )


def airline_route_share(flights: DataFrame) -> DataFrame:
    """Each airline id's share of the seats on each directed airport route, with its rank there.

    Seats are counted per (route, airline) with partial aggregation first; the
    window then holds one row per airline flying the route.
    """
    per_airline = flights.groupBy("airport_src", "airport_dst", "airline_id").agg(rows().alias("seats"))
    route = Window.partitionBy("airport_src", "airport_dst")
    ranked = route.orderBy(F.col("seats").desc())
    return per_airline.select(
        "airport_src",
        "airport_dst",
        "airline_id",
        "seats",
        (F.col("seats") / F.sum("seats").over(route)).cast("double").alias("share"),
        F.rank().over(ranked).cast("int").alias("rank_on_route"),
    )


def daily_active_customers(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Distinct customers travelling per day (departure or check-in) and booking type, with bookings."""
    days = flights.select(
        F.col("departure_date").alias("travel_date"), "customer_id", F.lit("flight").alias("booking_type")
    ).unionByName(stays.select(F.col("check_in_date").alias("travel_date"), "customer_id", F.lit("hotel").alias("booking_type")))
    return (
        days.filter(F.col("travel_date").isNotNull())
        .groupBy("travel_date", "booking_type")
        .agg(F.count_distinct("customer_id").alias("active_customers"), rows().alias("bookings"))
    )
